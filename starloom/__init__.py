"""starloom: turn periodic JSON extracts of a model and dataset catalog into a tested star schema on Spark.

Layers:

* ``starloom.functions`` - column expressions (keys, parsing, rounding, rules).
* ``starloom.operators`` - generic DataFrame-in, DataFrame-out operators
  (deduplication, aggregation, joins, incremental loads, type-2 history,
  data-quality checks, sketches).
* ``starloom.sources`` - table reading, bronze landing, raw loads, seeds, calendar, stored tables.
* ``starloom.plans`` - the catalog pipeline and its analyses, composed from the operators.
* ``starloom.streaming`` - the same jobs as Structured Streaming queries.
* ``starloom.jobs`` - runnable jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
