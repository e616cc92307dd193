"""Generic DataFrame-in, DataFrame-out operators: dedup, aggregation, lookups, top-N, incremental
loads, type-2 history, data-quality checks and sketches.  They take column names and rules as
arguments and know nothing of the catalog."""
