"""Runnable jobs: each reads the catalog tables from a folder and returns its result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters whose
defaults are the nightly run's settings.  Jobs that keep state between
runs (the fact, the history, raw loads) store it below the shared folder
named by ``spark.checkpoint.dir``.
"""
