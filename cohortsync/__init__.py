"""cohortsync: consolidate longitudinal study exports and keep operational tables in step.

The package is organised the way the data flows:

* ``sources``   – declared schemas, readers and writers (Parquet, CSV, staging load).
* ``functions`` – Column-level building blocks (code maps, visit ordinals, dates, rules).
* ``operators`` – DataFrame-to-DataFrame operators: joins, top-1 per key, crosswalks,
  patch/merge, history, revert and diff.
* ``plans``     – the composed jobs, each a function of ``(spark, data_dir)`` that reads
  the tables it needs and returns a DataFrame.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
