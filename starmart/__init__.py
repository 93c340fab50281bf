"""starmart: retail sales analytics on a star schema, written as Spark DataFrame jobs.

Layers:

* ``sources``   -- reading and writing the star (Parquet landings, headered CSV exports).
* ``functions`` -- column expressions shared by every job (rounding, calendar, hash draws).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks: the wide analysis table,
  measures and breakdowns, rankings, quality checks, pricing checks, synthetic data.
* ``plans``     -- end-to-end jobs that take ``(spark, star_dir)`` and return a DataFrame.
* ``streaming`` -- Structured Streaming versions of the wide table and running KPIs.
"""

__version__ = "0.1.0"
