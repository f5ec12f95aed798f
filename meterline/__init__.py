"""meterline: a Spark-native pipeline for monthly city trip-record files.

The package turns years of raw monthly CSV trip files, whose column layouts
drift over time, into one conformed schema per feed, validates and cleans the
typed trips while logging every failing value, and computes the monthly trip
metrics (counts, receipts, tips, speeds and airport travel times).

Layout:

* ``sources``   -- reading the input tables and raw lines, writing outputs.
* ``functions`` -- column-expression builders (file names, CSV fields,
  trip minutes, receipts, map projection).
* ``operators`` -- DataFrame -> DataFrame building blocks (validation,
  conforming, point-in-polygon zoning, exact and approximate quantiles,
  row ordinals, bounded broadcasts).
* ``plans``     -- the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the ingest jobs.
"""

__all__ = ["feeds", "session"]
