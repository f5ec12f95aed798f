"""The named jobs.  Each is a function of ``(spark, data_dir)`` that reads the
input tables from ``data_dir`` and returns its result as a DataFrame; jobs
that publish a table or document write it under the session's output root
first and return what was stored."""
