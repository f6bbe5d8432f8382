"""Complete jobs over a data folder: each takes ``(spark, data_dir)`` and
returns a DataFrame.  Jobs that must leave tables behind write them under
the session's work folder (``spark.checkpoint.dir``)."""
