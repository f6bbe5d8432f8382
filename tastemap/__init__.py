"""tastemap: implicit-feedback recommendation and evaluation on Spark.

The package turns raw listening logs (who played which artist how often)
into clean tables, alias-corrected play data, reproducible train /
validation / test splits, implicit-feedback ALS models, top-X overlap
evaluations and named recommendations.  Everything is expressed with the
DataFrame API and ``pyspark.ml``; Python code inside tasks is limited to
vectorised numpy kernels that Spark partitions and shuffles.

Layout:

* ``sources``    – typed readers for the tables and parsers for raw text lines
* ``functions``  – reusable column expressions (strict integers, hashing, time)
* ``operators``  – DataFrame -> DataFrame building blocks
* ``plans``      – complete jobs over a data folder, one per report or table
* ``streaming``  – Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
