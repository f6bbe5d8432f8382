"""Tables written once into the shared work folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastemap.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and return the written table.

    Later steps then read finished files: nothing is computed twice, and a lost
    executor costs a rerun of its own tasks only.
    """
    path = job_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
