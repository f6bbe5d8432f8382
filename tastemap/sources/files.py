"""Listing files in any store that Spark can read."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# The parts of a Hadoop file status, as text, that change when the file does.
FILE_STATUS = re.compile(r"\{path=(.*?); isDirectory=false; length=(\d+);.*? modification_time=(\d+);", re.DOTALL)


def listed_files(spark: SparkSession, path: str) -> list[str]:
    """Every file under a folder with its length and modification time, in path order.

    The whole listing comes over as one text, so its cost hardly grows with the calls
    between Python and the JVM.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = jvm.org.apache.spark.deploy.SparkHadoopUtil.get().listLeafStatuses(store, root)
    found = FILE_STATUS.findall(statuses.mkString("\n"))
    if len(found) != statuses.size():
        raise RuntimeError(f"can't read the file listing of {path}")
    return sorted("|".join(entry) for entry in found)
