"""Commit ledger for incremental loads.

A load writes a batch of rows into a fresh folder, then records the batch
keys it committed.  On a rerun the recorded keys are skipped; a batch
written but not recorded (a stop between the two steps) is written again
into a new folder and the unrecorded one is never read, so nothing is
loaded twice and nothing is deleted.  The ledger is a folder of small JSON datasets
written by Spark jobs; a dataset counts only once its job has committed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tastemap.sources.files import listed_files

_LEDGER_SCHEMA = StructType([StructField("key", StringType(), False)])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_keys(spark: SparkSession, ledger_dir: str) -> set[str]:
    """Keys recorded by committed ledger entries (empty when there are none)."""
    if not path_exists(spark, ledger_dir):
        return set()
    df = spark.read.schema(_LEDGER_SCHEMA).json(os.path.join(ledger_dir, "*"))
    return {r["key"] for r in df.distinct().collect()}


def record_keys(spark: SparkSession, ledger_dir: str, keys: list[str]) -> None:
    """Record keys as committed (one small JSON dataset per call)."""
    if not keys:
        return
    entry = os.path.join(ledger_dir, f"entry-{uuid.uuid4().hex}")
    spark.createDataFrame([(k,) for k in keys], _LEDGER_SCHEMA).coalesce(1).write.json(entry)


def mark(spark: SparkSession, folder: str, name: str) -> None:
    """Record a name by an empty file, which a store creates in one step."""
    fs, path = _fs(spark, os.path.join(folder, name))
    fs.create(path, True).close()


def marked(spark: SparkSession, folder: str) -> list[str]:
    """All names recorded by :func:`mark`, sorted."""
    if not path_exists(spark, folder):
        return []
    return sorted(os.path.basename(entry.split("|")[0]) for entry in listed_files(spark, folder))


def new_attempt(base: str, name: str = "attempt") -> str:
    """A fresh folder for one write attempt under ``base`` (``<name>=<id>``).

    Writers never reuse or delete a folder: a rerun writes a new attempt
    and readers take only attempts recorded in the ledger, so a partial
    attempt of a stopped run is simply ignored.
    """
    return os.path.join(base, f"{name}=a{uuid.uuid4().hex}")


def build_once(spark: SparkSession, base: str, build) -> str:
    """Path of the committed build under ``base``; builds and records it if absent.

    ``build(path)`` writes the content into a fresh folder.  When several
    committed builds exist (concurrent first runs), the smallest path wins,
    so every reader sees the same one.
    """
    ledger_dir = os.path.join(base, "_ledger")
    done = committed_keys(spark, ledger_dir)
    if done:
        return min(done)
    path = new_attempt(base)
    build(path)
    record_keys(spark, ledger_dir, [path])
    return min(committed_keys(spark, ledger_dir))
