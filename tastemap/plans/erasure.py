"""Erasing listeners from the listening data and from the model."""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators.training import AlsParams
from tastemap.plans import common, ledger
from tastemap.plans.modeling import CHOSEN_RANK
from tastemap.plans.models import FittedModel, train_split_model
from tastemap.plans.profiles import top_listeners_report
from tastemap.session import work_root
from tastemap.sources import tables

ERASED_TABLES = (tables.PLAY_COUNTS, tables.PLAY_COUNT_LINES, tables.REC_REQUESTS)


def line_owner(line: Column) -> Column:
    """The listener id a text line starts with, well-formed or not; null if it can't be read."""
    digits = F.regexp_extract(line, r"\A[ \t]*([+-]?[0-9]+)(?:[ \t\r]|\z)", 1)
    return digits.try_cast("bigint")


def _owner(name: str) -> Column:
    return line_owner(F.col("line")) if name == tables.PLAY_COUNT_LINES else F.col("user_id")


def write_without(spark: SparkSession, data_dir: str, users: list[int], path: str) -> None:
    """Write the three tables without the users' rows, and a receipt of what was left out.

    ``path`` becomes a data folder with all columns of the tables.  ``receipt`` has
    one row per listener and table: ``table_name, user_id, n_erased``.
    """
    receipt = None
    for name in ERASED_TABLES:
        rows = spark.read.parquet(tables.table_path(data_dir, name))
        erased = F.coalesce(_owner(name).isin(users), F.lit(False))
        rows.where(~erased).write.parquet(tables.table_path(path, name))
        counts = (rows.where(erased).groupBy(_owner(name).alias("user_id")).agg(F.count("*").alias("n_erased"))
                  .select(F.lit(name).alias("table_name"), "user_id", "n_erased"))
        receipt = counts if receipt is None else receipt.unionByName(counts)
    asked = spark.createDataFrame([(name, user) for name in ERASED_TABLES for user in users],
                                  "table_name string, user_id bigint")
    (asked.join(receipt, ["table_name", "user_id"], "left").fillna(0, ["n_erased"])
     .coalesce(1).write.parquet(os.path.join(path, "receipt")))


def erase_from(spark: SparkSession, data_dir: str, users: Iterable[int], out_dir: str,
               params: AlsParams = AlsParams()) -> str:
    """Erase listeners from a data folder and its model; returns the new data folder.

    The new tables are committed together, then the rank-10 model is fitted on the
    plays left, and last the folder is named the current one.  A run that finds an
    earlier one half done goes on behind its last finished step.  The given folder
    and its models stay as they are, for their owner to remove.
    """
    users = sorted({int(user) for user in users})
    key = common.data_key(spark, data_dir, ERASED_TABLES, erased=users)
    folder = ledger.build_once(spark, os.path.join(out_dir, "erasures", key),
                               lambda path: write_without(spark, data_dir, users, path))
    if not common.stored_splits(spark, folder).where("split = 'train'").isEmpty():
        train_split_model(spark, folder, replace(params, rank=CHOSEN_RANK))
    done = os.path.join(out_dir, "current")
    finished = ledger.marked(spark, done)
    if not finished or not finished[-1].endswith(key):
        ledger.mark(spark, done, f"{len(finished):08d}-{key}")
    return folder


def current_folder(spark: SparkSession, out_dir: str) -> str | None:
    """The data folder of the last finished erasure, or None."""
    finished = ledger.marked(spark, os.path.join(out_dir, "current"))
    if not finished:
        return None
    key = finished[-1].split("-", 1)[1]
    return min(ledger.committed_keys(spark, os.path.join(out_dir, "erasures", key, "_ledger")))


def current_model(spark: SparkSession, out_dir: str, params: AlsParams = AlsParams()) -> FittedModel:
    """The rank-10 model without the erased listeners, for serving."""
    return train_split_model(spark, current_folder(spark, out_dir), replace(params, rank=CHOSEN_RANK))


def erase_listeners(spark: SparkSession, data_dir: str, users: Iterable[int] | None = None, out_dir: str | None = None,
                    params: AlsParams = AlsParams()) -> DataFrame:
    """Erase listeners from plays, text lines, requests and the model; count every row.

    Without ``users`` the three heaviest listeners are erased.  Rows with no listener
    or an unreadable line stay.
    """
    if users is None:
        users = [row["user_id"] for row in top_listeners_report(spark, data_dir).collect()]
    folder = erase_from(spark, data_dir, users, out_dir or os.path.join(work_root(spark), "erased"), params)
    none = F.lit(0).cast("bigint")
    report = spark.read.parquet(os.path.join(folder, "receipt")).select(
        "table_name", none.alias("n_before"), "n_erased", none.alias("n_left"))
    for name in ERASED_TABLES:
        before = spark.read.parquet(tables.table_path(data_dir, name)).agg(F.count("*").alias("n"))
        left = spark.read.parquet(tables.table_path(folder, name)).agg(F.count("*").alias("n"))
        report = (report.union(before.select(F.lit(name), "n", none, none))
                  .union(left.select(F.lit(name), none, none, "n")))
    return report.groupBy("table_name").agg(*[F.sum(n).alias(n) for n in ("n_before", "n_erased", "n_left")])


ERASE_LISTENERS_SQL = "WITH" + common.PLAYS_CTES + """,
gone AS (SELECT user_id FROM plays GROUP BY user_id ORDER BY sum(play_count) DESC, user_id LIMIT 3),
owners AS (
  SELECT 'play_counts' AS table_name, user_id FROM play_counts
  UNION ALL SELECT 'rec_requests', user_id FROM rec_requests
  UNION ALL
  SELECT 'play_count_lines',
         TRY_CAST(regexp_extract(line, '^[ \\t]*([+-]?[0-9]+)([ \\t\\r]|$)', 1) AS BIGINT)
  FROM play_count_lines)
SELECT table_name, count(*) AS n_before, count(*) FILTER (user_id IN (FROM gone)) AS n_erased,
       count(*) - count(*) FILTER (user_id IN (FROM gone)) AS n_left
FROM owners GROUP BY table_name"""
