"""Building-block reports: raw readers, per-user counts, split summaries.

These expose the individual steps of the recommender (reading the three
text inputs, per-user totals and counts, split sizes and previews, the
top listeners, the alias and name multimaps, the mean overlap) as jobs of
their own, over the same tables as the composite jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import activity
from tastemap.operators import splits as split_ops
from tastemap.operators.aliases import alias_map
from tastemap.operators.catalog import artist_catalog
from tastemap.plans import common, scoring
from tastemap.plans.ingest import typed_play_lines
from tastemap.plans.quality import PLAY_LINES_CTES
from tastemap.sources import tables
from tastemap.sources.text import parse_alias_lines, parse_artist_lines


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-count text lines parsed strictly; malformed lines are left out."""
    return typed_play_lines(tables.play_count_lines(spark, data_dir)).select(
        "user_id", "artist_id", "play_count")


READ_INTERACTIONS_SQL = "WITH" + PLAY_LINES_CTES + """
SELECT user_id, artist_id, play_count FROM typed"""


def read_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid alias lines with their file position (later lines win)."""
    return parse_alias_lines(tables.alias_lines(spark, data_dir)).where("valid").select(
        "alias_id", "canonical_id", "file_name", "line_no")


READ_ALIASES_SQL = "WITH" + common.ALIAS_MAP_CTES + """
SELECT alias_id, canonical_id, file_name, line_no FROM alias_valid"""


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid artist lines: id, verbatim name and file position."""
    return parse_artist_lines(tables.artist_lines(spark, data_dir)).where("valid").select(
        "artist_id", "name", "file_name", "line_no")


READ_ITEMS_SQL = "WITH" + common.NAMES_CTES + """
SELECT artist_id, name, file_name, line_no FROM artist_valid"""


def user_total_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays per listener."""
    return common.plays(spark, data_dir).groupBy("user_id").agg(
        F.sum("play_count").alias("total_plays"))


USER_TOTAL_PLAYS_SQL = "WITH" + common.PLAYS_CTES + """
SELECT user_id, CAST(sum(play_count) AS BIGINT) AS total_plays FROM plays GROUP BY user_id"""


def user_interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play rows per listener (rows, not distinct artists)."""
    return common.plays(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"))


USER_INTERACTION_COUNTS_SQL = "WITH" + common.PLAYS_CTES + """
SELECT user_id, count(*) AS n_rows FROM plays GROUP BY user_id"""


def top_users(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k listeners with the most plays, with totals, rows and mean plays."""
    stats = activity.user_stats(common.plays(spark, data_dir))
    return activity.top_users(stats, k).select(
        "position", "user_id", "total_plays", "n_rows", "mean_plays")


TOP_USERS_SQL = "WITH" + common.PLAYS_CTES + """
SELECT CAST(row_number() OVER (ORDER BY total_plays DESC, user_id) AS INTEGER) AS position,
       user_id, total_plays, n_rows, mean_plays
FROM (SELECT user_id, CAST(sum(play_count) AS BIGINT) AS total_plays, count(*) AS n_rows,
             sum(play_count) / count(*) AS mean_plays FROM plays GROUP BY user_id)
QUALIFY position <= 3"""


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each of the three splits."""
    return split_ops.split_counts(common.stored_splits(spark, data_dir))


SPLIT_COUNTS_SQL = "WITH" + common.SPLITS_CTES + """
SELECT s.split, count(p.split) AS n_rows
FROM (VALUES ('train'), ('validation'), ('test')) s(split) LEFT JOIN splits p ON p.split = s.split
GROUP BY s.split"""


def split_preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first n rows of each split by (user, artist, count)."""
    return split_ops.split_preview(common.stored_splits(spark, data_dir), n).select(
        "split", "position", "user_id", "artist_id", "play_count", "reported_at", "received_at")


SPLIT_PREVIEW_SQL = "WITH" + common.SPLITS_CTES + """
SELECT split, CAST(position AS INTEGER) AS position, user_id, artist_id, play_count, reported_at, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY split ORDER BY user_id, artist_id, play_count,
                                   reported_at NULLS LAST, received_at NULLS LAST) AS position
      FROM splits)
WHERE position <= 3"""


def alias_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every target listed for each alias id, in file order."""
    return alias_map(tables.alias_lines(spark, data_dir)).select("alias_id", "targets")


ALIAS_TARGETS_SQL = "WITH" + common.ALIAS_MAP_CTES + """
SELECT alias_id, list(canonical_id ORDER BY file_name, line_no) AS targets
FROM alias_valid GROUP BY alias_id"""


def item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name of each artist id in file order, and its display name."""
    return artist_catalog(tables.artist_lines(spark, data_dir)).select("artist_id", "names", "name")


ITEM_NAMES_SQL = "WITH" + common.NAMES_CTES + """
SELECT artist_id, list(name ORDER BY file_name, line_no) AS names,
       list(name ORDER BY file_name, line_no)[1] AS name
FROM artist_valid GROUP BY artist_id"""


def mean_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of per-user overlaps of the stand-in model on validation."""
    per_user = scoring.user_overlap(spark, data_dir)
    return per_user.agg(F.avg("overlap").alias("mean_overlap"),
                        F.count(F.lit(1)).alias("n_users"))


MEAN_OVERLAP_SQL = "WITH" + scoring.TOPX_CTES + """
SELECT avg(overlap) AS mean_overlap, count(*) AS n_users FROM per_user"""
