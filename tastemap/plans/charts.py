"""Weekly artist charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.functions.timeparts import week_start
from tastemap.operators.activity import PLACEHOLDER_ARTIST
from tastemap.operators.catalog import resolve_names
from tastemap.plans import common


def weekly_positions(plays: DataFrame, size: int = 100) -> DataFrame:
    """Each week's ``size`` artists with the most listeners, and their history on the chart.

    Weeks start Monday 00:00 UTC of the reported time.  Ties go to more plays, then
    to the smaller id.  Plays are reduced to one row per week, artist and listener
    first, so a very popular artist is counted by many tasks; only charted artists
    reach the windows over earlier weeks.  A week's rows depend on it and on earlier
    weeks alone.
    """
    best = Window.partitionBy("week_start").orderBy(F.desc("listeners"), F.desc("plays"), "artist_id")
    charts = (plays.groupBy(week_start(F.col("reported_at")).alias("week_start"), "artist_id", "user_id")
              .agg(F.sum("play_count").alias("plays"))
              .groupBy("week_start", "artist_id").agg(F.count("user_id").alias("listeners"), F.sum("plays").alias("plays"))
              .withColumn("position", F.row_number().over(best)).where(F.col("position") <= size))
    history = Window.partitionBy("artist_id").orderBy("week_start")
    week_before = F.unix_seconds("week_start") - 7 * 86_400
    follows = F.unix_seconds(F.lag("week_start").over(history)) == week_before
    return charts.select(
        "week_start", "position", "artist_id", "listeners", "plays",
        F.when(follows, F.lag("position").over(history)).alias("previous_position"),
        F.min("position").over(history).alias("peak_position"),
        F.row_number().over(history).alias("weeks_on_chart"))


def weekly_artist_chart(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """The top artists of every week by listeners, with names and earlier positions.

    The placeholder artist is left out; late rows count in the week they report.
    """
    plays = common.corrected_plays(spark, data_dir).where(
        (F.col("play_count") > 0) & F.col("reported_at").isNotNull() & (F.col("artist_id") != PLACEHOLDER_ARTIST))
    named = resolve_names(weekly_positions(plays, size), common.names(spark, data_dir), common.aliases(spark, data_dir))
    return named.select("week_start", "position", "artist_id", "name", "listeners", "plays",
                        "previous_position", "peak_position", "weeks_on_chart")


WEEKLY_ARTIST_CHART_SQL = "WITH" + common.CORRECTED_CTES + "," + common.NAMES_CTES + """,
counted AS (
  SELECT date_trunc('week', reported_at AT TIME ZONE 'UTC') AS week, artist_id,
         count(DISTINCT user_id) AS listeners, CAST(sum(play_count) AS BIGINT) AS plays
  FROM corrected WHERE play_count > 0 AND reported_at IS NOT NULL AND artist_id <> 50 GROUP BY ALL),
chart AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY listeners DESC, plays DESC, artist_id) AS INTEGER)
            AS position
  FROM counted QUALIFY position <= 100)
SELECT c.week AT TIME ZONE 'UTC' AS week_start, c.position, c.artist_id,
       CASE WHEN d.artist_id IS NOT NULL THEN d.name ELSE v.name END AS name, c.listeners, c.plays,
       (SELECT p.position FROM chart p WHERE p.artist_id = c.artist_id AND p.week = c.week - INTERVAL 7 DAY),
       (SELECT min(p.position) FROM chart p WHERE p.artist_id = c.artist_id AND p.week <= c.week),
       (SELECT CAST(count(*) AS INTEGER) FROM chart p WHERE p.artist_id = c.artist_id AND p.week <= c.week)
FROM chart c LEFT JOIN names d ON c.artist_id = d.artist_id
     LEFT JOIN alias_map m ON c.artist_id = m.alias_id LEFT JOIN names v ON m.canonical_id = v.artist_id"""
