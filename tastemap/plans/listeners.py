"""What single listeners do: play counts beyond their habit, and who is about to leave."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.plans import common
from tastemap.plans.quality import PLAY_COLUMNS
from tastemap.session import job_dir, work_root


def usual_counts(plays: DataFrame) -> DataFrame:
    """``user_id, usual_count``: each listener's lower median of the counts above 0.

    Equal counts are added up first, so a listener with very many plays is read by
    many tasks and only their distinct counts are put in order.
    """
    counts = plays.where("play_count > 0").groupBy("user_id", "play_count").agg(F.count("*").alias("n"))
    up_to = Window.partitionBy("user_id").orderBy("play_count")
    placed = counts.select("user_id", "play_count", F.sum("n").over(up_to).alias("place"),
                           F.sum("n").over(Window.partitionBy("user_id")).alias("m"))
    return placed.where("2 * place >= m").groupBy("user_id").agg(F.min("play_count").alias("usual_count"))


def separate_runaway_plays(plays: DataFrame, factor: int = 100) -> tuple[DataFrame, DataFrame]:
    """Plays of more than ``factor`` times the listener's usual count, and all other plays.

    A usual count is at least 1, so only plays above ``factor`` need to be compared with
    it; they alone are joined.  Listeners without a count above 0 have clean plays only.
    """
    if factor < 1:
        raise ValueError("factor must be at least 1")
    runaway = F.col("play_count") > F.col("usual_count").cast("decimal(19,0)") * F.lit(factor)
    large = (plays.where(F.col("play_count") > factor).join(usual_counts(plays), "user_id", "left")
             .withColumn("runaway", F.coalesce(runaway, F.lit(False))).checkpoint())
    clean = plays.where(F.col("play_count") <= factor).unionByName(large.where("not runaway").select(plays.columns))
    return large.where("runaway").select(*plays.columns, "usual_count"), clean


def runaway_play_counts(spark: SparkSession, data_dir: str, factor: int = 100, out_dir: str | None = None) -> DataFrame:
    """Play counts far beyond the listener's own habit, each with the usual count.

    They are written to ``quarantine``, the other plays to ``clean`` for reports and training.
    """
    work_root(spark)  # sets the checkpoint folder
    out_dir = out_dir or job_dir(spark, "runaway_plays")
    runaway, clean = separate_runaway_plays(common.plays(spark, data_dir).select(PLAY_COLUMNS), factor)
    runaway.write.parquet(os.path.join(out_dir, "quarantine"))
    clean.write.parquet(os.path.join(out_dir, "clean"))
    return spark.read.schema(runaway.schema).parquet(os.path.join(out_dir, "quarantine"))


RUNAWAY_PLAY_COUNTS_SQL = "WITH" + common.PLAYS_CTES + """,
placed AS (
  SELECT user_id, play_count, row_number() OVER (PARTITION BY user_id ORDER BY play_count) AS place,
         count(*) OVER (PARTITION BY user_id) AS m
  FROM plays WHERE play_count > 0),
usual AS (SELECT user_id, play_count AS usual_count FROM placed WHERE place = (m + 1) // 2)
SELECT p.user_id, p.artist_id, p.play_count, p.reported_at, p.received_at, u.usual_count
FROM plays p JOIN usual u USING (user_id) WHERE p.play_count > 100 * u.usual_count"""


WINDOW_DAYS = 90
DAY_SECONDS = 86_400
HABITS = ["log_rate", "log_recent", "log_days_since", "log_weeks"]


def _seconds(column: str):
    return F.unix_micros(column) / 1_000_000


def known_plays(plays: DataFrame, cutoff: float) -> DataFrame:
    """Plays both reported and received before ``cutoff`` (epoch seconds)."""
    return plays.where((_seconds("reported_at") < cutoff) & (_seconds("received_at") < cutoff))


def listener_habits(plays: DataFrame, cutoff: float) -> DataFrame:
    """What is known at ``cutoff`` of each listener with a play in the 90 days before it.

    Rates are taken over the time since the first known play of anyone, so that
    habits at an early cutoff compare with those at a later one.
    """
    known = known_plays(plays, cutoff)
    first = known.agg(F.min(_seconds("reported_at"))).first()[0]
    days = max(1.0, (cutoff - first) / DAY_SECONDS) if first is not None else 1.0
    days_ago = F.floor((cutoff - _seconds("reported_at")) / DAY_SECONDS)
    recent = _seconds("reported_at") >= cutoff - WINDOW_DAYS * DAY_SECONDS
    # Weeks are added up first, so a very active listener is read by many tasks.
    weeks = known.groupBy("user_id", F.floor(days_ago / 7).alias("week")).agg(
        F.count("*").alias("n"), F.count_if(recent).alias("recent"), F.min(days_ago).alias("last"))
    habits = weeks.groupBy("user_id").agg(
        F.sum("n").alias("n_plays"), F.sum("recent").alias("recent"), F.count("*").alias("weeks"),
        F.min("last").cast("int").alias("days_since")).where("recent > 0")
    return habits.select("user_id", "n_plays", "days_since", F.log(F.col("n_plays") / days).alias("log_rate"),
                         F.log("recent").alias("log_recent"), F.log1p("days_since").alias("log_days_since"),
                         F.log(F.col("weeks") / days).alias("log_weeks"))


def with_churn(habits: DataFrame, plays: DataFrame, cutoff: float) -> DataFrame:
    """Add ``churned``: no play reported in the 90 days that start at ``cutoff``."""
    reported = _seconds("reported_at")
    stayed = (plays.where((reported >= cutoff) & (reported < cutoff + WINDOW_DAYS * DAY_SECONDS))
              .groupBy("user_id").agg(F.lit(True).alias("stayed")))
    return habits.join(stayed, "user_id", "left").withColumn("churned", F.col("stayed").isNull()).drop("stayed")


def fit_churn(plays: DataFrame, cutoff: float) -> PipelineModel | None:
    """A logistic model of churn, learned from the 90 days before ``cutoff``.

    Its examples are the listeners active at the start of those days, and whether
    they played in them, as far as known at the cutoff.  Without examples: None.
    """
    start = cutoff - WINDOW_DAYS * DAY_SECONDS
    known = known_plays(plays, cutoff)
    examples = with_churn(listener_habits(known, start), known, start).withColumn("label", F.col("churned").cast("double"))
    examples = examples.checkpoint()
    if examples.isEmpty():
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=HABITS, outputCol="features"),
                            LogisticRegression(regParam=1e-4, probabilityCol="probabilities")]).fit(examples)


def listener_churn(spark: SparkSession, data_dir: str, cutoff: str = "2025-10-01 00:00:00", out_dir: str | None = None
                   ) -> DataFrame:
    """How likely each active listener is to play nothing for 90 days, and whether they did.

    ``cutoff`` is a UTC time.  Probabilities rest on plays reported and received before
    it; later ones only tell who churned.  The predictor is saved to ``model``.  With no
    earlier listeners to learn from, every probability is 0.5 and nothing is saved.
    """
    work_root(spark)  # sets the checkpoint folder
    out_dir = out_dir or job_dir(spark, "listener_churn")
    at = datetime.fromisoformat(cutoff).replace(tzinfo=timezone.utc).timestamp()
    plays = common.plays(spark, data_dir).where("play_count > 0 and reported_at is not null")
    model = fit_churn(plays, at)
    listeners = with_churn(listener_habits(plays, at), plays, at)
    if model is None:
        return listeners.select("user_id", "n_plays", "days_since", F.lit(0.5).alias("churn_probability"), "churned")
    model.write().save(os.path.join(out_dir, "model"))
    return model.transform(listeners).select(
        "user_id", "n_plays", "days_since", vector_to_array("probabilities")[1].alias("churn_probability"), "churned")
