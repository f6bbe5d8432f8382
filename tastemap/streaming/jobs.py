"""Streaming jobs over play deliveries, text drops and recommendation requests.

Each ``run_*`` function starts a query over a folder of Parquet files (new
files are new deliveries), processes what is available and stops; calling
it again with the same ``out_dir`` resumes from the checkpoint.  Each
``read_*`` function returns the job's current result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tastemap.functions.timeparts import seconds_between, utc_date
from tastemap.operators.aliases import canonicalize
from tastemap.sources.text import parse_play_count_lines, quarantine
from tastemap.streaming.sinks import BatchLog, UpsertLog

PLAY_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("artist_id", LongType()),
    StructField("play_count", LongType()), StructField("reported_at", TimestampType()),
    StructField("received_at", TimestampType())])
LINES_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("line_no", LongType()),
    StructField("line", StringType())])
REQUEST_SCHEMA = StructType([
    StructField("request_id", LongType()), StructField("user_id", LongType()),
    StructField("requested_at", TimestampType()), StructField("n_items", IntegerType())])
PLAY_COLUMNS = [f.name for f in PLAY_SCHEMA.fields]


def read_stream(spark: SparkSession, source_dir: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _checkpoint(out_dir: str) -> str:
    return os.path.join(out_dir, "_checkpoint")


# -- running user totals --------------------------------------------------

def run_user_totals(spark: SparkSession, source_dir: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Running total plays, row count and last arrival per user, upserted by key.

    The totals also keep the top three listeners: after each micro-batch the
    new top three are chosen among the previous top three and the users the
    batch updated (exact while counts are non-negative; a batch with a
    negative count recomputes from the keyed table).
    """
    plays = read_stream(spark, source_dir, PLAY_SCHEMA, max_files_per_trigger).where(
        F.col("artist_id").isNotNull() & F.col("play_count").isNotNull())
    totals = plays.groupBy("user_id").agg(
        F.sum("play_count").alias("total_plays"), F.count(F.lit(1)).alias("n_rows"),
        F.max("received_at").alias("last_received_at"), F.min("play_count").alias("_min_count"))
    table = UpsertLog(os.path.join(out_dir, "user_totals"), ["user_id"])
    top = BatchLog(os.path.join(out_dir, "top_listeners"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        table.write(batch.drop("_min_count"), batch_id)
        previous = _latest_top(spark, top, batch_id)
        negative = batch.where(F.col("_min_count") < 0).limit(1).count() > 0
        if previous is None or negative:
            candidates = table.read(spark).select("user_id", "total_plays")
        else:
            fresh = batch.select("user_id", F.col("total_plays").alias("_new"))
            candidates = (previous.select("user_id", "total_plays")
                          .join(fresh, "user_id", "full_outer")
                          .select("user_id",
                                  F.coalesce("_new", "total_plays").alias("total_plays")))
        rows = (candidates.orderBy(F.desc("total_plays"), F.asc("user_id")).limit(3).collect())
        out = spark.createDataFrame(
            [(i + 1, r["user_id"], r["total_plays"]) for i, r in enumerate(rows)],
            "position int, user_id bigint, total_plays bigint")
        top.write(out, batch_id)
        batch.unpersist()

    _run(totals.writeStream.outputMode("update").foreachBatch(upsert), _checkpoint(out_dir))


def _latest_top(spark: SparkSession, top: BatchLog, before: int):
    log = top.read_with_batch(spark, before)
    if log is None:
        return None
    last = log.agg(F.max("batch_id").alias("b")).first()["b"]
    return log.where(F.col("batch_id") == last).drop("batch_id")


def read_user_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return UpsertLog(os.path.join(out_dir, "user_totals"), ["user_id"]).read(spark).select(
        "user_id", "total_plays", "n_rows", "last_received_at")


def read_top_listeners(spark: SparkSession, out_dir: str) -> DataFrame:
    top = _latest_top(spark, BatchLog(os.path.join(out_dir, "top_listeners")), None)
    return top.select("position", "user_id", "total_plays")


# -- exact-copy removal ---------------------------------------------------

def run_dedupe(spark: SparkSession, source_dir: str, out_dir: str,
               max_files_per_trigger: int | None = None, state_window: str = "2 days") -> None:
    """Emit each distinct play row once; a copy shares its row's arrival time,
    so a row's state is dropped once arrivals move ``state_window`` past it."""
    rows = read_stream(spark, source_dir, PLAY_SCHEMA, max_files_per_trigger)
    distinct = (rows.withWatermark("received_at", state_window)
                .dropDuplicatesWithinWatermark(PLAY_COLUMNS))
    _run(distinct.writeStream.format("parquet").option("path", os.path.join(out_dir, "distinct"))
         .outputMode("append"), _checkpoint(out_dir))


def read_dedupe(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(PLAY_SCHEMA).parquet(os.path.join(out_dir, "distinct"))


# -- late rows --------------------------------------------------------------

LATE_AFTER_SECONDS = 7 * 86_400


def run_late_rows(spark: SparkSession, source_dir: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Divert rows received more than seven days after their reported time
    (or without one) to a quarantine table."""
    rows = read_stream(spark, source_dir, PLAY_SCHEMA, max_files_per_trigger)
    micros = F.unix_micros("received_at") - F.unix_micros("reported_at")
    late = rows.where(F.col("reported_at").isNull() | (micros > LATE_AFTER_SECONDS * 1_000_000))
    out = late.withColumn("lateness_seconds", seconds_between(F.col("received_at"),
                                                              F.col("reported_at")))
    _run(out.writeStream.format("parquet").option("path", os.path.join(out_dir, "late"))
         .outputMode("append"), _checkpoint(out_dir))


def read_late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = StructType(PLAY_SCHEMA.fields + [StructField("lateness_seconds", LongType())])
    return spark.read.schema(schema).parquet(os.path.join(out_dir, "late"))


# -- weekly artist plays ----------------------------------------------------

def run_weekly_artist_plays(spark: SparkSession, source_dir: str, aliases: DataFrame,
                            out_dir: str, max_files_per_trigger: int | None = None,
                            allowed_lateness_days: int = 7) -> None:
    """Plays per alias-corrected artist and Monday-start week of reported time.

    Rows later than the allowed lateness (arrival minus report) are left
    out, early rows count, however far ahead.  Each micro-batch appends its own
    sums per (week, artist, listener).  Only arrival times, which the server
    sets, move time forward: a week closes once they have passed its end by the
    allowed lateness, and is then written once to the closed-weeks table.
    """
    rows = read_stream(spark, source_dir, PLAY_SCHEMA, max_files_per_trigger)
    sums, closed, progress = (BatchLog(os.path.join(out_dir, name))
                              for name in ("week_listener", "closed_weeks", "progress"))
    day = 86_400_000_000

    def add(batch: DataFrame, batch_id: int) -> None:
        lateness = F.unix_micros("received_at") - F.unix_micros("reported_at")
        accepted = batch.where(F.col("artist_id").isNotNull() & F.col("play_count").isNotNull()
                               & (lateness <= allowed_lateness_days * day))
        # Windows of seven days starting four days after the epoch (a Thursday)
        # begin on Mondays 00:00 UTC.
        week = F.window("reported_at", "7 days", startTime="4 days")
        sums.write(canonicalize(accepted, aliases).groupBy(week.alias("w"), "artist_id", "user_id")
                   .agg(F.sum("play_count").alias("plays"), F.count(F.lit(1)).alias("n_rows"))
                   .select(F.col("w.start").alias("week_start"), "artist_id", "user_id", "plays", "n_rows"),
                   batch_id)
        before = progress.read_with_batch(spark, batch_id)
        reached = None if before is None else before.agg(F.max("received_at")).first()[0]
        newest = batch.agg(F.greatest(F.max("received_at"), F.lit(reached).cast("timestamp")).alias("received_at"))
        progress.write(newest, batch_id)
        # Starts of weeks that closed with this batch: after the last batch's limit, up to the new one.
        limit = F.expr(f"INTERVAL {allowed_lateness_days + 7} DAYS")
        now_closed = F.col("week_start") <= F.lit(newest.first()[0]).cast("timestamp") - limit
        if reached is not None:
            now_closed &= F.col("week_start") > F.lit(reached) - limit
        closed.write(_weekly_totals(sums.read(spark).where(now_closed)), batch_id)

    _run(rows.writeStream.foreachBatch(add), _checkpoint(out_dir))


def _weekly_totals(sums: DataFrame) -> DataFrame:
    per_listener = sums.groupBy("week_start", "artist_id", "user_id").agg(
        F.sum("plays").alias("plays"), F.sum("n_rows").alias("n_rows"))
    return per_listener.groupBy("week_start", "artist_id").agg(
        F.sum("plays").alias("plays"), F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("listeners"))


def read_weekly_artist_plays(spark: SparkSession, out_dir: str) -> DataFrame:
    """All weeks so far, open ones included."""
    return _weekly_totals(BatchLog(os.path.join(out_dir, "week_listener")).read(spark))


def read_closed_weeks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The weeks that can no longer change."""
    return BatchLog(os.path.join(out_dir, "closed_weeks")).read(spark)


# -- new and active listeners per arrival day -------------------------------

def run_new_listeners(spark: SparkSession, source_dir: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    """First arrival day per listener and the listeners active each day.

    Each micro-batch appends its own listeners per day, and each listener's first
    day in it.  Readers merge the batches, so nothing is held between batches and a
    row counts however late its day arrives.
    """
    rows = read_stream(spark, source_dir, PLAY_SCHEMA, max_files_per_trigger).where(
        F.col("user_id").isNotNull())
    firsts, active = (BatchLog(os.path.join(out_dir, name)) for name in ("first_days", "active_days"))

    def add(batch: DataFrame, batch_id: int) -> None:
        days = batch.groupBy(utc_date(F.col("received_at")).alias("day"), "user_id").agg(
            F.count(F.lit(1)).alias("n_rows")).persist()
        active.write(days, batch_id)
        firsts.write(days.groupBy("user_id").agg(F.min("day").alias("first_day")), batch_id)
        days.unpersist()

    _run(rows.writeStream.foreachBatch(add), _checkpoint(out_dir))


def read_new_listeners(spark: SparkSession, out_dir: str) -> DataFrame:
    firsts, active = (BatchLog(os.path.join(out_dir, name)).read(spark) for name in ("first_days", "active_days"))
    new = (firsts.groupBy("user_id").agg(F.min("first_day").alias("arrival_date"))
           .groupBy("arrival_date").agg(F.count(F.lit(1)).alias("new_listeners")))
    act = (active.select(F.col("day").alias("arrival_date"), "user_id").distinct()
           .groupBy("arrival_date").agg(F.count(F.lit(1)).alias("active_listeners")))
    return act.join(new, "arrival_date", "left").select(
        "arrival_date", F.coalesce("new_listeners", F.lit(0)).alias("new_listeners"),
        "active_listeners")


# -- text ingest --------------------------------------------------------------

def run_line_ingest(spark: SparkSession, source_dir: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Parse play-count text lines as they arrive: typed rows and quarantine."""
    lines = read_stream(spark, source_dir, LINES_SCHEMA, max_files_per_trigger)
    typed = BatchLog(os.path.join(out_dir, "typed"))
    held = BatchLog(os.path.join(out_dir, "quarantine"))

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_play_count_lines(batch).persist()
        typed.write(parsed.where("valid").select("file_name", "line_no", "user_id",
                                                 "artist_id", "play_count"), batch_id)
        held.write(quarantine(parsed), batch_id)
        parsed.unpersist()

    _run(lines.writeStream.foreachBatch(write), _checkpoint(out_dir))


def read_line_ingest(spark: SparkSession, out_dir: str) -> DataFrame:
    return BatchLog(os.path.join(out_dir, "typed")).read(spark)


# -- serving requests -----------------------------------------------------------

def run_serve_requests(spark: SparkSession, source_dir: str, out_dir: str, answer,
                       max_files_per_trigger: int | None = None) -> None:
    """Answer recommendation requests as they arrive.

    ``answer(requests) -> (answers, unanswered)`` ranks a micro-batch of
    requests against a fixed model and handles each request id once.  Ids that
    an earlier batch handled are left out, also after a restart.  Copies repeat
    the whole row, so only handled requests of the batch's request times are read.
    A request is never too late: each ends up among the answers or the unanswered.
    """
    requests = read_stream(spark, source_dir, REQUEST_SCHEMA, max_files_per_trigger)
    answers, unanswered, handled = (BatchLog(os.path.join(out_dir, name))
                                    for name in ("answers", "unanswered", "handled"))

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = handled.read_with_batch(spark, batch_id)
        if earlier is not None:
            first, last = batch.agg(F.min("requested_at"), F.max("requested_at")).first()
            earlier = earlier.where(F.col("requested_at").between(F.lit(first), F.lit(last)))
            batch = batch.join(earlier.select("request_id"), "request_id", "left_anti")
        batch = batch.persist()
        got, missed = answer(batch)
        answers.write(got, batch_id)
        unanswered.write(missed, batch_id)
        handled.write(batch.select("request_id", "requested_at").distinct(), batch_id)
        batch.unpersist()

    _run(requests.writeStream.foreachBatch(write), _checkpoint(out_dir))


def read_served(spark: SparkSession, out_dir: str) -> DataFrame:
    return BatchLog(os.path.join(out_dir, "answers")).read(spark)


def read_unanswered(spark: SparkSession, out_dir: str) -> DataFrame:
    """Requests without an answer, and why."""
    return BatchLog(os.path.join(out_dir, "unanswered")).read(spark)
