"""Ingest jobs: raw text deliveries into typed tables, and incremental loads.

Every job here can be stopped and rerun.  Typed rows and quarantined lines
are written per batch into fresh folders and the batch is recorded in a
ledger (:mod:`tastemap.plans.ledger`) only after its write committed;
readers take recorded batches only, so a rerun skips finished batches and
redoes a half-written one without deleting anything.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.timeparts import utc_date
from tastemap.operators.aliases import alias_map
from tastemap.operators.catalog import artist_catalog
from tastemap.operators.training import INT32_MAX
from tastemap.plans import ledger
from tastemap.plans.quality import PLAY_LINES_CTES
from tastemap.session import job_dir
from tastemap.sources import tables
from tastemap.sources.text import (QUARANTINE_COLUMNS, parse_alias_lines, parse_artist_lines,
                                   parse_play_count_lines, quarantine, read_text_lines)

TYPED_PLAY_COLUMNS = ["file_name", "line_no", "user_id", "artist_id", "play_count"]


def typed_play_lines(lines: DataFrame) -> DataFrame:
    """Valid play-count lines as typed rows."""
    return parse_play_count_lines(lines).where("valid").select(*TYPED_PLAY_COLUMNS)


def ingest_play_count_lines(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Parse raw play-count lines, quarantine bad ones, write the typed table.

    Returns the typed table as written (one row per valid line).
    """
    out_dir = out_dir or job_dir(spark, "play_count_ingest")
    load_play_count_lines(spark, tables.play_count_lines(spark, data_dir), out_dir)
    return read_loaded(spark, out_dir, "typed").select(*TYPED_PLAY_COLUMNS)


def load_text_files(spark: SparkSession, plays: str, artists: str, aliases: str, data_dir: str) -> None:
    """Turn three kinds of text files into a data folder that every job can read.

    Text carries no times, so the play reports have none either.  Invalid lines, and
    plays whose ids don't fit a model, go to the folder's ``quarantine`` table.
    ``data_dir`` must not hold the tables yet.
    """
    for name, path in ((tables.PLAY_COUNT_LINES, plays), (tables.ARTIST_LINES, artists), (tables.ALIAS_LINES, aliases)):
        read_text_lines(spark, path).write.parquet(tables.table_path(data_dir, name))
    parsed = parse_play_count_lines(tables.play_count_lines(spark, data_dir))
    fits = F.col("user_id").between(0, INT32_MAX) & F.col("artist_id").between(0, INT32_MAX)
    no_time = F.lit(None).cast("timestamp")
    parsed.where(F.col("valid") & fits).select(
        "user_id", "artist_id", "play_count", no_time.alias("reported_at"), no_time.alias("received_at")
    ).write.parquet(tables.table_path(data_dir, tables.PLAY_COUNTS))
    unfit = parsed.where(F.col("valid") & ~fits).withColumn("reason", F.lit("id_out_of_range"))
    (quarantine(parsed).unionByName(unfit.select(*QUARANTINE_COLUMNS))
     .unionByName(quarantine(parse_artist_lines(tables.artist_lines(spark, data_dir))))
     .unionByName(quarantine(parse_alias_lines(tables.alias_lines(spark, data_dir))))
     .write.parquet(tables.table_path(data_dir, "quarantine")))


LOADED_SCHEMAS = {
    "typed": "file_name string, line_no bigint, user_id bigint, artist_id bigint, "
             "play_count bigint",
    "quarantine": "file_name string, line_no bigint, line string, reason string",
    "file_counts": "file_name string, n_valid bigint, n_invalid bigint",
}


def load_play_count_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> None:
    """Load the lines of all new files into typed, quarantine and per-file count
    tables under ``out_dir``, in one scan.

    New files are those without a recorded count.  The tables are written to
    fresh folders and then recorded, so a restart skips loaded files, writes
    an unrecorded load again and never loses or repeats a line.
    """
    loaded = read_loaded(spark, out_dir, "file_counts").select("file_name")
    pending = lines.join(loaded, "file_name", "left_anti")
    if pending.isEmpty():
        return
    parsed = parse_play_count_lines(pending).persist()
    commit = "commit=c" + uuid.uuid4().hex
    parsed.where("valid").select(*TYPED_PLAY_COLUMNS).write.parquet(os.path.join(out_dir, "typed", commit))
    quarantine(parsed).write.parquet(os.path.join(out_dir, "quarantine", commit))
    parsed.groupBy("file_name").agg(
        F.count_if(F.col("valid")).alias("n_valid"),
        F.count_if(~F.col("valid")).alias("n_invalid")).write.parquet(os.path.join(out_dir, "file_counts", commit))
    parsed.unpersist()
    ledger.record_keys(spark, os.path.join(out_dir, "_ledger"), [commit])


def read_loaded(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The committed rows of one table written by :func:`load_play_count_lines`."""
    done = ledger.committed_keys(spark, os.path.join(out_dir, "_ledger"))
    commits = sorted(k for k in done if k.startswith("commit="))
    if not commits:
        return spark.createDataFrame([], LOADED_SCHEMAS[name])
    base = os.path.join(out_dir, name)
    return (spark.read.option("basePath", base)
            .parquet(*[os.path.join(base, c) for c in commits]).drop("commit"))


INGEST_PLAY_COUNT_LINES_SQL = "WITH" + PLAY_LINES_CTES + """
SELECT file_name, line_no, user_id, artist_id, play_count FROM typed"""


def ingest_artist_lines(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Parse the artist catalog: names per id in file order and the display name.

    Writes the catalog table and the quarantined lines, and returns the
    catalog as written.
    """
    out_dir = out_dir or job_dir(spark, "artist_ingest")
    lines = tables.artist_lines(spark, data_dir)
    catalog_path = os.path.join(out_dir, "catalog")
    artist_catalog(lines).write.parquet(catalog_path)
    quarantine(parse_artist_lines(lines)).write.parquet(
        os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(catalog_path).select("artist_id", "name", "names")


INGEST_ARTIST_LINES_SQL = """
WITH parsed AS (
  SELECT file_name, line_no,
         string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                           ELSE line END, chr(9)) AS parts
  FROM artist_lines),
valid AS (
  SELECT file_name, line_no, CAST(trim(parts[1], ' ') AS BIGINT) AS artist_id, parts[2] AS name
  FROM parsed
  WHERE len(parts) >= 2 AND regexp_full_match(trim(parts[1], ' '), '[+-]?[0-9]+')
    AND TRY_CAST(trim(parts[1], ' ') AS BIGINT) IS NOT NULL)
SELECT artist_id, list(name ORDER BY file_name, line_no)[1] AS name,
       list(name ORDER BY file_name, line_no) AS names
FROM valid GROUP BY artist_id"""


def ingest_alias_lines(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Parse the alias file: effective target and every listed target per alias.

    Writes the alias map and the quarantined lines; returns the map as written.
    """
    out_dir = out_dir or job_dir(spark, "alias_ingest")
    lines = tables.alias_lines(spark, data_dir)
    map_path = os.path.join(out_dir, "alias_map")
    alias_map(lines).write.parquet(map_path)
    quarantine(parse_alias_lines(lines)).write.parquet(
        os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(map_path).select("alias_id", "canonical_id", "targets")


INGEST_ALIAS_LINES_SQL = """
WITH parsed AS (
  SELECT file_name, line_no,
         string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                           ELSE line END, chr(9)) AS parts
  FROM alias_lines),
f AS (SELECT file_name, line_no, trim(parts[1], ' ') AS a, trim(parts[2], ' ') AS c, len(parts) AS n
      FROM parsed),
valid AS (
  SELECT file_name, line_no, CAST(a AS BIGINT) AS alias_id, CAST(c AS BIGINT) AS canonical_id
  FROM f WHERE n >= 2 AND regexp_full_match(a, '[+-]?[0-9]+') AND regexp_full_match(c, '[+-]?[0-9]+')
    AND TRY_CAST(a AS BIGINT) IS NOT NULL AND TRY_CAST(c AS BIGINT) IS NOT NULL)
SELECT alias_id, list(canonical_id ORDER BY file_name DESC, line_no DESC)[1] AS canonical_id,
       list(canonical_id ORDER BY file_name, line_no) AS targets
FROM valid GROUP BY alias_id"""


def upsert_alias_map(spark: SparkSession, data_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Merge alias files into a keyed alias table in file order; returns the table."""
    out_dir = out_dir or job_dir(spark, "alias_upsert")
    current = apply_alias_files(spark, tables.alias_lines(spark, data_dir), out_dir)
    return spark.read.parquet(current).select("alias_id", "canonical_id", "source_file",
                                              "n_updates")


def apply_alias_files(spark: SparkSession, lines: DataFrame, state_dir: str,
                      files_per_commit: int = 1) -> str:
    """Apply pending alias files to the keyed table; returns the current snapshot path.

    Each commit merges the next files (in file_name order) into the latest
    snapshot, writes a new snapshot to a fresh folder and then records the
    files and the snapshot, so a restart resumes after the last recorded
    commit.  Within a commit, the last valid line per alias wins and its
    valid lines are counted, which equals applying the files one after
    another.  Invalid lines are quarantined and change nothing.
    """
    ledger_dir = os.path.join(state_dir, "_ledger")
    applied = ledger.committed_keys(spark, ledger_dir)
    snapshots = sorted((int(k.split("=")[1].split(":")[0]), k.split(":", 1)[1])
                       for k in applied if k.startswith("version="))
    version, current = snapshots[-1] if snapshots else (0, None)
    done_files = {k.split("=", 1)[1] for k in applied if k.startswith("file=")}
    files = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    pending = [f for f in files if f not in done_files]
    for start in range(0, len(pending), files_per_commit):
        group = pending[start:start + files_per_commit]
        batch = lines.where(F.col("file_name").isin(group))
        held = ledger.new_attempt(os.path.join(state_dir, "quarantine"))
        quarantine(parse_alias_lines(batch)).write.parquet(held)
        updates = alias_map(batch).select(
            "alias_id", F.col("canonical_id").alias("_new"),
            F.col("source_file").alias("_src"), F.col("n_lines").alias("_cnt"))
        if current:
            old = spark.read.parquet(current)
            merged = old.join(updates, "alias_id", "full_outer").select(
                "alias_id",
                F.coalesce(F.col("_new"), F.col("canonical_id")).alias("canonical_id"),
                F.coalesce(F.col("_src"), F.col("source_file")).alias("source_file"),
                (F.coalesce(F.col("n_updates"), F.lit(0)) + F.coalesce(F.col("_cnt"), F.lit(0)))
                .alias("n_updates"))
        else:
            merged = updates.select("alias_id", F.col("_new").alias("canonical_id"),
                                    F.col("_src").alias("source_file"),
                                    F.col("_cnt").alias("n_updates"))
        version += 1
        current = ledger.new_attempt(os.path.join(state_dir, f"v{version:06d}"))
        merged.write.parquet(current)
        ledger.record_keys(spark, ledger_dir,
                           [f"version={version}:{current}", f"quarantine={held}"] + [f"file={f}" for f in group])
    if current is None:
        current = ledger.new_attempt(os.path.join(state_dir, "empty"))
        spark.createDataFrame([], "alias_id bigint, canonical_id bigint, source_file string, "
                                  "n_updates bigint").write.parquet(current)
    return current


def quarantined_alias_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """The invalid lines of all applied alias files, each once."""
    keys = ledger.committed_keys(spark, os.path.join(state_dir, "_ledger"))
    paths = sorted(k.split("=", 1)[1] for k in keys if k.startswith("quarantine="))
    return spark.read.schema(LOADED_SCHEMAS["quarantine"]).parquet(*paths)


UPSERT_ALIAS_MAP_SQL = """
WITH parsed AS (
  SELECT file_name, line_no,
         string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                           ELSE line END, chr(9)) AS parts
  FROM alias_lines),
f AS (SELECT file_name, line_no, trim(parts[1], ' ') AS a, trim(parts[2], ' ') AS c, len(parts) AS n
      FROM parsed),
valid AS (
  SELECT file_name, line_no, CAST(a AS BIGINT) AS alias_id, CAST(c AS BIGINT) AS canonical_id
  FROM f WHERE n >= 2 AND regexp_full_match(a, '[+-]?[0-9]+') AND regexp_full_match(c, '[+-]?[0-9]+')
    AND TRY_CAST(a AS BIGINT) IS NOT NULL AND TRY_CAST(c AS BIGINT) IS NOT NULL)
SELECT alias_id, list(canonical_id ORDER BY file_name DESC, line_no DESC)[1] AS canonical_id,
       list(file_name ORDER BY file_name DESC, line_no DESC)[1] AS source_file,
       count(*) AS n_updates
FROM valid GROUP BY alias_id"""


def append_play_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Append play rows one arrival day at a time to a curated table; returns it."""
    out_dir = out_dir or job_dir(spark, "play_deliveries")
    return append_by_arrival_day(spark, tables.play_counts(spark, data_dir), out_dir).select(
        "user_id", "artist_id", "play_count", "reported_at", "received_at", "arrival_date")


def append_by_arrival_day(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Load rows into a curated table partitioned by UTC arrival date; returns it.

    A day is pending while the input holds more of its rows than the table.  One job
    writes all pending days into a fresh commit folder; then each day's part of it
    is recorded by itself, in date order.  Readers take recorded parts only.  After a
    stop, the days recorded so far stay and the others are loaded again, so every
    row is present exactly as often as in the input.  Of a day that was loaded while
    it was still filling, only the rows that came later are added.  Copies are kept
    and nothing is filtered.
    """
    table = os.path.join(out_dir, "curated")
    days_dir = os.path.join(out_dir, "_days")
    dated = rows.withColumn("arrival_date", utc_date(F.col("received_at")))

    def loaded() -> DataFrame:
        parts = [name.split("_") for name in ledger.marked(spark, days_dir)]
        if not parts:
            return dated.limit(0)
        return (spark.read.schema(dated.schema).option("basePath", table)
                .parquet(*[os.path.join(table, f"commit={commit}", f"arrival_date={day}") for day, commit in parts])
                .select(dated.columns))

    held = {r["arrival_date"]: r["count"] for r in loaded().groupBy("arrival_date").count().collect()}
    arrived = {r["arrival_date"]: r["count"] for r in dated.groupBy("arrival_date").count().collect()}
    pending = sorted(day for day, count in arrived.items() if count > held.get(day, 0))
    if pending:
        is_pending = F.col("arrival_date").isin(pending)
        # The arrival-time range lets the scan skip row groups of earlier days
        # (rows are stored in arrival order); the date list is exact.
        batch = dated.where((F.col("received_at") >= F.lit(pending[0]).cast("timestamp") - F.expr("INTERVAL 1 DAY"))
                            & is_pending)
        if any(day in held for day in pending):
            batch = batch.exceptAll(loaded().where(is_pending))
        commit = "c" + uuid.uuid4().hex
        batch.write.partitionBy("arrival_date").parquet(os.path.join(table, f"commit={commit}"))
        for day in pending:
            ledger.mark(spark, days_dir, f"{day}_{commit}")
    return loaded()


APPEND_PLAY_DELIVERIES_SQL = """
SELECT user_id, artist_id, play_count, reported_at, received_at,
       CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date
FROM play_counts"""
