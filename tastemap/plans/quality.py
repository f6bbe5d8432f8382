"""Data-quality reports over the typed and raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.session import job_dir
from tastemap.sources import tables
from tastemap.sources.text import parse_play_count_lines

INT32_MAX = 2_147_483_647
PLAY_RULES = ["null_artist", "null_count", "null_reported", "nonpositive_count",
              "id_out_of_range", "received_before_reported", "exact_copy"]
PLAY_COLUMNS = ["user_id", "artist_id", "play_count", "reported_at", "received_at"]


def _out_of_range(c: str):
    return F.coalesce((F.col(c) < 0) | (F.col(c) > INT32_MAX), F.lit(False))


def play_rule_flags() -> dict:
    """Per-row rule checks for the typed play rows (exact copies aside)."""
    return {
        "null_artist": F.col("artist_id").isNull(),
        "null_count": F.col("play_count").isNull(),
        "null_reported": F.col("reported_at").isNull(),
        "nonpositive_count": F.coalesce(F.col("play_count") <= 0, F.lit(False)),
        "id_out_of_range": _out_of_range("user_id") | _out_of_range("artist_id"),
        "received_before_reported": F.coalesce(F.col("received_at") < F.col("reported_at"),
                                               F.lit(False)),
    }


def validate_play_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Rows breaking each rule that training relies on, all seven rules listed.

    Rows breaking a rule (other than being an exact copy) are written to a
    quarantine table with the rule names, the rest to the clean table.
    Rule counts come from one grouped pass: rows are first grouped by their
    full content (nulls equal), which also yields the exact-copy count.
    """
    write_validated_plays(spark, data_dir, out_dir or job_dir(spark, "validated_plays"))
    raw = tables.play_counts(spark, data_dir)
    flags = play_rule_flags()
    grouped = raw.groupBy(*PLAY_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    sums = [F.sum(F.when(cond, F.col("_n")).otherwise(0)).alias(rule)
            for rule, cond in flags.items()]
    sums.append(F.sum(F.col("_n") - 1).alias("exact_copy"))
    sums.append(F.sum("_n").alias("_total"))
    row = grouped.agg(*sums)
    stacked = ", ".join(f"'{r}', CAST(coalesce({r}, 0) AS BIGINT)" for r in PLAY_RULES)
    out = row.selectExpr(f"stack({len(PLAY_RULES)}, {stacked}) AS (rule, n_rows)",
                         "coalesce(_total, 0) AS _total")
    return out.select("rule", "n_rows",
                      F.when(F.col("_total") > 0, F.col("n_rows") / F.col("_total"))
                      .otherwise(F.lit(0.0)).alias("share"))


VALIDATE_PLAY_COUNTS_SQL = """
WITH n AS (SELECT count(*) AS n FROM play_counts),
r AS (
  SELECT 'null_artist' AS rule, count(*) FILTER (WHERE artist_id IS NULL) AS n_rows FROM play_counts
  UNION ALL SELECT 'null_count', count(*) FILTER (WHERE play_count IS NULL) FROM play_counts
  UNION ALL SELECT 'null_reported', count(*) FILTER (WHERE reported_at IS NULL) FROM play_counts
  UNION ALL SELECT 'nonpositive_count', count(*) FILTER (WHERE play_count <= 0) FROM play_counts
  UNION ALL SELECT 'id_out_of_range', count(*) FILTER (WHERE user_id < 0 OR user_id > 2147483647
                                                       OR artist_id < 0 OR artist_id > 2147483647)
            FROM play_counts
  UNION ALL SELECT 'received_before_reported', count(*) FILTER (WHERE received_at < reported_at)
            FROM play_counts
  UNION ALL SELECT 'exact_copy', (SELECT count(*) FROM play_counts)
            - (SELECT count(*) FROM (SELECT DISTINCT * FROM play_counts)))
SELECT rule, CAST(n_rows AS BIGINT) AS n_rows, n_rows / n.n AS share FROM r, n"""


def write_validated_plays(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the quarantine (rows breaking a rule, with rule names) and the clean rows."""
    raw = tables.play_counts(spark, data_dir)
    flags = play_rule_flags()
    broken = F.filter(F.array(*[F.when(c, F.lit(r)) for r, c in flags.items()]),
                      lambda x: x.isNotNull())
    marked = raw.withColumn("rules", broken)
    paths = {"quarantine": os.path.join(out_dir, "quarantine"),
             "clean": os.path.join(out_dir, "clean")}
    marked.where(F.size("rules") > 0).write.parquet(paths["quarantine"])
    marked.where(F.size("rules") == 0).drop("rules").write.parquet(paths["clean"])
    return paths


def dedupe_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct play row with the number of copies delivered."""
    raw = tables.play_counts(spark, data_dir)
    return raw.groupBy(*PLAY_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


DEDUPE_PLAY_COUNTS_SQL = """
SELECT user_id, artist_id, play_count, reported_at, received_at, count(*) AS n_copies
FROM play_counts GROUP BY ALL"""


def play_count_lines_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and invalid play-count lines per delivered file, and valid ones to watch."""
    parsed = parse_play_count_lines(tables.play_count_lines(spark, data_dir))
    valid = F.col("valid")
    wide = _out_of_range("user_id") | _out_of_range("artist_id")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(~valid).alias("n_invalid"),
        F.count_if(valid & (F.col("n_fields") > 3)).alias("n_extra_fields"),
        F.count_if(valid & (F.col("play_count") <= 0)).alias("n_nonpositive"),
        F.count_if(valid & wide).alias("n_wide_ids"))


PLAY_LINES_CTES = """
pl AS (
  SELECT file_name, line_no, line,
         string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                           ELSE line END, ' ') AS parts
  FROM play_count_lines),
pv AS (
  SELECT *, len(parts) >= 3
         AND regexp_full_match(parts[1], '[+-]?[0-9]+') AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL
         AND regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
         AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS BIGINT) IS NOT NULL
         AS valid
  FROM pl),
typed AS (
  SELECT file_name, line_no, CAST(parts[1] AS BIGINT) AS user_id, CAST(parts[2] AS BIGINT) AS artist_id,
         CAST(parts[3] AS BIGINT) AS play_count, len(parts) AS n_fields
  FROM pv WHERE valid)"""

PLAY_COUNT_LINES_QUALITY_SQL = "WITH" + PLAY_LINES_CTES + """
SELECT p.file_name, count(*) AS n_lines, count(*) FILTER (WHERE valid) AS n_valid,
       count(*) FILTER (WHERE NOT valid) AS n_invalid,
       (SELECT count(*) FROM typed t WHERE t.file_name = p.file_name AND n_fields > 3) AS n_extra_fields,
       (SELECT count(*) FROM typed t WHERE t.file_name = p.file_name AND play_count <= 0) AS n_nonpositive,
       (SELECT count(*) FROM typed t WHERE t.file_name = p.file_name
          AND (user_id < 0 OR user_id > 2147483647 OR artist_id < 0 OR artist_id > 2147483647)) AS n_wide_ids
FROM pv p GROUP BY p.file_name"""


def request_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered, anonymous, cold and odd-sized recommendation requests."""
    reqs = tables.rec_requests(spark, data_dir)
    per_id = reqs.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("user_id", ignorenulls=True).alias("user_id"),
        F.first("n_items", ignorenulls=True).alias("n_items"))
    known = (tables.play_counts(spark, data_dir).groupBy("user_id")
             .agg(F.lit(True).alias("_known")))
    marked = per_id.join(known, "user_id", "left")
    row = marked.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("_rows") > 1).alias("redelivered"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.col("user_id").isNotNull() & F.col("_known").isNull()).alias("cold_user"),
        F.count_if(F.col("n_items").isNull()).alias("default_n"),
        F.count_if(F.col("n_items") <= 0).alias("nonpositive_n"))
    rules = ["redelivered", "null_user", "cold_user", "default_n", "nonpositive_n"]
    stacked = ", ".join(f"'{r}', CAST({r} AS BIGINT)" for r in rules)
    out = row.selectExpr(f"stack({len(rules)}, {stacked}) AS (rule, n_requests)", "_total")
    return out.select("rule", "n_requests",
                      F.when(F.col("_total") > 0, F.col("n_requests") / F.col("_total"))
                      .otherwise(F.lit(0.0)).alias("share"))


REQUEST_QUALITY_REPORT_SQL = """
WITH q AS (SELECT request_id, count(*) AS n, any_value(user_id) AS user_id, any_value(n_items) AS n_items
           FROM rec_requests GROUP BY request_id),
known AS (SELECT DISTINCT user_id FROM play_counts),
t AS (SELECT count(*) AS total FROM q),
r AS (
  SELECT 'redelivered' AS rule, count(*) FILTER (WHERE n > 1) AS n_requests FROM q
  UNION ALL SELECT 'null_user', count(*) FILTER (WHERE user_id IS NULL) FROM q
  UNION ALL SELECT 'cold_user', count(*) FILTER (WHERE user_id IS NOT NULL
                                   AND user_id NOT IN (SELECT user_id FROM known WHERE user_id IS NOT NULL)) FROM q
  UNION ALL SELECT 'default_n', count(*) FILTER (WHERE n_items IS NULL) FROM q
  UNION ALL SELECT 'nonpositive_n', count(*) FILTER (WHERE n_items <= 0) FROM q)
SELECT rule, CAST(n_requests AS BIGINT) AS n_requests, n_requests / t.total AS share FROM r, t"""
