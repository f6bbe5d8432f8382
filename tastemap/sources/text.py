"""Parsers for the raw text deliveries.

Each parser takes a DataFrame of ``file_name, line_no, line`` (one row per
text line) and returns every line with its parsed fields, a ``valid`` flag
and a ``reason`` for invalid lines, so callers can split typed rows from the
quarantine in one pass.  :func:`read_text_lines` builds such a DataFrame from
text files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.functions.parsing import INTEGER_PATTERN, strict_long, strip_one_cr

QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name, line_no, line``, numbered from 1 in file order.

    Large files are read in blocks.  Lines are counted per block, and a block's
    first number follows from the blocks before it, so no task holds a whole file.
    """
    raw = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (raw.groupBy("file_name", "block").agg(F.min("position").alias("first"), F.count("*").alias("lines"))
              .select("file_name", "block",
                      (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return raw.join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("position") + F.col("shift")).alias("line_no"), "line")


def _is_integer(col: Column) -> Column:
    return F.coalesce(col.rlike(INTEGER_PATTERN), F.lit(False))


def parse_play_count_lines(lines: DataFrame) -> DataFrame:
    """Strictly parse ``user_id artist_id play_count`` lines.

    A line (one trailing carriage return removed) is split on single spaces;
    it is valid when it has at least three fields and each of the first
    three is an integer (optional sign, ASCII digits, within 64 bits).
    Later fields are ignored; ``n_fields`` records how many there were.
    """
    text = strip_one_cr(F.col("line"))
    parts = F.split(text, " ", -1)
    f = [F.get(F.col("_parts"), i) for i in range(3)]
    parsed = lines.select("file_name", "line_no", "line",
                          text.alias("_text"), parts.alias("_parts"))
    ids = [strict_long(x) for x in f]
    reason = (F.when(F.col("_text") == "", F.lit("empty_line"))
              .when(F.size("_parts") < 3, F.lit("too_few_fields"))
              .when(~_is_integer(f[0]) | ~_is_integer(f[1]) | ~_is_integer(f[2]),
                    F.lit("not_an_integer"))
              .when(ids[0].isNull() | ids[1].isNull() | ids[2].isNull(),
                    F.lit("out_of_range")))
    return parsed.select(
        "file_name", "line_no", "line",
        ids[0].alias("user_id"), ids[1].alias("artist_id"), ids[2].alias("play_count"),
        F.size("_parts").alias("n_fields"),
        reason.isNull().alias("valid"), reason.alias("reason"))


def parse_alias_lines(lines: DataFrame) -> DataFrame:
    """Parse ``alias_id<TAB>canonical_id`` lines.

    Valid when the first two tab fields, trimmed of ASCII spaces, are
    integers; later fields are ignored.
    """
    text = strip_one_cr(F.col("line"))
    parts = F.split(text, "\t", -1)
    parsed = lines.select("file_name", "line_no", "line",
                          text.alias("_text"), parts.alias("_parts"))
    a = F.trim(F.get(F.col("_parts"), 0))
    c = F.trim(F.get(F.col("_parts"), 1))
    alias_id, canonical_id = strict_long(a), strict_long(c)
    reason = (F.when(F.col("_text") == "", F.lit("empty_line"))
              .when(F.size("_parts") < 2, F.lit("too_few_fields"))
              .when(a == "", F.lit("missing_alias_id"))
              .when(~_is_integer(a), F.lit("bad_alias_id"))
              .when(~_is_integer(c), F.lit("bad_target"))
              .when(alias_id.isNull() | canonical_id.isNull(), F.lit("out_of_range")))
    return parsed.select("file_name", "line_no", "line",
                         alias_id.alias("alias_id"), canonical_id.alias("canonical_id"),
                         reason.isNull().alias("valid"), reason.alias("reason"))


def parse_artist_lines(lines: DataFrame) -> DataFrame:
    """Parse ``artist_id<TAB>name`` lines.

    Valid when the line has a tab and its first field, trimmed of ASCII
    spaces, is an integer.  The name is the text between the first and the
    second tab, verbatim ('' allowed).
    """
    text = strip_one_cr(F.col("line"))
    parts = F.split(text, "\t", -1)
    parsed = lines.select("file_name", "line_no", "line",
                          text.alias("_text"), parts.alias("_parts"))
    a = F.trim(F.get(F.col("_parts"), 0))
    artist_id = strict_long(a)
    reason = (F.when(F.col("_text") == "", F.lit("empty_line"))
              .when(F.size("_parts") < 2, F.lit("no_tab"))
              .when(~_is_integer(a), F.lit("bad_artist_id"))
              .when(artist_id.isNull(), F.lit("out_of_range")))
    return parsed.select("file_name", "line_no", "line",
                         artist_id.alias("artist_id"),
                         F.get(F.col("_parts"), 1).alias("name"),
                         reason.isNull().alias("valid"), reason.alias("reason"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """The invalid lines of a parsed DataFrame, with their reason."""
    return parsed.where(~F.col("valid")).select(*QUARANTINE_COLUMNS)
