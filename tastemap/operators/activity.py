"""Listening activity profiles: per-user and per-artist aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.timeparts import seconds_between, utc_date, week_start
from tastemap.operators.catalog import resolve_names

# The catalog's "[unknown]" artist, which stands for every play without a name.
PLACEHOLDER_ARTIST = 50


def user_stats(plays: DataFrame) -> DataFrame:
    """``user_id, total_plays, n_rows, mean_plays, mean_plays_int`` per user.

    One aggregation with map-side partial sums, so a heavy account costs
    one row per task in the shuffle.  ``n_rows`` counts rows (copies too),
    not distinct artists; ``mean_plays_int`` truncates toward zero.
    """
    agg = plays.groupBy("user_id").agg(F.sum("play_count").alias("total_plays"),
                                       F.count(F.lit(1)).alias("n_rows"))
    return agg.select("user_id", "total_plays", "n_rows",
                      (F.col("total_plays") / F.col("n_rows")).alias("mean_plays"),
                      F.expr("total_plays div n_rows").alias("mean_plays_int"))


def top_users(stats: DataFrame, k: int = 3, by: str = "total_plays") -> DataFrame:
    """The k users with the largest ``by``, ties to the smaller id, with ``position``.

    ``orderBy(...).limit(k)`` plans as a per-task bounded heap followed by a
    k-row merge, never a full sort.
    """
    top = stats.orderBy(F.desc(by), F.asc("user_id")).limit(k)
    w = Window.orderBy(F.desc(by), F.asc("user_id"))
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def top_listener_report(stats: DataFrame, k: int = 3) -> DataFrame:
    """Report lines for the top k listeners by total plays."""
    top = top_users(stats, k)
    line = F.format_string("User %d has a total play count of %d and a mean play count of %d",
                           F.col("user_id"), F.col("total_plays"), F.col("mean_plays_int"))
    return top.select("position", "user_id", "total_plays", "n_rows", "mean_plays",
                      "mean_plays_int", line.alias("line")).orderBy("position")


def artist_stats(plays: DataFrame) -> DataFrame:
    """``artist_id, plays, n_rows, listeners`` per artist.

    Distinct listeners are counted after a (user, artist) pre-aggregation,
    so the shuffle carries one row per pair instead of the heavy artist's
    raw rows, and the second aggregation is partial as well.
    """
    pairs = plays.groupBy("artist_id", "user_id").agg(
        F.sum("play_count").alias("plays"), F.count(F.lit(1)).alias("n_rows"))
    return pairs.groupBy("artist_id").agg(
        F.sum("plays").alias("plays"), F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("listeners"))


def artist_popularity(plays: DataFrame) -> DataFrame:
    """Artists ranked by plays (desc), ties to the smaller id; unique ranks.

    The global rank is a full ordering of the (catalog-sized) artist table;
    ``row_number`` over an unpartitioned window would pull every artist into
    one task, so the rank is computed from a range-partitioned sort with
    per-partition offsets instead.
    """
    stats = artist_stats(plays)
    return global_rank(stats, [F.desc("plays"), F.asc("artist_id")], "rank")


def global_rank(df: DataFrame, order: list, name: str = "rank",
                n_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in a total order without a single-task window.

    Rows are range-partitioned on the order and sorted within each range;
    a row's position is its index inside its range plus the row count of
    all earlier ranges (a table with one row per range).  The ranged data is
    checkpointed once so both uses see the same range boundaries.
    ``order`` must be a total order.
    """
    spark = df.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33) + 1
    out = ranged.join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, (F.col("_offset") + local).cast("bigint").alias(name))


def matrix_profile(plays: DataFrame) -> DataFrame:
    """One row: users, artists, rows, distinct pairs, density and total plays.

    Plays are first reduced to distinct (user, artist) pairs with partial
    aggregation; the distinct user and artist counts then run over pairs.
    """
    pairs = plays.groupBy("user_id", "artist_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("play_count").alias("p"))
    row = pairs.agg(F.count_distinct("user_id").alias("n_users"),
                    F.count_distinct("artist_id").alias("n_artists"),
                    F.count(F.lit(1)).alias("n_pairs"),
                    F.sum("n").alias("n_rows"), F.sum("p").alias("total_plays"))
    cells = F.col("n_users") * F.col("n_artists")
    return row.select("n_users", "n_artists",
                      F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                      "n_pairs",
                      F.when(cells > 0, F.col("n_pairs") / cells).alias("density"),
                      F.coalesce(F.col("total_plays"), F.lit(0)).cast("bigint").alias("total_plays"))


def hot_keys(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """User and artist ids holding at least ``min_share`` of all rows."""
    n_total = raw.count()
    if n_total == 0:
        return raw.sparkSession.createDataFrame(
            [], "key_type string, key_value bigint, n_rows bigint, share double")
    threshold = min_share * n_total
    parts = []
    for key in ("user_id", "artist_id"):
        counts = (raw.where(F.col(key).isNotNull()).groupBy(key).count()
                  .where(F.col("count") >= F.lit(threshold)))
        parts.append(counts.select(F.lit(key).alias("key_type"), F.col(key).alias("key_value"),
                                   F.col("count").alias("n_rows"),
                                   (F.col("count") / F.lit(n_total)).alias("share")))
    return parts[0].unionByName(parts[1])


LATENESS_BUCKETS = ["unknown", "early", "0-1h", "1h-1d", "1d-7d", "7d-30d", "30d-90d", ">90d"]


def lateness_bucket(reported_at: str = "reported_at", received_at: str = "received_at"):
    """Bucket label of received_at - reported_at."""
    micros = F.unix_micros(F.col(received_at)) - F.unix_micros(F.col(reported_at))
    hour = 3_600 * 1_000_000
    day = 24 * hour
    return (F.when(F.col(reported_at).isNull(), F.lit("unknown"))
            .when(micros < 0, F.lit("early"))
            .when(micros < hour, F.lit("0-1h"))
            .when(micros < day, F.lit("1h-1d"))
            .when(micros <= 7 * day, F.lit("1d-7d"))
            .when(micros <= 30 * day, F.lit("7d-30d"))
            .when(micros <= 90 * day, F.lit("30d-90d"))
            .otherwise(F.lit(">90d")))


def lateness_profile(raw: DataFrame) -> DataFrame:
    """Rows per lateness bucket and their share of all rows."""
    counts = raw.groupBy(lateness_bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("bucket", "n_rows", (F.col("n_rows") / total).alias("share"))


def play_count_histogram(raw: DataFrame) -> DataFrame:
    """Rows per power-of-two play-count bucket, with zero and null buckets.

    ``bucket_lo`` is 0 for a zero count, null for a null count, otherwise
    the largest power of two not above the count.  Negative counts mirror this.
    """
    power = F.expr("shiftleft(1L, length(bin(abs(play_count))) - 1)")
    lo = F.when(F.col("play_count") > 0, power).when(F.col("play_count") < 0, -power).otherwise(F.col("play_count"))
    counts = raw.groupBy(lo.alias("bucket_lo")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("play_count").alias("total_plays"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("bucket_lo", "n_rows", "total_plays",
                         (F.col("n_rows") / total).alias("share"))


def weekly_active(plays: DataFrame) -> DataFrame:
    """Listeners, rows and plays per Monday-start UTC week of reported time."""
    dated = plays.where(F.col("reported_at").isNotNull()).withColumn(
        "week_start", week_start(F.col("reported_at")))
    per_user = dated.groupBy("week_start", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("play_count").alias("p"))
    return per_user.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("n").alias("n_rows"),
        F.sum("p").alias("plays"))


def lateness_seconds():
    return seconds_between(F.col("received_at"), F.col("reported_at"))


def year_review(plays: DataFrame, names: DataFrame, aliases: DataFrame, top: int = 5) -> DataFrame:
    """Per listener and UTC year of reported time: totals, artists and the most-played ones.

    The placeholder artist counts in the total only.  Only the top artists of
    each year are looked up by name.
    """
    known = F.col("artist_id") != PLACEHOLDER_ARTIST
    best = Window.partitionBy("user_id", "year").orderBy(~known, F.desc("plays"), "artist_id")
    heard = (plays.groupBy("user_id", "artist_id", F.year(utc_date(F.col("reported_at"))).alias("year"))
             .agg(F.sum("play_count").alias("plays"))
             .withColumn("first_year", F.min("year").over(Window.partitionBy("user_id", "artist_id")))
             .withColumn("place", F.row_number().over(best)))
    listed = F.sort_array(F.collect_list(F.when(known & (F.col("place") <= top), F.struct("place", "artist_id"))))
    reviews = heard.groupBy("user_id", "year").agg(
        F.sum("plays").alias("total_plays"), F.count_if(known).alias("n_artists"),
        F.count_if(known & (F.col("year") == F.col("first_year"))).alias("new_artists"),
        listed["artist_id"].alias("top_artists"))
    named = resolve_names(reviews.select("*", F.posexplode_outer("top_artists").alias("place", "artist_id")), names, aliases)
    in_order = F.sort_array(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "name"))))
    return (named.groupBy("user_id", "year", "total_plays", "n_artists", "new_artists", "top_artists")
            .agg(in_order["name"].alias("top_names"))
            .select("user_id", "year", "total_plays", "n_artists", "new_artists", "top_artists", "top_names"))
