"""Artist ids and names: alias correction, chains, name resolution, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import aliases as alias_ops
from tastemap.operators import catalog as catalog_ops
from tastemap.plans import common


def canonicalize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play rows with aliased artist ids replaced by their target, one hop."""
    fixed = common.corrected_plays(spark, data_dir, keep_raw="raw_artist_id")
    return fixed.select("user_id", "raw_artist_id", "artist_id", "play_count",
                        "reported_at", "received_at")


CANONICALIZE_ITEMS_SQL = "WITH" + common.CORRECTED_CTES + """
SELECT user_id, raw_artist_id, artist_id, play_count, reported_at, received_at FROM corrected"""


def item_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alias-corrected artists of all plays, with rows and listeners."""
    from tastemap.operators.activity import artist_stats
    return artist_stats(common.corrected_plays(spark, data_dir)).select(
        "artist_id", "n_rows", "listeners")


ITEM_UNIVERSE_SQL = "WITH" + common.CORRECTED_CTES + """
SELECT artist_id, count(*) AS n_rows, count(DISTINCT user_id) AS listeners
FROM corrected GROUP BY artist_id"""


def resolve_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name every played artist id directly, through its alias target, or not at all."""
    from tastemap.sources import tables
    ids = (tables.play_counts(spark, data_dir).where(F.col("artist_id").isNotNull())
           .groupBy("artist_id").agg(F.lit(1).alias("_one")).select("artist_id"))
    return catalog_ops.resolve_names(ids, common.names(spark, data_dir),
                                     common.aliases(spark, data_dir))


RESOLVE_NAMES_CTES = common.ALIAS_MAP_CTES + "," + common.NAMES_CTES + """,
named AS (
  SELECT i.artist_id,
         CASE WHEN d.artist_id IS NOT NULL THEN d.name ELSE v.name END AS name,
         CASE WHEN d.artist_id IS NOT NULL THEN 'direct'
              WHEN v.artist_id IS NOT NULL THEN 'alias' ELSE 'missing' END AS name_source
  FROM ids i LEFT JOIN names d ON i.artist_id = d.artist_id
       LEFT JOIN alias_map m ON i.artist_id = m.alias_id
       LEFT JOIN names v ON m.canonical_id = v.artist_id)"""

RESOLVE_ITEM_NAMES_SQL = """WITH ids AS (
  SELECT DISTINCT artist_id FROM play_counts WHERE artist_id IS NOT NULL),""" + \
    RESOLVE_NAMES_CTES + """
SELECT artist_id, name, name_source FROM named"""


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alias id mapped to the end of its chain, with hops and cycle flag."""
    return alias_ops.resolve_chains(common.aliases(spark, data_dir))


ALIAS_WALK_CTES = common.ALIAS_MAP_CTES + """,
walk(start_id, cur, hops, path, cyc) AS (
  SELECT alias_id, alias_id, 0, [alias_id], false FROM alias_map
  UNION ALL
  SELECT w.start_id, m.canonical_id, w.hops + 1, list_append(w.path, m.canonical_id),
         list_contains(w.path, m.canonical_id)
  FROM walk w JOIN alias_map m ON w.cur = m.alias_id
  WHERE m.canonical_id <> m.alias_id AND NOT w.cyc),
walk_end AS (
  SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start_id ORDER BY hops DESC) = 1)"""

RESOLVE_ALIAS_CHAINS_SQL = "WITH RECURSIVE" + ALIAS_WALK_CTES + """
SELECT start_id AS alias_id,
       CASE WHEN cyc THEN list_min(list_slice(path, list_position(path, cur), len(path)))
            ELSE cur END AS final_id,
       CAST(CASE WHEN cyc THEN NULL ELSE hops END AS INTEGER) AS hops,
       cyc AS in_cycle
FROM walk_end"""


def alias_map_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the problems in the alias file, one row per kind of issue."""
    from tastemap.sources import tables
    from tastemap.sources.text import parse_alias_lines

    parsed = parse_alias_lines(tables.alias_lines(spark, data_dir))
    amap = alias_ops.alias_map(tables.alias_lines(spark, data_dir))
    names = common.names(spark, data_dir)
    keys = amap.select(F.col("alias_id").alias("_k"))
    invalid = parsed.where(~F.col("valid")).agg(F.count(F.lit(1)).alias("n"))
    per_key = amap.agg(
        F.count_if(F.col("n_lines") > 1).alias("repeated_key"),
        F.count_if(F.col("n_targets") > 1).alias("conflicting_key"),
        F.count_if(F.col("canonical_id") == F.col("alias_id")).alias("self_alias"))
    chain = (amap.where(F.col("canonical_id") != F.col("alias_id"))
             .join(keys, F.col("canonical_id") == F.col("_k"), "left_semi")
             .agg(F.count(F.lit(1)).alias("n")))
    cycles = alias_ops.cycle_members(amap).agg(F.count(F.lit(1)).alias("n"))
    unnamed = (amap.select("canonical_id").distinct()
               .join(names, F.col("canonical_id") == names["artist_id"], "left_anti")
               .agg(F.count(F.lit(1)).alias("n")))
    rows = [invalid.select(F.lit("invalid_line").alias("issue"), F.col("n").alias("n_items")),
            per_key.select(F.lit("repeated_key").alias("issue"),
                           F.col("repeated_key").alias("n_items")),
            per_key.select(F.lit("conflicting_key").alias("issue"),
                           F.col("conflicting_key").alias("n_items")),
            per_key.select(F.lit("self_alias").alias("issue"),
                           F.col("self_alias").alias("n_items")),
            chain.select(F.lit("chain").alias("issue"), F.col("n").alias("n_items")),
            cycles.select(F.lit("cycle").alias("issue"), F.col("n").alias("n_items")),
            unnamed.select(F.lit("unnamed_target").alias("issue"), F.col("n").alias("n_items"))]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("issue", F.col("n_items").cast("bigint"))


ALIAS_MAP_QUALITY_SQL = "WITH RECURSIVE" + ALIAS_WALK_CTES + "," + common.NAMES_CTES + """,
alias_all AS (
  SELECT string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                           ELSE line END, chr(9)) AS parts
  FROM alias_lines),
per_key AS (SELECT alias_id, count(*) AS n, count(DISTINCT canonical_id) AS nt
            FROM alias_valid GROUP BY alias_id)
SELECT 'invalid_line' AS issue,
       CAST((SELECT count(*) FROM alias_lines) - (SELECT count(*) FROM alias_valid) AS BIGINT) AS n_items
UNION ALL SELECT 'repeated_key', (SELECT count(*) FROM per_key WHERE n > 1)
UNION ALL SELECT 'conflicting_key', (SELECT count(*) FROM per_key WHERE nt > 1)
UNION ALL SELECT 'self_alias', (SELECT count(*) FROM alias_map WHERE canonical_id = alias_id)
UNION ALL SELECT 'chain', (SELECT count(*) FROM alias_map a WHERE canonical_id <> alias_id
                           AND canonical_id IN (SELECT alias_id FROM alias_map))
UNION ALL SELECT 'cycle', (SELECT count(*) FROM walk_end WHERE cyc AND cur = start_id)
UNION ALL SELECT 'unnamed_target', (SELECT count(DISTINCT canonical_id) FROM alias_map
                                    WHERE canonical_id NOT IN (SELECT artist_id FROM names))"""


def catalog_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names shared by several ids once case, width and spacing are ignored."""
    return catalog_ops.name_conflicts(common.names(spark, data_dir)).select(
        "norm_name", "artist_ids", F.col("n_ids").cast("int"))


def artist_name_lookup(spark: SparkSession, data_dir: str, q: str = "the electric foxes"
                       ) -> DataFrame:
    """Artist ids whose display name matches ``q`` (case and spacing ignored)."""
    return catalog_ops.lookup_by_name(common.names(spark, data_dir),
                                      common.aliases(spark, data_dir), q)


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aliases the map may lack: artists named like a more-played one, but for a typing error."""
    mapped = common.aliases(spark, data_dir).where("canonical_id != alias_id").select(F.col("alias_id").alias("artist_id"))
    plays = common.plays(spark, data_dir).groupBy("artist_id").agg(F.sum("play_count").alias("plays"))
    artists = (catalog_ops.with_normalized_names(common.names(spark, data_dir)).where("norm_name != ''")
               .join(mapped, "artist_id", "left_anti").join(plays, "artist_id", "left")
               .withColumn("plays", F.coalesce("plays", F.lit(0))))
    return catalog_ops.suggest_aliases(artists)
