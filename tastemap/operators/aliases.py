"""Alias (misspelt duplicate) handling for artist ids."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from tastemap.sources.text import parse_alias_lines

def _file_order():
    return F.struct("file_name", "line_no")


def alias_map(lines: DataFrame) -> DataFrame:
    """One row per alias id with a valid line.

    ``canonical_id`` is the target of its last valid line in
    (file_name, line_no) order; ``targets`` lists every valid line's target
    in that order, repeats kept; ``n_lines`` counts them and
    ``source_file`` names the file of the winning line.
    """
    valid = parse_alias_lines(lines).where("valid")
    ordered = F.sort_array(F.collect_list(F.struct("file_name", "line_no", "canonical_id")))
    return (valid.groupBy("alias_id")
            .agg(F.max_by("canonical_id", _file_order()).alias("canonical_id"),
                 F.max_by("file_name", _file_order()).alias("source_file"),
                 ordered.alias("_lines"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("canonical_id").alias("n_targets"))
            .select("alias_id", "canonical_id", F.col("_lines.canonical_id").alias("targets"),
                    "n_lines", "n_targets", "source_file"))


def canonicalize(plays: DataFrame, aliases: DataFrame, id_col: str = "artist_id",
                 keep_raw: str | None = None,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Replace each aliased id by its target, one hop; other ids stay.

    Row count and every other column are unchanged.  The alias map is
    reduced to one row per key before the join so repeated keys cannot
    multiply plays, and it is broadcast when its size allows, which keeps
    the hot placeholder artist from landing in one shuffle partition.
    """
    mapping = broadcast_if_small(
        aliases.select(F.col("alias_id").alias("_alias_id"),
                       F.col("canonical_id").alias("_canonical_id")),
        max_broadcast_rows)
    joined = plays.join(mapping, plays[id_col] == mapping["_alias_id"], "left")
    fixed = F.coalesce(F.col("_canonical_id"), F.col(id_col))
    out_cols = []
    for c in plays.columns:
        if c == id_col:
            if keep_raw:
                out_cols.append(F.col(id_col).alias(keep_raw))
            out_cols.append(fixed.alias(id_col))
        else:
            out_cols.append(F.col(c))
    return joined.select(*out_cols)


def resolve_chains(aliases: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Follow alias chains to their end: ``alias_id, final_id, hops, in_cycle``.

    The step function moves an id to its target while it is an alias key
    whose target differs from it.  Pointer doubling computes 2^k steps per
    round with one self-join of the (catalog-sized) map, so chains of any
    length resolve in about log2(#ids) rounds.  Each round is checkpointed
    to cut the lineage, which would otherwise double every round.  Walks
    that never stop end on a cycle; they get the smallest id on the cycle,
    null hops and ``in_cycle`` true.
    """
    resolved = _double_steps(aliases, checkpoint)
    keys = aliases.select(F.col("alias_id").alias("id"))
    cycle_min = (resolved.where(~F.col("fixed_end"))
                 .select(F.col("id").alias("_c_id"), F.col("min_id").alias("_c_min")))
    out = (resolved.join(keys, "id", "left_semi")
           .join(cycle_min, F.col("ptr") == F.col("_c_id"), "left"))
    return out.select(
        F.col("id").alias("alias_id"),
        F.when(F.col("fixed_end"), F.col("ptr")).otherwise(F.col("_c_min")).alias("final_id"),
        F.when(F.col("fixed_end"), F.col("dist").cast("int")).alias("hops"),
        (~F.col("fixed_end")).alias("in_cycle"))


def cycle_members(aliases: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Alias ids lying on a cycle of two or more ids: ``alias_id``.

    After enough doubling rounds every walk that never stops sits on its
    cycle, and every cycle node is such an end point, so the set of
    non-fixed end points is exactly the set of cycle members.
    """
    resolved = _double_steps(aliases, checkpoint)
    return (resolved.where(~F.col("fixed_end"))
            .select(F.col("ptr").alias("alias_id")).distinct())


def _double_steps(aliases: DataFrame, checkpoint: bool) -> DataFrame:
    """Rows ``id, ptr, dist, min_id, fixed_end`` after 2^K steps, 2^K >= #ids."""
    edges = aliases.select(F.col("alias_id").alias("id"), F.col("canonical_id").alias("nxt"))
    targets_only = (aliases.select(F.col("canonical_id").alias("id"))
                    .join(edges.select("id"), "id", "left_anti").distinct()
                    .select("id", F.col("id").alias("nxt")))
    nodes = edges.unionByName(targets_only)
    state = nodes.select(
        "id", F.col("nxt").alias("ptr"),
        F.when(F.col("nxt") != F.col("id"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("dist"),
        F.col("id").alias("min_id"))
    if checkpoint:
        state = state.checkpoint()
    n_nodes = state.count()
    rounds = max(1, math.ceil(math.log2(max(n_nodes, 2))) + 1)
    for _ in range(rounds):
        other = state.select(F.col("id").alias("o_id"), F.col("ptr").alias("o_ptr"),
                             F.col("dist").alias("o_dist"), F.col("min_id").alias("o_min"))
        state = (state.join(other, F.col("ptr") == F.col("o_id"), "inner")
                 .select("id", F.col("o_ptr").alias("ptr"),
                         (F.col("dist") + F.col("o_dist")).alias("dist"),
                         F.least("min_id", "o_min").alias("min_id")))
        state = state.checkpoint() if checkpoint else state.cache()
    # An end point is fixed when it is not an alias key or is a self-alias.
    fixed_points = nodes.where(F.col("nxt") == F.col("id")).select(F.col("id").alias("_f"))
    return (state.join(fixed_points, F.col("ptr") == F.col("_f"), "left")
            .select("id", "ptr", "dist", "min_id", F.col("_f").isNotNull().alias("fixed_end")))
