"""Artist catalog: display names, name lookup through aliases, conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.names import normalize_name
from tastemap.sources.text import parse_artist_lines

def _file_order():
    return F.struct("file_name", "line_no")


def artist_catalog(lines: DataFrame) -> DataFrame:
    """One row per artist id with a valid line: ``artist_id, name, names``.

    ``names`` lists every valid name in (file_name, line_no) order, repeats
    kept; ``name`` (the display name) is the first of them.
    """
    valid = parse_artist_lines(lines).where("valid")
    return (valid.groupBy("artist_id")
            .agg(F.min_by("name", _file_order()).alias("name"),
                 F.sort_array(F.collect_list(F.struct("file_name", "line_no", "name")))
                 .alias("_names"))
            .select("artist_id", "name", F.col("_names.name").alias("names")))


def display_names(lines: DataFrame) -> DataFrame:
    """``artist_id, name``: the first valid name of each id."""
    valid = parse_artist_lines(lines).where("valid")
    return valid.groupBy("artist_id").agg(F.min_by("name", _file_order()).alias("name"))


def resolve_names(ids: DataFrame, names: DataFrame, aliases: DataFrame,
                  id_col: str = "artist_id") -> DataFrame:
    """Add ``name`` and ``name_source`` to rows holding an artist id.

    The name is the id's own display name ('direct'), else the display name
    of its one-hop alias target ('alias'), else null ('missing').  Every
    input row is kept.
    """
    direct = names.select(F.col("artist_id").alias("_d_id"), F.col("name").alias("_d_name"))
    hop = aliases.select(F.col("alias_id").alias("_a_id"), F.col("canonical_id").alias("_a_to"))
    via = names.select(F.col("artist_id").alias("_v_id"), F.col("name").alias("_v_name"))
    out = (ids.join(direct, ids[id_col] == F.col("_d_id"), "left")
           .join(hop, ids[id_col] == F.col("_a_id"), "left")
           .join(via, F.col("_a_to") == F.col("_v_id"), "left"))
    name = F.when(F.col("_d_id").isNotNull(), F.col("_d_name")).otherwise(F.col("_v_name"))
    source = (F.when(F.col("_d_id").isNotNull(), F.lit("direct"))
              .when(F.col("_v_id").isNotNull(), F.lit("alias"))
              .otherwise(F.lit("missing")))
    return out.select(*[ids[c] for c in ids.columns], name.alias("name"), source.alias("name_source"))


def with_normalized_names(names: DataFrame) -> DataFrame:
    """Add ``norm_name``: NFKC, case-folded, white space trimmed and collapsed."""
    return names.withColumn("norm_name", normalize_name(F.col("name")))


def name_conflicts(names: DataFrame) -> DataFrame:
    """Normalised display names shared by two or more ids.

    ``norm_name, artist_ids (ascending), n_ids``.  Grouping by the
    normalised name shuffles one row per catalog id.
    """
    normed = with_normalized_names(names).where(F.col("norm_name") != "")
    return (normed.groupBy("norm_name")
            .agg(F.sort_array(F.collect_list("artist_id")).alias("artist_ids"))
            .withColumn("n_ids", F.size("artist_ids"))
            .where(F.col("n_ids") >= 2))


def lookup_by_name(names: DataFrame, aliases: DataFrame, query: str) -> DataFrame:
    """Ids whose normalised display name equals the normalised query.

    ``artist_id, name, canonical_id`` where ``canonical_id`` is the alias
    target or the id itself.  An empty normalised query matches nothing.
    """
    from tastemap.functions.names import normalize_name_py

    target = normalize_name_py(query) or ""
    if target == "":
        return names.select("artist_id", "name").limit(0).withColumn(
            "canonical_id", F.col("artist_id"))
    hits = with_normalized_names(names).where(F.col("norm_name") == F.lit(target))
    hop = aliases.select(F.col("alias_id").alias("_a_id"), F.col("canonical_id").alias("_a_to"))
    return (hits.join(hop, hits["artist_id"] == F.col("_a_id"), "left")
            .select("artist_id", "name",
                    F.coalesce(F.col("_a_to"), F.col("artist_id")).alias("canonical_id")))


def suggest_aliases(artists: DataFrame, min_length: int = 5) -> DataFrame:
    """For each artist, the most-played one whose name is the same or one typing error away.

    ``artists``: ``artist_id, name, plays, norm_name``.  Artists rank by plays, then by
    smaller id; only higher-ranked ones are suggested, those of equal name first.

    Names that differ in one replaced character are equal once it is taken out at
    the same place, and a name with one character too many equals the other once
    it is taken out.  So each name is filed under its shortened forms, and the
    best artist filed there is the only one to look at: no pairs are formed.
    """
    rank = F.struct("plays", (-F.col("artist_id")).alias("order"), F.col("name").alias("name"))
    ranked = artists.withColumn("rank", rank).select("artist_id", "norm_name", "rank")
    spellings = ranked.groupBy("norm_name").agg(F.max("rank").alias("best")).checkpoint()
    length = F.char_length("norm_name")
    long = spellings.where(length >= min_length).withColumn("whole", F.md5("norm_name"))
    place = F.explode(F.sequence(F.lit(1), length)).alias("place")
    shortened = F.concat(F.substring("norm_name", F.lit(1), F.col("place") - 1),
                         F.substring("norm_name", F.col("place") + 1, length))
    forms = (long.select("norm_name", "best", place)
             .select("norm_name", "best", "place", F.md5(shortened).alias("form")))
    replaced = forms.join(forms.groupBy("form", "place").agg(F.max("best").alias("near")), ["form", "place"])
    extra = forms.join(long.select(F.col("whole").alias("form"), F.col("best").alias("near")), "form")
    missing = long.join(forms.groupBy(F.col("form").alias("whole")).agg(F.max("best").alias("near")), "whole")
    near = (replaced.select("norm_name", "near").unionByName(extra.select("norm_name", "near"))
            .unionByName(missing.select("norm_name", "near")).groupBy("norm_name").agg(F.max("near").alias("near")))
    same_name = F.col("best") > F.col("rank")
    return (ranked.join(spellings, "norm_name").join(near, "norm_name", "left")
            .withColumn("found", F.when(same_name, F.col("best")).otherwise(F.col("near")))
            .where(F.col("found") > F.col("rank"))
            .select("artist_id", F.col("rank.name").alias("name"), F.col("rank.plays").alias("plays"),
                    (-F.col("found.order")).alias("suggested_id"), F.col("found.name").alias("suggested_name"),
                    F.col("found.plays").alias("suggested_plays"), same_name.alias("same_name")))
