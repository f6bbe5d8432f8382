"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.storage import stored

MAX_COPIES = 3
ROWS_PER_GROUP = 5_000
NEWTON_STEPS = 40


def word_count(text: str):
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_copies: int = MAX_COPIES) -> DataFrame:
    """Words each source should give, with no source above ``max_copies`` times its size.

    ``sizes`` has one row per source: ``source``, ``source_size``.  Sources take
    the weights in turn, by code point, null last, and share the size of all.
    What a full source can't take goes to the others by weight: every other
    source gets ``level`` times its weight.  Filling sources in the order in
    which they get full, the level is the largest of the levels that result.
    The window runs over one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    everything = Window.partitionBy()
    filling = Window.orderBy("full_at", "turn", "source").rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("limit").over(filling), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    return (sizes.withColumn("turn", turn)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("turn") + 1))
            .withColumn("limit", F.col("source_size") * float(max_copies))
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - full) / weight_left)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target")))


def balanced_rates(targets: DataFrame) -> DataFrame:
    """Tilt every source's documents so that their expected words meet its target.

    Among all rates that meet the targets, the wanted ones stay closest to the
    corpus in relative entropy, counted per word.  They are ``exp(tilt)``, where
    a source's tilt maximises the convex dual ``tilt * target - size * exp(tilt)``.
    A document counts for one source only, so the dual splits by source and its
    gradient needs no more of the documents than their total size: each source
    runs its own Newton iterations, on whichever executor holds its row.
    """
    wanted = F.col("target") / F.nullif("source_size", F.lit(0))
    tilt = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0),
                       lambda now, _: now - (F.lit(1.0) - wanted * F.exp(-now)))  # gradient over curvature
    return targets.withColumn("rate", F.coalesce(F.exp(tilt), F.lit(0.0)))


def mix_sources(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_copies: int = MAX_COPIES) -> DataFrame:
    """Decide how many copies of each document a mix by source weights takes.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``rate`` of its source, ``copies`` (at most
    ``max_copies``) and ``taken`` (words times copies).

    Rates become whole copies from the largest document to the smallest: each
    takes what brings its group's running total nearest to the expected one, so
    a group misses its target by little more than half of a small document.  A source is
    dealt out by hash into groups of about 5,000 rows, which any number of tasks
    can share.  The order of ids decides ties, and reruns agree.  Documents
    without words get no copies.  Rows without a source form a source of their own.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    source_type = docs.schema[source].dataType.simpleString()
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"))
    sized = stored(sized, "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    rates = balanced_rates(source_targets(sources.select("source", "source_size"), weights, max_copies))
    groups = sources.select(F.col("source").alias("name"), F.ceil(F.col("rows") / ROWS_PER_GROUP).alias("groups"))
    plan = rates.join(groups, rates["source"].eqNullSafe(groups["name"])).select(
        F.col("source").alias("name"), "source_size", "target", "rate", "groups")

    def round_rates(batches):
        group, owed = None, 0.0
        for batch in batches:
            copies = []
            for key, size, rate in zip(*(batch.column(name).to_pylist() for name in ("group", "size", "rate"))):
                if key != group:
                    group, owed = key, 0.0
                owed += size * rate
                taken = min(max_copies, max(0, int(owed / size + 0.5))) if size else 0
                owed -= taken * size
                copies.append(taken)
            columns = [batch.column(name) for name in ("doc_id", "source", "size", "source_size", "target", "rate")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(copies, pa.int32())], [
                "doc_id", "source", "size", "source_size", "target", "rate", "copies"])

    return (sized.join(plan, sized["source"].eqNullSafe(plan["name"]))
            .withColumn("group", F.xxhash64("source", F.pmod(F.xxhash64("doc_id"), "groups")))
            .repartition("group").sortWithinPartitions("group", F.desc("size"), "doc_id")
            .select("doc_id", "source", "size", "source_size", "target", "rate", "group")
            .mapInArrow(round_rates, f"doc_id {id_type}, source {source_type}, size long, source_size long, "
                                     "target double, rate double, copies int")
            .withColumn("taken", F.col("size") * F.col("copies")))


def apply_mix(docs: DataFrame, mix: DataFrame, *, doc_id: str = "doc_id") -> DataFrame:
    """Repeat each row of ``docs``, all columns, as often as the mix takes its document.

    Rows that repeat an id are each taken as often as the most taken of them.
    """
    copies = mix.groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    # As one value, a row can't clash with the columns of the mix.
    rows = docs.select(F.struct("*").alias("row"))
    return (rows.join(copies, rows["row"][doc_id].eqNullSafe(copies["doc_id"]))
            .select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*"))
