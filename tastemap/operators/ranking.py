"""Per-query top-k by dot product, without materialising query x target pairs.

Scoring every user against every item is the dominant cost of evaluation
and serving: at small scale it is already billions of pairs.  The kernel
here blocks the problem the way a distributed matrix product does:

* a task orders its targets in boxes of neighbouring vectors, and scores only the boxes
  that may hold one of a query's best ``k`` (see :class:`TargetIndex`);
* targets whose counted size is small are broadcast, and only the queries (a vector, a
  per-query ``k`` and an optional exclusion list) are shuffled;
* of more targets, those with the largest norms are broadcast.  No other target can score
  more than the two norms' product, which settles most queries of a factor model;
* for the unsettled queries the other targets are hashed into chunks and the queries into
  blocks, and each target chunk is copied once to every query block.  The queries stream
  past the chunk, so memory does not depend on their number;
* a ranking window merges the winners of several sets of targets.

Results are exact and independent of the block sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StructField,
                               StructType)

from tastemap.operators.factors import norm

# Cells of the score matrix computed at once inside a task (8 bytes each).
SCORE_CELLS_PER_BATCH = 4_000_000
# Scores and bounds computed by one task; a task streams its queries, so it may do more.
SCORE_CELLS_PER_TASK = 30_000_000
# Vectors that a query is usually compared with, besides the bounds of all boxes.
VECTORS_PER_QUERY = 4096
MAX_TASKS = 20_000
# Vector components of all targets up to which they are broadcast, about 17 bytes each with their index.
MAX_SHARED_VALUES = 8_000_000
# Target rows per chunk; a chunk and a query block meet in one group.
TARGET_CHUNK_ROWS = 250_000

RESULT_SCHEMA = StructType([
    StructField("qid", LongType(), False),
    StructField("tid", LongType(), False),
    StructField("score", DoubleType(), False),
    StructField("position", IntegerType(), False),
    StructField("k", IntegerType(), False),
])


# Vectors per box of neighbouring target vectors, at most.
BOX_ROWS = 128
_F32_EPS = float(np.finfo(np.float32).eps)


def _starts(changes: np.ndarray) -> np.ndarray:
    """Where runs start, given where a row differs from the one before it."""
    return np.r_[0, np.flatnonzero(changes) + 1]


class TargetIndex:
    """Targets ordered so that a query's best ones are found without scoring all.

    Targets with equal vectors are gathered and scored once.  The distinct vectors
    are halved along their widest component until at most ``BOX_ROWS`` are left in a
    box; the corners of a box bound every score inside it.  Vectors are
    numbered by their smallest id.  ``ids`` must ascend.
    """

    def __init__(self, ids: np.ndarray, vecs: np.ndarray):
        self.ids = ids
        vecs = np.ascontiguousarray(vecs, np.float64) + 0.0
        hashes = np.zeros(len(ids), np.uint64)
        for column in vecs.view(np.uint64).T:
            hashes = (hashes ^ column) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        # Places of the targets by vector, in ascending id; equal vectors that a
        # chance collision splits are ranked as ties, like any others.
        self.places = np.argsort(hashes, kind="stable")
        rows = vecs[self.places]
        first = _starts((rows[1:] != rows[:-1]).any(axis=1))
        counts = np.diff(np.r_[first, len(ids)])
        by_id = np.argsort(self.places[first])
        self.first, self.counts, self.vecs = first[by_id], counts[by_id], rows[first[by_id]]
        self._build_boxes()

    def _build_boxes(self) -> None:
        n, rank = self.vecs.shape
        n_boxes = 1 << max(0, math.ceil(math.log2(n / BOX_ROWS)))
        size = -(-n // n_boxes)
        # Boxes are filled up with copies of vectors from everywhere, which a last component makes lose.
        order = np.arange(n_boxes * size).reshape(1, -1)
        padded = np.zeros((n_boxes * size, rank + 1), np.float32)
        padded[:n, :rank] = self.vecs
        padded[n:, :rank] = self.vecs[np.linspace(0, n - 1, len(padded) - n).astype(np.int64)]
        padded[n:, rank] = np.finfo(np.float32).min / 2
        while len(order) < n_boxes:
            parts = padded[order, :rank]
            widest = (parts.max(axis=1) - parts.min(axis=1)).argmax(axis=1)
            keys = np.take_along_axis(parts, widest[:, None, None], axis=2)[:, :, 0]
            halves = np.argpartition(keys, order.shape[1] // 2, axis=1)
            order = np.take_along_axis(order, halves, axis=1).reshape(2 * len(order), -1)
        self.order = order
        boxes = padded[order]
        self.corners = np.concatenate([boxes[:, :, :rank].max(axis=1), boxes[:, :, :rank].min(axis=1)], axis=1).T.copy()
        self.centres = boxes[:, :, :rank].mean(axis=1).T.copy()
        self.boxes = boxes.transpose(0, 2, 1).copy()
        self.longest = float(np.sqrt((self.vecs ** 2).sum(axis=1)).max())

    def _scores(self, queries: np.ndarray, rows: np.ndarray, boxes: np.ndarray):
        """Scores of (query, box) pairs, box by box: places of the pairs and a row of scores each."""
        if not len(boxes):
            return
        by_box = np.argsort(boxes, kind="stable")
        starts = _starts(np.diff(boxes[by_box]))
        for start, end in zip(starts, np.r_[starts[1:], len(boxes)]):
            pairs = by_box[start:end]
            yield pairs, queries[rows[pairs]] @ self.boxes[boxes[pairs[0]]]

    def candidates(self, vecs: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) pairs among which are each query's ``wanted`` best vectors.

        Scores are float32 here.  The boxes with the best centres give a lower bound on
        the last wanted score; only boxes that may reach it are looked at, and what falls
        below it by more than twice the error bound of a dot product is left out.  A zero
        query likes all targets alike, so its best have the smallest ids.
        """
        n, rank = self.vecs.shape
        n_boxes, size = self.order.shape
        queries = np.ones((len(vecs), rank + 1), np.float32)
        queries[:, :rank] = vecs
        parts = queries[:, :rank]
        bounds = np.concatenate([np.maximum(parts, 0), np.minimum(parts, 0)], axis=1) @ self.corners
        wanted = np.minimum(wanted, n)
        zero = np.flatnonzero(~vecs.any(axis=1))
        n_first = min(n_boxes, int(wanted.max()) // size + 4)
        first = np.argpartition(parts @ self.centres, n_boxes - n_first, axis=1)[:, n_boxes - n_first:]
        seen = np.empty((first.size, size), np.float32)
        for pairs, scores in self._scores(queries, np.repeat(np.arange(len(vecs)), n_first), first.ravel()):
            seen[pairs] = scores
        seen = seen.reshape(len(vecs), -1)
        most = int(wanted.max())
        best = np.partition(seen, seen.shape[1] - most, axis=1)[:, seen.shape[1] - most:]
        best.sort(axis=1)
        slack = 2.0 * (2.0 * rank * _F32_EPS * np.sqrt((vecs ** 2).sum(axis=1)) * self.longest + 1e-30)
        least = (best[np.arange(len(vecs)), most - wanted] - slack).astype(np.float32)
        least[zero] = np.inf
        rows, boxes = np.nonzero(bounds >= least[:, None])
        found = [(np.repeat(zero, wanted[zero]), np.concatenate([np.empty(0, np.int64), *map(np.arange, wanted[zero])]))]
        for pairs, scores in self._scores(queries, rows, boxes):
            pair, place = np.nonzero(scores >= least[rows[pairs]][:, None])
            found.append((rows[pairs[pair]], self.order[boxes[pairs[0]]][place]))
        row, vector = (np.concatenate(side) for side in zip(*found))
        real = vector < n
        return row[real], vector[real]

    def top(self, vecs: np.ndarray, k: np.ndarray, excluded: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each query's ``k`` best targets: query, place in ``ids``, score and position.

        ``excluded`` holds ascending numbers, query times the number of targets plus place.
        """
        n_targets = len(self.ids)
        wanted = k + np.bincount(excluded // n_targets, minlength=len(k))
        row, vector = self.candidates(vecs, wanted)
        score = np.einsum("ij,ij->i", vecs[row], self.vecs[vector])
        order = np.lexsort((vector, -score, row))
        row, vector, score = row[order], vector[order], score[order]
        # Of each vector as many targets are needed as better ones leave open; of equally
        # good vectors, each one before it has at least one smaller id.
        places = np.arange(len(row))
        new_row = np.diff(row, prepend=-1) != 0
        new_score = new_row | (np.diff(score, prepend=np.nan) != 0)
        before = np.cumsum(self.counts[vector]) - self.counts[vector]
        level = np.maximum.accumulate(np.where(new_score, places, 0))
        better = before[level] - before[np.maximum.accumulate(np.where(new_row, places, 0))]
        taken = np.clip(np.minimum(self.counts[vector], wanted[row] - better - (places - level)), 0, None)
        source = np.repeat(places, taken)
        within = np.arange(len(source)) - np.repeat(np.cumsum(taken) - taken, taken)
        target = self.places[self.first[vector[source]] + within]
        row, score = row[source], score[source]
        if len(excluded):
            keys = row * n_targets + target
            left = excluded[np.minimum(np.searchsorted(excluded, keys), len(excluded) - 1)] != keys
            row, target, score = row[left], target[left], score[left]
        order = np.lexsort((target, -score, row))
        row, target, score = row[order], target[order], score[order]
        starts = np.searchsorted(row, np.arange(len(k)))
        position = np.arange(len(row)) - starts[row] + 1
        kept = position <= k[row]
        return row[kept], target[kept], score[kept], position[kept]


def top_k_exact(q_ids: np.ndarray, q_vecs: np.ndarray, q_k: np.ndarray, q_excl: list | None,
                t_ids: np.ndarray, t_vecs: np.ndarray, cells_per_batch: int = SCORE_CELLS_PER_BATCH) -> pd.DataFrame:
    """Best ``k`` targets per query by dot product, ties to the smaller id.

    ``t_ids`` must be sorted ascending.  Excluded targets never count.  Returns qid,
    tid, score, position, k, as a ranking of all targets by their float64 scores does.
    """
    return _rank(q_ids, q_vecs, q_k, q_excl, _index(t_ids, t_vecs), cells_per_batch)


def _index(ids: np.ndarray, vecs: np.ndarray) -> TargetIndex | None:
    return TargetIndex(ids, vecs) if len(ids) else None


def _rank(q_ids: np.ndarray, q_vecs: np.ndarray, q_k: np.ndarray, q_excl: list | None,
          targets: TargetIndex | None, cells_per_batch: int) -> pd.DataFrame:
    parts = [pd.DataFrame({"qid": np.array([], np.int64), "tid": np.array([], np.int64),
                           "score": np.array([], np.float64), "position": np.array([], np.int32),
                           "k": np.array([], np.int32)})]
    if targets is None or len(q_ids) == 0:
        return parts[0]
    n_targets = len(targets.ids)
    lists = [[]] * len(q_ids) if q_excl is None else [[] if ids is None else ids for ids in q_excl]
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    # Queries that look at about as many vectors share a batch.
    widths = np.maximum(len(targets.order), 2 ** np.ceil(np.log2(np.minimum(np.maximum(q_k, 0) + lengths, n_targets) + 4 * BOX_ROWS)))
    by_width = np.argsort(widths, kind="stable")
    by_width = by_width[q_k[by_width] > 0]
    for same in np.split(by_width, np.flatnonzero(np.diff(widths[by_width])) + 1):
        step = max(1, int(cells_per_batch // widths[same[0]])) if len(same) else 1
        for start in range(0, len(same), step):
            batch = same[start:start + step]
            ids = np.concatenate([np.empty(0, np.int64), *(lists[i] for i in batch)]).astype(np.int64)
            rows = np.repeat(np.arange(len(batch)), lengths[batch])
            found = np.minimum(np.searchsorted(targets.ids, ids), n_targets - 1)
            hit = targets.ids[found] == ids
            row, target, score, position = targets.top(q_vecs[batch], q_k[batch].astype(np.int64),
                                                       np.unique(rows[hit] * n_targets + found[hit]))
            parts.append(pd.DataFrame({
                "qid": q_ids[batch][row].astype(np.int64), "tid": targets.ids[target].astype(np.int64), "score": score,
                "position": position.astype(np.int32), "k": q_k[batch][row].astype(np.int32)}))
    return pd.concat(parts, ignore_index=True)


def _vectors(series: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in series.to_numpy()])


def _rank_groups(batches: Iterator[pd.DataFrame], has_exclusions: bool, cells_per_batch: int
                 ) -> Iterator[pd.DataFrame]:
    """Rank the queries of each group as they stream by, after the group's targets."""
    group, chunk, targets = None, [], None
    for batch in batches:
        for number, rows in batch.groupby("group"):
            if number != group:
                group, chunk, targets = number, [], None
            is_query = rows["k"].notna()
            if not is_query.all():
                chunk.append(rows[~is_query])
            queries = rows[is_query]
            if queries.empty or not chunk and targets is None:
                continue
            if targets is None:
                targets = _index(np.concatenate([part["id"].to_numpy(np.int64) for part in chunk]),
                                 np.concatenate([_vectors(part["vec"]) for part in chunk]))
                chunk = []
            yield _rank(queries["id"].to_numpy(np.int64), _vectors(queries["vec"]), queries["k"].to_numpy(np.int64),
                        list(queries["excl"]) if has_exclusions else None, targets, cells_per_batch)


def _shared_targets(targets: DataFrame, cells_per_batch: int, has_exclusions: bool, other_norm: float | None = None):
    """A ranking function for batches of queries that holds all given targets in one broadcast index.

    If other targets exist, of norms up to ``other_norm``, a query whose best ``k`` they
    might still change gets one more row, at position 0.
    """
    table = targets.sort("id").toArrow()
    vectors = table["vec"].combine_chunks().flatten().to_numpy().reshape(len(table), -1) if len(table) else None
    shared = targets.sparkSession.sparkContext.broadcast(_index(table["id"].to_numpy(), vectors))

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for queries in batches:
            if not len(queries):
                continue
            ids, vecs, k = queries["id"].to_numpy(np.int64), _vectors(queries["vec"]), queries["k"].to_numpy(np.int64)
            # The rows are numbered, so that a query without results is noticed too.
            best = _rank(np.arange(len(ids)), vecs, k, list(queries["excl"]) if has_exclusions else None,
                         shared.value, cells_per_batch)
            if other_norm is not None:
                last = np.full(len(ids), -np.inf)
                full = best[best["position"] == best["k"]]
                last[full["qid"]] = full["score"]
                reach = np.sqrt((vecs ** 2).sum(axis=1)) * other_norm * (1 + 1e-9)
                unsettled = np.flatnonzero((k > 0) & (last <= reach))
                best = pd.concat([best, pd.DataFrame({"qid": unsettled, "tid": 0, "score": 0.0, "position": 0, "k": k[unsettled]})])
            yield best.assign(qid=ids[best["qid"].to_numpy(np.int64)])

    return rank


def top_k_dot(queries: DataFrame, targets: DataFrame, *, query_id: str, target_id: str,
              target_col: str = "id", features: str = "features", k_col: str = "k", exclude_col: str | None = None,
              query_blocks: int | None = None, target_chunk_rows: int = TARGET_CHUNK_ROWS,
              cells_per_batch: int = SCORE_CELLS_PER_BATCH, max_shared_values: int = MAX_SHARED_VALUES) -> DataFrame:
    """Each query's best ``k`` targets by dot product of ``features``.

    ``queries``: ``query_id, features, k[, exclude_col]`` (one row per query);
    ``targets``: ``target_col, features`` (one row per target).  Returns
    ``query_id, position, target_id, score``; position 1 is the best, ties
    go to the smaller target id, excluded targets are skipped, and a query
    gets ``min(k, available targets)`` rows.

    Targets of at most ``max_shared_values`` vector components in all go to all tasks.
    Of more, those with the largest norms do; the rest are copied chunk by chunk to blocks
    of the queries whose results they might change.  Both sides are written and counted first, so the number of tasks follows from the
    scores to compute, not from the session's shuffle partitions.
    """
    targets = (targets.where(F.col(features).isNotNull())
               .select(F.col(target_col).cast("long").alias("id"), F.col(features).cast("array<double>").alias("vec"))
               .checkpoint())
    excluded = F.col(exclude_col) if exclude_col else F.lit(None)
    queries = (queries.where(F.col(features).isNotNull())
               .select(F.col(query_id).cast("long").alias("id"), F.col(features).cast("array<double>").alias("vec"),
                       F.coalesce(F.col(k_col), F.lit(0)).cast("long").alias("k"),
                       excluded.cast("array<long>").alias("excl"))
               .checkpoint())
    n_targets, n_values = targets.agg(F.count("*"), F.coalesce(F.sum(F.size("vec")), F.lit(0))).first()
    if n_values <= max_shared_values:
        ranked = queries.repartition(_n_tasks(queries, n_targets), "id").mapInPandas(
            _shared_targets(targets, cells_per_batch, exclude_col is not None), RESULT_SCHEMA)
        return _named(ranked, query_id, target_id)

    length = norm(F.col("vec"))
    share = max_shared_values / n_values
    limit = targets.agg(F.percentile_approx(length, 1 - share, 10_000)).first()[0]
    first = queries.repartition(_n_tasks(queries, math.ceil(n_targets * share)), "id").mapInPandas(
        _shared_targets(targets.where(length > limit), cells_per_batch, exclude_col is not None, limit),
        RESULT_SCHEMA).checkpoint()
    unsettled = first.where("position = 0").select("qid").distinct()
    rest = _rank_in_chunks(queries.join(unsettled.withColumnRenamed("qid", "id"), "id", "left_semi"),
                           targets.where(length <= limit), exclude_col is not None, query_blocks, target_chunk_rows,
                           cells_per_batch)
    first = first.where("position > 0")
    ranked = first.join(unsettled, "qid", "left_anti").unionByName(
        _best_of_parts(first.join(unsettled, "qid", "left_semi").unionByName(rest)))
    return _named(ranked, query_id, target_id)


def _n_tasks(queries: DataFrame, n_targets: int) -> int:
    looked_at = n_targets / BOX_ROWS + VECTORS_PER_QUERY
    return min(MAX_TASKS, max(1, math.ceil(queries.count() * looked_at / SCORE_CELLS_PER_TASK)))


def _best_of_parts(ranked: DataFrame) -> DataFrame:
    """Each query's best ``k`` from its best in several sets of targets."""
    w = Window.partitionBy("qid").orderBy(F.desc("score"), F.asc("tid"))
    return ranked.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= F.col("k"))


def _rank_in_chunks(queries: DataFrame, targets: DataFrame, has_exclusions: bool, query_blocks: int | None,
                    target_chunk_rows: int, cells_per_batch: int) -> DataFrame:
    """Each query's best ``k`` of every chunk of targets."""
    n_targets = targets.count()
    n_chunks = max(1, math.ceil(n_targets / target_chunk_rows))
    n_blocks = query_blocks or math.ceil(_n_tasks(queries, n_targets) / n_chunks)

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    q = (queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
         .withColumn("chunk", numbers(n_chunks)))
    # Targets have no k: they sort before the queries of their group, by id.
    t = (targets.withColumn("k", F.lit(None).cast("long")).withColumn("excl", F.lit(None).cast("array<long>"))
         .withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(n_chunks)).cast("int")).withColumn("block", numbers(n_blocks)))
    return (t.unionByName(q)
            .select((F.col("block") * n_chunks + F.col("chunk")).alias("group"), "id", "vec", "k", "excl")
            .repartitionById(n_blocks * n_chunks, "group")
            .sortWithinPartitions("group", F.col("k").isNotNull(), "id")
            .mapInPandas(lambda batches: _rank_groups(batches, has_exclusions, cells_per_batch), RESULT_SCHEMA))


def _named(ranked: DataFrame, query_id: str, target_id: str) -> DataFrame:
    return ranked.select(F.col("qid").alias(query_id), "position", F.col("tid").alias(target_id), "score")
