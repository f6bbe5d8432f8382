"""Grouping spelling variants of words: single edits found by dense prefix-suffix tiling.

Of two words that differ by one inserted, deleted or replaced letter, the common
prefix and the common suffix together cover all but one letter of the longer word.
Blocks of words are laid out as matrices of code points and compared block by block.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.storage import stored

LETTERS = r"[a-zÀ-ÿ]"
PARTS = 3
TILE = 64
CELLS_AT_ONCE = 1 << 19
BLOCK_ROWS = 4_096
MIN_ROWS_AT_ONCE = 20_000


def word_counts(docs: DataFrame, *, text: str = "text", min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """Distinct words of whole texts with their occurrences ``n``.

    A word is a whole run of Latin letters (A to Z and U+00C0 to U+00FF); only A to Z are lower-cased.
    """
    lower = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    # A run of enough letters matches from its first letter to its last.
    runs = F.regexp_extract_all(lower, F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def common_prefixes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each word in a block with each in another.

    Both hold several blocks by place, block and word, with zeros after a word's end.
    """
    alive = np.ones((*left.shape[1:], right.shape[2]), bool)
    lengths = np.zeros(alive.shape, np.min_scalar_type(len(left)))
    for ours, theirs in zip(left, right):
        alive &= ours[:, :, None] == theirs[:, None, :]
        lengths += alive
    return lengths


def code_points(words: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The code points of each block's words by place, block and word, padded with zeros."""
    chosen = words[np.minimum(blocks[:, None] * TILE + np.arange(TILE), len(words) - 1)]
    points = np.array(chosen.tolist())
    points = points.view(np.uint32).reshape(*chosen.shape, -1).transpose(2, 0, 1)
    return points.astype(np.min_scalar_type(points.max()), order="C")


def single_edits(words: list[str], groups: np.ndarray, longer: np.ndarray, low: np.ndarray, high: np.ndarray,
                 sides: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows, sorted by length and group, whose words are one edit apart.

    A pair counts in one group only: that for the length of its ``longer`` word and
    for a common prefix from ``low`` to below ``high``.  Rows of equal nonzero
    ``sides`` are left to another group.
    """
    forward = np.array(words, object)
    backward = np.array([word[::-1] for word in words], object)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    first = np.arange(0, len(words), TILE)
    last_block = (np.searchsorted(groups, groups[np.minimum(first + TILE, len(words)) - 1], side="right") - 1) // TILE
    spans = last_block - first // TILE + 1
    left = np.repeat(first // TILE, spans)
    right = left + np.arange(len(left)) - np.repeat(np.cumsum(spans) - spans, spans)
    step = max(1, CELLS_AT_ONCE // (TILE * TILE))
    for start in range(0, len(left), step):
        a, b = left[start:start + step], right[start:start + step]
        both = np.concatenate([a, b])
        points, reverse = code_points(forward, both), code_points(backward, both)
        prefix = common_prefixes(points[:, :len(a)], points[:, len(a):])
        suffix = common_prefixes(reverse[:, :len(a)], reverse[:, len(a):])
        near = prefix + suffix.astype(np.int32) >= longer[a * TILE, None, None] - 1
        block, i, j = np.nonzero(near)
        prefix, suffix = prefix[near].astype(np.int64), suffix[near]
        i, j = a[block] * TILE + i, b[block] * TILE + j
        inside = (i < j) & (j < len(words))
        i, j, prefix, suffix = i[inside], j[inside], prefix[inside], suffix[inside]
        found = ((groups[i] == groups[j]) & (np.maximum(lengths[i], lengths[j]) == longer[i])
                 & (prefix + suffix >= longer[i] - 1) & (prefix >= low[i]) & (prefix < high[i])
                 & ((sides[i] != sides[j]) | (sides[i] == 0)))
        yield i[found], j[found]


def near_words(vocabulary: DataFrame, parts: int = PARTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each word with words one edit away: their number and the most frequent one.

    ``vocabulary`` has distinct ``word`` with ``n``.  All letters of the longer word
    but one are cut into ``parts``.  The edit lies in one of them, so the two words
    agree in the others and meet under the key these make.  Only words that share a
    key are compared.  A key of more than ``block_rows`` words is cut into blocks and
    each two blocks are a group of their own, so no task holds a whole large key.
    Each group sends out one row per word, never its pairs.

    Returns ``word``, ``n_near``, ``near`` (of equally frequent words the first in
    code-point order) and ``near_n``.
    """
    shared = F.col("longer") - 1
    entries = (
        vocabulary.withColumn("length", F.char_length("word"))
        .withColumn("longer", F.explode(F.array("length", F.col("length") + 1)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        .withColumn("low", F.floor(F.col("part") * shared / parts).cast("int"))
        .withColumn("high", F.floor((F.col("part") + 1) * shared / parts).cast("int"))
        .withColumn("key", F.xxhash64("longer", "part", F.left("word", F.col("low")),
                                      F.right("word", shared - F.col("high"))))
        .withColumn("high", F.when(F.col("part") == parts - 1, F.col("longer") + 1).otherwise(F.col("high"))))
    large = (entries.groupBy("key").count().where(F.col("count") > block_rows)
             .select("key", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    # In a group of two blocks, ``side`` tells them apart; 0 is for rows that are compared with all.
    met = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    grouped = (
        entries.join(large, "key", "left")
        .withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
        .withColumn("other", F.explode_outer(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("group", F.when(F.col("blocks").isNull(), F.col("key")).otherwise(met))
        .withColumn("side", F.when(F.col("blocks").isNull() | (F.col("block") == F.col("other")), 0)
                    .when(F.col("block") < F.col("other"), 1).otherwise(2)))
    names = ["group", "longer", "low", "high", "side", "n"]

    def compare(batches):
        def found(table: pa.Table):
            groups, longer, low, high, side, n = (table[name].to_numpy() for name in names)
            groups = np.cumsum(np.diff(groups, prepend=groups[0]) != 0)
            words = table["word"].to_pylist()
            pairs = list(single_edits(words, groups, longer, low, high, side))
            i, j = (np.concatenate(rows) for rows in zip(*pairs))
            word, near = np.concatenate([i, j]), np.concatenate([j, i])
            if not len(word):
                return
            order = np.unique([words[row] for row in near], return_inverse=True)[1]
            best = np.lexsort((order, -n[near], word))
            rows, starts, counts = np.unique(word[best], return_index=True, return_counts=True)
            chosen = near[best][starts]
            yield pa.RecordBatch.from_arrays(
                [table["word"].take(rows).combine_chunks(), pa.array(counts), table["word"].take(chosen).combine_chunks(),
                 pa.array(n[chosen])], ["word", "n_near", "near", "near_n"])

        held: list[pa.RecordBatch] = []
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                if sum(map(len, held)) < MIN_ROWS_AT_ONCE:
                    continue
            if not (rows := sum(map(len, held))):
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            groups = table["group"].to_numpy()
            ready = rows if batch is None else int((groups != groups[-1]).sum())  # the last group may go on
            if ready:
                yield from found(table.slice(0, ready))
            held = table.slice(ready).to_batches()

    found = (grouped.select(*names, "word").repartition("group").sortWithinPartitions("longer", "group")
             .mapInArrow(compare, "word string, n_near long, near string, near_n long"))
    return (found.groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rarity")).alias("near_n")))


def spelling_variants(docs: DataFrame, *, text: str = "text", min_letters: int = 7, min_count: int = 2,
                      min_ratio: int = 10) -> DataFrame:
    """Find the form that each rare word is most likely a misspelling of.

    Words are those of :func:`word_counts`.  A word's ``form`` is the most frequent
    word one edit away, if that occurs at least ``min_ratio`` times as often; ``root``
    is where following forms ends, the word itself if it has none.  Returns per word
    ``word``, ``form``, ``root``, ``n``, ``n_near`` (words one edit away) and ``form_n``.

    Null and empty texts have no words.  Repeated rows count each.  An empty table
    gives no rows.
    """
    vocabulary = stored(word_counts(docs, text=text, min_letters=min_letters, min_count=min_count), "vocabulary")
    is_form = F.col("near_n") >= min_ratio * F.col("n")
    forms = stored(
        vocabulary.join(near_words(vocabulary), "word", "left")
        .select("word", F.when(is_form, F.col("near")).alias("form"), "n",
                F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n")),
        "word-forms")
    # Each pass doubles how far a word sees; forms grow more frequent, so there are few steps and no circles.
    ahead = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(ahead.join(further, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       "word-roots")
        if not ahead.where("moved").limit(1).count():
            break
        ahead = ahead.select("word", "root")
    return (forms.join(ahead.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
