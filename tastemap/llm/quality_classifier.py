"""Quality scores from supervised subword embeddings.

Hashed words and character n-grams have learned vectors; a document is the
average of its words' vectors, and a softmax layer turns that into classes.
"""

from __future__ import annotations

import itertools
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.sampling import bounded_sample
from tastemap.llm.tokens import pieces

BUCKETS = 1 << 17
DIMENSIONS = 8
NGRAM = 3
MAX_DOCUMENTS = 3_000
MAX_REMEMBERED = 500_000
REPEAT = b"\x00repeat"


def subwords(word: bytes) -> list[int]:
    """Buckets of a word and of its character n-grams; word ends count as characters."""
    text = f"<{word.decode(errors='replace')}>"
    grams = {text, *(text[i:i + NGRAM] for i in range(len(text) - NGRAM + 1))}
    return [zlib.crc32(gram.encode()) % BUCKETS for gram in sorted(grams)]


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """Words between white space, in pieces; one equal to the word before becomes a marker."""
    last = None
    for piece in pieces((text or "").encode()):
        words = piece.split()
        yield [REPEAT if word == before else word for before, word in zip([last, *words], words)]
        last = words[-1] if words else last


class SubwordModel(dict):
    """Class logits of words, remembered; a document's are the average of its words'."""

    def __init__(self, vectors: np.ndarray, output: np.ndarray, bias: np.ndarray):
        super().__init__()
        self.vectors, self.output, self.bias = vectors, output, bias
        self.margins = vectors @ (output[:, 1] - output[:, 0])

    def __reduce__(self):
        return SubwordModel, (self.vectors, self.output, self.bias)

    def __missing__(self, word: bytes) -> float:
        value = float(self.margins[subwords(word)].mean())
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        self[word] = value
        return value

    def score(self, text: str | None) -> float:
        """Probability of class 1; a text without words has the bias alone."""
        total = count = 0
        for words in words_of(text):
            total += sum(map(self.__getitem__, words))
            count += len(words)
        logit = total / max(count, 1) + self.bias[1] - self.bias[0]
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


def average_parts(text: str | None, remembered: dict[bytes, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that a text's words use, and the weight of each in the text's average."""
    counts = Counter(itertools.chain.from_iterable(words_of(text)))
    parts = [remembered.get(word) or remembered.setdefault(word, subwords(word)) for word in counts]
    sizes = np.array([len(x) for x in parts], np.int64)
    columns = np.fromiter(itertools.chain.from_iterable(parts), np.int64, sizes.sum())
    weights = np.repeat(np.array(list(counts.values())) / max(counts.total(), 1) / sizes, sizes)
    used, place = np.unique(columns, return_inverse=True)
    return used.astype(np.int32), np.bincount(place, weights, len(used)).astype(np.float32)


def fit_subword_model(documents: Sequence[tuple[np.ndarray, np.ndarray]], labels: Sequence[int], *,
                      updates: int = 1_000, rate: float = 2.0, batch: int = 16, seed: int = 5) -> SubwordModel:
    """Stochastic gradient descent on the softmax loss, at a falling learning rate.

    Documents are given as ``average_parts`` returns them.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    wanted = np.eye(2)[np.asarray(labels, np.int64)]
    step = 0
    while documents and step < updates:
        order = random.permutation(len(documents))
        for chosen in np.split(order, range(batch, len(order), batch)):
            now = rate * max(0.0, 1 - step / updates)
            hidden = np.stack([documents[i][1] @ vectors[documents[i][0]] for i in chosen])
            logits = hidden @ output + bias
            found = np.exp(logits - logits.max(axis=1, keepdims=True))
            slope = found / found.sum(axis=1, keepdims=True) - wanted[chosen]
            back = slope @ output.T
            output -= now * hidden.T @ slope / len(chosen)
            bias -= now * slope.mean(axis=0)
            for i, direction in zip(chosen, back):
                vectors[documents[i][0]] -= now * np.outer(documents[i][1], direction)
            step += 1
    return SubwordModel(vectors.astype(np.float32), output.astype(np.float32), bias)


def learn_quality(labelled: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                  quality: str = "quality") -> SubwordModel:
    """Fit a model to at most 3,000 rows of ``labelled``, chosen by hash.

    Tasks turn the texts into weighted buckets before they reach the model.
    Rows whose ``quality`` is null teach nothing; without any rows every text
    scores 0.5.
    """
    rows = (labelled.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                            F.col(quality).cast("int").alias("quality")).where("quality in (0, 1)"))

    @F.pandas_udf("columns binary, weights binary")
    def parts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            remembered: dict[bytes, list[int]] = {}
            yield pd.DataFrame([[x.tobytes() for x in average_parts(value, remembered)] for value in texts],
                               columns=["columns", "weights"])

    sample = bounded_sample(rows, MAX_DOCUMENTS).select("doc_id", "quality", parts("text").alias("parts")).collect()
    sample.sort(key=lambda row: (str(row["doc_id"]), row["parts"]))
    return fit_subword_model(
        [(np.frombuffer(row["parts"]["columns"], np.int32), np.frombuffer(row["parts"]["weights"], np.float32))
         for row in sample], [row["quality"] for row in sample])


def score_quality(docs: DataFrame, model: SubwordModel, *, doc_id: str = "doc_id", text: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """Score each whole text from 0 to 1, the likelier class 1 the higher.

    One row per input row: ``doc_id``, ``score`` and ``predicted`` (1 from the
    threshold on).  Null and empty texts score what the classes' bias gives.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # A broadcast value is loaded once per Python worker, so its remembered words serve all tasks.
        for texts in batches:
            yield pd.Series([shared.value.score(value) for value in texts], dtype="float64")

    scored = docs.select(F.col(doc_id).alias("doc_id"), score(F.col(text)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
