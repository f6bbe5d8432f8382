"""Toxicity scores learned from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.sampling import bounded_sample

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6, 7, 8)
FEATURE_SPACE = 1 << 22
MAX_POSITIVE = 2_000
MAX_UNLABELLED = 4_000
MAX_REMEMBERED = 500_000


class WordFeatures(dict):
    """Hashed features of words, remembered: the whole word and its stems of 4 to 8 letters.

    With ``known`` given, features outside it are left out.
    """

    def __init__(self, known: frozenset[int] | None = None):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> tuple[int, ...]:
        parts = [word + " ", *(word[:n] for n in STEMS if len(word) >= n)]
        features = tuple(zlib.crc32(part.encode()) % FEATURE_SPACE for part in parts)
        if self.known is not None:
            features = tuple(x for x in features if x in self.known)
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        self[word] = features
        return features

    def of(self, text: str | None) -> set[int]:
        words = set(WORD.findall((text or "").lower()))
        return set(itertools.chain.from_iterable(map(self.__getitem__, words)))


class WordModel:
    """A logistic model over the word features that a text holds."""

    def __init__(self, weights: dict[int, float], intercept: float):
        self.weights, self.intercept = weights, intercept
        self.features = WordFeatures(frozenset(weights))

    def score(self, text: str | None) -> float:
        logit = self.intercept + sum(self.weights[x] for x in sorted(self.features.of(text)))
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


def fit_positive_unlabelled(positive: Sequence[np.ndarray], unlabelled: Sequence[np.ndarray], prior: float, *,
                            min_documents: int = 3, min_deviations: float = 5.0, steps: int = 400,
                            rate: float = 0.1, penalty: float = 3e-5) -> WordModel:
    """Minimise the non-negative positive-unlabelled risk of a logistic model.

    The risk of calling negatives positive is what the unlabelled texts show less
    the share ``prior`` of it that positives among them account for.  An estimate
    below zero means overfitting: that step then only raises it again.  Only
    features count whose shares in the two sets differ by more than chance.  Texts
    are given as arrays of their features.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    n_positive, n_unlabelled = len(positive), len(unlabelled)
    if not n_positive or not n_unlabelled:
        return WordModel({}, float(np.log(prior / (1 - prior))))
    rows = [*positive, *unlabelled]
    columns = np.concatenate(rows)
    owners = np.repeat(np.arange(len(rows), dtype=np.int32), [len(row) for row in rows])
    is_positive = np.arange(len(rows)) < n_positive

    in_positive = np.bincount(columns[is_positive[owners]], minlength=FEATURE_SPACE)
    in_unlabelled = np.bincount(columns[~is_positive[owners]], minlength=FEATURE_SPACE)
    overall = (in_positive + in_unlabelled + 1) / (len(rows) + 2)
    chance = np.sqrt(overall * (1 - overall) * (1 / n_positive + 1 / n_unlabelled))
    telling = np.abs(in_positive / n_positive - in_unlabelled / n_unlabelled) >= min_deviations * chance
    chosen = np.flatnonzero(telling & (in_positive + in_unlabelled >= min_documents))
    kept = np.isin(columns, chosen)
    columns, owners = np.searchsorted(chosen, columns[kept]), owners[kept]

    share = np.where(is_positive, 1 / n_positive, 1 / n_unlabelled)
    parameters = np.zeros(len(chosen) + 1)
    parameters[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        logits = np.bincount(owners, parameters[columns], len(rows)) + parameters[-1]
        found = 1 / (1 + np.exp(-np.clip(logits, -50, 50)))
        as_negative = np.logaddexp(0, logits) * share
        negative_risk = as_negative[~is_positive].sum() - prior * as_negative[is_positive].sum()
        negative = np.where(is_positive, -prior, 1.0) * share * found
        slope = np.where(is_positive, prior, 0.0) * share * (found - 1) + negative if negative_risk >= 0 else -negative
        gradient = np.append(np.bincount(columns, slope[owners], len(chosen)), slope.sum())
        gradient[:-1] += penalty * parameters[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient ** 2 - square)
        parameters -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return WordModel(dict(zip(chosen.tolist(), parameters.tolist())), float(parameters[-1]))


def learn_toxicity(labelled: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                   toxic: str = "toxic") -> WordModel:
    """Fit a model to the rows of ``labelled``, whose ``toxic`` is 1, 0 or null.

    Texts marked 1 are the positive examples; all rows, labels unseen, are the
    unlabelled text.  Labels otherwise serve only to estimate the class prior.
    At most 2,000 positive and 4,000 unlabelled texts are used, chosen by hash;
    tasks turn them into features before they reach the model.
    """
    rows = labelled.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(toxic).alias("toxic"))

    @F.pandas_udf("binary")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordFeatures()
        for texts in batches:
            yield pd.Series([np.array(sorted(words.of(value)), np.int32).tobytes() for value in texts], dtype=object)

    def sample(of: DataFrame, size: int) -> list[np.ndarray]:
        found = bounded_sample(of, size).select("doc_id", features("text").alias("features")).collect()
        return [np.frombuffer(row["features"], np.int32) for row in sorted(found, key=lambda row: (str(row[0]), row[1]))]

    prior = rows.agg(F.avg("toxic")).first()[0] or 0.0
    return fit_positive_unlabelled(sample(rows.where("toxic = 1"), MAX_POSITIVE), sample(rows, MAX_UNLABELLED), prior)


def score_toxicity(docs: DataFrame, model: WordModel, *, doc_id: str = "doc_id", text: str = "text",
                   threshold: float = 0.7) -> DataFrame:
    """Score each whole text from 0 to 1, the likelier toxic the higher.

    One row per input row: ``doc_id``, ``score`` and ``predicted`` (1 from the
    threshold on).  Null and empty texts get the model's score of no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # A broadcast value is loaded once per Python worker, so its remembered words serve all tasks.
        for texts in batches:
            yield pd.Series([shared.value.score(value) for value in texts], dtype="float64")

    scored = docs.select(F.col(doc_id).alias("doc_id"), score(F.col(text)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
