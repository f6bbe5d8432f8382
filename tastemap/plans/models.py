"""Persisted inputs of the modelling jobs: the split table and fitted models.

Fitting ALS is the expensive step, and several jobs need the same model
(the rank-10 model of the train split serves evaluation, serving, named
picks and similar artists).  Models and the split table are therefore
written once under the session's work folder, keyed by the data folder and
the parameters, and read back by every later job in any session that shares
the folder.
"""

from __future__ import annotations

import json
import os

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators.training import AlsParams, factor_tables, fit_implicit_als
from tastemap.plans import common, ledger
from tastemap.plans.common import data_key, stored_splits
from tastemap.session import work_root
from tastemap.sources import tables


class FittedModel:
    """A persisted ALS model with its factor tables."""

    def __init__(self, path: str):
        self.path = path
        self.model = ALSModel.load(os.path.join(path, "model"))
        self.user_factors, self.item_factors = factor_tables(self.model)


def fit_or_load(spark: SparkSession, train: DataFrame, path: str, params: AlsParams,
                id_col: str = "artist_id") -> FittedModel:
    """Fit on ``train`` unless a committed model exists under ``path``; persist it."""
    def build(target: str) -> None:
        model = fit_implicit_als(train, params, item_col=id_col)
        model.write().save(os.path.join(target, "model"))
        spark.createDataFrame([(json.dumps(params.as_dict()),)], "params string") \
            .coalesce(1).write.json(os.path.join(target, "params"))

    return FittedModel(ledger.build_once(spark, path, build))


def train_split_model(spark: SparkSession, data_dir: str, params: AlsParams = AlsParams()
                      ) -> FittedModel:
    """ALS on every train row of the split (uncorrected ids, copies unmerged)."""
    path = os.path.join(work_root(spark), "models",
                        "train-" + data_key(spark, data_dir, scope="train", **params.as_dict()))
    train = stored_splits(spark, data_dir).where(F.col("split") == "train")
    return fit_or_load(spark, train, path, params)


def all_plays_model(spark: SparkSession, data_dir: str, params: AlsParams = AlsParams()
                    ) -> FittedModel:
    """ALS on all alias-corrected plays."""
    path = os.path.join(work_root(spark), "models",
                        "all-" + data_key(
                            spark, data_dir, (tables.PLAY_COUNTS, tables.ALIAS_LINES),
                            scope="all-corrected", **params.as_dict()))
    return fit_or_load(spark, common.corrected_plays(spark, data_dir), path, params)
