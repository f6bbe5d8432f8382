"""Training, tuning, evaluation and serving with implicit ALS."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import catalog as catalog_ops
from tastemap.operators import evaluation as ev
from tastemap.operators.factors import norm
from tastemap.operators.ranking import top_k_dot
from tastemap.operators.training import AlsParams, factors_long
from tastemap.plans import common
from tastemap.plans.common import stored_splits
from tastemap.plans.models import all_plays_model, train_split_model
from tastemap.session import job_dir
from tastemap.sources import tables

SWEEP_RANKS = (2, 10, 20)
CHOSEN_RANK = 10


def train_implicit_als(spark: SparkSession, data_dir: str, rank: int = CHOSEN_RANK,
                       params: AlsParams = AlsParams()) -> DataFrame:
    """Fit ALS on the train split and return both persisted factor tables.

    Like every job here it takes ``params``; large clusters raise its block
    counts, since at most that many tasks solve factors at once.
    """
    fitted = train_split_model(spark, data_dir, replace(params, rank=rank))
    return factors_long(fitted.model)


def _evaluate_fitted(spark: SparkSession, data_dir: str, fitted, heldout: str) -> DataFrame:
    sp = stored_splits(spark, data_dir)
    return ev.evaluate(sp, common.universe(spark, data_dir), fitted.user_factors,
                       fitted.item_factors, heldout)


def _score_settings(spark: SparkSession, data_dir: str, settings: list[AlsParams],
                    heldout: str, parallelism: int) -> list[tuple]:
    """Fit (or load) and evaluate each setting; several run as concurrent jobs.

    The evaluation inputs are prepared once and shared.  Returns one
    (params, mean_overlap, n_users, n_skipped) tuple per setting, in order.
    """
    prepared = ev.PreparedEvaluation(stored_splits(spark, data_dir),
                                     common.universe(spark, data_dir), heldout)

    def run(params: AlsParams) -> tuple:
        fitted = train_split_model(spark, data_dir, params)
        row = prepared.summary(fitted.user_factors, fitted.item_factors).first()
        return params, row["mean_overlap"], row["n_users"], row["n_skipped"]

    if parallelism <= 1:
        return [run(p) for p in settings]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(run, settings))


def rank_sweep_validation(spark: SparkSession, data_dir: str, ranks=SWEEP_RANKS,
                          parallelism: int = 3, params: AlsParams = AlsParams()) -> DataFrame:
    """Validation overlap of one ALS fit per rank, on one shared split.

    Each fitted model stays in the model store for later scoring.
    """
    results = _score_settings(spark, data_dir, [replace(params, rank=r) for r in ranks],
                              "validation", parallelism)
    return spark.createDataFrame(
        [(p.rank, mean, n, skipped) for p, mean, n, skipped in results],
        "rank int, mean_overlap double, n_users bigint, n_skipped bigint")


def final_test_evaluation(spark: SparkSession, data_dir: str, rank: int = CHOSEN_RANK,
                          params: AlsParams = AlsParams()) -> DataFrame:
    """Test-split overlap of the chosen rank, fitted on the train split only."""
    fitted = train_split_model(spark, data_dir, replace(params, rank=rank))
    summary = _evaluate_fitted(spark, data_dir, fitted, "test")
    return summary.select(F.lit(rank).cast("int").alias("rank"), *ev.SUMMARY_COLUMNS)


GRID_RANKS = (2, 10, 20, 40)
GRID_REG_PARAMS = (0.01, 0.1, 1.0)
GRID_ALPHAS = (0.01, 1.0, 40.0)


def als_grid_search(spark: SparkSession, data_dir: str, ranks=GRID_RANKS,
                    reg_params=GRID_REG_PARAMS, alphas=GRID_ALPHAS,
                    parallelism: int = 4, params: AlsParams = AlsParams()) -> DataFrame:
    """Validation overlap over rank x regParam x alpha; flags the best setting.

    Spark's tuners split the data themselves and score only held-out pairs,
    while this metric ranks all unseen items, so the grid is walked here:
    one distributed fit and one distributed evaluation per setting, on one
    split, with a few settings in flight at once.
    """
    settings = [replace(params, rank=r, reg_param=reg, alpha=a)
                for r in ranks for reg in reg_params for a in alphas]
    results = _score_settings(spark, data_dir, settings, "validation", parallelism)
    rows = [(p.rank, float(p.reg_param), float(p.alpha), mean, n, skipped)
            for p, mean, n, skipped in results]
    scored = [r for r in rows if r[3] is not None]
    best = min(scored, key=lambda r: (-r[3], r[0], r[1], r[2])) if scored else None
    data = [(*r, best is not None and r[:3] == best[:3]) for r in rows]
    return spark.createDataFrame(
        data, "rank int, reg_param double, alpha double, mean_overlap double, "
              "n_users bigint, n_skipped bigint, best boolean")


def named_top_n(spark: SparkSession, data_dir: str, fitted, users: DataFrame) -> DataFrame:
    """Top-n artists (played ones included) for ``users: user_id, k``, with names.

    Returns ``user_id, position, artist_id, score, name, name_source``.
    """
    queries = users.join(fitted.user_factors.select(F.col("id").alias("user_id"), "features"),
                         "user_id")
    top = top_k_dot(queries, fitted.item_factors, query_id="user_id", target_id="artist_id")
    return catalog_ops.resolve_names(top, common.names(spark, data_dir),
                                     common.aliases(spark, data_dir))


def recommend_named_for_user(spark: SparkSession, data_dir: str, user_id: int | None = None,
                             n: int = 5, params: AlsParams = AlsParams()) -> DataFrame:
    """Five named picks of the rank-10 model for one listener, as numbered lines.

    Without ``user_id`` the heaviest listener by total plays is served.
    """
    if user_id is None:
        user_id = (common.plays(spark, data_dir).groupBy("user_id")
                   .agg(F.sum("play_count").alias("t"))
                   .orderBy(F.desc("t"), "user_id").first()["user_id"])
    fitted = train_split_model(spark, data_dir, replace(params, rank=CHOSEN_RANK))
    users = spark.createDataFrame([(int(user_id), n)], "user_id bigint, k int")
    named = named_top_n(spark, data_dir, fitted, users)
    return recommendation_report(named)


def recommendation_report(named: DataFrame, label: str = "Artist") -> DataFrame:
    """Numbered report lines ``<label> <position> :<name>``, '(unknown)' for no name."""
    line = F.format_string(f"{label} %d :%s", F.col("position"),
                           F.coalesce(F.col("name"), F.lit("(unknown)")))
    return named.select("user_id", "position", "artist_id", "score", "name", "name_source",
                        line.alias("line"))


def answer_requests(spark: SparkSession, data_dir: str, requests: DataFrame, fitted,
                    default_n: int = 5) -> tuple[DataFrame, DataFrame]:
    """Answers and unanswered requests for a table of recommendation requests.

    Each request id is answered once.  A user's list is ranked once at the
    largest n any of their requests asks for and shared by those requests.
    """
    reqs = (requests.groupBy("request_id")
            .agg(F.first("user_id", ignorenulls=True).alias("user_id"),
                 F.first("n_items", ignorenulls=True).alias("n_items"))
            .withColumn("n", F.coalesce(F.col("n_items"), F.lit(default_n))))
    factors = fitted.user_factors.select(F.col("id").alias("user_id"),
                                         F.lit(True).alias("_has_factor"))
    marked = reqs.join(factors, "user_id", "left")
    reason = (F.when(F.col("user_id").isNull(), F.lit("null_user"))
              .when(F.col("n") <= 0, F.lit("nonpositive_n"))
              .when(F.col("_has_factor").isNull(), F.lit("no_factor")))
    marked = marked.withColumn("reason", reason)
    unanswered = marked.where(F.col("reason").isNotNull()).select(
        "request_id", "user_id", "n_items", "reason")
    servable = marked.where(F.col("reason").isNull())
    per_user = servable.groupBy("user_id").agg(F.max("n").alias("k"))
    named = named_top_n(spark, data_dir, fitted, per_user)
    answers = (servable.select("request_id", "user_id", "n").join(named, "user_id")
               .where(F.col("position") <= F.col("n"))
               .select("request_id", "user_id", "position", "artist_id", "score", "name",
                       "name_source"))
    return answers, unanswered


def serve_rec_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       params: AlsParams = AlsParams()) -> DataFrame:
    """Answer every recommendation request with named top-N picks of the rank-10 model.

    Unanswered requests and their reasons are written beside the answers.
    """
    fitted = train_split_model(spark, data_dir, replace(params, rank=CHOSEN_RANK))
    answers, unanswered = answer_requests(spark, data_dir, tables.rec_requests(spark, data_dir),
                                          fitted)
    out_dir = out_dir or job_dir(spark, "serve_requests")
    unanswered.write.parquet(os.path.join(out_dir, "unanswered"))
    return answers


def recommend_all_users(spark: SparkSession, data_dir: str, n: int = 10,
                        out_dir: str | None = None, params: AlsParams = AlsParams()) -> DataFrame:
    """Ten new artists for every listener from a model of all plays; writes the table."""
    fitted = all_plays_model(spark, data_dir, replace(params, rank=CHOSEN_RANK))
    plays = common.corrected_plays(spark, data_dir)
    played = (plays.groupBy("user_id", "artist_id").agg(F.lit(1).alias("_one"))
              .groupBy("user_id").agg(F.collect_list("artist_id").alias("played")))
    queries = (played.join(fitted.user_factors.select(F.col("id").alias("user_id"), "features"),
                           "user_id")
               .withColumn("k", F.lit(n)))
    top = top_k_dot(queries, fitted.item_factors, query_id="user_id", target_id="artist_id",
                    exclude_col="played")
    out_dir = out_dir or job_dir(spark, "recommend_all_users")
    path = os.path.join(out_dir, "recommendations")
    top.select("user_id", "position", "artist_id", "score").write.parquet(path)
    return spark.read.parquet(path)


def similar_artists_from_factors(spark: SparkSession, data_dir: str, k: int = 10,
                                 params: AlsParams = AlsParams()) -> DataFrame:
    """Each artist's ten nearest other artists by cosine similarity of rank-10 factors."""
    fitted = train_split_model(spark, data_dir, replace(params, rank=CHOSEN_RANK))
    items = fitted.item_factors.withColumn("_norm", norm(F.col("features")))
    unit = items.where(F.col("_norm") > 0).select(
        "id", F.transform("features", lambda v: v.cast("double") / F.col("_norm")).alias("features"))
    queries = unit.select(F.col("id").alias("artist_id"), "features",
                          F.lit(k).alias("k"), F.array(F.col("id")).alias("self"))
    top = top_k_dot(queries, unit, query_id="artist_id", target_id="similar_id",
                    exclude_col="self")
    return top.select("artist_id", "position", "similar_id",
                      F.least(F.greatest(F.col("score"), F.lit(-1.0)), F.lit(1.0))
                      .alias("similarity"))
