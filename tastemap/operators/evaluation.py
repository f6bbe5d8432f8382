"""Top-X overlap evaluation of a factor model on a held-out split.

For each held-out user u:

* X(u) = number of held-out rows of u (copies count);
* C(u) = the item universe minus u's train items, keeping items with a factor;
* P(u) = the min(X(u), |C(u)|) best-scored items of C(u), ties to smaller id;
* overlap(u) = |P(u) ∩ u's distinct held-out items| / |P(u)|.

The model score is the mean overlap over users with a factor and a
non-empty P(u); the other held-out users are counted as skipped.  All users
are ranked in one distributed plan (see :mod:`tastemap.operators.ranking`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.operators.ranking import top_k_dot
from tastemap.operators.splits import TRAIN, VALIDATION, heldout_cutoffs

SUMMARY_COLUMNS = ["mean_overlap", "n_users", "n_skipped"]


def train_item_sets(splits: DataFrame, id_col: str = "artist_id") -> DataFrame:
    """``user_id, train_items``: each user's distinct train items.

    Distinct pairs are formed with partial aggregation before the list is
    built, so the list is bounded by the catalog, not by a user's rows.
    """
    pairs = (splits.where(F.col("split") == TRAIN)
             .groupBy("user_id", id_col).agg(F.lit(1).alias("_one")))
    return pairs.groupBy("user_id").agg(F.collect_list(id_col).alias("train_items"))


def heldout_pairs(splits: DataFrame, heldout: str = VALIDATION,
                  id_col: str = "artist_id") -> DataFrame:
    """Distinct (user, item) pairs of the held-out split."""
    return (splits.where(F.col("split") == heldout)
            .groupBy("user_id", id_col).agg(F.lit(1).alias("_one")).drop("_one"))


def top_x_per_user(splits: DataFrame, universe: DataFrame, user_factors: DataFrame,
                   item_factors: DataFrame, heldout: str = VALIDATION,
                   id_col: str = "artist_id") -> DataFrame:
    """Each evaluated user's X best unseen candidates.

    ``user_id, position, artist_id, score`` for held-out users with a
    factor.  Candidates are universe items with a factor, minus the user's
    train items.
    """
    return PreparedEvaluation(splits, universe, heldout, id_col).top_x(user_factors, item_factors)


def user_overlap(top: DataFrame, splits: DataFrame, heldout: str = VALIDATION,
                 id_col: str = "artist_id") -> DataFrame:
    """``user_id, x, n_predicted, n_hits, overlap`` per ranked user."""
    held = heldout_pairs(splits, heldout, id_col).withColumn("_hit", F.lit(1))
    marked = top.join(held, ["user_id", id_col], "left")
    per_user = marked.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_predicted"),
        F.count("_hit").alias("n_hits"))
    cutoffs = heldout_cutoffs(splits, heldout, id_col).select("user_id", "x")
    return (per_user.join(cutoffs, "user_id")
            .select("user_id", "x", "n_predicted", "n_hits",
                    (F.col("n_hits") / F.col("n_predicted")).alias("overlap")))


def summarize(per_user: DataFrame, splits: DataFrame, heldout: str = VALIDATION) -> DataFrame:
    """One row: ``mean_overlap`` (null if none), ``n_users``, ``n_skipped``.

    Every held-out user is matched with its overlap (if it was ranked) and
    one aggregation counts both groups.
    """
    users = (splits.where(F.col("split") == heldout)
             .groupBy("user_id").agg(F.lit(1).alias("_one")).drop("_one"))
    marked = users.join(per_user.select("user_id", "overlap"), "user_id", "left")
    return marked.agg(F.avg("overlap").alias("mean_overlap"),
                      F.count("overlap").alias("n_users"),
                      F.count_if(F.col("overlap").isNull()).alias("n_skipped"))


def evaluate(splits: DataFrame, universe: DataFrame, user_factors: DataFrame,
             item_factors: DataFrame, heldout: str = VALIDATION,
             id_col: str = "artist_id") -> DataFrame:
    """Mean top-X overlap of a factor model: one summary row."""
    return PreparedEvaluation(splits, universe, heldout, id_col).summary(user_factors, item_factors)


class PreparedEvaluation:
    """The model-independent inputs of an evaluation, from one grouping of the split table.

    ``users`` has one row per held-out user: ``user_id``, ``x``, and the distinct
    ``train_items`` and ``heldout_items``.  Pairs are formed with partial aggregation
    first, so the lists are bounded by the catalog, not by a user's rows.  Users and
    candidates are written to the checkpoint folder, so rank sweeps and grid searches
    score any number of models on them.
    """

    def __init__(self, splits: DataFrame, universe: DataFrame, heldout: str = VALIDATION,
                 id_col: str = "artist_id"):
        self.id_col = id_col
        held, train = F.col("split") == heldout, F.col("split") == TRAIN
        pairs = (splits.where(held | train).groupBy("user_id", id_col)
                 .agg(F.count_if(held).alias("held"), F.max(train).alias("trained")))
        self.users = (pairs.groupBy("user_id")
                      .agg(F.sum("held").alias("x"), F.collect_list(F.when(F.col("trained"), F.col(id_col))).alias("train_items"),
                           F.collect_list(F.when(F.col("held") > 0, F.col(id_col))).alias("heldout_items"))
                      .where("x > 0").checkpoint())
        self.universe = universe.select(F.col(id_col).alias("id")).checkpoint()

    def top_x(self, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
        """Each user's X best unseen candidates: ``user_id, position, artist_id, score``."""
        queries = self.users.join(
            user_factors.select(F.col("id").alias("user_id"), "features"), "user_id")
        targets = item_factors.join(self.universe, "id", "left_semi")
        return top_k_dot(queries, targets, query_id="user_id", target_id=self.id_col,
                         k_col="x", exclude_col="train_items")

    def _hits(self, top: DataFrame) -> DataFrame:
        predicted = top.groupBy("user_id").agg(F.collect_list(self.id_col).alias("predicted"))
        return (self.users.select("user_id", "x", "heldout_items").join(predicted, "user_id")
                .withColumn("hits", F.array_intersect("predicted", "heldout_items")))

    def hits(self, top: DataFrame) -> DataFrame:
        """Predicted items that the user played in the held-out split, once each."""
        return self._hits(top).select("user_id", F.explode("hits").alias(self.id_col))

    def overlaps(self, top: DataFrame) -> DataFrame:
        """``user_id, x, n_predicted, n_hits, overlap`` per ranked user."""
        return (self._hits(top)
                .select("user_id", "x", F.size("predicted").cast("long").alias("n_predicted"),
                        F.size("hits").cast("long").alias("n_hits"))
                .withColumn("overlap", F.col("n_hits") / F.col("n_predicted")))

    def summary(self, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
        """One row: ``mean_overlap`` (null if none), ``n_users``, ``n_skipped``."""
        per_user = self.overlaps(self.top_x(user_factors, item_factors)).select("user_id", "overlap")
        marked = self.users.select("user_id").join(per_user, "user_id", "left")
        return marked.agg(F.avg("overlap").alias("mean_overlap"),
                          F.count("overlap").alias("n_users"),
                          F.count_if(F.col("overlap").isNull()).alias("n_skipped"))


def popularity_factors(splits: DataFrame, id_col: str = "artist_id"
                       ) -> tuple[DataFrame, DataFrame]:
    """A one-dimensional factor model that ranks items by train listeners.

    Every train user gets the factor [1] and every train item the factor
    [distinct train listeners], so a dot product is the item's popularity
    and the same ranking machinery evaluates the non-personal baseline.
    """
    train = splits.where(F.col("split") == TRAIN)
    pairs = train.groupBy(id_col, "user_id").agg(F.lit(1).alias("_one"))
    items = pairs.groupBy(id_col).agg(F.count(F.lit(1)).alias("listeners"))
    item_factors = items.select(F.col(id_col).alias("id"),
                                F.array(F.col("listeners").cast("double")).alias("features"))
    user_factors = (train.groupBy("user_id").agg(F.lit(1).alias("_one"))
                    .select(F.col("user_id").alias("id"),
                            F.array(F.lit(1.0)).alias("features")))
    return user_factors, item_factors


def sampled_users(users: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Independent Bernoulli sample of users, reproducible from the seed."""
    u = F.abs(F.xxhash64(F.lit(seed), F.col("user_id"))) % F.lit(1_000_000_007)
    return users.where(u < F.lit(int(fraction * 1_000_000_007)))


def sampled_estimate(splits: DataFrame, universe: DataFrame, user_factors: DataFrame,
                     item_factors: DataFrame, fraction: float = 0.1, seed: int = 7,
                     heldout: str = VALIDATION, id_col: str = "artist_id") -> DataFrame:
    """Mean overlap over a random sample of users, with its standard error.

    Only sampled users are ranked, so the cost falls with the fraction.
    ``std_error`` is the sample standard deviation over sqrt(n_sampled).
    """
    sample_factors = sampled_users(user_factors.withColumnRenamed("id", "user_id"),
                                   fraction, seed).withColumnRenamed("user_id", "id")
    prepared = PreparedEvaluation(splits, universe, heldout, id_col)
    per_user = prepared.overlaps(prepared.top_x(sample_factors, item_factors))
    return per_user.agg(F.avg("overlap").alias("mean_overlap_est"),
                        F.count(F.lit(1)).alias("n_sampled"),
                        (F.stddev_samp("overlap") / F.sqrt(F.count(F.lit(1)))).alias("std_error"))
