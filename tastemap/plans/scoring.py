"""Scoring, ranking and evaluation with a fixed stand-in factor model.

The stand-in model gives every train user and train artist a small
integer factor (see :data:`tastemap.operators.factors.STANDIN_USER_COEFFICIENTS`),
so scores are exact integers and every step after training -- scoring,
per-user top-X, hits, overlap, serving -- can be checked exactly.  The same
operators run unchanged on trained ALS factors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import evaluation as ev
from tastemap.operators.factors import score_pairs as score_pairs_op
from tastemap.operators.factors import standin_model
from tastemap.operators.normal_equations import solve_side
from tastemap.operators.ranking import top_k_dot
from tastemap.plans import common


def _standin(spark: SparkSession, data_dir: str):
    sp = common.stored_splits(spark, data_dir)
    users, items = standin_model(sp.where(F.col("split") == "train"))
    return sp, users, items


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the distinct validation (user, artist) pairs where both have factors."""
    sp, users, items = _standin(spark, data_dir)
    pairs = ev.heldout_pairs(sp, "validation")
    return score_pairs_op(pairs, users, items).select(
        "user_id", "artist_id", F.col("score").cast("bigint").alias("score"))


STANDIN_CTES = common.SPLITS_CTES + "," + common.ALIAS_MAP_CTES + """,
universe AS (
  SELECT DISTINCT coalesce(m.canonical_id, p.artist_id) AS artist_id
  FROM plays p LEFT JOIN alias_map m ON p.artist_id = m.alias_id),
uf AS (
  SELECT DISTINCT user_id AS id, (user_id * 3 + 1) % 7 - 3 AS f0, (user_id * 5 + 2) % 11 - 5 AS f1,
         (user_id * 7 + 3) % 13 - 6 AS f2
  FROM splits WHERE split = 'train'),
itf AS (
  SELECT DISTINCT artist_id AS id, (artist_id * 11 + 1) % 17 - 8 AS f0,
         (artist_id * 13 + 2) % 19 - 9 AS f1, (artist_id * 17 + 3) % 23 - 11 AS f2
  FROM splits WHERE split = 'train')"""

SCORE_PAIRS_SQL = "WITH" + STANDIN_CTES + """,
pairs AS (SELECT DISTINCT user_id, artist_id FROM splits WHERE split = 'validation')
SELECT p.user_id, p.artist_id, CAST(u.f0 * i.f0 + u.f1 * i.f1 + u.f2 * i.f2 AS BIGINT) AS score
FROM pairs p JOIN uf u ON p.user_id = u.id JOIN itf i ON p.artist_id = i.id"""

# Per-user top-X over unseen universe candidates with a factor (brute force).
TOPX_CTES = STANDIN_CTES + """,
cut AS (SELECT user_id, count(*) AS x FROM splits WHERE split = 'validation' GROUP BY user_id),
train AS (SELECT DISTINCT user_id, artist_id FROM splits WHERE split = 'train'),
cand AS (
  SELECT c.user_id, c.x, i.id AS artist_id,
         CAST(u.f0 * i.f0 + u.f1 * i.f1 + u.f2 * i.f2 AS BIGINT) AS score
  FROM cut c JOIN uf u ON c.user_id = u.id
       CROSS JOIN itf i
  WHERE i.id IN (SELECT artist_id FROM universe)
    AND NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = c.user_id AND t.artist_id = i.id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id) AS position
  FROM cand),
topx AS (SELECT user_id, x, CAST(position AS INTEGER) AS position, artist_id, score
         FROM ranked WHERE position <= x),
held AS (SELECT DISTINCT user_id, artist_id FROM splits WHERE split = 'validation'),
per_user AS (
  SELECT t.user_id, max(t.x) AS x, count(*) AS n_predicted, count(h.artist_id) AS n_hits,
         count(h.artist_id) / count(*) AS overlap
  FROM topx t LEFT JOIN held h ON t.user_id = h.user_id AND t.artist_id = h.artist_id
  GROUP BY t.user_id)"""


def _topx(spark: SparkSession, data_dir: str, heldout: str = "validation"):
    """The evaluation inputs and each user's top X under the stand-in model."""
    sp, users, items = _standin(spark, data_dir)
    prepared = ev.PreparedEvaluation(sp, common.universe(spark, data_dir), heldout)
    return prepared, prepared.top_x(users, items)


def top_x_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each validation user's X best unseen candidates under the stand-in model."""
    _, top = _topx(spark, data_dir)
    return top.select("user_id", "position", "artist_id", F.col("score").cast("bigint").alias("score"))


TOP_X_PER_USER_SQL = "WITH" + TOPX_CTES + """
SELECT user_id, position, artist_id, score FROM topx"""


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-X predictions that the user really played in the validation split."""
    prepared, top = _topx(spark, data_dir)
    return prepared.hits(top)


RECOMMENDATION_HITS_SQL = "WITH" + TOPX_CTES + """
SELECT t.user_id, t.artist_id FROM topx t JOIN held h
  ON t.user_id = h.user_id AND t.artist_id = h.artist_id"""


def user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluated user: X, predictions, hits and the overlap fraction."""
    prepared, top = _topx(spark, data_dir)
    return prepared.overlaps(top)


USER_OVERLAP_SQL = "WITH" + TOPX_CTES + """
SELECT user_id, x, n_predicted, n_hits, overlap FROM per_user"""


def evaluate_model(spark: SparkSession, data_dir: str, heldout: str = "validation"
                   ) -> DataFrame:
    """Mean top-X overlap of the stand-in model on a held-out split."""
    sp, users, items = _standin(spark, data_dir)
    return ev.evaluate(sp, common.universe(spark, data_dir), users, items, heldout)


EVALUATE_MODEL_SQL = "WITH" + TOPX_CTES + """,
hu AS (SELECT DISTINCT user_id FROM splits WHERE split = 'validation')
SELECT (SELECT avg(overlap) FROM per_user) AS mean_overlap,
       (SELECT count(*) FROM per_user) AS n_users,
       (SELECT count(*) FROM hu) - (SELECT count(*) FROM per_user) AS n_skipped"""


def sampled_overlap_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                             seed: int = 7) -> DataFrame:
    """Mean overlap of the stand-in model estimated from a sample of users."""
    sp, users, items = _standin(spark, data_dir)
    universe = common.universe(spark, data_dir)
    est = ev.sampled_estimate(sp, universe, users, items, fraction, seed, "validation")
    return est


def recommend_top_n(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Every train user's n best artists under the stand-in model, played ones included."""
    _, users, items = _standin(spark, data_dir)
    queries = users.withColumnRenamed("id", "user_id").withColumn("k", F.lit(n))
    top = top_k_dot(queries, items, query_id="user_id", target_id="artist_id")
    return top.select("user_id", "position", "artist_id",
                      F.col("score").cast("bigint").alias("score"))


RECOMMEND_TOP_N_SQL = "WITH" + STANDIN_CTES + """,
cand AS (
  SELECT u.id AS user_id, i.id AS artist_id,
         CAST(u.f0 * i.f0 + u.f1 * i.f1 + u.f2 * i.f2 AS BIGINT) AS score
  FROM uf u CROSS JOIN itf i),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id) AS position
  FROM cand)
SELECT user_id, CAST(position AS INTEGER) AS position, artist_id, score FROM ranked WHERE position <= 5"""


def popularity_baseline_overlap(spark: SparkSession, data_dir: str,
                                heldout: str = "validation") -> DataFrame:
    """Top-X overlap of ranking artists by their number of train listeners."""
    sp = common.stored_splits(spark, data_dir)
    users, items = ev.popularity_factors(sp)
    universe = common.universe(spark, data_dir)
    return ev.evaluate(sp, universe, users, items, heldout)


POPULARITY_BASELINE_OVERLAP_SQL = "WITH" + common.SPLITS_CTES + "," + common.ALIAS_MAP_CTES + """,
universe AS (
  SELECT DISTINCT coalesce(m.canonical_id, p.artist_id) AS artist_id
  FROM plays p LEFT JOIN alias_map m ON p.artist_id = m.alias_id),
pop AS (SELECT artist_id, count(DISTINCT user_id) AS score FROM splits WHERE split = 'train'
        GROUP BY artist_id),
tusers AS (SELECT DISTINCT user_id FROM splits WHERE split = 'train'),
cut AS (SELECT user_id, count(*) AS x FROM splits WHERE split = 'validation' GROUP BY user_id),
train AS (SELECT DISTINCT user_id, artist_id FROM splits WHERE split = 'train'),
cand AS (
  SELECT c.user_id, c.x, p.artist_id, p.score
  FROM cut c JOIN tusers USING (user_id) CROSS JOIN pop p
  WHERE p.artist_id IN (SELECT artist_id FROM universe)
    AND NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = c.user_id AND t.artist_id = p.artist_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id) AS position
  FROM cand),
topx AS (SELECT * FROM ranked WHERE position <= x),
held AS (SELECT DISTINCT user_id, artist_id FROM splits WHERE split = 'validation'),
per_user AS (
  SELECT t.user_id, count(h.artist_id) / count(*) AS overlap
  FROM topx t LEFT JOIN held h ON t.user_id = h.user_id AND t.artist_id = h.artist_id
  GROUP BY t.user_id),
hu AS (SELECT DISTINCT user_id FROM splits WHERE split = 'validation')
SELECT (SELECT avg(overlap) FROM per_user) AS mean_overlap,
       (SELECT count(*) FROM per_user) AS n_users,
       (SELECT count(*) FROM hu) - (SELECT count(*) FROM per_user) AS n_skipped"""


def fold_in_user_factors(spark: SparkSession, data_dir: str, alpha: float = 0.01,
                         reg: float = 0.01) -> DataFrame:
    """Factors for validation users absent from training, with artist factors fixed."""
    sp, _, items = _standin(spark, data_dir)
    train_users = (sp.where(F.col("split") == "train").groupBy("user_id")
                   .agg(F.lit(1).alias("_one")).select("user_id"))
    rows = (sp.where(F.col("split") == "validation").join(train_users, "user_id", "left_anti")
            .select("user_id", "artist_id", "play_count"))
    solved = solve_side(rows, items, "user_id", "artist_id", rank=3, alpha=alpha, reg=reg)
    return solved.select(F.col("id").alias("user_id"), "features")


FOLD_IN_USER_FACTORS_SQL = "WITH" + STANDIN_CTES + """,
g AS (SELECT sum(f0 * f0) AS g00, sum(f0 * f1) AS g01, sum(f0 * f2) AS g02, sum(f1 * f1) AS g11,
             sum(f1 * f2) AS g12, sum(f2 * f2) AS g22 FROM itf),
new_users AS (SELECT DISTINCT user_id FROM splits WHERE split = 'validation'
              AND user_id NOT IN (SELECT user_id FROM splits WHERE split = 'train')),
r AS (SELECT s.user_id, CAST(s.play_count AS DOUBLE) AS r, i.f0, i.f1, i.f2
      FROM splits s JOIN new_users USING (user_id) JOIN itf i ON s.artist_id = i.id
      WHERE s.split = 'validation'),
m AS (
  SELECT user_id, count(*) AS n,
         sum(0.01 * r * f0 * f0) AS a00, sum(0.01 * r * f0 * f1) AS a01, sum(0.01 * r * f0 * f2) AS a02,
         sum(0.01 * r * f1 * f1) AS a11, sum(0.01 * r * f1 * f2) AS a12, sum(0.01 * r * f2 * f2) AS a22,
         sum((1 + 0.01 * r) * f0) AS b0, sum((1 + 0.01 * r) * f1) AS b1, sum((1 + 0.01 * r) * f2) AS b2
  FROM r GROUP BY user_id),
sys AS (
  SELECT user_id, a00 + g00 + 0.01 * n AS m00, a01 + g01 AS m01, a02 + g02 AS m02,
         a11 + g11 + 0.01 * n AS m11, a12 + g12 AS m12, a22 + g22 + 0.01 * n AS m22, b0, b1, b2
  FROM m, g),
det AS (
  SELECT *, m00 * (m11 * m22 - m12 * m12) - m01 * (m01 * m22 - m12 * m02)
            + m02 * (m01 * m12 - m11 * m02) AS d FROM sys)
SELECT user_id,
       [(b0 * (m11 * m22 - m12 * m12) - m01 * (b1 * m22 - m12 * b2) + m02 * (b1 * m12 - m11 * b2)) / d,
        (m00 * (b1 * m22 - m12 * b2) - b0 * (m01 * m22 - m12 * m02) + m02 * (m01 * b2 - b1 * m02)) / d,
        (m00 * (m11 * b2 - b1 * m12) - m01 * (m01 * b2 - b1 * m02) + b0 * (m01 * m12 - m11 * m02)) / d]
       AS features
FROM det"""
