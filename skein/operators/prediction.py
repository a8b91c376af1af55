"""Who will follow whom next: a model of past follows, tested on later ones.

The rows to score are the pairs that appeared from some date on and, for each,
a pair that never did: the same follower with the next user id they do not
follow.  The model learns from the same kind of rows one year earlier, so all
it sees is older than the date.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.skew import hot_key_salts, salted_join
from skein.session import checkpoint_root

FEATURES = ["followers", "follows", "activity", "follows_back"]
LEARNING_PERIOD = dt.timedelta(days=365)
#: Strength of the pull of all weights but the first towards 0, and steps of the fit at most.
PENALTY, MOST_STEPS = 0.001, 25


def dated_pairs(follows: DataFrame) -> DataFrame:
    """``(src, dst, since)``: each pair of different users with its earliest known date."""
    pairs = follows.where("follower_id <> followee_id").groupBy(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))
    return pairs.agg(F.min("followed_at").alias("since"))


def _from(date: dt.datetime) -> Column:
    """Whether a pair is dated at or after ``date``, a UTC time; undated pairs are older."""
    return F.coalesce(F.col("since") >= F.lit(date.isoformat(" ")).cast("timestamp_ntz"), F.lit(False))


def _numbered(ids: DataFrame) -> DataFrame:
    """``(id, place)``: places 1, 2, ... in the order of the distinct ids, counted range by range."""
    ranges = ids.repartitionByRange("id").select("id", F.spark_partition_id().alias("part")).checkpoint()
    sizes = ranges.groupBy("part").agg(F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy("id"))
    return ranges.join(F.broadcast(before), "part").select("id", place.alias("place"))


def labelled_pairs(pairs: DataFrame, date: dt.datetime) -> DataFrame:
    """``(src, dst, label)``: pairs from ``date`` on, and for each the follower's next user never followed.

    The next user is the smallest id above the followee that is neither the
    follower nor followed by them at any time; without one there is no second row.
    """
    places = _numbered(pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()).checkpoint()
    known = pairs.select("src", "dst", _from(date).alias("new"))
    known = known.unionByName(known.select("src", F.col("src").alias("dst"), F.lit(False).alias("new")).distinct())
    followers = known.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("n"))
    placed = salted_join(known, places, "dst", "id", hot_key_salts(followers, "id", "n"), "id", spread_by=["src"])
    # Followees at consecutive places form a run; the place after it is free.
    run = F.col("place") - F.row_number().over(Window.partitionBy("src").orderBy("place"))
    runs = placed.withColumn("run", run).groupBy("src", "run").agg(F.max("place").alias("last"), F.bool_or("new").alias("new"))
    free = runs.where("new").select("src", (F.col("last") + 1).alias("place")).join(places, "place")
    later = pairs.where(_from(date)).select("src", "dst", F.lit(1).alias("label"))
    return later.unionByName(free.select("src", F.col("id").alias("dst"), F.lit(0).alias("label")))


def _described(rows: DataFrame, past: DataFrame) -> DataFrame:
    """Adds the features of each pair, all counted in ``past``."""
    followers = past.groupBy("dst").agg(F.log1p(F.count("*")).alias("followers"))
    follows = past.groupBy(F.col("src").alias("dst")).agg(F.log1p(F.count("*")).alias("follows"))
    activity = past.groupBy("src").agg(F.log1p(F.count("*")).alias("activity"))
    back = past.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1.0).alias("follows_back"))
    full = rows.join(followers, "dst", "left").join(follows, "dst", "left").join(activity, "src", "left").join(back, ["src", "dst"], "left")
    return full.fillna(0.0, FEATURES)


def chance(weights: np.ndarray) -> Column:
    """The probability of a follow by the logistic model with these weights, the first of which stands alone."""
    total = F.lit(float(weights[0]))
    for weight, name in zip(weights[1:].tolist(), FEATURES, strict=True):
        total = total + F.lit(weight) * F.col(name)
    return 1 / (1 + F.exp(-total))


def fitted_weights(lessons: DataFrame) -> np.ndarray:
    """Weights of the logistic model of ``label`` on ``FEATURES``, by Newton's method; each step is one aggregation to a row of sums."""
    inputs = [F.lit(1.0), *map(F.col, FEATURES)]
    n = len(inputs)
    pull = PENALTY * np.diag([0.0] + [1.0] * (n - 1))
    weights = np.zeros(n)
    for _ in range(MOST_STEPS):
        p = chance(weights)
        slopes = [F.avg((F.col("label") - p) * x) for x in inputs]
        curves = [F.avg(p * (1 - p) * x * y) for x in inputs for y in inputs]
        sums = np.array(lessons.agg(*(c.alias(f"s{i}") for i, c in enumerate(slopes + curves))).first(), dtype=float)
        step = np.linalg.solve(sums[n:].reshape(n, n) + pull + 1e-9 * np.eye(n), sums[:n] - pull @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def predicted_follows(follows: DataFrame, date: dt.datetime) -> DataFrame:
    """``(follower_id, followee_id, label, score)`` for the pairs of ``labelled_pairs``.

    The score is the model's probability of a follow.  Where no older pair is
    dated within the year before, there is nothing to learn, and it is 0.5.
    """
    checkpoint_root(follows.sparkSession)
    pairs = dated_pairs(follows).checkpoint()
    old = pairs.where(~_from(date))
    lessons = labelled_pairs(old, date - LEARNING_PERIOD)
    rows = labelled_pairs(pairs, date)
    names = [F.col("src").alias("follower_id"), F.col("dst").alias("followee_id"), "label"]
    if lessons.select("label").distinct().count() < 2:
        return rows.select(*names, F.lit(0.5).alias("score"))
    weights = fitted_weights(_described(lessons, old.where(~_from(date - LEARNING_PERIOD))).checkpoint())
    return _described(rows, old).select(*names, chance(weights).alias("score"))
