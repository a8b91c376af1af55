"""Follower counts and their variants.

The follower count is an in-degree: one partial ``count`` per map task, one
exchange of ``(user, partial)`` pairs, one final sum.  Partial aggregation is
what keeps the celebrity's key cheap -- every task ships one row for it no
matter how many follows it receives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.edges import sample_by_modulus


def follower_counts(edges: DataFrame, modulus: int = 100) -> DataFrame:
    """``(user_id, followers)`` for followed ids divisible by ``modulus``.

    Users nobody follows are absent.  Repeated rows and self-follows count.
    """
    sampled = sample_by_modulus(edges.select("dst"), "dst", modulus)
    return sampled.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))


def follower_counts_grouped(edges: DataFrame, modulus: int = 100) -> DataFrame:
    """The same counts with every row shipped to its key's task before summing.

    This is the group-then-sum strategy with no map-side combine: the
    explicit hash repartition moves each follows row across the exchange,
    and the count then runs inside the target task with no second exchange.
    It exists to compare against ``follower_counts`` under skew (the hot
    followee's rows all land on one task, though the count still streams
    instead of materialising the group); the result is identical.
    """
    sampled = sample_by_modulus(edges.select("dst"), "dst", modulus)
    return (
        sampled.repartition("dst")
        .groupBy(F.col("dst").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("followers"))
    )


def follower_events(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(user_id, w)``: weight 0 per node row and weight 1 per edge target."""
    zero = nodes.select(F.col("id").alias("user_id"), F.lit(0).cast("bigint").alias("w"))
    one = edges.select(F.col("dst").alias("user_id"), F.lit(1).cast("bigint").alias("w"))
    return zero.unionByName(one)


def follower_counts_with_zeros(nodes: DataFrame, edges: DataFrame, modulus: int = 100) -> DataFrame:
    """Follower counts including listed users nobody follows (count 0).

    The union of weighted events keeps followed ids missing from the node
    list, which a left join from the nodes would lose.  The modulus filter
    is applied to both inputs before the union, so it runs map-side.
    """
    events = follower_events(
        sample_by_modulus(nodes.select("id"), "id", modulus),
        sample_by_modulus(edges.select("dst"), "dst", modulus),
    )
    return events.groupBy("user_id").agg(F.sum("w").cast("bigint").alias("followers"))


def follower_counts_sorted(counts: DataFrame) -> DataFrame:
    """Counts in ascending order of ``followers``, ties by ``user_id``: a
    range-partitioned global sort."""
    return counts.orderBy(F.col("followers").asc(), F.col("user_id").asc())


def in_degree_distribution(edges: DataFrame) -> DataFrame:
    """``(followers, users)``: how many followed ids have each follower count."""
    per_user = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("followers"))
    return per_user.groupBy("followers").agg(F.count(F.lit(1)).alias("users"))


def top_followed_users(edges: DataFrame, users: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most followed ids (ties by id) with their handles.

    The top-``n`` is a bounded ``TakeOrderedAndProject``: every task keeps
    its own best ``n``; only those reach the final merge.  The handle lookup
    joins ``n`` rows.
    """
    counts = edges.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))
    top = counts.orderBy(F.col("followers").desc(), F.col("user_id").asc()).limit(n)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.col("followers").desc(), F.col("user_id").asc()))
        .cast("int")
        .alias("position"),
        "user_id",
        "followers",
    )
    handles = users.select("user_id", "handle")
    return ranked.join(handles, "user_id", "left").select("position", "user_id", "followers", "handle")


def approx_distinct_followers(edges: DataFrame, log2_registers: int = 12) -> DataFrame:
    """``(user_id, followers_estimate)`` from a HyperLogLog sketch per followee.

    A sketch is exact for a handful of followers and grows to at most
    ``2 ** log2_registers`` registers, which keeps the error at about 2%
    whatever the follower count.  Sketches merge across tasks.
    """
    return edges.groupBy(F.col("dst").alias("user_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("src", log2_registers)).cast("bigint").alias("followers_estimate")
    )


def approx_follower_quantiles(
    edges: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """``(p, value)``: approximate percentiles of the per-followee counts.

    ``percentile_approx`` keeps a mergeable quantile summary with rank error
    about ``1/accuracy`` of the number of followed ids.
    """
    per_user = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("followers"))
    summary = per_user.agg(
        F.percentile_approx("followers", list(probabilities), accuracy).alias("values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("values").alias("value"))
    return summary.select(F.explode(pairs).alias("q")).select(
        F.col("q.p").alias("p"), F.col("q.value").cast("bigint").alias("value")
    )


def follower_growth_by_month(follows: DataFrame) -> DataFrame:
    """``(user_id, month, new_followers)``: follow rows per followee per calendar
    month of ``followed_at`` (first day of the month); rows without a follow
    time are left out, repeats count."""
    dated = follows.where(F.col("followed_at").isNotNull())
    return dated.groupBy(
        F.col("followee_id").alias("user_id"), F.trunc(F.to_date("followed_at"), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("new_followers"))
