"""Degrees of separation: how many pairs of users lie within a few hops.

Listing who reaches whom would take a row per pair.  Instead sampled users are
followed: every user holds one bit for each sampled user that reaches them, and each
hop merges the bits of those who follow them.  Users are sampled from groups that
can reach about equally many others, so few of them tell the number for all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.skew import PlacedLinks, hot_key_salts, running_total, salted_join
from skein.operators.edges import distinct_edges
from skein.session import checkpoint_root

#: Users are drawn from so many groups, and so many of each: the bits of one number.
GROUPS, DRAWN = 16, 64


def _grouped_users(links: DataFrame) -> DataFrame:
    """``(id, group)`` of all users who follow someone, ordered by their paths of one and two hops.

    A group holds a share of the users and of these paths that add up to the same for
    all groups, so the few users with very many paths are told apart from the rest.
    """
    followed = links.groupBy(F.col("src").alias("of")).agg(F.count("*").alias("further"))
    followers = links.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("n"))
    ways = salted_join(links, followed, "dst", "of", hot_key_salts(followers, "id", "n"), "id", ["src"], "left")
    users = ways.groupBy(F.col("src").alias("id")).agg(F.sum(1 + F.coalesce("further", F.lit(0))).alias("paths")).checkpoint()
    n, total = users.agg(F.count("*"), F.sum("paths")).first()
    shares = users.withColumn("share", F.lit(0.5 / n) + F.col("paths") * F.lit(0.5 / total)).withColumn("all", F.lit(0))
    up_to = running_total(shares, "all", ["paths", "id"], "share", "up_to")
    return up_to.select("id", F.least(F.floor((F.col("up_to") - F.col("share") / 2) * GROUPS), F.lit(GROUPS - 1)).cast("int").alias("group"))


def degrees_of_separation(edges: DataFrame, most_hops: int = 6) -> DataFrame:
    """``(hops, pairs)``: ordered pairs of different users at most ``hops`` apart, for 1 to ``most_hops``.

    The first row is exact, the others are estimates that never fall.  They are exact
    too if no group has more users than are drawn.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = PlacedLinks.of(distinct_edges(edges).select("src", "dst"))
    pairs = [float(links.rows.count())]
    if not pairs[0]:
        return spark.createDataFrame([(hop, 0.0) for hop in range(1, most_hops + 1)], "hops int, pairs double")
    users = _grouped_users(links.rows.select("src", "dst")).checkpoint()
    sizes = dict(users.groupBy("group").count().collect())
    nth = F.row_number().over(Window.partitionBy("group").orderBy(F.xxhash64("id"), "id"))
    drawn = users.withColumn("nth", nth).where(F.col("nth") <= DRAWN)
    bits = [F.when(F.col("group") == g, F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("nth") - 1)).otherwise(F.lit(0)).alias(f"near_{g}") for g in range(GROUPS)]
    reached_by = drawn.select("id", *bits).checkpoint()
    merged = [F.bit_or(f"near_{g}").alias(f"near_{g}") for g in range(GROUPS)]
    for hop in range(1, most_hops + 1):
        heard = links.with_values(reached_by).drop("src").withColumnRenamed("dst", "id")
        reached_by = reached_by.unionByName(heard).groupBy("id").agg(*merged).checkpoint()
        if hop > 1:
            found = reached_by.agg(*(F.sum(F.bit_count(f"near_{g}")) for g in range(GROUPS))).first()
            # Each drawn user stands for others of their group, and reaches themselves.
            ours = {g: min(n, DRAWN) for g, n in sizes.items()}
            pairs.append(max(pairs[-1], sum((found[g] - ours[g]) * n / ours[g] for g, n in sizes.items())))
    return spark.createDataFrame(list(enumerate(pairs, 1)), "hops int, pairs double")
