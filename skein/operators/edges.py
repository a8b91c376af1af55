"""Edge-list operators: sampling, subgraphs, reversal, the simple graph,
degrees, neighbour sets and integrity checks.

All inputs are DataFrames; an edge list has columns ``src`` and ``dst``
(follower and followee).  Aggregations are written so Spark does partial
aggregation before every exchange, which keeps hot followees cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_modulus(df: DataFrame, col: str, modulus: int = 100) -> DataFrame:
    """Rows whose ``col`` is divisible by ``modulus`` (negative ids too).

    Sampling on the followed id keeps every per-followee count exact.
    """
    if modulus == 0:
        raise ValueError("modulus must be non-zero")
    return df.where(F.col(col) % modulus == 0)


def induced_subgraph(edges: DataFrame, max_id: int, inclusive: bool = True) -> DataFrame:
    """Edges with both ends at or under ``max_id`` (strictly under when not
    ``inclusive``).  A plain range filter, so it reaches the Parquet scan."""
    if inclusive:
        return edges.where((F.col("src") <= max_id) & (F.col("dst") <= max_id))
    return edges.where((F.col("src") < max_id) & (F.col("dst") < max_id))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Every edge flipped, so it is keyed by the followed user."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def edge_multiplicities(edges: DataFrame) -> DataFrame:
    """``(src, dst, m)``: each distinct pair with its number of rows."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """The simple directed graph: each pair once, self-loops removed."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def follows_dedup(follows: DataFrame) -> DataFrame:
    """Rows delivered twice collapse to one; rows differing in any column stay.

    ``distinct`` compares nulls as equal, which is what a replayed delivery
    needs.
    """
    return follows.distinct()


def mutual_pairs(simple: DataFrame) -> DataFrame:
    """``(user_a, user_b)``, ``user_a < user_b``, for pairs that follow each other.

    The join key is the pair itself, which is unique in the simple graph,
    so no key is hot however skewed the degrees are.
    """
    fwd = simple.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("user_a"), F.col("dst").alias("user_b")
    )
    back = simple.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("user_a"), F.col("src").alias("user_b")
    )
    return fwd.join(back, ["user_a", "user_b"], "left_semi")


def mutual_follows(edges: DataFrame) -> DataFrame:
    return mutual_pairs(distinct_edges(edges))


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree, out_degree)`` in one shuffle.

    Each edge is expanded into an out-event for its source and an in-event
    for its target; one grouping with partial aggregation counts both.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).alias("is_in")),
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("is_in")),
            )
        ).alias("e")
    ).select("e.id", "e.is_in")
    return ends.groupBy("id").agg(
        F.sum("is_in").cast("bigint").alias("in_degree"),
        F.sum(1 - F.col("is_in")).cast("bigint").alias("out_degree"),
    )


def adjacency(edges: DataFrame, distinct: bool = True) -> DataFrame:
    """``(src, nbrs)``: followees of each follower, ascending.

    With ``distinct`` repeats are dropped (a neighbour set); otherwise every
    row's followee is kept (PageRank's out-link list).  The set form first
    deduplicates pairs in a partially aggregated shuffle so the per-user
    collection only sees distinct values.
    """
    if distinct:
        pairs = edges.select("src", "dst").distinct()
        return pairs.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("nbrs"))
    return edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("nbrs"))


def dangling_references(follows: DataFrame, users: DataFrame) -> DataFrame:
    """Ids used in follows but missing from the user list, with per-side use counts."""
    uses = degrees(
        follows.select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))
    )
    known = users.select(F.col("user_id").alias("id"))
    return uses.join(known, "id", "left_anti").select(
        F.col("id").alias("user_id"),
        F.col("out_degree").alias("as_follower"),
        F.col("in_degree").alias("as_followee"),
    )


def late_follows(follows: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Rows ingested more than ``max_delay_hours`` after the follow happened."""
    delay = F.timestamp_diff("SECOND", F.col("followed_at"), F.col("ingested_at"))
    late = F.col("ingested_at") > F.col("followed_at") + F.make_dt_interval(hours=F.lit(max_delay_hours))
    return follows.where(F.col("followed_at").isNotNull() & late).select(
        "follower_id", "followee_id", "followed_at", "ingested_at", delay.cast("bigint").alias("delay_seconds")
    )


def user_follow_summary(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Per listed account: distinct other users following it and followed by it."""
    simple = distinct_edges(edges)
    deg = degrees(simple)
    return (
        users.select("user_id", "handle")
        .join(deg, users["user_id"] == deg["id"], "left")
        .select(
            "user_id",
            "handle",
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("followers"),
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("following"),
        )
    )


def follow_reciprocity(edges: DataFrame) -> DataFrame:
    """``(user_id, following, mutual, reciprocity)`` per user who follows someone.

    Over the simple graph: ``following`` distinct followees, ``mutual`` of
    them follow back, ``reciprocity = mutual / following``.  Mutual pairs
    come from a join on the (unique) pair key and both counts are partial
    aggregations, so a user with a huge followee list costs one partial row
    per task.
    """
    simple = distinct_edges(edges)
    back = simple.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("is_mutual"))
    marked = simple.join(back, ["src", "dst"], "left")
    return (
        marked.groupBy(F.col("src").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("following"),
            F.count("is_mutual").alias("mutual"),
        )
        .select("user_id", "following", "mutual", (F.col("mutual") / F.col("following")).alias("reciprocity"))
    )
