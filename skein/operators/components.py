"""Connected components of an undirected graph held as an edge list.

Each round links every vertex's larger neighbours to the smallest vertex next
to it, then its smaller ones, so components shrink to stars around their
smallest member after a number of rounds logarithmic in their size.  A round
is two aggregations and two joins.  The links of a vertex with many of them,
such as the smallest one of a giant component, are dealt to many tasks.  Each
round's links go to the shared checkpoint folder, so a lost executor costs one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.skew import hot_key_salts, salted_join
from skein.session import checkpoint_root

#: Few links are dealt to few tasks, whatever the number of shuffle partitions.
LINKS_PER_TASK = 200_000


def _link_to_smallest(links: DataFrame, larger_only: bool, tasks: int) -> DataFrame:
    """Replace each link ``(a, b)`` by one from ``b`` to the smallest vertex beside ``a``."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    if tasks > 1:
        sizes = links.groupBy("a").agg(F.count("*").alias("n"))
        salts = hot_key_salts(sizes, "a", "n", key_type=links.schema["a"].dataType)
        moved = salted_join(links, smallest.withColumnRenamed("a", "of"), "a", "of", salts, "a", ["b"]).drop("of").coalesce(tasks)
    else:
        moved = links.join(smallest, "a").coalesce(tasks)
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    own = smallest.select("a", F.col("root").alias("b")).coalesce(tasks)
    return moved.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(own).distinct().coalesce(tasks)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex with a link to another one.

    ``edges`` has two columns of one type, in any order and with any repeats;
    ``component`` is the smallest vertex that can be reached.  Vertices linked
    only to themselves and rows with a null end give no row.
    """
    checkpoint_root(edges.sparkSession)
    one, other = edges.columns[:2]
    links = (
        edges.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"))
        .where(F.col(one).isNotNull() & F.col(other).isNotNull() & (F.col(one) != F.col(other)))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state or seen[0] == 0:
            break
        state = seen
        tasks = 1 + seen[0] // LINKS_PER_TASK
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks)
        outward = _link_to_smallest(both, True, tasks)
        if tasks > 1:  # its heavy vertices are counted before it is used
            outward = outward.checkpoint()
        links = _link_to_smallest(outward, False, tasks).checkpoint()
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
