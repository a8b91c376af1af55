"""Chain graphs laid over existing account ids, the PageRank test input.

``k`` chains of ``k`` pages: page ``u_i`` (the i-th smallest positive user
id) links to ``u_{i+1}``, and every ``k``-th page ends its chain with a link
to the dummy sink 0.  Only the first ``k*k`` ids are needed, so the plan is a
bounded top-``k*k`` (``TakeOrderedAndProject``) followed by window functions
over at most ``k*k`` rows -- the input table is never sorted whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SINK = 0


def chain_pages(users: DataFrame, k: int) -> DataFrame:
    """``(i, id, k)`` for the first pages: ``k`` is lowered to ``floor(sqrt(n))``
    when fewer than ``k*k`` distinct positive user ids exist."""
    if k < 1:
        raise ValueError("k must be positive")
    first = (
        users.select(F.col("user_id").alias("id"))
        .where(F.col("id") > 0)
        .distinct()
        .orderBy("id")
        .limit(k * k)
    )
    whole = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = Window.orderBy("id")
    numbered = first.select(
        "id",
        F.row_number().over(ordered).alias("i"),
        F.count(F.lit(1)).over(whole).alias("n"),
    )
    side = F.least(F.lit(k), F.floor(F.sqrt(F.col("n").cast("double"))).cast("int"))
    return numbered.withColumn("k", side).where(F.col("i") <= F.col("k") * F.col("k"))


def chain_graph(users: DataFrame, k: int = 100) -> DataFrame:
    """``(src, dst)``: one link per page, chain ends pointing at the sink."""
    pages = chain_pages(users, k)
    nxt = F.lead("id").over(Window.orderBy("i"))
    return pages.select(
        F.col("id").alias("src"),
        F.when(F.col("i") % F.col("k") == 0, F.lit(SINK).cast("bigint")).otherwise(nxt).alias("dst"),
    )


def chain_rank_state(users: DataFrame, k: int = 3) -> DataFrame:
    """``(id, dst, rank)``: the chain graph with rank ``1/k^2`` plus the sink row."""
    pages = chain_pages(users, k)
    nxt = F.lead("id").over(Window.orderBy("i"))
    links = pages.select(
        F.col("id"),
        F.when(F.col("i") % F.col("k") == 0, F.lit(SINK).cast("bigint")).otherwise(nxt).alias("dst"),
        (F.lit(1.0) / (F.col("k") * F.col("k"))).alias("rank"),
    )
    sink = links.sparkSession.range(1).select(
        F.lit(SINK).cast("bigint").alias("id"),
        F.lit(SINK).cast("bigint").alias("dst"),
        F.lit(0.0).alias("rank"),
    )
    return sink.unionByName(links)


def chain_state_lines(users: DataFrame, k: int = 3) -> DataFrame:
    """``(line)`` of the initial state file in file order: the sink line
    ``0 0 0`` first, then one ``page toPage rank`` line per page, the rank
    printed as the shortest decimal that reads back as the same double."""
    pages = chain_pages(users, k)
    nxt = F.lead("id").over(Window.orderBy("i"))
    body = pages.select(
        F.col("i"),
        F.concat_ws(
            " ",
            F.col("id").cast("string"),
            F.when(F.col("i") % F.col("k") == 0, F.lit(SINK).cast("bigint")).otherwise(nxt).cast("string"),
            (F.lit(1.0) / (F.col("k") * F.col("k"))).cast("string"),
        ).alias("line"),
    )
    head = users.sparkSession.range(1).select(F.lit(0).alias("i"), F.lit("0 0 0").alias("line"))
    return head.unionByName(body).orderBy("i").select("line")
