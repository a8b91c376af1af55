"""Directed triangles: listing distinct 3-cycles, counting them under the
three bag semantics found in follower-graph jobs, and estimating the count
from an edge sample.

Core plan (skew-safe, never lists two-hop paths):

1. Collapse the edge bag to pairs with multiplicities; self-loops apart.
2. Build the undirected simple graph with both direction multiplicities
   per unordered pair, and every vertex's undirected degree.
3. Orient each pair from the endpoint of lower ``(degree, id)`` rank to the
   higher one.  A vertex's oriented neighbour list then has at most
   ``sqrt(2m)`` entries, so the wedge self-join on the pivot has no hot key
   -- a celebrity is the highest rank and pivots nothing.
4. Close each wedge with a join on the pair key (unique) and read off the
   0, 1 or 2 directed cycles of the triangle from the direction counts.

Every triangle count is then a closed formula over the distinct cycles
(with the product and sum of their edge multiplicities) plus per-vertex
terms for self-loops and mutual pairs, which are partial aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.skew import hot_key_salts, salted_join, shuffle_partitions
from skein.operators.edges import edge_multiplicities
from skein.operators.paths import two_hop_count


#: Bytes of a link in a hashed copy, and of all links copied to every executor.
LINK_BYTES, MOST_REPLICATED = 100, 64 << 20


def _pairs(mult: DataFrame) -> DataFrame:
    """``(lo, hi, m_lh, m_hl)`` per unordered pair of distinct vertices."""
    simple = mult.where(F.col("src") != F.col("dst"))
    return (
        simple.select(
            F.least("src", "dst").alias("lo"),
            F.greatest("src", "dst").alias("hi"),
            F.when(F.col("src") < F.col("dst"), F.col("m")).otherwise(F.lit(0)).alias("f"),
            F.when(F.col("src") > F.col("dst"), F.col("m")).otherwise(F.lit(0)).alias("b"),
        )
        .groupBy("lo", "hi")
        .agg(F.sum("f").cast("bigint").alias("m_lh"), F.sum("b").cast("bigint").alias("m_hl"))
    )


def _attach_degree(pairs: DataFrame, deg: DataFrame, salts: DataFrame, end: str, alias: str) -> DataFrame:
    """Adds the undirected degree of endpoint ``end``; hot endpoints are salted."""
    degree = deg.select(F.col("v").alias(f"{alias}_v"), F.col("deg").alias(alias))
    return salted_join(pairs, degree, end, f"{alias}_v", salts, "v", spread_by=["lo", "hi"]).drop(
        f"{alias}_v"
    )


def _oriented(pairs: DataFrame) -> DataFrame:
    """``(p, q, m_pq, m_qp)`` with ``p`` of lower ``(degree, id)`` rank than ``q``."""
    ends = pairs.select(F.explode(F.array("lo", "hi")).alias("v"))
    deg = ends.groupBy("v").agg(F.count(F.lit(1)).alias("deg"))
    salts = hot_key_salts(deg, "v", "deg")
    with_deg = _attach_degree(_attach_degree(pairs, deg, salts, "lo", "deg_lo"), deg, salts, "hi", "deg_hi")
    lo_first = (F.col("deg_lo") < F.col("deg_hi")) | (
        (F.col("deg_lo") == F.col("deg_hi")) & (F.col("lo") < F.col("hi"))
    )
    return with_deg.select(
        F.when(lo_first, F.col("lo")).otherwise(F.col("hi")).alias("p"),
        F.when(lo_first, F.col("hi")).otherwise(F.col("lo")).alias("q"),
        F.when(lo_first, F.col("m_lh")).otherwise(F.col("m_hl")).alias("m_pq"),
        F.when(lo_first, F.col("m_hl")).otherwise(F.col("m_lh")).alias("m_qp"),
    )


def _canonical(x: Column, y: Column, z: Column) -> Column:
    """The rotation of cycle ``x -> y -> z -> x`` that starts at its smallest id."""
    return (
        F.when((x < y) & (x < z), F.struct(x.alias("a"), y.alias("b"), z.alias("c")))
        .when(y < z, F.struct(y.alias("a"), z.alias("b"), x.alias("c")))
        .otherwise(F.struct(z.alias("a"), x.alias("b"), y.alias("c")))
    )


def _replicated(links: DataFrame) -> bool:
    """Do the measured rows of ``links`` fit a copy for every executor?"""
    return links.count() * LINK_BYTES <= MOST_REPLICATED


def directed_cycles(edges: DataFrame, replicate: bool = False) -> DataFrame:
    """``(a, b, c, product, total)`` per distinct directed 3-cycle of distinct users.

    ``a`` is the smallest id and the cycle is ``a -> b -> c -> a``.
    ``product`` is the product of the three edges' row multiplicities and
    ``total`` their sum; both serve the bag-semantics counts.  With ``replicate``, a
    graph that is small enough is copied to every executor, and only the first edges are dealt out.
    """
    mult = edge_multiplicities(edges)
    pairs = _pairs(mult)
    copied = F.broadcast if replicate and _replicated(pairs) else lambda links: links
    o = _oriented(pairs)
    o1 = o.select(F.col("p"), F.col("q").alias("q1"), F.col("m_pq").alias("m_p1"), F.col("m_qp").alias("m_1p"))
    o2 = o.select(F.col("p").alias("p2"), F.col("q").alias("q2"), F.col("m_pq").alias("m_p2"), F.col("m_qp").alias("m_2p"))
    wedges = o1.join(copied(o2), (F.col("p") == F.col("p2")) & (F.col("q1") < F.col("q2"))).drop("p2")
    closing = pairs.select(F.col("lo").alias("q1"), F.col("hi").alias("q2"), F.col("m_lh").alias("m_12"), F.col("m_hl").alias("m_21"))
    tri = wedges.join(copied(closing), ["q1", "q2"])
    # p -> q1 -> q2 -> p and p -> q2 -> q1 -> p, each present when all three edges exist.
    one = tri.where((F.col("m_p1") > 0) & (F.col("m_12") > 0) & (F.col("m_2p") > 0)).select(
        _canonical(F.col("p"), F.col("q1"), F.col("q2")).alias("t"),
        (F.col("m_p1") * F.col("m_12") * F.col("m_2p")).alias("product"),
        (F.col("m_p1") + F.col("m_12") + F.col("m_2p")).alias("total"),
    )
    two = tri.where((F.col("m_p2") > 0) & (F.col("m_21") > 0) & (F.col("m_1p") > 0)).select(
        _canonical(F.col("p"), F.col("q2"), F.col("q1")).alias("t"),
        (F.col("m_p2") * F.col("m_21") * F.col("m_1p")).alias("product"),
        (F.col("m_p2") + F.col("m_21") + F.col("m_1p")).alias("total"),
    )
    return one.unionByName(two).select("t.a", "t.b", "t.c", "product", "total")


def triangle_cycles(edges: DataFrame) -> DataFrame:
    """``(a, b, c)``: each distinct directed 3-cycle of three users once, ``a`` smallest."""
    return directed_cycles(edges).select("a", "b", "c")


def triangles_per_user(edges: DataFrame) -> DataFrame:
    """``(user_id, cycles)``: distinct directed 3-cycles each user lies on."""
    cyc = triangle_cycles(edges)
    return (
        cyc.select(F.explode(F.array("a", "b", "c")).alias("user_id"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("cycles"))
    )


def _loop_terms(edges: DataFrame) -> DataFrame:
    """``(v, loop, P, S, K)`` per vertex with a self-loop.

    ``loop`` is the self-loop's row count; over the mutual partners ``u`` of
    ``v``: ``P = sum m(v,u) m(u,v)``, ``S = sum m(v,u) + m(u,v)``,
    ``K`` = their number.
    """
    mult = edge_multiplicities(edges)
    loops = mult.where(F.col("src") == F.col("dst")).select(F.col("src").alias("v"), F.col("m").alias("loop"))
    mutual = _pairs(mult).where((F.col("m_lh") > 0) & (F.col("m_hl") > 0))
    per_vertex = (
        mutual.select(
            F.explode(F.array("lo", "hi")).alias("v"),
            (F.col("m_lh") * F.col("m_hl")).alias("pp"),
            (F.col("m_lh") + F.col("m_hl")).alias("ss"),
        )
        .groupBy("v")
        .agg(F.sum("pp").alias("P"), F.sum("ss").alias("S"), F.count(F.lit(1)).alias("K"))
    )
    return loops.join(per_vertex, "v", "left").select(
        "v",
        "loop",
        F.coalesce("P", F.lit(0)).alias("P"),
        F.coalesce("S", F.lit(0)).alias("S"),
        F.coalesce("K", F.lit(0)).alias("K"),
    )


def _sum0(col: Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def _add_scalars(first: DataFrame, second: DataFrame, name: str) -> DataFrame:
    """One row holding the sum of two one-row ``part`` columns."""
    return first.unionByName(second).agg(_sum0(F.col("part")).alias(name))


def triangle_count_bag(edges: DataFrame, open_paths: bool = False) -> DataFrame:
    """``(triangles)``: triples of edge rows ``x, y, z`` closing ``a->b->c->a``.

    Repeated rows multiply on all three edges and each cycle counts once per
    rotation.  With ``open_paths`` triples whose path returns to its start
    (``a == c``) are left out.  Computed as
    ``3 * sum(product over cycles)`` plus the self-loop terms
    ``sum loop^3 + 3 * sum loop * P`` (or ``2 * sum loop * P`` for open paths).
    """
    cyc = directed_cycles(edges).agg(_sum0(F.col("product")).alias("cyc"))
    loops = _loop_terms(edges)
    if open_paths:
        loop_expr = 2 * F.col("loop") * F.col("P")
    else:
        loop_expr = F.col("loop") * F.col("loop") * F.col("loop") + 3 * F.col("loop") * F.col("P")
    deg = loops.agg(_sum0(loop_expr).alias("part"))
    return _add_scalars(cyc.select((3 * F.col("cyc")).alias("part")), deg, "triangles")


def triangle_count_adjacency(edges: DataFrame) -> DataFrame:
    """``(triangles)``: ``sum over rows (a, b) of |Out(b) & In(a)|`` with neighbour sets.

    Repeats of the first edge count again, repeats of the other two do not;
    ``c`` may equal ``a`` or ``b``.  Distinct-user cycles contribute the sum
    of their three edge multiplicities; self-loops and mutual pairs add
    ``sum loop * (1 + K) + sum [v has a loop] * S``.
    """
    cyc = directed_cycles(edges).agg(_sum0(F.col("total")).alias("cyc"))
    loops = _loop_terms(edges)
    deg = loops.agg(_sum0(F.col("loop") * (1 + F.col("K")) + F.col("S")).alias("part"))
    return _add_scalars(cyc.withColumnRenamed("cyc", "part"), deg, "triangles")


#: Copies of a row that are made in one place.
REPEATS_AT_ONCE = 100_000


def _repeated(rows: DataFrame, times: str) -> DataFrame:
    """Each row ``times`` times, whose count may exceed any array's length; ``times`` goes.

    The multiplicities of a triangle's edges are multiplied, so a few triangles of popular
    users can make most of the result.  Their copies are therefore dealt to all tasks in bounded parts.
    """
    chunk = F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"({times} - 1) div {REPEATS_AT_ONCE}")))
    here = F.least(F.lit(REPEATS_AT_ONCE).cast("bigint"), F.col(times) - F.col("_chunk") * REPEATS_AT_ONCE)
    chunked = rows.where(F.col(times) > 0).withColumn("_chunk", chunk)
    dealt = chunked.repartition(shuffle_partitions(rows.sparkSession), *rows.columns, "_chunk")
    return dealt.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), here))).drop("_chunk", "_copy", times)


def _expanded_cycles(edges: DataFrame, replicate: bool) -> DataFrame:
    """Every rotation of every distinct-user cycle, repeated ``product`` times."""
    cyc = directed_cycles(edges, replicate)
    rotations = F.array(
        F.struct(F.col("a").alias("a"), F.col("b").alias("b"), F.col("c").alias("c")),
        F.struct(F.col("b").alias("a"), F.col("c").alias("b"), F.col("a").alias("c")),
        F.struct(F.col("c").alias("a"), F.col("a").alias("b"), F.col("b").alias("c")),
    )
    return _repeated(cyc.select(F.explode(rotations).alias("t"), "product").select("t.*", "product"), "product")


def _loop_rows(edges: DataFrame, open_paths: bool) -> DataFrame:
    """Triangle rows that use a self-loop.

    For a loop at ``v`` (``l`` rows) and a mutual partner ``u`` with
    ``x = m(v,u)`` and ``y = m(u,v)``: rows ``(v,v,u)``, ``(v,u,v)`` and
    ``(u,v,v)``, each ``l*x*y`` times, and ``(v,v,v)`` ``l^3`` times.  Open
    paths drop the rows that return to their start, ``(v,u,v)`` and
    ``(v,v,v)``.  Users with many mutual partners are salted in the join
    with the loop table.
    """
    mult = edge_multiplicities(edges)
    loops = mult.where(F.col("src") == F.col("dst")).select(F.col("src").alias("lv"), F.col("m").alias("loop"))
    mutual = _pairs(mult).where((F.col("m_lh") > 0) & (F.col("m_hl") > 0))
    around = mutual.select(
        F.col("lo").alias("v"), F.col("hi").alias("u"), F.col("m_lh").alias("x"), F.col("m_hl").alias("y")
    ).unionByName(
        mutual.select(F.col("hi").alias("v"), F.col("lo").alias("u"), F.col("m_hl").alias("x"), F.col("m_lh").alias("y"))
    )
    weights = around.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    salts = hot_key_salts(weights, "v", "n")
    joined = salted_join(around, loops, "v", "lv", salts, "v", spread_by=["u"])
    shapes = [
        F.struct(F.col("v").alias("a"), F.col("v").alias("b"), F.col("u").alias("c")),
        F.struct(F.col("u").alias("a"), F.col("v").alias("b"), F.col("v").alias("c")),
    ]
    if not open_paths:
        shapes.append(F.struct(F.col("v").alias("a"), F.col("u").alias("b"), F.col("v").alias("c")))
    mixed = joined.select(
        F.explode(F.array(*shapes)).alias("t"), (F.col("loop") * F.col("x") * F.col("y")).alias("times")
    )
    rows = mixed
    if not open_paths:
        pure = loops.select(
            F.struct(F.col("lv").alias("a"), F.col("lv").alias("b"), F.col("lv").alias("c")).alias("t"),
            (F.col("loop") * F.col("loop") * F.col("loop")).alias("times"),
        )
        rows = mixed.unionByName(pure)
    return _repeated(rows.select("t.*", "times"), "times")


def close_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """``(a, b, c)`` of each path once for every edge row ``c -> a``.

    There are far more paths than edges, so edges that are few enough are copied to every executor and the paths stay in place.
    """
    close = edges.select(F.col("src").alias("zs"), F.col("dst").alias("zd"))
    close = F.broadcast(close) if _replicated(close) else close
    return paths.join(close, (F.col("c") == F.col("zs")) & (F.col("a") == F.col("zd"))).select("a", "b", "c")


def triangles_listed(edges: DataFrame, open_paths: bool = False, replicate: bool = False) -> DataFrame:
    """``(a, b, c)``: one row per triple of edge rows closing a directed triangle.

    Rows come from the distinct cycles, repeated by the multiplicity of their
    edges, plus those that use self-loops; two-hop paths are never listed.
    With ``open_paths``, ``c`` must differ from ``a``.  ``replicate`` copies small graphs
    to every executor instead of shuffling them.
    """
    return _expanded_cycles(edges, replicate).unionByName(_loop_rows(edges, open_paths))


def triangle_count(edges: DataFrame, open_paths: bool = False) -> DataFrame:
    """``(triangles)``: the number of rows of ``triangles_listed``, by a closed formula."""
    return triangle_count_bag(edges, open_paths)


def path_triangle_stats(edges: DataFrame) -> DataFrame:
    """``(path2, triangles)`` of one edge list in a single row."""
    paths = two_hop_count(edges).select("path2", F.lit(0).cast("bigint").alias("triangles"))
    tris = triangle_count(edges).select(F.lit(0).cast("bigint").alias("path2"), "triangles")
    return paths.unionByName(tris).agg(_sum0(F.col("path2")).alias("path2"), _sum0(F.col("triangles")).alias("triangles"))


def approx_triangle_count(edges: DataFrame, probability: float = 0.5, seed: int = 17) -> DataFrame:
    """Estimated number of distinct directed 3-cycles from an edge sample.

    Each edge of the simple graph is kept with probability ``probability``
    by a hash of the pair and ``seed`` (so a retried task keeps the same
    edges); cycles of the sample are counted exactly with the same plan as
    ``triangle_cycles`` and scaled by ``1/p^3`` (edge sampling, Tsourakakis
    et al., KDD 2009).  ``std_error`` also counts that cycles with a common
    edge survive together: with ``t(e)`` cycles on edge ``e`` the variance is
    ``T (1/p^3 - 1) + (1/p - 1) sum t(e) (t(e) - 1)``, both sums estimated from
    the sample.
    """
    if not 0 < probability <= 1:
        raise ValueError("probability must be in (0, 1]")
    buckets = 1 << 30
    simple = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    keep = F.pmod(F.xxhash64(F.col("src"), F.col("dst"), F.lit(seed)), F.lit(buckets)) < F.lit(int(probability * buckets))
    sample = simple.where(keep)
    p3 = probability**3
    on_edge = (
        directed_cycles(sample)
        .select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")), F.struct(F.col("c").alias("a"), F.col("a").alias("b")))).alias("e"))
        .groupBy("e")
        .agg(F.count("*").alias("t"))
    )
    none = F.lit(None).cast("bigint")
    found = on_edge.agg(_sum0(F.col("t")).alias("ends"), _sum0(F.col("t") * (F.col("t") - 1)).alias("sharing"))
    kept = sample.agg(F.count("*").alias("sampled_edges"))
    stats = (
        found.withColumn("sampled_edges", none)
        .unionByName(kept.select(none.alias("ends"), none.alias("sharing"), "sampled_edges"))
        .agg(F.expr("max(ends) div 3").alias("sampled_cycles"), F.max("sharing").alias("sharing"), F.max("sampled_edges").alias("sampled_edges"))
    )
    estimate = F.col("sampled_cycles") / F.lit(p3)
    variance = estimate * (1 / p3 - 1) + (1 / probability - 1) * F.col("sharing") / probability**5
    return stats.select(
        estimate.alias("estimate"),
        F.sqrt(variance).alias("std_error"),
        F.lit(float(probability)).alias("sample_probability"),
        F.col("sampled_edges").cast("bigint").alias("sampled_edges"),
        F.col("sampled_cycles").cast("bigint").alias("sampled_cycles"),
    )
