"""PageRank with dangling mass spread evenly.

With ``N`` pages, damping ``d`` and ``D`` the rank held by pages without
out-links, one iteration is::

    in(v)  = sum of r(u) / outdeg(u) over links u -> v
    r'(v)  = (1 - d) / N + d * (in(v) + D / N)

Plan per iteration: the link table ``(src, dst, w = m / outdeg(src))`` is
built once, hash-partitioned by ``src`` and checkpointed with that
partitioning, so the contribution join moves ranks to the links and leaves
the links where they are.  Contributions are summed
by ``dst`` with partial aggregation (a hot followee ships one partial per
task).  Sources with a hot share of the links are salted.  Each iteration's
ranks are written with a reliable checkpoint into the session's checkpoint
folder, so the loop keeps a constant-size plan and survives executor loss.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.skew import SALT, PlacedLinks, copied_rows, hot_key_salts, shuffle_partitions, spread_rows
from skein.session import checkpoint_root

DAMPING = 0.85


class RankGraph:
    """Pages, start ranks and weighted links ready for iteration."""

    def __init__(self, pages: DataFrame, links: PlacedLinks, n_pages: int):
        self.pages = pages  # (id, dangling, rank)
        self.links = links  # (src, dst, w)
        self.n_pages = n_pages


def prepare(
    pages: DataFrame,
    links: DataFrame,
    partitions: int | None = None,
) -> RankGraph:
    """Weights links, marks dangling pages and fixes the partitioning.

    ``pages`` is ``(id, rank)`` with the start rank of every page; ``links``
    is ``(src, dst)``, one row per link (repeats raise the weight).  Links
    must join pages on both ends.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    parts = partitions or shuffle_partitions(spark)
    mult = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    outdeg = mult.groupBy(F.col("src").alias("id")).agg(F.sum("m").alias("outdeg"), F.count("*").alias("n")).checkpoint(eager=True)
    salts = hot_key_salts(outdeg, "id", "n", parts)
    weighted = spread_rows(mult, "src", "dst", salts).join(
        copied_rows(outdeg.select("id", "outdeg"), salts).withColumnRenamed("id", "src"), ["src", SALT]
    )
    placed = PlacedLinks(weighted.select("src", SALT, "dst", (F.col("m") / F.col("outdeg")).alias("w")), salts, parts)
    marked = (
        pages.join(outdeg, "id", "left")
        .select("id", F.col("outdeg").isNull().alias("dangling"), F.col("rank").cast("double").alias("rank"))
        .repartition(parts, "id")
        .checkpoint(eager=True)
    )
    n = marked.count()
    return RankGraph(marked, placed, n)


def _received(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """``(id, mass)`` for pages with at least one in-link."""
    sent = graph.links.with_values(ranks.select("id", "rank")).select("dst", (F.col("rank") * F.col("w")).alias("part"))
    return sent.groupBy(F.col("dst").alias("id")).agg(F.sum("part").alias("mass"))


def contributions(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """``(id, mass)``: rank received along links; 0.0 for pages with no in-link."""
    return (
        ranks.select("id")
        .join(_received(graph, ranks), "id", "left")
        .select("id", F.coalesce(F.col("mass"), F.lit(0.0)).alias("mass"))
    )


def dangling_total(ranks: DataFrame) -> float:
    """Rank held by dangling pages (one small aggregation job)."""
    return ranks.where(F.col("dangling")).agg(F.sum("rank")).first()[0] or 0.0


def step(graph: RankGraph, ranks: DataFrame, damping: float = DAMPING, seed: int | None = None) -> DataFrame:
    """One damped update as a lazy plan: ``(id, dangling, rank, prev)``.

    ``D`` is a scalar subquery over the previous ranks, so an iteration is a
    single job; ``prev`` keeps the old rank for convergence tests.  Restarts
    and dangling mass go to all pages evenly, or to ``seed`` alone.
    """
    share = F.lit(1.0 / graph.n_pages if graph.n_pages else 0.0) if seed is None else (F.col("id") == seed).cast("double")
    mass_d = F.coalesce(ranks.where(F.col("dangling")).agg(F.sum("rank")).scalar(), F.lit(0.0))
    received = _received(graph, ranks)
    mass = F.coalesce(F.col("mass"), F.lit(0.0))
    return ranks.select("id", "dangling", F.col("rank").alias("prev")).join(received, "id", "left").select(
        "id",
        "dangling",
        (F.lit(1.0 - damping) * share + F.lit(damping) * (mass + mass_d * share)).alias("rank"),
        "prev",
    )


def iterate(
    graph: RankGraph,
    iterations: int = 10,
    damping: float = DAMPING,
    tolerance: float | None = None,
    on_iteration: Callable[[int, DataFrame], None] | None = None,
    start: DataFrame | None = None,
    first_iteration: int = 1,
    seed: int | None = None,
) -> tuple[DataFrame, float, int]:
    """Runs up to ``iterations`` steps; returns ``(ranks, last D, steps done)``.

    With ``tolerance``, stops after the first step whose L1 change is below
    it.  ``on_iteration(i, ranks)`` sees each checkpointed result.  The
    returned ``D`` is the dangling mass the last step used.
    """
    ranks = start if start is not None else graph.pages
    last_d = 0.0
    done = 0
    for i in range(first_iteration, first_iteration + iterations):
        if i == first_iteration + iterations - 1:
            last_d = dangling_total(ranks)
        new = step(graph, ranks, damping, seed).checkpoint(eager=True)
        done += 1
        if on_iteration is not None:
            on_iteration(i, new.drop("prev"))
        ranks = new.drop("prev")
        if tolerance is not None:
            change = new.agg(F.sum(F.abs(F.col("rank") - F.col("prev")))).first()[0] or 0.0
            if change < tolerance:
                break
    return ranks, last_d, done


def graph_from_edges(edges: DataFrame, sink_id: int | None = None) -> RankGraph:
    """Pages are all ids of ``edges`` (minus the sink); start rank ``1/N``.

    With ``sink_id``, links into the sink are dropped, so pages whose only
    links go there become dangling, and the sink is no page.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    links = edges.select("src", "dst")
    if sink_id is not None:
        ends = ends.where(F.col("id") != sink_id)
        links = links.where((F.col("dst") != sink_id) & (F.col("src") != sink_id))
    ids = ends.distinct()
    n = ids.count()
    pages = ids.select("id", F.lit(1.0 / n if n else 0.0).alias("rank"))
    return prepare(pages, links)


def with_sink(ranks: DataFrame, edges: DataFrame, sink_id: int | None) -> DataFrame:
    """Adds the sink with rank 0.0 when it occurs in the edges."""
    out = ranks.select("id", "rank")
    if sink_id is None:
        return out
    seen = edges.where((F.col("src") == sink_id) | (F.col("dst") == sink_id)).limit(1)
    sink = seen.select(F.lit(sink_id).cast("bigint").alias("id"), F.lit(0.0).alias("rank"))
    return out.unionByName(sink)


def pagerank(
    edges: DataFrame, iterations: int = 10, damping: float = DAMPING, sink_id: int | None = None
) -> DataFrame:
    """``(id, rank)`` after a fixed number of iterations, no convergence test."""
    graph = graph_from_edges(edges, sink_id)
    ranks, _, _ = iterate(graph, iterations, damping)
    return with_sink(ranks, edges, sink_id)


def pagerank_with_mass(
    edges: DataFrame, iterations: int = 10, damping: float = DAMPING, sink_id: int | None = None
) -> tuple[DataFrame, float]:
    """``pagerank`` plus the dangling mass used by the last iteration."""
    graph = graph_from_edges(edges, sink_id)
    ranks, last_d, _ = iterate(graph, iterations, damping)
    return with_sink(ranks, edges, sink_id), last_d


def pagerank_until_converged(
    edges: DataFrame, tolerance: float = 1e-9, max_iterations: int = 100, damping: float = DAMPING
) -> DataFrame:
    """``(id, rank)`` iterated until the L1 change of a step is below ``tolerance``."""
    graph = graph_from_edges(edges)
    ranks, _, _ = iterate(graph, max_iterations, damping, tolerance=tolerance)
    return ranks.select("id", "rank")


def personalized_pagerank(
    edges: DataFrame, seed: int | None = None, iterations: int = 10, damping: float = DAMPING
) -> DataFrame:
    """``(id, rank)``: how close every user is to ``seed``, by default the smallest source.

    All rank starts at the seed, and restarts and dangling mass return there;
    users out of its reach have rank 0.  A seed without any edge is an error.
    """
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    if seed is None:
        seed = edges.agg(F.min("src")).first()[0]
        if seed is None:
            return ids.select("id", F.lit(0.0).alias("rank"))
    elif ids.where(F.col("id") == seed).isEmpty():
        raise ValueError(f"user {seed} has no edge")
    graph = prepare(ids.select("id", (F.col("id") == seed).cast("double").alias("rank")), edges.select("src", "dst"))
    ranks, _, _ = iterate(graph, iterations, damping, seed=seed)
    return ranks.select("id", "rank")


def pagerank_over(pages: DataFrame, edges: DataFrame, iterations: int = 10, damping: float = DAMPING) -> DataFrame:
    """``(id, rank)`` for the given distinct ``(id)``, which may include pages without any link."""
    n = pages.count()
    graph = prepare(pages.select("id", F.lit(1.0 / n if n else 0.0).alias("rank")), edges.select("src", "dst"))
    ranks, _, _ = iterate(graph, iterations, damping)
    return ranks.select("id", "rank")


def rank_contributions(edges: DataFrame) -> DataFrame:
    """``(id, mass)`` received in the first step from uniform ranks."""
    graph = graph_from_edges(edges)
    return contributions(graph, graph.pages)


def dangling_mass(edges: DataFrame) -> DataFrame:
    """``(mass)``: rank of pages with no out-link at the uniform start."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    sources = edges.select(F.col("src").alias("id")).distinct()
    dangling = ends.join(sources, "id", "left_anti")
    n_all = ends.agg(F.count(F.lit(1)).alias("n"))
    n_dangling = dangling.agg(F.count(F.lit(1)).alias("k"))
    parts = n_all.select("n", F.lit(0).cast("bigint").alias("k")).unionByName(
        n_dangling.select(F.lit(0).cast("bigint").alias("n"), "k")
    )
    totals = parts.agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    return totals.select(
        F.when(F.col("n") > 0, F.col("k") / F.col("n")).otherwise(F.lit(0.0)).alias("mass")
    )


def pagerank_step(edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``(id, rank)`` after one update from uniform ranks."""
    graph = graph_from_edges(edges)
    return step(graph, graph.pages, damping).select("id", "rank")


def ranks_by_page(ranks: DataFrame) -> DataFrame:
    """Ranks globally ordered by page id (one range-partitioned sort)."""
    return ranks.orderBy("id")


def top_ranked(ranks: DataFrame, users: DataFrame, n: int = 100) -> DataFrame:
    """``(position, user_id, rank, handle)`` for the ``n`` highest ranks, ties by id."""
    from pyspark.sql import Window

    order = [F.col("rank").desc(), F.col("user_id").asc()]
    top = ranks.select(F.col("id").alias("user_id"), "rank").orderBy(*order).limit(n)
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "user_id", "rank")
    return ranked.join(users.select("user_id", "handle"), "user_id", "left").select(
        "position", "user_id", "rank", "handle"
    )


def state_graph(state: DataFrame, sink_id: int = 0) -> tuple[RankGraph, DataFrame]:
    """A rank graph from parsed ``(id, dst, rank)`` state lines.

    Pages are the non-sink ids on either side of a line; a page's start
    rank is the largest rank on its lines, 0 when it has none.  Lines into
    the sink are no links, so pages with only such lines are dangling.
    """
    ends = state.select(F.explode(F.array("id", "dst")).alias("id")).where(F.col("id") != sink_id).distinct()
    start = state.where(F.col("id") != sink_id).groupBy("id").agg(F.max("rank").alias("rank"))
    pages = ends.join(start, "id", "left").select("id", F.coalesce("rank", F.lit(0.0)).alias("rank"))
    links = state.where((F.col("dst") != sink_id) & (F.col("id") != sink_id)).select(
        F.col("id").alias("src"), "dst"
    )
    graph = prepare(pages, links)
    edges = state.select(F.col("id").alias("src"), "dst")
    return graph, edges


def pagerank_from_state(
    state: DataFrame, iterations: int = 10, damping: float = DAMPING, sink_id: int = 0
) -> DataFrame:
    """``(id, rank)`` continuing from saved state, sink reported with 0.0."""
    graph, edges = state_graph(state, sink_id)
    ranks, _, _ = iterate(graph, iterations, damping)
    return with_sink(ranks, edges, sink_id)
