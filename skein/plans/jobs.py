"""End-to-end jobs: read raw inputs, compute, write text outputs, report
metrics.

Each job takes its input DataFrames and explicit output folders and returns
a ``JobResult``: the result rows (read back from what was written where the
output is large, so nothing is computed twice), the metrics it reports, and
the folders it wrote.  Metrics that count written rows are gathered with
``DataFrame.observe`` during the write itself.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skein.operators import changes as changes_ops
from skein.operators import followers, paths, text, triangles
from skein.operators import pagerank as pr
from skein.operators.edges import induced_subgraph
from skein.operators.history import follow_history, post_audiences
from skein.operators.prediction import predicted_follows
from skein.sinks.text import (
    delimited,
    snapshot_lines,
    tuples,
    write_lines,
    write_partition_sorted,
)
from skein.sources import graph_text
from skein.sources.generate import chain_graph, chain_state_lines
from skein.sources.rank_state import rank_state_quarantine, read_rank_state
from skein.sources.tables import follow_edges

log = logging.getLogger("skein.jobs")


@dataclass
class JobResult:
    frame: DataFrame
    metrics: dict[str, float] = field(default_factory=dict)
    outputs: dict[str, str] = field(default_factory=dict)


def _folder_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _write_counted(lines: DataFrame, path: str, name: str, overwrite: bool, line_sep: str = "\n") -> int:
    obs = Observation(name)
    write_lines(lines.observe(obs, F.count(F.lit(1)).alias("rows")), path, overwrite, line_sep)
    return int(obs.get["rows"])


def _read_ints(spark: SparkSession, path: str, names: list[str], sep: str = ",") -> DataFrame:
    fields = F.split(F.col("value"), sep, -1)
    return spark.read.text(path).select(*[fields[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def follower_count_job(lines: DataFrame, out: str, modulus: int = 100, files: int = 9) -> JobResult:
    """Follower counts with zeros from mixed node/edge text, as ``id,count`` files.

    Malformed lines are written to ``<out>/_quarantine`` with file name,
    line number and text; the counts go to ``<out>/counts`` as ``files``
    files hash-partitioned by id and sorted inside.  Fails if ``out`` exists.
    """
    spark = lines.sparkSession
    if _folder_exists(spark, out):
        raise FileExistsError(out)
    nodes, edges = graph_text.split_mixed_graph(graph_text.parse_mixed_graph(lines))
    counts = followers.follower_counts_with_zeros(nodes, edges, modulus)
    quarantined = graph_text.mixed_graph_quarantine(lines)
    n_bad = _write_counted(
        quarantined.select(F.concat_ws("\t", "file_name", F.col("line_no").cast("string"), "line").alias("line")),
        f"{out}/_quarantine",
        "quarantine",
        False,
    )
    write_partition_sorted(counts, f"{out}/counts", "user_id", files)
    result = _read_ints(spark, f"{out}/counts", ["user_id", "followers"])
    log.info("follower_count_job: %d malformed lines quarantined", n_bad)
    return JobResult(result, {"malformed_lines": n_bad}, {"counts": f"{out}/counts", "quarantine": f"{out}/_quarantine"})


def follower_count_sorted_job(lines: DataFrame, out: str, modulus: int = 100) -> JobResult:
    """Follower counts of sampled ids from edge files as ``(id,count)`` lines in
    ascending order of count; malformed lines are skipped and counted."""
    edges = graph_text.parse_edges(lines)
    n_bad = graph_text.quarantine(lines, fields=2).count()
    ordered = followers.follower_counts_sorted(followers.follower_counts(edges, modulus))
    write_lines(tuples(ordered, "user_id", "followers"), out)
    log.info("follower_count_sorted_job: skipped %d malformed lines", n_bad)
    return JobResult(ordered, {"malformed_lines": n_bad}, {"counts": out})


def follower_count_tuple_job(edges: DataFrame, out: str, modulus: int = 100, brackets: str = "()") -> JobResult:
    """Follower counts of sampled ids written as ``(id,count)`` or ``[id,count]``."""
    counts = followers.follower_counts(edges, modulus)
    write_lines(tuples(counts, "user_id", "followers", brackets), out)
    spark = edges.sparkSession
    inner = F.substring(F.col("value"), 2, F.length("value") - 2)
    parts = F.split(inner, ",")
    back = spark.read.text(out).select(parts[0].cast("bigint").alias("user_id"), parts[1].cast("bigint").alias("followers"))
    return JobResult(back, {}, {"counts": out})


def word_count_job(posts: DataFrame, out: str) -> JobResult:
    """Token counts of all post texts written as ``(word,count)`` lines."""
    counts = text.word_count(posts, "text")
    write_lines(tuples(counts, "word", "n"), out)
    return JobResult(counts, {}, {"counts": out})


def path2_exact_count_job(edges: DataFrame, out: str) -> JobResult:
    """Exact two-hop path count of the whole graph; replaces ``out``."""
    counted = paths.two_hop_count(edges).first()[0]
    spark = edges.sparkSession
    result = spark.createDataFrame([(int(counted),)], "path2 bigint")
    write_lines(result.select(F.col("path2").cast("string")), out, overwrite=True)
    log.info("path2_exact_count_job: Path2=%d", counted)
    return JobResult(result, {"Path2": counted}, {"count": out})


def two_hop_paths_job(edges: DataFrame, out: str, max_id: int = 40000) -> JobResult:
    """Writes every two-hop path of the capped graph as ``a,b,c``; replaces ``out``."""
    capped = induced_subgraph(edges, max_id, inclusive=True)
    listed = paths.two_hop_paths(capped)
    n = _write_counted(delimited(listed, ["a", "b", "c"]), out, "path2", True)
    log.info("two_hop_paths_job: Path2=%d", n)
    return JobResult(_read_ints(edges.sparkSession, out, ["a", "b", "c"]), {"Path2": n}, {"paths": out})


def triangle_shuffle_job(edges: DataFrame, paths_out: str, triangles_out: str, max_id: int = 40000) -> JobResult:
    """Two stages: write all capped two-hop paths, then read them back and
    close each with its return edge, writing the triangles.

    The second stage starts only after the first finished writing; an error
    in the first stops the job.
    """
    spark = edges.sparkSession
    capped = induced_subgraph(edges, max_id, inclusive=True)
    n_paths = _write_counted(delimited(paths.two_hop_paths(capped), ["a", "b", "c"]), paths_out, "path2", True)
    saved = _read_ints(spark, paths_out, ["a", "b", "c"])
    closed = triangles.close_paths(saved, capped)
    n_tri = _write_counted(delimited(closed, ["a", "b", "c"]), triangles_out, "triangles", True)
    log.info("triangle_shuffle_job: Path2=%d Triangle=%d", n_paths, n_tri)
    return JobResult(
        _read_ints(spark, triangles_out, ["a", "b", "c"]),
        {"Path2": n_paths, "Triangle": n_tri},
        {"paths": paths_out, "triangles": triangles_out},
    )


def saved_paths_triangle_job(lines: DataFrame, out: str) -> JobResult:
    """Closes saved two-hop paths ``a,b,c`` with the edges ``c,a`` among the same
    lines, told apart by field count, and writes the triangles as ``a,b,c``."""
    rows = graph_text.parse_paths_and_edges(lines)
    saved = rows.where("kind = 'path'").select("a", "b", "c")
    edges = rows.where("kind = 'edge'").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    n = _write_counted(delimited(triangles.close_paths(saved, edges), ["a", "b", "c"]), out, "triangles", False)
    log.info("saved_paths_triangle_job: Triangle=%d", n)
    return JobResult(_read_ints(lines.sparkSession, out, ["a", "b", "c"]), {"Triangle": n}, {"triangles": out})


def replicated_join_counts_job(edges: DataFrame, max_id: int = 40000) -> JobResult:
    """Path and triangle totals of the capped graph with neighbour-set semantics."""
    capped = induced_subgraph(edges, max_id, inclusive=True)
    p2 = paths.two_hop_count_adjacency(capped).select("path2", F.lit(0).cast("bigint").alias("triangles"))
    tri = triangles.triangle_count_adjacency(capped).select(F.lit(0).cast("bigint").alias("path2"), "triangles")
    both = p2.unionByName(tri).agg(F.sum("path2").cast("bigint").alias("path2"), F.sum("triangles").cast("bigint").alias("triangles"))
    return JobResult(both)


def triangle_count_job(
    edges: DataFrame, max_id: int = 40000, open_paths: bool = False, adjacency: bool = False
) -> JobResult:
    """Raw triangle count below an exclusive id cap, logged once."""
    capped = induced_subgraph(edges, max_id, inclusive=False)
    if adjacency:
        counted = triangles.triangle_count_adjacency(capped)
    else:
        counted = triangles.triangle_count(capped, open_paths=open_paths)
    value = counted.first()[0]
    log.info("triangle count: %d", value)
    return JobResult(edges.sparkSession.createDataFrame([(int(value),)], "triangles bigint"), {"Triangle": value})


def pagerank_chain_job(users: DataFrame, out: str, k: int = 100, iterations: int = 10) -> JobResult:
    """PageRank of a k-by-k chain graph with sink 0, written as ``(page,rank)`` by page."""
    graph = chain_graph(users, k)
    ranks, last_d = pr.pagerank_with_mass(graph, iterations, sink_id=0)
    ordered = pr.ranks_by_page(ranks)
    write_lines(tuples(ordered, "id", "rank"), out)
    log.info("pagerank_chain_job: last dangling mass %.10f", last_d)
    return JobResult(ordered, {"dangling_mass": last_d}, {"ranks": out})


def _complete_iterations(spark: SparkSession, out: str, iterations: int) -> int:
    """The last iteration whose full-precision state was committed."""
    done = 0
    for i in range(1, iterations + 1):
        if _folder_exists(spark, f"{out}/_ranks/{i}/_SUCCESS") and _folder_exists(spark, f"{out}/{i}/_SUCCESS"):
            done = i
        else:
            break
    return done


def pagerank_state_job(lines: DataFrame, out: str, iterations: int = 10, sink_id: int = 0) -> JobResult:
    """Resumable PageRank from saved state lines with a dummy sink.

    Malformed state lines go to ``<out>/_quarantine``.  After every
    iteration the state is written as ``page toPage rank`` lines (10
    decimals) under ``<out>/<i>`` and at full precision under
    ``<out>/_ranks/<i>``; a rerun with the same ``out`` resumes after the
    last iteration that has both, so no iteration is applied twice.
    """
    spark = lines.sparkSession
    state = read_rank_state(lines)
    if not _folder_exists(spark, f"{out}/_quarantine/_SUCCESS"):
        write_lines(rank_state_quarantine(lines).select("line"), f"{out}/_quarantine", overwrite=True)
    graph, edges = pr.state_graph(state, sink_id)
    links = edges.select(F.col("src").alias("id"), "dst")
    sink = links.where(F.col("id") == sink_id).withColumn("rank", F.lit(0.0))

    def save(i: int, ranks: DataFrame) -> None:
        ranks.write.mode("overwrite").parquet(f"{out}/_ranks/{i}")
        per_link = ranks.select("id", "rank").join(links, "id", "left").select(
            "id", F.coalesce("dst", F.lit(sink_id).cast("bigint")).alias("dst"), "rank"
        )
        write_lines(snapshot_lines(sink.unionByName(per_link)), f"{out}/{i}", overwrite=True)

    done = _complete_iterations(spark, out, iterations)
    start = spark.read.parquet(f"{out}/_ranks/{done}").repartition("id") if done else None
    ranks, _, _ = pr.iterate(graph, iterations - done, on_iteration=save, start=start, first_iteration=done + 1)
    if iterations - done == 0:
        ranks = start
    return JobResult(pr.with_sink(ranks, edges, sink_id), {"resumed_after": done}, {"state": out})


def chain_state_file_job(users: DataFrame, out: str, k: int = 3) -> JobResult:
    """The initial state of a k-by-k chain graph as one CRLF-terminated file."""
    lines = chain_state_lines(users, k)
    write_lines(lines.coalesce(1), out, line_sep="\r\n")
    return JobResult(lines, {}, {"state": out})


def upsert_follows_job(follows: DataFrame, changes: DataFrame, out: str) -> JobResult:
    """Writes the merged current follow pairs as a new Parquet table."""
    merged = changes_ops.follows_upsert(follows, changes)
    merged.write.mode("errorifexists").parquet(out)
    return JobResult(follows.sparkSession.read.parquet(out), {}, {"follows": out})


def graph_refresh_job(follows: DataFrame, changes: DataFrame, out: str, iterations: int = 10) -> JobResult:
    """Publishes the follow pairs with the feed applied, and compares every user before and after.

    The new pairs are written to ``out`` as a follow table; applying the same
    feed to it again changes nothing.  Users are all ids of both inputs, also
    those whose last follow is gone.
    """
    published = upsert_follows_job(follows, changes, out).frame
    seen = follows.select(*changes_ops.PAIR).unionByName(changes.select(*changes_ops.PAIR))
    users = seen.select(F.explode(F.array(*changes_ops.PAIR)).alias("id")).distinct()
    report = users
    for when, table in (("before", follows), ("after", published)):
        pairs = follow_edges(table).distinct()
        counts = pairs.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias(f"followers_{when}"))
        ranks = pr.pagerank_over(users, pairs, iterations).withColumnRenamed("rank", f"rank_{when}")
        report = report.join(counts, "id", "left").join(ranks, "id").fillna(0, [f"followers_{when}"])
    columns = ["followers_before", "followers_after", "rank_before", "rank_after"]
    return JobResult(report.select(F.col("id").alias("user_id"), *columns), {}, {"follows": out})


def follow_prediction_job(follows: DataFrame, date: dt.datetime, out: str) -> JobResult:
    """Scores the follows from ``date`` on against pairs that never came about, by a model of older ones.

    Reports how likely a real follow outscores one that never was, ties counting half.
    """
    predicted_follows(follows, date).write.parquet(out)
    scored = follows.sparkSession.read.parquet(out)
    judge = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    probability = judge.evaluate(scored.withColumn("label", F.col("label").cast("double"))) if not scored.isEmpty() else float("nan")
    log.info("follow_prediction_job: a follow outscores a pair without one with probability %.3f", probability)
    return JobResult(scored, {"outscored": probability}, {"scores": out})


def post_audience_job(follows: DataFrame, changes: DataFrame, posts: DataFrame, out: str) -> JobResult:
    """Writes the follow history to ``out`` and counts from it who followed each post's author when it appeared."""
    follow_history(follows, changes).write.parquet(out)
    return JobResult(post_audiences(follows.sparkSession.read.parquet(out), posts), {}, {"history": out})
