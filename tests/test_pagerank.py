"""PageRank on the chain graph against its golden values, rank mass
conservation, and the state-file job's resume."""

import pytest
from pyspark.sql import functions as F

from skein.operators import pagerank as PR
from skein.plans import jobs
from skein.session import fresh_folder
from skein.sources.generate import chain_graph, chain_rank_state

# Golden ranks of the 100-by-100 chain graph after 10 iterations, by chain place.
GOLDEN = {
    1: 1.5888125735610845e-05,
    2: 2.9391220523344354e-05,
    3: 4.086705694684288e-05,
    4: 5.061974152456418e-05,
    5: 5.8907764621317945e-05,
    6: 6.595084287305437e-05,
    7: 7.193573524791714e-05,
    8: 7.702118669812164e-05,
    9: 8.134213026403417e-05,
    10: 8.501325886262295e-05,
    11: 1.0470069929669521e-04,
    19: 1.0470069929669521e-04,
}


def test_chain_golden(spark):
    users = spark.range(1, 10001).select(F.col("id").alias("user_id"))
    ranks, last_d = PR.pagerank_with_mass(chain_graph(users, 100), 10, sink_id=0)
    got = {r.id: r.rank for r in ranks.collect()}
    assert got[0] == 0.0
    for page, want in GOLDEN.items():
        assert abs(got[page] - want) < 1e-15
    assert abs(sum(got.values()) - 1.0) < 1e-12
    assert len({round(v, 15) for k, v in got.items() if k}) == 11
    assert abs(last_d - 0.0104485381) < 1e-10


def test_state_equals_graph_run(spark):
    users = spark.range(1, 10).select(F.col("id").alias("user_id"))
    from_state = {r.id: r.rank for r in PR.pagerank_from_state(chain_rank_state(users, 3), 10).collect()}
    from_graph = {r.id: r.rank for r in PR.pagerank(chain_graph(users, 3), 10, sink_id=0).collect()}
    assert from_state.keys() == from_graph.keys()
    for k in from_state:
        assert abs(from_state[k] - from_graph[k]) < 1e-15
    assert abs(from_state[1] - 0.0614325667) < 1e-10
    assert abs(from_state[3] - 0.1581677032) < 1e-10


def test_mass_conserved_with_dangling(spark):
    e = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (2, 3), (4, 4), (5, 1)], "src long, dst long")
    ranks = PR.pagerank(e, 7)
    assert abs(sum(r.rank for r in ranks.collect()) - 1.0) < 1e-12
    conv = PR.pagerank_until_converged(e, 1e-9, 100)
    assert abs(sum(r.rank for r in conv.collect()) - 1.0) < 1e-12


def test_state_job_resumes(spark):
    users = spark.range(1, 10).select(F.col("id").alias("user_id"))
    state = chain_rank_state(users, 3)
    from skein.sinks.text import snapshot_lines

    lines = snapshot_lines(state).withColumn("file_name", F.lit("state/part-r-0"))
    out = fresh_folder(spark, "state-job-test")
    first = {r.id: r.rank for r in jobs.pagerank_state_job(lines, out, 4).frame.collect()}
    resumed = jobs.pagerank_state_job(lines, out, 10)
    assert resumed.metrics["resumed_after"] == 4
    full = {r.id: r.rank for r in jobs.pagerank_state_job(lines, fresh_folder(spark, "state-job-full"), 10).frame.collect()}
    got = {r.id: r.rank for r in resumed.frame.collect()}
    assert got.keys() == full.keys() and len(first) == len(full)
    for k in full:
        assert abs(got[k] - full[k]) < 1e-15


def test_saved_state_keeps_repeated_links(spark):
    # page 1 links twice to page 2 and once to page 3
    lines = spark.createDataFrame(
        [("s", f"{a} {b} 0.3333333333") for a, b in [(1, 2), (1, 2), (1, 3), (2, 1), (3, 1)]], "file_name string, line string"
    )
    out = fresh_folder(spark, "state-repeats")
    two = {r.id: r.rank for r in jobs.pagerank_state_job(lines, f"{out}/a", 2).frame.collect()}
    jobs.pagerank_state_job(lines, f"{out}/b", 1)
    saved = spark.read.text(f"{out}/b/1").select(F.lit("s").alias("file_name"), F.col("value").alias("line"))
    assert saved.count() == 5
    again = {r.id: r.rank for r in jobs.pagerank_state_job(saved, f"{out}/c", 1).frame.collect()}
    assert two.keys() == again.keys() and all(abs(two[i] - again[i]) < 1e-9 for i in two)
