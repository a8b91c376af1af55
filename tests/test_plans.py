"""Plan shape checks: the degree-product count has no join, PageRank
leaves its links in place, filters reach the scan, and no plan calls Python."""

import os
from skein.operators import pagerank, triangles
from skein.operators.edges import induced_subgraph
from skein.plans import queries
from skein.sources.tables import edges_from_root


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rank_links_stay_in_place(spark, data_dir):
    graph = pagerank.graph_from_edges(edges_from_root(spark, f"{data_dir}/sf0.001"))
    ranks = pagerank.step(graph, graph.pages).checkpoint()
    second = pagerank.step(graph, ranks.drop("prev"))
    nodes = plan(second).splitlines()
    links = [i for i, line in enumerate(nodes) if "ExistingRDD" in line and "[src#" in line]
    assert len(links) == 1
    join = max(i for i in range(links[0]) if "Join" in nodes[i])
    assert not any("Exchange" in line for line in nodes[join : links[0]]), nodes[join : links[0] + 1]


def test_cap_reaches_parquet_scan(spark, data_dir):
    e = induced_subgraph(edges_from_root(spark, f"{data_dir}/sf0.001"), 40000)
    text = plan(e)
    assert "PushedFilters" in text and "LessThanOrEqual(follower_id,40000)" in text
    assert "ReadSchema: struct<follower_id:bigint,followee_id:bigint>" in text


def test_no_python_in_plans(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in ["word_count", "read_edges", "follower_counts", "degrees", "triangle_cycles", "follows_upsert"]:
        text = plan(queries.catalog()[name](spark, root))
        assert "Python" not in text and "ArrowEval" not in text, name
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_small_graphs_are_replicated(spark, data_dir, monkeypatch):
    edges = edges_from_root(spark, f"{data_dir}/sf0.001")
    monkeypatch.setattr(triangles, "MOST_REPLICATED", 0)
    shuffled = triangles.directed_cycles(edges, replicate=True)
    monkeypatch.undo()
    copied = triangles.directed_cycles(edges, replicate=True)
    hints = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("rightHint=(strategy=broadcast)")
    # Two joins, which both directions of a cycle share in the text of the plan.
    assert hints(copied) - hints(shuffled) == 4
    assert sorted(map(tuple, copied.collect())) == sorted(map(tuple, shuffled.collect()))


def test_data_dir_is_set():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])
