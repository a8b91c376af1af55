"""Exact counts on small hand-built graphs with duplicates, self-loops and
mutual edges; the three triangle semantics must be told apart."""

import pytest
from pyspark.sql import functions as F

from skein.operators import edges as E
from skein.operators import followers as FO
from skein.operators import triangles as T
from skein.operators.components import connected_components

GRAPHS = {
    "sample": [(1, 2), (2, 3), (3, 1), (5, 1), (6, 1), (7, 1), (5, 3), (8, 9)],
    "sample_one": [(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (6, 9)],
    "duplicate": [(1, 2), (1, 2), (2, 3), (3, 1)],
    "self_loop": [(1, 1), (1, 2), (2, 1)],
    "mutual": [(1, 2), (2, 1)],
    "acyclic": [(1, 2), (2, 3), (1, 3)],
}
# paths (all, open, neighbour-set), triangles (bag, open paths, neighbour-set)
EXPECTED = {
    "sample": (7, 7, 7, 3, 3, 3),
    "sample_one": (5, 5, 5, 3, 3, 3),
    "duplicate": (5, 5, 4, 6, 6, 4),
    "self_loop": (5, 2, 5, 4, 2, 4),
    "mutual": (2, 0, 2, 0, 0, 0),
    "acyclic": (1, 1, 1, 0, 0, 0),
}


def graph(spark, rows):
    return spark.createDataFrame(rows, "src long, dst long")


@pytest.mark.parametrize("open_paths", [False, True])
def test_listed_triangles_equal_all_triples(spark, open_paths):
    rows = [r for g in GRAPHS.values() for r in g] + [(3, 3), (3, 3), (2, 1), (3, 2)]
    triples = sorted((a, b, c) for a, b in rows for b2, c in rows if b == b2 and not (open_paths and a == c) for c2, a2 in rows if (c, a) == (c2, a2))
    e = graph(spark, rows)
    assert sorted(map(tuple, T.triangles_listed(e, open_paths).collect())) == triples
    assert T.triangle_count(e, open_paths).first()[0] == len(triples)


def test_rows_repeat_beyond_one_array(spark):
    rows = spark.createDataFrame([(1, 2_500_001), (2, 0), (3, 1)], "a long, times long")
    assert {r.a: r["count"] for r in T._repeated(rows, "times").groupBy("a").count().collect()} == {1: 2_500_001, 3: 1}


@pytest.mark.parametrize("kind", [{"open_paths": True, "replicate": True}, {"open_paths": True}, {"open_paths": False}])
def test_copies_of_one_triangle_come_from_many_tasks(spark, monkeypatch, kind):
    monkeypatch.setattr(T, "REPEATS_AT_ONCE", 50)
    e = graph(spark, [(1, 2), (2, 3), (3, 1)] * 12 + [(1, 1)] * 12 + [(1, 4), (4, 1)] * 12)
    sizes = [r["count"] for r in T.triangles_listed(e, **kind).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == T.triangle_count(e, kind["open_paths"]).first()[0]
    assert len(sizes) > 8 and max(sizes) < sum(sizes) / 3


def test_stated_triangle_error_holds_over_seeds(spark):
    # many cycles share the edge 1 -> 2
    e = graph(spark, [(1, 2)] + [r for i in range(3, 63) for r in ((2, i), (i, 1))])
    runs = [T.approx_triangle_count(e, seed=s).first() for s in range(12)]
    off = [abs(r.estimate - 60) for r in runs]
    assert sum(o <= 3 * max(r.std_error, 60) for o, r in zip(off, runs)) == len(runs)
    assert max(r.std_error for r in runs) > 80


def test_components(spark):
    e = graph(spark, [(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (70, 70), (85, 90), (None, 3)])
    got = {r.id: r.component for r in connected_components(e).collect()}
    assert got == {i: 0 for i in range(41)} | {80: 80, 85: 80, 90: 80}


def test_follower_counts_and_zeros(spark):
    e = graph(spark, GRAPHS["sample"])
    assert sorted(map(tuple, FO.follower_counts(e, 1).collect())) == [(1, 4), (2, 1), (3, 2), (9, 1)]
    assert FO.follower_counts(e, 100).count() == 0
    nodes = spark.createDataFrame([(100,), (200,), (7,)], "id long")
    e2 = graph(spark, [(1, 100), (1, 100), (2, 300), (100, 7)])
    assert sorted(map(tuple, FO.follower_counts(e2).collect())) == [(100, 2), (300, 1)]
    assert sorted(map(tuple, FO.follower_counts_with_zeros(nodes, e2).collect())) == [(100, 2), (200, 0), (300, 1)]
    assert sorted(FO.follower_counts_grouped(e2).collect()) == sorted(FO.follower_counts(e2).collect())


def test_negative_ids_are_sampled_by_remainder(spark):
    e = graph(spark, [(1, -200), (2, -200), (3, -150)])
    assert sorted(map(tuple, FO.follower_counts(e).collect())) == [(-200, 2)]


def test_cycles_and_members(spark):
    # two opposite cycles over the same three users, plus noise
    e = graph(spark, [(1, 2), (2, 3), (3, 1), (1, 3), (3, 2), (2, 1), (2, 2), (4, 1), (1, 2)])
    assert sorted(map(tuple, T.triangle_cycles(e).collect())) == [(1, 2, 3), (1, 3, 2)]
    assert sorted(map(tuple, T.triangles_per_user(e).collect())) == [(1, 2), (2, 2), (3, 2)]
    assert sorted(map(tuple, E.mutual_follows(e).collect())) == [(1, 2), (1, 3), (2, 3)]


def test_degrees_and_adjacency(spark):
    e = graph(spark, GRAPHS["duplicate"] + [(3, 3)])
    deg = {r.id: (r.in_degree, r.out_degree) for r in E.degrees(e).collect()}
    assert deg == {1: (1, 2), 2: (2, 1), 3: (2, 2)}
    sets = {r.src: r.nbrs for r in E.adjacency(e).collect()}
    lists = {r.src: r.nbrs for r in E.adjacency(e, distinct=False).collect()}
    assert sets == {1: [2], 2: [3], 3: [1, 3]}
    assert lists == {1: [2, 2], 2: [3], 3: [1, 3]}


def test_components_of_all_users(spark, data_dir):
    from skein.plans.queries import weakly_connected_components
    from skein.sources.tables import read_table

    root = f"{data_dir}/odd"
    got = {r.user_id: r.component_id for r in weakly_connected_components(spark, root).collect()}
    rows = [tuple(r) for t in ("follows", "closed_follows") for r in read_table(spark, root, t).select("follower_id", "followee_id").collect()]
    near: dict[int, set[int]] = {u: set() for u in got}
    for a, b in rows:
        near[a].add(b)
        near[b].add(a)
    seen: dict[int, int] = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in seen:
                seen[at] = start
                todo += near[at]
    assert got == seen
