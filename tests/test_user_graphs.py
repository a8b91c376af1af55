"""Core numbers, separation, seeded ranks, timelines, recommendations, graph refresh
and follow prediction against plain Python over the same rows."""

import datetime as dt
import math
import random
from collections import defaultdict
from pathlib import Path

import pytest

from skein.operators import pagerank, prediction
from skein.operators.separation import degrees_of_separation
from skein.operators.timelines import home_timelines
from skein.plans import jobs
from skein.session import fresh_folder
from skein.sources.tables import edges_from_root, read_table

EDGES = "src long, dst long"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def edges(spark, root):
    return edges_from_root(spark, root)


def bag(edges):
    return [tuple(r) for r in edges.collect()]


def test_separation(edges):
    out = defaultdict(set)
    ids = set()
    for a, b in bag(edges):
        ids |= {a, b}
        out[a] |= {b} - {a}
    want = [0] * 6
    for start in ids:
        seen, edge = {start}, {start}
        for hop in range(6):
            edge = set().union(*(out[v] for v in edge)) - seen
            seen |= edge
            want[hop] += len(seen) - 1
    got = [r.pairs for r in degrees_of_separation(edges).orderBy("hops").collect()]
    assert got[0] == want[0] and got == sorted(got)
    assert all(abs(g - w) <= 0.1 * w for g, w in zip(got, want)), (got, want)


def test_separation_holds_little_for_each_user(spark):
    pick = random.Random(8)
    rows = [(pick.randrange(3000), int(3000 * pick.random() ** 3)) for _ in range(12000)]
    out = defaultdict(set)
    for a, b in rows:
        out[a] |= {b} - {a}
    want = [0] * 6
    for start in range(3000):
        seen, edge = {start}, {start}
        for hop in range(6):
            edge = set().union(*(out[v] for v in edge)) - seen
            seen |= edge
            want[hop] += len(seen) - 1
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in folder.rglob("part-*"))
    before = size()
    got = [r.pairs for r in degrees_of_separation(spark.createDataFrame(rows, EDGES)).orderBy("hops").collect()]
    assert got[0] == want[0] and all(abs(g - w) <= 0.1 * w for g, w in zip(got, want)), (got, want)
    assert size() - before < 6 * 400 * 3000  # 400 bytes a user and hop


def test_seeded_ranks(edges):
    rows = bag(edges)
    out = defaultdict(list)
    for a, b in rows:
        out[a].append(b)
    ids = {v for row in rows for v in row}
    seed = min(out)
    want = {v: float(v == seed) for v in ids}
    for _ in range(10):
        new = dict.fromkeys(ids, 0.0)
        new[seed] = 0.15 + 0.85 * sum(r for v, r in want.items() if v not in out)
        for v, followed in out.items():
            for u in followed:
                new[u] += 0.85 * want[v] / len(followed)
        want = new
    got = {r.id: r["rank"] for r in pagerank.personalized_pagerank(edges).collect()}
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
    assert all(got[v] == pytest.approx(want[v], abs=1e-12) for v in want)
    with pytest.raises(ValueError):
        pagerank.personalized_pagerank(edges, seed=-5)


def test_timelines(spark, root, edges):
    posts = read_table(spark, root, "posts")
    written = defaultdict(list)
    for p in posts.where("text is not null").select("user_id", "created_at", "post_id").collect():
        written[p.user_id].append((p.created_at, p.post_id, p.user_id))
    followed = defaultdict(set)
    for a, b in bag(edges):
        followed[a] |= {b} - {a}
    want = {
        (a, n, post, author, at)
        for a, authors in followed.items()
        for n, (at, post, author) in enumerate(sorted((p for b in authors for p in written.get(b, [])), reverse=True)[:20], 1)
    }
    got = [tuple(r) for r in home_timelines(edges, posts).collect()]
    assert len(got) == len(want) and set(got) == want


def test_graph_refresh(spark, root):
    follows, feed = read_table(spark, root, "follows"), read_table(spark, root, "follow_changes")
    first = jobs.graph_refresh_job(follows, feed, fresh_folder(spark, "refresh"))
    rows = first.frame.collect()
    assert sum(r.rank_before for r in rows) == pytest.approx(1) and sum(r.rank_after for r in rows) == pytest.approx(1)
    assert sum(r.followers_before for r in rows) == follows.select("follower_id", "followee_id").distinct().count()
    published = spark.read.parquet(first.outputs["follows"])
    assert sum(r.followers_after for r in rows) == published.count()
    again = jobs.graph_refresh_job(published, feed, fresh_folder(spark, "refresh")).frame.collect()
    assert {r.user_id: r.followers_after for r in again} == {r.user_id: r.followers_before for r in again}
    unchanged = jobs.graph_refresh_job(follows, feed.limit(0), fresh_folder(spark, "refresh")).frame
    assert unchanged.where("followers_before <> followers_after or abs(rank_before - rank_after) > 1e-12").isEmpty()


def test_pairs_to_predict(spark, root):
    date = dt.datetime(2026, 1, 1)
    pairs = prediction.dated_pairs(read_table(spark, root, "follows"))
    rows = pairs.collect()
    ids = sorted({v for r in rows for v in (r.src, r.dst)})
    known = {(r.src, r.dst) for r in rows}
    want = set()
    for r in rows:
        if r.since and r.since >= date:
            want.add((r.src, r.dst, 1))
            free = next((c for c in ids if c > r.dst and c != r.src and (r.src, c) not in known), None)
            want |= {(r.src, free, 0)} if free else set()
    got = [tuple(r) for r in prediction.labelled_pairs(pairs, date).collect()]
    assert len(got) == len(want) and set(got) == want


def test_prediction(spark, data_dir):
    follows = read_table(spark, f"{data_dir}/sf0.01", "follows")
    done = jobs.follow_prediction_job(follows, dt.datetime(2026, 1, 1), fresh_folder(spark, "prediction"))
    assert done.metrics["outscored"] >= 0.6
    assert done.frame.where("score is null or isnan(score)").isEmpty()
    undated = follows.limit(0)
    assert jobs.follow_prediction_job(undated, dt.datetime(2026, 1, 1), fresh_folder(spark, "prediction")).frame.isEmpty()


def test_weights_of_the_logistic_model(spark):
    pick = random.Random(8)
    rows = []
    for _ in range(4000):
        x = [pick.uniform(0, 2) for _ in prediction.FEATURES]
        rows.append((*x, int(pick.random() < 1 / (1 + math.exp(1 - 2 * x[0] + x[1])))))
    lessons = spark.createDataFrame(rows, [*prediction.FEATURES, "label"])
    assert prediction.fitted_weights(lessons) == pytest.approx([-1, 2, -1, 0, 0], abs=0.35)
    assert "UDF" not in lessons.select(prediction.chance(prediction.np.ones(5)))._jdf.queryExecution().toString()
