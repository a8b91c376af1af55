"""Components, communities, trusses, rings and the spread of news against plain Python over small made-up graphs."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from skein.operators.spread import first_posts_after_follows, post_spread_times

EDGES = "src long, dst long"


def follows(seed: int, groups: int = 6, size: int = 8) -> list[tuple[int, int]]:
    """Groups with many follows inside, some between them, repeats, self-follows and a chain."""
    pick = random.Random(seed)
    rows = [(pick.randrange(size) + g * size, pick.randrange(size) + g * size) for g in range(groups) for _ in range(4 * size)]
    rows += [tuple(sorted((pick.randrange(groups * size), pick.randrange(groups * size)))) for _ in range(groups)]
    return rows + rows[:5] + [(i, i + 1) for i in range(900, 912)] + [(950, 950)]


def reached(rows: list[tuple[int, int]]) -> dict[int, set[int]]:
    out = defaultdict(set)
    for a, b in rows:
        out[a].add(b)
    found = {}
    for v in {v for row in rows for v in row}:
        found[v], todo = {v}, [v]
        while todo:
            fresh = out[todo.pop()] - found[v]
            found[v] |= fresh
            todo += fresh
    return found


def test_spread_of_news(spark):
    pick = random.Random(5)
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    posts = [(i, pick.randrange(25), day(pick.randrange(60))) for i in range(150)] + [(200 + i, 3, day(2 * i)) for i in range(15)]
    links = [(pick.randrange(40), pick.randrange(25), pick.choice([None, None, day(pick.randrange(60))])) for _ in range(160)]
    posts_table = spark.createDataFrame(posts, "post_id long, user_id long, created_at timestamp_ntz")
    follows_table = spark.createDataFrame(links, "follower_id long, followee_id long, followed_at timestamp_ntz")
    want = {3: min(t for _, u, t in posts if u == 3)}
    for now in sorted({t for *_, t in posts}):
        carriers = {u for _, u, t in posts if t == now and (u == 3 or want.get(u, now) < now)}
        for fan in {f for f, u, since in links if u in carriers and (since is None or since <= now)}:
            want.setdefault(fan, now)
    assert dict(map(tuple, post_spread_times(follows_table, posts_table, 3).collect())) == want and len(want) > 15
    assert post_spread_times(follows_table, posts_table.limit(0)).count() == 0


def test_first_posts_of_a_popular_author_are_found_in_one_pass(spark):
    start = dt.datetime(2025, 1, 1)
    since = F.lit(start) + F.make_dt_interval(secs=F.col("id"))
    fans = spark.range(5000).select((F.col("id") + 10).alias("follower_id"), F.lit(1).cast("long").alias("followee_id"), since.alias("followed_at"))
    posts = spark.createDataFrame([(1, 1, start), (2, 1, start + dt.timedelta(seconds=4000))], "post_id long, user_id long, created_at timestamp_ntz")
    found = first_posts_after_follows(fans.withColumn("followed_at", F.col("followed_at").cast("timestamp_ntz")), posts)
    assert dict(found.groupBy("first_post").count().collect()) == {start: 1, start + dt.timedelta(seconds=4000): 4000}
    assert "unboundedfollowing" not in found._jdf.queryExecution().toString().lower()


def plain_betweenness(rows: list[tuple[int, int]]) -> dict[int, float]:
    """By counting the shortest paths between all pairs, and those that pass each user."""
    ids = sorted({v for row in rows for v in row})
    out = defaultdict(set)
    for a, b in rows:
        out[a] |= {b} - {a}
    far, ways = {}, {}
    for s in ids:
        far[s], ways[s], front = {s: 0}, defaultdict(int, {s: 1}), [s]
        while front:
            fresh = []
            for v in front:
                for w in out[v]:
                    if w not in far[s]:
                        far[s][w] = far[s][v] + 1
                        fresh.append(w)
                    if far[s][w] == far[s][v] + 1:
                        ways[s][w] += ways[s][v]
            front = fresh
    total = dict.fromkeys(ids, 0.0)
    for s in ids:
        for v in far[s]:
            for t in far[v]:
                if len({s, v, t}) == 3 and far[s][t] == far[s][v] + far[v][t]:
                    total[v] += ways[s][v] * ways[v][t] / ways[s][t]
    return {v: x / (len(ids) - 1) / (len(ids) - 2) for v, x in total.items()}
