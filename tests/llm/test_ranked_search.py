import math
import re
from collections import Counter

from pyspark.sql import functions as F

from skein.llm import ranked_search
from tests.llm.samples import ODD, table, texts


def terms(text: str | None) -> Counter:
    return Counter(re.findall(ranked_search.TERM, (text or "").translate(str.maketrans(ranked_search.UPPER, ranked_search.LOWER))))


def plain_search(docs: dict[int, str | None], questions: dict[int, str | None], most: int) -> list[tuple]:
    """Scores of all documents, term by term."""
    held = {i: terms(t) for i, t in docs.items()}
    n, total = sum(1 for c in held.values() if c), sum(sum(c.values()) for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    rows = []
    for item, text in questions.items():
        scores = []
        for doc, c in held.items():
            m = 100 - 25 + 25 * sum(c.values()) * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(k * weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t, k in terms(text).items())
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return rows


def test_equals_scores_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "LEAF", 4)
    rows = texts(150, words=15)
    rows += rows[:40] * 3 + ODD  # ties
    questions = {i: " ".join(t.split()[:12]) for i, t in enumerate(texts(12, seed=1, words=15) + texts(5, seed=9))} | {90: None, 91: "", 92: "zzz", 93: "É é X x"}
    docs = table(spark, rows).repartition(3).withColumn("item_id", F.lit("x")).withColumn("score", F.lit(None).cast("int"))
    asked = spark.createDataFrame(list(questions.items()), "item_id long, text string")
    want = plain_search(dict(enumerate(rows)), questions, 20)
    assert sorted(map(tuple, ranked_search.search(docs, asked.union(asked)).collect())) == want
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 30)
    assert sorted(map(tuple, ranked_search.search(docs, asked).collect())) == want


def test_empty_tables(spark):
    docs, asked = table(spark, ["some text"]), spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert ranked_search.search(docs, asked).count() == 1
    assert ranked_search.search(docs.limit(0), asked).count() == ranked_search.search(docs, asked.limit(0)).count() == 0


def test_some_balls_are_never_opened():
    import numpy as np

    pick = np.random.default_rng(3)
    groups = pick.permutation(np.repeat(np.arange(20), 200))
    one = np.ones(len(groups), dtype=np.int64)
    tree = ranked_search.Ball(ranked_search.Vectors(np.arange(len(groups)), one, groups, 1000 + pick.integers(0, 9, len(groups))), np.ones(20))
    opened = []
    times = ranked_search.Vectors.times
    ranked_search.Vectors.times = lambda docs, weights: opened.append(len(docs.ids)) or times(docs, weights)
    try:
        best: list = []
        weights = (np.arange(20) == 7).astype(np.int64)
        ranked_search.improve(best, 5, tree, weights, weights.astype(float))
    finally:
        ranked_search.Vectors.times = times
    assert len(best) == 5 and sum(opened) < len(groups) / 2
