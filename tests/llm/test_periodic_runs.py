import random

from pyspark.sql import functions as F

from skein.llm import periodic_runs
from tests.llm.samples import ODD, table, texts


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)  # periods ascend: the first one is the smallest
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looping(pick: random.Random) -> list[str]:
    """Words with stretches that repeat, some of them with a slip inside."""
    words: list[str] = []
    for _ in range(pick.randint(1, 5)):
        words += pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(0, 30))
        part = pick.choices("abc", k=pick.randint(1, 12))
        words += (part * 40)[: pick.randint(1, 90)]
        if pick.random() < 0.3:
            words[pick.randrange(len(words))] = "slip"
    return words


def test_runs_equal_plain_search():
    pick = random.Random(4)
    seen = 0
    for _ in range(1500):
        words = looping(pick)
        want = plain_runs(words)
        seen += len(want)
        assert periodic_runs.find_runs(words) == want, words
    assert seen > 1500


def test_runs_with_long_periods():
    pick = random.Random(5)
    for _ in range(30):
        part = pick.choices(["the", "of", "and", "house", "tree", "sky"], k=pick.randint(20, 150))
        words = pick.choices(["x", "y", "of"], k=40) + (part * 5)[: int(len(part) * pick.uniform(2.8, 4.5))] + ["end"] * pick.randint(0, 30)
        assert periodic_runs.find_runs(words) == plain_runs(words)


def test_column(spark):
    rows = ["go " * 30 + "home", "\t".join("a b c".split() * 8), *ODD, *texts(5)]
    found = table(spark, rows).withColumn("runs", F.lit("x")).select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("f"))
    got = {r.doc_id: r.f for r in found.collect()}
    assert [tuple(r) for r in got[0].runs] == [(0, 30, 1)] and got[0].collapsed == "go home"
    assert [tuple(r) for r in got[1].runs] == [(0, 24, 3)] and got[1].collapsed == "a b c"
    for i, text in enumerate(rows[2:], 2):
        assert got[i].runs == [] and got[i].collapsed.encode() == b" ".join((text or "").encode().split())
    assert found.limit(0).count() == 0


def test_very_long_loop():
    words = ["w%d" % (i % 7) for i in range(200_000)]
    assert periodic_runs.find_runs(words) == [(0, 200_000, 7)]
