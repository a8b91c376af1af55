import random

from skein.llm import contamination
from tests.llm.samples import ODD, table, texts


def test_passages_are_found_despite_replaced_words(spark):
    items = [t.replace("\n", " ") for t in texts(4, seed=9, words=30)]
    clean = texts(30, seed=2)
    words = items[1].split()
    edited = " ".join("swapped" if i % 6 == 5 else w for i, w in enumerate(words))
    rows = [*clean, f"{clean[0]} {items[0].upper()} {clean[1]}", f"{clean[2]}\n{edited}!", " ".join(items[2].split()[5:20]), " ".join(items[3].split()[:8]), *ODD]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (9, items[0])], "item_id long, text string")
    docs = table(spark, rows)
    got = {(r.doc_id, r.item_id) for r in contamination.overlaps(docs, benchmark).collect()}
    assert got == {(30, 0), (30, 9), (31, 1), (32, 2)}
    assert contamination.without_contaminated(docs, benchmark).count() == len(rows) - 3
    assert contamination.overlaps(docs, benchmark.limit(0)).count() == 0
    assert contamination.overlaps(docs.limit(0), benchmark).count() == 0


def overlap(words: list[str], item: list[str], window: int = 13) -> bool:
    """Every way to lay ``item`` over ``words``, and every window of it."""
    width = min(window, len(item))
    for shift in range(-len(item), len(words)):
        equal = [0 <= shift + i < len(words) and words[shift + i] == w for i, w in enumerate(item)]
        if any(sum(equal[i : i + width]) >= 0.8 * width for i in range(len(item) - width + 1)):
            return True
    return False


def test_items_of_every_length_are_found(spark):
    pick = random.Random(4)
    items = [[f"w{n}x{i}" for i in range(n)] for n in range(1, 31)]
    rows = []
    for item in items:
        for replaced in range(4):
            for _ in range(3):
                places = pick.sample(range(len(item)), min(replaced, len(item)))
                copy = ["other" if i in places else w for i, w in enumerate(item)]
                rows.append(["before"] * pick.randint(0, 3) + copy[pick.randint(0, 1) :] + ["after"] * pick.randint(0, 3))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.overlaps(table(spark, [" ".join(r) for r in rows]), benchmark).collect()}
    assert got == {(d, i) for d, words in enumerate(rows) for i, item in enumerate(items) if overlap(words, item)}
