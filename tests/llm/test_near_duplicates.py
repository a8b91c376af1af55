import random

import numpy as np

from skein.llm import hamming, near_duplicates
from skein.llm.simhash import shingle_fingerprint
from tests.llm.samples import ODD, table, texts


def plain_components(prints: dict[int, int], most: int) -> dict[int, int]:
    found: dict[int, int] = {}
    for start in sorted(prints):
        todo = [] if start in found else [start]
        found.setdefault(start, start)
        while todo:
            at = todo.pop()
            for other in prints:
                if other not in found and (prints[at] ^ prints[other]).bit_count() <= most:
                    found[other] = start
                    todo.append(other)
    return found


def test_groups_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(6)
    cores = [pick.getrandbits(64) for _ in range(60)]
    prints = {i: pick.choice(cores) ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 5))) for i in range(700)}
    items = spark.createDataFrame([(i, int(np.uint64(p).view(np.int64))) for i, p in prints.items()], "id long, print long")
    for most in (1, 3, 4):
        got = {r.id: r.component for r in hamming.near_groups(items, most).collect()}
        assert {i: got.get(i, i) for i in prints} == plain_components(prints, most)


def test_masks_cover_every_small_difference():
    pick = random.Random(7)
    together = np.full((64, 64), 0.25)
    np.fill_diagonal(together, 0.5)
    for n in (100, 10**6, 10**9):
        masks = hamming.masks_for(n, together * n, 4)
        for _ in range(300):
            differing = sum(1 << b for b in pick.sample(range(64), 4))
            assert any(differing & m == 0 for m in masks)


def test_documents(spark):
    body = texts(20, seed=11, words=200)
    rows = [*body, body[3], body[4].upper(), body[5] + " end", *ODD]
    docs = table(spark, rows)
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_components(docs, 4, 4).collect()}
    prints = {i: shingle_fingerprint((t or "").encode(), 4) & (1 << 64) - 1 for i, t in enumerate(rows)}
    assert {i: r.component_id for i, r in got.items()} == plain_components(prints, 4)
    assert got[20].component_id == 3 and got[21].component_id == 4 and got[23].fingerprint == 0
    assert near_duplicates.keep_first_of_group(docs, 4, 4).count() == len({r.component_id for r in got.values()})
    assert near_duplicates.near_duplicate_components(docs.limit(0), 4, 4).count() == 0
