"""Groups of 64-bit fingerprints that differ in few bits, by the generalised pigeonhole principle.

The bits are dealt into parts, each with a threshold of its own; thresholds
that add up to ``most - parts + 1`` suffice, because two fingerprints at most
``most`` bits apart must meet the threshold in at least one part.  Correlated
bits share a part, and a dynamic program picks the thresholds (and the number
of parts) with the least estimated work, so that a larger corpus gets more
selective keys.  The choice changes the cost, never the result.

Within a bucket not all pairs are compared.  Every member is first held against
a few leaders, which joins dense groups of near copies at once; then only
members of different groups are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.operators.components import connected_components

#: Comparisons that cost as much as one more row to shuffle.
ROW_COST = 200
MOST_FLIPS = 2


def bits_together(prints: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each two bits how many have both set."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((64, 64)), 0
        for batch in batches:
            values = batch[0].to_numpy(zero_copy_only=False).astype(np.int64)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            rows += len(values)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(4097), "n": np.append(total.ravel(), rows).astype(np.int64)})

    cells = prints.select(column).mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(4097)
    table[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return int(table[4096]), table[:4096].reshape(64, 64)


def correlated_parts(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """All 64 bits in ``parts`` groups of about one size, each grown from the bit most correlated with its members."""
    share = together / max(n, 1)
    one = share.diagonal()
    spread = np.sqrt(np.maximum(one * (1 - one), 1e-9))
    linked = np.abs(share - np.outer(one, one)) / np.outer(spread, spread)
    free, groups = set(range(64)), []
    for left in range(parts, 0, -1):
        size = len(free) // left
        group = [max(sorted(free), key=lambda b: linked[b, sorted(free)].sum())]
        free.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: linked[b, group].sum()))
            free.discard(group[-1])
        groups.append(group)
    return groups


def _work(n: int, differ: np.ndarray, flips: int) -> float:
    """Estimated comparisons for a part in which ``flips`` bits may differ; ``differ``: how often each bit does."""
    if flips < 0:
        return 0.0
    chance = np.zeros(flips + 1)  # of so many differing bits in the part
    chance[0] = 1
    for p in differ:
        chance = chance * (1 - p) + np.append(0, chance[:-1]) * p
    ways = [comb(len(differ) - k, flips - k) for k in range(flips + 1)]
    return comb(len(differ), flips) * n * ROW_COST + n * n / 2 * float(chance @ ways)


def masks_for(n: int, together: np.ndarray, most: int) -> list[int]:
    """Bit masks such that any two fingerprints at most ``most`` bits apart agree under one of them."""
    one = together.diagonal() / max(n, 1)
    differ = 2 * one * (1 - one)
    plans = []
    for parts in range(1, most + 2):
        groups = correlated_parts(n, together, parts)
        best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # by the sum of the thresholds so far
        for group in groups:
            step: dict[int, tuple[float, list[int]]] = {}
            for total, (cost, chosen) in best.items():
                for flips in range(-1, MOST_FLIPS + 1):
                    option = (cost + _work(n, differ[group], flips), [*chosen, flips])
                    step[total + flips] = min(step.get(total + flips, option), option)
            best = step
        if found := best.get(most - parts + 1):
            plans.append((*found, groups))
    _, thresholds, groups = min(plans)
    return [
        int(np.array([sum(1 << b for b in group if b not in free)], dtype=np.uint64).view(np.int64)[0])
        for group, flips in zip(groups, thresholds, strict=True)
        if flips >= 0
        for free in combinations(group, flips)
    ]


def distance(one: str | Column, other: str | Column) -> Column:
    one, other = (F.col(x) if isinstance(x, str) else x for x in (one, other))
    return F.bit_count(one.bitwiseXOR(other))


def near_groups(items: DataFrame, most: int, confirm: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``(id, component)`` for each item linked to another one.

    ``items`` has ``id`` (unique) and ``print``.  Two items are linked if their
    prints differ in at most ``most`` bits and ``confirm``, which gets pairs
    ``(a, b)`` of ids, keeps the pair.
    """
    items = items.select("id", "print").checkpoint()
    masks = masks_for(*bits_together(items, "print"), most)
    keys = F.transform(F.array(*map(F.lit, masks)), lambda m: F.xxhash64(m, F.col("print").bitwiseAND(m)))
    return linked_groups(items, keys, lambda one, other: distance(one, other) <= most, confirm)


def linked_groups(
    items: DataFrame, keys: Column, near: Callable[[Column, Column], Column], confirm: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """``(id, component)`` for each item linked to another one.

    Two items are linked if they share one of their ``keys``, an array, if
    ``near`` holds for their prints and if ``confirm`` keeps the pair.  ``items``
    is read several times.
    """
    confirm = confirm or (lambda pairs: pairs)
    member = F.struct("print", "id")
    rank = partial(F.xxhash64, "id")
    buckets = items.select("id", "print", F.explode(keys).alias("bucket"))
    leaders = (
        buckets.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.array(F.min(member), F.max(member), F.min_by(member, rank()), F.max_by(member, rank())).alias("leaders"))
        .where("n > 1")
        .select("bucket", F.explode(F.array_distinct("leaders")).alias("leader"))
    )
    led = (
        buckets.join(leaders, "bucket")
        .where((F.col("id") != F.col("leader.id")) & near(F.col("print"), F.col("leader.print")))
        .select(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b"))
        .distinct()
    )
    first = connected_components(confirm(led))

    grouped = items.join(first, "id", "left").withColumn("own", F.coalesce("component", "id")).checkpoint()
    buckets = grouped.select("id", "print", "own", F.explode(keys).alias("bucket"))
    mixed = (
        buckets.groupBy("bucket", "own")
        .agg(F.count("*").alias("n"))
        .groupBy("bucket")
        .agg(F.max_by("own", F.struct("n", "own")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select("bucket", "main")
    )
    some = buckets.join(mixed, "bucket")
    others = some.where("own <> main").select("bucket", F.col("id").alias("id2"), F.col("print").alias("print2"), F.col("own").alias("own2"))
    across = (
        some.join(others, "bucket")
        .where((F.col("own") != F.col("own2")) & ((F.col("own") == F.col("main")) | (F.col("id") < F.col("id2"))) & near(F.col("print"), F.col("print2")))
        .select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b"))
        .distinct()
    )
    return connected_components(first.toDF("a", "b").unionByName(confirm(across)))
