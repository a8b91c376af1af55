"""Training documents that hold benchmark passages, also with some words replaced.

Seeds are hashes over some positions of a run of words: a mask skips the
others, so a replaced word there does not hide the match.  Documents and
benchmark items that share a seed are laid over each other at that place and
compared word by word.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.sizes import broadcast_if_small
from skein.session import checkpoint_root

#: Positions that count, of the words from a place on: five words in each seed.  Two replaced words in 13 leave one seed whole.
MASKS = [(0, 1, 3, 5, 6), (0, 2, 3, 4, 7)]
NOT_WORD = r"[^\p{L}\p{N}]+"


def word_hashes(text: Column) -> Column:
    """Hashes of the text's words, in lower case and without punctuation."""
    return F.transform(F.filter(F.split(F.lower(text), NOT_WORD), lambda w: w != ""), lambda w: F.xxhash64(w))


def seeds(words: str, mask: tuple[int, ...]) -> Column:
    """A hash for each place of the array ``words`` at which the mask fits."""
    last = F.size(words) - mask[-1] - 1
    at = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(*(F.get(words, i + k) for k in mask)))


def short_masks(words: int, replaced: int) -> list[tuple[int, ...]]:
    """Masks for an item of so many words, one of which fits whichever ``replaced`` words differ.

    The words are dealt into two parts more than can differ, and each mask leaves ``replaced`` parts out.
    """
    parts = [range(k, words, replaced + 2) for k in range(replaced + 2)]
    kept = {tuple(sorted(i for part in some for i in part)) for some in combinations(parts, 2)}
    return sorted({tuple(i - mask[0] for i in mask) for mask in kept if mask})


def _placed_seeds(table: DataFrame, key: str, place: str, masks: list[tuple[Column, tuple[int, ...]]]) -> DataFrame:
    """``(key, mask, place, seed)`` of every seed; each mask comes with a condition on the rows that it is for."""
    none = F.array().cast("array<bigint>")
    by_mask = table.select(key, F.posexplode(F.array(*(F.when(held, seeds("words", m)).otherwise(none) for held, m in masks))).alias("mask", "seeds"))
    return by_mask.select(key, "mask", F.posexplode("seeds").alias(place, "seed"))


def overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 13, least_similarity: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, words, item_words)`` for each document and benchmark item that overlap.

    ``words`` is the largest number of equal words when the item lies over the
    document.  They overlap if in some ``window`` words (or the whole item, if
    shorter) the share of equal ones is at least ``least_similarity``.  Items
    shorter than ``window`` have masks of their own for each length, so that an item of
    one word matches every document with that word.  Items without words match nothing.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).checkpoint()
    size = F.size("words")
    lengths = sorted(r[0] for r in items.where((size > 0) & (size < window)).select(size).distinct().collect())
    short = [(n, m) for n in lengths for m in short_masks(n, n - ceil(least_similarity * n))]
    own_masks = [(size >= window, m) for m in MASKS] + [(size == n, m) for n, m in short]
    item_seeds = broadcast_if_small(_placed_seeds(items, "item_id", "item_at", own_masks).checkpoint())
    own = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    hits = (
        _placed_seeds(own, "doc_id", "doc_at", [(F.lit(True), m) for _, m in own_masks])
        .join(item_seeds, ["mask", "seed"])
        .select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("item_id", "shift")).alias("hits"))
        .checkpoint()
    )
    near = docs.select("doc_id", "text").join(broadcast_if_small(hits, 24 + 16 * F.size("hits")), "doc_id")
    laid = (
        near.select("doc_id", word_hashes(F.col("text")).alias("words"), "hits")
        .select("doc_id", "words", F.explode("hits").alias("hit"))
        .select("doc_id", "hit.*", "words")
        .join(items.select("item_id", F.col("words").alias("item")), "item_id")
    )
    equal = F.transform("item", lambda w, i: F.coalesce((F.col("shift") + i >= 0) & (F.get("words", F.col("shift") + i) == w), F.lit(False)).cast("int"))
    width = F.least(F.lit(window), F.size("equal"))
    total = lambda xs: F.aggregate(xs, F.lit(0), lambda a, x: a + x)
    dense = F.exists(F.sequence(F.lit(1), F.size("equal") - width + 1), lambda i: total(F.slice("equal", i, width)) >= least_similarity * width)
    return (
        laid.select("doc_id", "item_id", equal.alias("equal"))
        .where(dense)
        .groupBy("doc_id", "item_id")
        .agg(F.max(total("equal")).alias("words"), F.first(F.size("equal")).alias("item_words"))
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """``docs`` without those that overlap with an item of ``benchmark``."""
    found = overlaps(docs, benchmark, **limits).select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(found, 8), "doc_id", "left_anti").select(docs.columns)
