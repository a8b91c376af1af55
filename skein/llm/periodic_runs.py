"""Finding stretches of a text that repeat themselves, such as looping output of a generator.

A run is a stretch of words in which every word equals the one a period further
on, at least three times over.  Each of its words therefore stands in it three
times or more.  A word that is rarer than that in the segment looked at can't be
part of a run and splits the segment; in the smaller segments more words are too
rare, and so on until nothing changes.  Of ordinary prose little is left by then.
What survives is compared with itself at every possible period.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words in a run at least, and periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Neighbouring words hashed together to find the periods worth a full comparison.
GRAM = 8


def segments(words: np.ndarray) -> list[tuple[int, int]]:
    """``(start, end)`` of the segments in which each word occurs at least ``LEAST_PERIODS`` times; ``words`` are numbers."""
    stable, open_ones = [], [(0, len(words))]
    while open_ones:
        start, end = open_ones.pop()
        if end - start < LEAST_WORDS:
            continue
        _, which, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[which] < LEAST_PERIODS) + start
        if len(rare):
            open_ones += zip([start, *(rare + 1).tolist()], [*rare.tolist(), end], strict=True)
        else:
            stable.append((start, end))
    return sorted(stable)


def _gram_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each ``GRAM`` neighbouring words."""
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    total = np.zeros(len(words) - GRAM + 1, dtype=np.uint64)
    for i in range(GRAM):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + mixed[i : i + len(total)]
    return total


def _smallest_period(words: np.ndarray, start: int, period: int) -> bool:
    """Has the run at ``start`` no period that divides ``period``?"""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            shorter = period // factor
            if np.array_equal(words[start : start + period], words[start + shorter : start + shorter + period]):
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def scan_periods(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a segment.

    Words that equal those a period further on form a stretch of ``matches`` words
    or more.  Every such stretch holds whole grams at evenly spaced places, so a
    period is compared in full only if some of these agree outside the runs
    known for one of its divisors.
    """
    grams, runs = _gram_hashes(words), np.zeros((0, 3), dtype=np.int64)
    for period in range(1, len(words) // LEAST_PERIODS + 1):
        matches = max(LEAST_WORDS - period, (LEAST_PERIODS - 1) * period)
        step = matches - GRAM + 1
        at = np.flatnonzero(grams[: len(grams) - period : step] == grams[period::step]) * step
        if not len(at):
            continue
        known = runs[period % runs[:, 2] == 0] if len(runs) else runs
        for start, length, _ in known:
            at = at[(at < start) | (at + period + GRAM > start + length)]
        if not len(at):
            continue
        ends = np.concatenate(([-1], np.flatnonzero(words[:-period] != words[period:]), [len(words) - period]))
        long_ones = np.flatnonzero(np.diff(ends) > matches)
        found = [(ends[i] + 1, ends[i + 1] - ends[i] - 1 + period, period) for i in long_ones if _smallest_period(words, ends[i] + 1, period)]
        if found:
            runs = np.vstack((runs, np.array(found, dtype=np.int64)))
    return [tuple(run) for run in runs.tolist()]


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start, then period."""
    if len(words) < LEAST_WORDS or max(Counter(words).values()) < LEAST_PERIODS:
        return []
    numbers: dict = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))
    return sorted((start + i, length, period) for start, end in segments(ids) for i, length, period in scan_periods(ids[start:end]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with one period left of each run."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    dropped = np.cumsum(change[:-1]) > 0
    return [w for w, d in zip(words, dropped.tolist(), strict=True) if not d]


def periodic_runs(text: Column) -> Column:
    """A struct of the ``runs`` of each whole text and its ``collapsed`` text.

    ``runs`` are structs of ``start``, ``length`` and ``period`` in words, by start,
    then period; ``collapsed`` has one period of each run, with words joined by single
    blanks.  Null and empty texts have no runs and an empty text.  Every row
    stands for itself.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    kind = pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())])

    def found(texts: pa.Array) -> pa.Array:
        rows, collapsed = [], []
        for text in texts.cast(pa.binary()):
            words = (text.as_py() or b"").split()
            runs = find_runs(words)
            rows.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in runs])
            collapsed.append(b" ".join(without_repeats(words, runs) if runs else words))
        return pa.StructArray.from_arrays([pa.array(rows, kind[0].type), pa.array(collapsed, pa.binary()).cast(pa.string())], fields=list(kind))

    found.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(found, "runs array<struct<start:long,length:long,period:long>>, collapsed string")(text)
