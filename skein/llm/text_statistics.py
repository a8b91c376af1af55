"""Statistics of whole texts that quality rules are made of."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = b"#*$%&|<>"
STOPS = b".!?"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["words", "word_length", "symbols", "stops", "upper", "digits", "repeated", "distinct", "top_word", "dup_lines", "line_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words which the text holds more than once."""
    runs = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(runs)
    if len(seen) == len(runs):
        return 0
    covered, end = 0, 0
    for i, run in enumerate(runs):
        if seen[run] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def held(text: bytes, characters: bytes) -> int:
    """How many of ``characters`` the text holds."""
    return len(text) - len(text.translate(None, characters))


def text_counts(text: bytes) -> list[int]:
    """The values of ``COUNTS``; words are runs of anything but ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [len(words), len(b"".join(words).decode()), held(text, SYMBOLS), len(lines) - len(set(lines)), repeated_words(words)]


def text_shares(text: bytes) -> list[float]:
    """The values of ``SHARES``: statistics that do not depend on the language."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = text_counts(text)
    seen = Counter(text.split())
    lines, n, chars = text.count(b"\n") + 1, max(n_words, 1), max(word_chars, 1)
    return [
        float(n_words),
        word_chars / n,
        n_symbols / n,
        held(text, STOPS) / n,
        held(text, UPPER) / chars,
        held(text, DIGITS) / chars,
        n_repeat_words / n,
        len(seen) / n,
        max(seen.values(), default=0) / n,
        n_dup_lines / lines,
        n_words / lines,
    ]


def _column(text: Column, measure: Callable[[bytes], list], names: list[str], kind: T.DataType, arrow: pa.DataType) -> Column:
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [measure(t or b"") for t in batch.cast(pa.binary()).to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([r[i] for r in rows], arrow) for i in range(len(names))], names)

    measured.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(measured, T.StructType([T.StructField(n, kind) for n in names]))(text)


def counts(text: Column) -> Column:
    """A struct of ``COUNTS``; null counts as an empty text."""
    return _column(text, text_counts, COUNTS, T.LongType(), pa.int64())


def shares(text: Column) -> Column:
    """A struct of ``SHARES``; null counts as an empty text."""
    return _column(text, text_shares, SHARES, T.DoubleType(), pa.float64())
