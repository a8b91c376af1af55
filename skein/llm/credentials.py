"""Finding credentials, also those whose parts are harmless by themselves.

Named secrets, access key ids and long hexadecimal strings give themselves away.
A login name, a server's address or a random-looking word does not: each of them
is a weak candidate and is reported only where its counterpart stands close by in
the same block of text, because together they open something.  A secret's
counterpart is a login or an endpoint; the counterpart of these is a secret.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds that are reported wherever they stand.  Patterns work on UTF-8 bytes, so that case folding stays within ASCII.
NAMED = {
    "assign": re.compile(rb"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
    "access": re.compile(rb"AKIA[A-Z0-9]{16,}+"),
    "hex": re.compile(rb"[0-9a-f]{24,}+"),
}
#: Characters in an assigned value at least.
LEAST_VALUE = 6

#: Kinds that need a counterpart.  Each search starts where a run of its characters does, which keeps it linear.
WEAK = {
    "login": re.compile(
        rb"(?i)(?<![a-z0-9])(?:user(?:_?name)?|login|client_?id|account)[\"']?\x20*[:=]\x20*[\"']?[^\s\"',;]{3,}+"
        rb"|(?<![a-z0-9._%+-])[a-z0-9._%+-]++@[a-z0-9-]++(?:\.[a-z0-9-]++)++"
    ),
    "endpoint": re.compile(rb"(?i)(?<![a-z0-9+.-])(?:[a-z][a-z0-9+.-]*+://[^\s\"'<>]++|[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]+)?(?![0-9.]))"),
    "phrase": re.compile(rb"(?i)(?<![a-z0-9])(?:pass|pwd|pin|auth|credentials?)[\"']?\x20*[:=]\x20*[\"']?[^\s\"',;]{4,}+|(?<![a-z0-9+/_-])[a-z0-9+/_-]{16,}+"),
}
SECRETS = {"assign", "hex", "phrase"}
KINDS = [*NAMED, *WEAK]
#: Bytes between two parts that belong together; a blank line counts as that many.
REACH = 200


def named_spans(text: bytes, kind: str) -> list[tuple[int, int]]:
    """Places in bytes; an assigned value that is too short is skipped as a whole."""
    return [m.span() for m in NAMED[kind].finditer(text) if kind != "assign" or len(m[1]) >= LEAST_VALUE]


def looks_random(word: bytes) -> bool:
    """Has a word upper and lower case letters and digits, as generated keys do?"""
    return all(re.search(kind, word) for kind in (rb"[A-Z]", rb"[a-z]", rb"[0-9]"))


def weak_spans(text: bytes, kind: str) -> list[tuple[int, int]]:
    found = WEAK[kind].finditer(text)
    return [m.span() for m in found if kind != "phrase" or b"=" in m[0] or b":" in m[0] or looks_random(m[0])]


def near(own: np.ndarray, others: np.ndarray, reach: int) -> np.ndarray:
    """Interval join: which ``own`` spans, rows of start and end, have one of ``others`` less than ``reach`` away?

    The spans that begin before the end of the reach, less those that end before its
    start, are the ones inside.  Both counts come from sorted ends, so no pairs are made.
    """
    begun = np.searchsorted(np.sort(others[:, 0]), own[:, 1] + reach, "left")
    ended = np.searchsorted(np.sort(others[:, 1]), own[:, 0] - reach, "right")
    return begun > ended


def linked_spans(text: bytes, named: dict[str, list], reach: int) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the weak candidates with a counterpart in reach, in bytes."""
    parts = [(kind, *span) for kind, spans in named.items() for span in spans]
    parts += [(kind, *span) for kind in WEAK for span in weak_spans(text, kind)]
    secret = np.array([kind in SECRETS for kind, _, _ in parts], dtype=bool)
    if secret.all() or not secret.any():
        return []
    places = np.array([span for _, *span in parts], dtype=np.int64)
    blocks = np.array([m.start() for m in re.finditer(rb"\n[\x20\t\r]*+\n", text)], dtype=np.int64)
    apart = places + reach * np.searchsorted(blocks, places[:, :1])
    linked = np.zeros(len(parts), dtype=bool)
    linked[secret] = near(apart[secret], apart[~secret], reach)
    linked[~secret] = near(apart[~secret], apart[secret], reach)
    taken = places[: sum(map(len, named.values()))]
    if len(taken):
        linked &= ~near(places, taken, 0)  # part of a named secret
    return [part for part, kept in zip(parts, linked, strict=True) if kept and part[0] in WEAK]


def credentials(text: bytes, reach: int = REACH) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all named and linked parts by start, then kind, in code points."""
    named = {kind: named_spans(text, kind) for kind in NAMED}
    found = [(kind, *span) for kind, spans in named.items() for span in spans] + linked_spans(text, named, reach)
    if found and not text.isascii():
        before = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)  # a code point counts from its first byte on
        found = [(kind, int(before[i]) - 1, int(before[j - 1])) for kind, i, j in found]
    return sorted(found, key=lambda part: (part[1], KINDS.index(part[0])))


def find_credentials(text: Column, reach: int = REACH) -> Column:
    """``array<struct<kind, start, end>>``: the credentials of each whole text, by start; null and empty texts have none.

    Every row stands for itself, so repeated rows and further columns change nothing.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = (credentials(t or b"", reach) for t in batch.cast(pa.binary()).to_pylist())
            yield pa.array([[dict(zip(("kind", "start", "end"), part, strict=True)) for part in row] for row in rows], kind)

    found.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(found, "array<struct<kind:string,start:int,end:int>>")(text)
