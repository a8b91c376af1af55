"""SimHash fingerprints of documents, and the normal form of lines."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEED = 42
#: Hashes whose bits are spread out at a time.
BLOCK = 255 * 256


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of ``hashes``."""
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # Eight bits are added up in one number; each count of up to 255 fits its byte.
        sums = np.add.reduceat(bits.view(np.uint64), np.arange(0, len(bits), 255), axis=0)
        ones += sums.view(np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def shingle_fingerprint(text: bytes, words: int) -> int:
    """SimHash over runs of ``words`` words, repeats included; 0 without any word."""
    found = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    spans = zip(starts, ends[words - 1 :].tolist(), strict=False) if len(found) >= words else [(0, len(joined))]
    digest = xxhash.xxh64_intdigest
    return majority_bits(np.array([digest(joined[i:j], SEED) for i, j in spans], dtype=np.uint64))


def document_fingerprint(words: int):
    """A column function: the fingerprint of a text as a signed 64-bit number; null counts as empty."""

    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shingle_fingerprint(t or b"", words) for t in batch.cast(pa.binary()).to_pylist()], pa.int64())

    fingerprints.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(fingerprints, T.LongType())


#: Upper case to lower case and punctuation to blanks; digits stay, because rows of numbers differ in nothing else.
LINE_FORM = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


#: Punctuation of East Asian scripts, and characters of scripts written without blanks between words, in UTF-8.
WIDE_MARKS = re.compile(rb"\xe3\x80[\x80-\x84\x88-\xbf]|\xef\xbc[\x80-\x8f\x9a-\xa0]")
UNSPACED = re.compile(
    rb"[\xe3-\xe9][\x80-\xbf]{2}|\xe0[\xb8-\xbb][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf]|\xf0[\xa0-\xb3][\x80-\xbf]{2}"
)


def line_words(line: bytes) -> list[bytes]:
    """The words of a line's normal form; each character of Chinese, Japanese, Thai and the like is one."""
    form = line.translate(LINE_FORM)
    if not form.isascii():
        form = UNSPACED.sub(rb" \g<0> ", WIDE_MARKS.sub(b" ", form))
    return form.split()
