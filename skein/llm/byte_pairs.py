"""Byte-pair encoding of whole documents, split where no token can reach across.

A pair of bytes that occurs inside no token of the vocabulary can never be
merged, so a text may be cut there and its fragments encoded on their own.
Most fragments are single words that come back again and again, so each task
encodes a fragment once and then looks it up.  Decoding joins the bytes of the
tokens.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fragments that a task remembers; then it starts anew, which bounds its memory.
REMEMBERED = 200_000
#: Texts whose tokens a task holds at a time.
PIECE = 1000


def token_bytes(spec: dict) -> list[bytes]:
    """The bytes of each token id of a byte-level vocabulary."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokens = {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.uint16) << np.uint16(8) | second


def cut_pairs(tokens: list[bytes]) -> np.ndarray:
    """For each pair of bytes, as a 16-bit number: may a text be cut between them?

    The pair must occur inside no token.  The splitter that runs before the
    merges looks ahead after white space and around apostrophes, and a fragment
    must be valid text, so no cut is made there either.
    """
    free = np.ones(1 << 16, dtype=bool)
    for token in tokens:
        both = np.frombuffer(token, dtype=np.uint8)
        free[_pairs(both[:-1], both[1:])] = False
    table = free.reshape(256, 256)
    table[[b for b in range(128) if chr(b).isspace()] + [ord("'")]] = False
    table[:, [ord("'"), *range(0x80, 0xC0)]] = False
    return free


def wide_space_pairs() -> np.ndarray:
    """The last two bytes of each white-space character that has several."""
    wide = np.zeros(1 << 16, dtype=bool)
    for code in range(0x80, 0x3001):
        if chr(code).isspace():
            wide[int.from_bytes(chr(code).encode()[-2:], "big")] = True
    return wide


def fragments(text: bytes, free: np.ndarray, wide: np.ndarray) -> list[bytes]:
    """``text`` cut at every certain boundary."""
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) < 2:
        return [text] if text else []
    pairs = _pairs(data[:-1], data[1:])
    cuts = np.flatnonzero(free[pairs]) + 1
    cuts = cuts[~wide[pairs[np.maximum(cuts - 2, 0)]]].tolist()
    return [text[i:j] for i, j in zip([0, *cuts], [*cuts, len(text)], strict=True)]


def word_encoder(spec: dict) -> Callable[[str], list[int]]:
    """Encodes one word, letters only with a blank before them or not, by the merges of ``spec``.

    Such a word is not split before it is merged, which saves most of what a
    call of the full tokenizer costs.
    """
    import tiktoken

    tokens, vocabulary = token_bytes(spec), spec["model"]["vocab"]
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    merged = (vocabulary[a + b] for a, b in pairs)
    ids = list(dict.fromkeys(chain((i for i in vocabulary.values() if len(tokens[i]) == 1), merged)))
    words = tiktoken.Encoding("words", pat_str=r" ?\p{L}+", mergeable_ranks={tokens[i]: rank for rank, i in enumerate(ids)}, special_tokens={})
    return lambda word: [ids[rank] for rank in words.encode_ordinary(word)]


class _Ids(dict):
    """Token ids of fragments that were encoded before, as bytes of 32-bit numbers, which take little memory."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.word = word_encoder(json.loads(spec))

    def __missing__(self, fragment: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text = fragment.decode()
        plain = text.removeprefix(" ").isalpha()
        ids = self.word(text) if plain else self.tokenizer.encode(text, add_special_tokens=False).ids
        self[fragment] = found = np.array(ids, dtype=np.int32).tobytes()
        return found


def _spec(tokenizer_file: str) -> tuple[str, dict]:
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    spec = json.loads(text)
    splitter = spec.get("pre_tokenizer") or {}
    if spec["model"]["type"] != "BPE" or spec.get("normalizer") or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
        raise ValueError(f"{tokenizer_file} is no byte-level BPE without normalizer and prefix space")
    return text, spec


def _encoder(tokenizer_file: str) -> tuple[Callable[[Iterator[pa.Array]], Iterator[pa.ListArray]], list[bytes]]:
    """A function from batches of texts to smaller batches of token ids, and the bytes of each token."""
    spec, parsed = _spec(tokenizer_file)
    tokens = token_bytes(parsed)
    free, wide = cut_pairs(tokens), wide_space_pairs()

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        ids = _Ids(spec)
        for batch in batches:
            for at in range(0, max(len(batch), 1), PIECE):
                texts = batch.slice(at, PIECE).cast(pa.binary())
                rows = [b"".join([ids[part] for part in fragments(text.as_py() or b"", free, wide)]) for text in texts]
                ends = np.cumsum([0, *map(len, rows)]) // 4
                yield pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(rows), np.int32))

    return encoded, tokens


def _texts(ids: pa.ListArray, tokens: list[bytes]) -> pa.Array:
    lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values, at, texts = ids.flatten().to_numpy(zero_copy_only=False), 0, []
    for n in lengths:
        texts.append(b"".join([tokens[i] for i in values[at : at + n].tolist()]).decode("utf-8", "replace"))
        at += n
    return pa.array(texts, pa.string())


def _column(function: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], kind: T.DataType, values: Column) -> Column:
    function.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(function, kind)(values)


def encode(text: Column, tokenizer_file: str) -> Column:
    """Token ids of each whole text, as the tokenizer in ``tokenizer_file`` gives them.

    Null and empty texts have no ids.  A special token's own string in a text
    becomes that token.  The file is read where the query is built and travels
    with the job.
    """
    return _column(_encoder(tokenizer_file)[0], T.ArrayType(T.IntegerType()), text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of each array of token ids; null and empty arrays give an empty text."""
    tokens = token_bytes(_spec(tokenizer_file)[1])

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _texts(batch, tokens)

    return _column(decoded, T.StringType(), ids)


def encode_and_decode(text: Column, tokenizer_file: str) -> Column:
    """A struct of each text's token ``ids`` and the ``text`` decoded from them, made in one go by one process a task."""
    encoder, tokens = _encoder(tokenizer_file)

    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encoder(batches):
            yield pa.StructArray.from_arrays([ids, _texts(ids, tokens)], ["ids", "text"])

    kind = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("text", T.StringType())])
    return _column(coded, kind, text)
