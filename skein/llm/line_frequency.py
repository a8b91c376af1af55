"""Quality rules over documents and over the lines that a host repeats from page to page."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.line_dedup import cut_lines
from skein.llm.simhash import SEED, line_words
from skein.llm.sizes import broadcast_if_small
from skein.llm.text_statistics import counts
from skein.session import checkpoint_root


def line_places(text: bytes) -> dict[int, list[int]]:
    """For each distinct normalised line, by its signed 64-bit hash: the words it holds in all, then its 0-based numbers.

    Lines without words are left out.
    """
    places: dict[int, list[int]] = {}
    for number, line in enumerate(text.split(b"\n")):
        if words := line_words(line):
            key = xxhash.xxh64_intdigest(b" ".join(words), SEED)
            place = places.setdefault(key - (key >> 63 << 64), [0])
            place[0] += len(line.split())
            place.append(number)
    return places


LINES = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64()), ("numbers", pa.list_(pa.int32()))]))


def _places(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        rows = [line_places(t or b"").items() for t in batch.cast(pa.binary()).to_pylist()]
        yield pa.array([[{"line": k, "words": n, "numbers": numbers} for k, (n, *numbers) in row] for row in rows], LINES)


_places.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}


def frequent_lines(docs: DataFrame, host: str, most_docs: int, least_docs: int = 10, most_share: float = 0.02) -> DataFrame:
    """``(doc_id, removed_lines, frequent_words)``: lines that more documents of the host hold than its limit, and their words.

    The limit is ``most_share`` of the host's documents, but ``least_docs`` at
    least and never over ``most_docs``.  Documents without such a line give no row.
    A null host is a host of its own.
    """
    places = F.arrow_udf(_places, "array<struct<line:long,words:long,numbers:array<int>>>")
    host_id = F.xxhash64(host)
    lines = docs.select("doc_id", host_id.alias("host"), F.explode(places("text")).alias("l")).select(
        "doc_id", "host", F.xxhash64("host", "l.line").alias("line"), "l.words", "l.numbers"
    )
    sizes = docs.groupBy(host_id.alias("host")).agg(F.count("*").alias("docs"))
    limit = F.least(F.lit(most_docs), F.greatest(F.lit(least_docs), most_share * F.col("docs")))
    common = lines.groupBy("line").agg(F.count("*").alias("n"), F.first("host").alias("host")).where(F.col("n") > min(most_docs, least_docs))
    # Copied to the documents where it fits, so that a line which very many of them hold is not gathered in one task.
    frequent = broadcast_if_small(common.join(sizes, "host").where(F.col("n") > limit).select("line").checkpoint())
    return (
        lines.join(frequent, "line")
        .groupBy("doc_id")
        .agg(F.sort_array(F.flatten(F.collect_list("numbers"))).alias("removed_lines"), F.sum("words").alias("frequent_words"))
    )


def base_failure(stats: Column, least_words: int = 50, most_repeated: int = 50) -> Column:
    """Is a text too short, or do repeated runs of three words hold over ``most_repeated`` percent of it?"""
    return (stats["n_words"] < least_words) | (100 * stats["n_repeat_words"] > most_repeated * stats["n_words"])


def judge(docs: DataFrame, host: str = "source", most_docs: int = 100, least_left: float = 0.5) -> DataFrame:
    """Every document without the lines that too many documents of its host share, with counts and verdict.

    See ``frequent_lines`` for the limit, which is never over ``most_docs``.

    Gives ``doc_id``, the counts of the whole text, ``base_failed``, ``frequent_words``,
    ``kept``, the remaining ``text`` and the 0-based numbers of its ``removed_lines``.
    A document is rejected if it fails the base rules, or if less than
    ``least_left`` of its words remain.  Null texts stay null, count as empty and fail.
    """
    checkpoint_root(docs.sparkSession)
    frequent = frequent_lines(docs, host, most_docs).checkpoint()
    frequent = broadcast_if_small(frequent, 40 + 4 * F.size("removed_lines"))
    judged = docs.select("doc_id", "text", counts(F.col("text")).alias("stats")).join(frequent, "doc_id", "left")
    words = F.coalesce("frequent_words", F.lit(0))
    depleted = F.col("stats.n_words") - words < least_left * F.col("stats.n_words")
    failed = base_failure(F.col("stats"))
    return judged.select(
        "doc_id",
        "stats.*",
        failed.alias("base_failed"),
        words.alias("frequent_words"),
        (~failed & ~depleted).alias("kept"),
        cut_lines(F.col("text"), F.col("removed_lines")).alias("text"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
    )
