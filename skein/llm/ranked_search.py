"""Ranked lexical search for a set of questions over a whole corpus, exact to the last place.

A document's score for a question is the inner product of two sparse vectors:
the question's term weights, and the document's term frequencies dampened by its
length.  Each task arranges its documents in ball trees.  A ball's centre and
radius bound the score of every document in it, so a question descends into the
most promising ball first and stops when no ball left can reach its best results
so far.  Bounds are rounded up; documents are scored in whole numbers.

Questions are taken in blocks of bounded size, each against all documents, and a
task returns its best documents only.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.session import checkpoint_root

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The same for UTF-8 bytes: lower case, and blanks between terms.
TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
#: Pairs of question and term in a block.
BLOCK_TERMS = 50_000
#: Documents in the smallest balls.
LEAF = 128
#: Relative error that sums of floating-point numbers stay far below.
SLACK = 1e-9


def question_terms(questions: DataFrame) -> DataFrame:
    """``(item_id, term, n)``: how often each term stands in a question."""
    lower = F.translate("text", UPPER, LOWER)
    terms = questions.select("item_id", "text").distinct().select("item_id", F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term"))
    return terms.where("item_id is not null").groupBy("item_id", "term").agg(F.count("*").alias("n"))


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, counts)``: a document's number of terms, and how often it holds those of the vocabulary."""
    kind = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"].cast(pa.binary()):
                words = (text.as_py() or b"").translate(TERM_BYTES).split()
                known = np.array([i for i in map(vocabulary.get, words) if i is not None], dtype=np.int32)
                which, n = np.unique(known, return_counts=True)
                sizes.append(len(words))
                terms.append(which)
                counts.append(n.astype(np.int32))
            ends = np.cumsum([0, *map(len, terms)], dtype=np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate([*x, np.zeros(0, np.int32)])) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), *lists], schema=kind)

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


class Vectors:
    """Sparse vectors of documents: the terms and whole-number values of one after the other."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.ids, self.sizes, self.terms, self.values = ids, sizes, terms, values
        self.starts = np.cumsum(sizes) - sizes

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = self.sizes[rows]
        at = np.repeat(self.starts[rows] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return Vectors(self.ids[rows], sizes, self.terms[at], self.values[at])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Each document's inner product with ``weights``, one for each term."""
        return np.add.reduceat(self.values * weights[self.terms], self.starts)


class Ball:
    """Documents around a centre, with two smaller balls inside it or the documents themselves.

    Coordinates are values times the terms' ``scale``, which makes rare terms count
    in distances as they do in scores.
    """

    def __init__(self, docs: Vectors, scale: np.ndarray):
        n = len(docs.ids)
        centre = np.bincount(docs.terms, docs.values, len(scale)) * scale / n
        self.terms = np.flatnonzero(centre)
        self.centre = centre[self.terms]
        squares = np.add.reduceat((docs.values * scale[docs.terms]) ** 2, docs.starts)
        own = float(self.centre @ self.centre)
        apart = squares - 2 * docs.times(scale * centre) + own
        self.radius = math.sqrt(max(float(apart.max()), 0.0) + SLACK * (float(squares.max()) + own))
        self.docs, self.inner = docs, []
        if n > LEAF:
            far = docs.take(np.array([apart.argmax()]))
            line = -scale * centre
            line[far.terms] += scale[far.terms] ** 2 * far.values
            order = np.argpartition(docs.times(line), n // 2)
            self.inner = [Ball(docs.take(half), scale) for half in (order[: n // 2], order[n // 2 :])]
            self.docs = None

    def bound(self, question: np.ndarray, length: float) -> float:
        """No document in the ball scores more; ``question`` is divided by the scale and has that length."""
        return (float(question[self.terms] @ self.centre) + length * self.radius) * (1 + SLACK)


def improve(best: list[tuple[int, int]], most: int, tree: Ball, weights: np.ndarray, question: np.ndarray) -> None:
    """Put the tree's best documents for a question into ``best``, a heap of up to ``most`` pairs of score and negative id.

    ``weights`` are the question's in whole numbers, ``question`` the same divided by the scale.
    """
    length = math.sqrt(float(question @ question)) * (1 + SLACK)
    balls = [(-tree.bound(question, length), 0, tree)]
    made = 1
    while balls:
        bound, _, ball = heapq.heappop(balls)
        if len(best) == most and -bound < best[0][0]:
            return
        for inner in ball.inner:
            heapq.heappush(balls, (-inner.bound(question, length), made, inner))
            made += 1
        if not ball.inner:
            scores = ball.docs.times(weights)
            for i in np.flatnonzero(scores >= (best[0][0] if len(best) == most else 1)).tolist():
                found = (int(scores[i]), -int(ball.docs.ids[i]))
                if len(best) < most:
                    heapq.heappush(best, found)
                else:
                    heapq.heappushpop(best, found)


def _searched(counted: DataFrame, weights: np.ndarray, asked: list[tuple[int, np.ndarray, np.ndarray]], docs: int, terms: int, most: int) -> DataFrame:
    """``(item_id, doc_id, score)``: the best documents of each task; ``asked`` has a question's id, terms and their numbers."""
    kind = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])
    scale = np.maximum(weights, 1).astype(np.float64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        for batch in batches:
            sizes = batch["terms"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            if not len(sizes):
                continue
            frequency = batch["counts"].flatten().to_numpy().astype(np.int64)
            damping = 100 - 25 + 25 * batch["n"].to_numpy() * docs // terms
            values = 1_000_000_000 * frequency // (1000 * frequency + 12 * np.repeat(damping, sizes))
            tree = Ball(Vectors(batch["doc_id"].to_numpy(), sizes, batch["terms"].flatten().to_numpy(), values), scale)
            for found, (_, which, times) in zip(best, asked, strict=True):
                exact = np.zeros(len(weights), dtype=np.int64)
                exact[which] = weights[which] * times
                improve(found, most, tree, exact, exact / scale)
        rows = [(item, -doc, score) for (item, _, _), found in zip(asked, best, strict=True) for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (zip(*rows, strict=True) if rows else ([], [], []))], schema=kind)

    held = counted.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    return held.mapInArrow(search, "item_id long, doc_id long, score long")


def _block(item: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(item), F.lit(blocks))


def search(docs: DataFrame, questions: DataFrame, most: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``most`` documents with the highest scores above 0 for each question.

    ``docs`` has ``doc_id`` and ``text``, ``questions`` has ``item_id`` and ``text``; other columns are ignored.
    Of equal scores the smaller ``doc_id`` comes first.  Null and empty texts
    have no terms: such documents are never found, and such questions find nothing.
    Rows without an id are never returned.  Repeated documents rank one
    after the other.  Texts of one ``item_id`` form one question, equal ones counted once.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    wanted = question_terms(questions).checkpoint()
    blocks = 1 + wanted.count() // BLOCK_TERMS
    results = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        terms = wanted.where(_block(F.col("item_id"), blocks) == block).toPandas()
        words = terms["term"].unique()
        if not len(words):
            continue
        numbers = {word: i for i, word in enumerate(words)}
        counted = _counted(docs, {word.encode(): i for word, i in numbers.items()}).checkpoint()
        total = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
        if not total.docs:
            break
        holding = np.zeros(len(words))
        frequent = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toPandas()
        holding[frequent["term"]] = frequent["n"]
        weights = np.floor(1000 * np.log((2.0 * total.docs + 2) / (2 * holding + 1))).astype(np.int64)
        asked = [(int(item), rows["term"].map(numbers).to_numpy(), rows["n"].to_numpy()) for item, rows in terms.groupby("item_id")]
        results = results.unionByName(_searched(counted, weights, asked, total.docs, total.terms, most).checkpoint())
    best = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return results.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
