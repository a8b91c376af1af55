"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language inside the tasks and adds the counts up
in Spark, over all labelled rows.  The model is one matrix of log
probabilities, languages by buckets, small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 14
#: A model has one row for each language; more labels than this are refused.
MOST_LANGUAGES = 200
UNKNOWN = "und"
#: Odd multipliers that mix the characters of an n-gram into one number.
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
#: Texts are counted this many characters at a time.
SLICE = 1 << 20


@dataclass
class LanguageModel:
    languages: list[str]
    #: Log probability of each bucket (rows) in each language (columns).
    log_probability: np.ndarray
    log_prior: np.ndarray


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket is hit by the text's 1-, 2- and 3-grams, lower-cased."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(text[max(0, at - 2) : at + SLICE].lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        mixed = codes * MIX[0]
        for n in (1, 2, 3):
            if len(mixed):
                counts += np.bincount((mixed ^ (mixed >> np.uint32(15))) * MIX[2] >> shift, minlength=BUCKETS)
            if n < 3:
                mixed = mixed[:-1] * MIX[1] + codes[n:] * MIX[0]
    return counts


def train(docs: DataFrame, text: str = "text", label: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """A model of the languages that the rows of ``docs`` are labelled with.

    Rows without text or label are ignored.  Without any row the model knows
    no language and predicts ``und``.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, body in zip(batch["label"].to_pylist(), batch["text"].to_pylist(), strict=True):
                total = totals.setdefault(name, np.zeros(BUCKETS + 1, dtype=np.int64))
                total[:BUCKETS] += gram_counts(body)
                total[BUCKETS] += 1
        for name, total in totals.items():
            hit = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"label": pa.array([name] * len(hit), pa.string()), "bucket": pa.array(hit, pa.int32()), "n": pa.array(total[hit], pa.int64())})

    if docs.select(label).dropna().distinct().limit(MOST_LANGUAGES + 1).count() > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} language labels")
    rows = docs.select(F.col(label).cast("string").alias("label"), F.col(text).alias("text")).dropna()
    counts = rows.mapInArrow(counted, "label string, bucket int, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    languages = sorted(set(table["label"].to_pylist()))
    totals = np.zeros((BUCKETS + 1, len(languages)))
    columns = np.array([languages.index(x) for x in table["label"].to_pylist()], dtype=np.int64)
    totals[table["bucket"].to_numpy(), columns] = table["n"].to_numpy()
    grams = totals[:BUCKETS] + smoothing
    return LanguageModel(
        languages,
        np.log(grams / grams.sum(axis=0)),
        np.log(totals[BUCKETS] / max(1.0, totals[BUCKETS].sum())),
    )


def predict(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score>``: the likeliest language and its posterior probability.

    Texts that are null or hold no letter get ``und`` and 0.  Equal scores go
    to the language that comes first by name.
    """

    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], []
            for body in batch.to_pylist():
                if not model.languages or next(filter(str.isalpha, body or ""), None) is None:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                counts = gram_counts(body)
                hit = np.flatnonzero(counts)
                likelihood = counts[hit] @ model.log_probability[hit] + model.log_prior
                best = int(likelihood.argmax())
                names.append(model.languages[best])
                scores.append(float(1 / np.exp(likelihood - likelihood[best]).sum()))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    predicted.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    return F.arrow_udf(predicted, kind)(text)
