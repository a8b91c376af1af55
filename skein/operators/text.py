"""Line splitting, tokenising and word counts over post texts.

Splitting uses ``skein.functions.text`` (line-reader and single-space
semantics); the count is a partially aggregated ``groupBy``, so frequent
words -- word frequencies are Zipf-like -- cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.text import text_lines, text_tokens


def read_lines(df: DataFrame, col: str = "text") -> DataFrame:
    """``(value)``: one row per line of every non-null text."""
    return df.select(F.explode(text_lines(F.col(col))).alias("value"))


def tokenize(df: DataFrame, col: str = "text", keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """``(*keep, word)``: one row per token occurrence, empty tokens included."""
    return df.select(*keep, F.explode(text_tokens(F.col(col))).alias("word"))


def word_count(df: DataFrame, col: str = "text") -> DataFrame:
    """``(word, n)`` per distinct token, the empty token included; case-sensitive."""
    words = df.select(F.explode(text_tokens(F.col(col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(df: DataFrame, col: str = "text", n: int = 100) -> DataFrame:
    """``(position, word, n)``: the ``n`` most frequent non-empty tokens.

    Ties are broken by the word in code point order (Spark compares strings
    by UTF-8 bytes, which orders the same way).
    """
    counts = word_count(df, col).where(F.col("word") != "")
    order = [F.col("n").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "word", "n")
