"""Line and token splitting with the semantics of a JVM line reader and
``String.split(" ")``.

* A text splits into lines at ``\\r\\n``, ``\\n`` or ``\\r``.  A final line break
  adds no empty line and an empty text has no lines at all.
* A line splits on the single space U+0020 only.  Leading and inner empty
  tokens are kept, trailing empty tokens are dropped, so an empty line yields
  one empty token and a line of only spaces yields none.  Tabs, ideographic
  spaces and punctuation stay inside tokens; no case folding or Unicode
  normalisation is done.

Everything is a JVM-side column expression, so tokenising stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\n|\r"


def text_lines(text: Column) -> Column:
    """array<string> of the lines of ``text``; empty for null or empty text."""
    body = F.regexp_replace(text, r"(\r\n|\n|\r)\z", "")
    return F.when(text.isNull() | (text == ""), F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_BREAK, -1)
    )


def line_tokens(line: Column) -> Column:
    """array<string> of the space-separated tokens of one line."""
    trimmed = F.rtrim(line, F.lit(" "))
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def text_tokens(text: Column) -> Column:
    """array<string> of all tokens of all lines of ``text``."""
    return F.flatten(F.transform(text_lines(text), line_tokens))
