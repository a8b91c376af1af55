"""Reader for saved ranking state: one ``page toPage rank`` line per link.

A valid line, after dropping one trailing ``\\r``, is exactly three fields
separated by single spaces: two unsigned 64-bit integers and a finite
non-negative decimal (scientific notation allowed).  Page 0 is the dummy
sink; its line ``0 0 0.0000000000`` is kept like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.fields import non_negative_double, strip_trailing_cr, unsigned_long


def _parse(lines: DataFrame) -> DataFrame:
    fields = F.split(strip_trailing_cr(F.col("line")), " ", -1)
    return lines.select(
        "*",
        F.size(fields).alias("n_fields"),
        unsigned_long(fields[0]).alias("id"),
        unsigned_long(F.try_element_at(fields, F.lit(2))).alias("dst"),
        non_negative_double(F.try_element_at(fields, F.lit(3))).alias("rank"),
    )


def _valid():
    return (
        (F.col("n_fields") == 3)
        & F.col("id").isNotNull()
        & F.col("dst").isNotNull()
        & F.col("rank").isNotNull()
    )


def read_rank_state_files(spark, path: str | list[str]) -> DataFrame:
    """``(id, dst, rank)`` from saved state text files under ``path``."""
    return read_rank_state(spark.read.text(path).withColumnRenamed("value", "line"))


def read_rank_state(lines: DataFrame) -> DataFrame:
    """``(id, dst, rank)`` for every valid state line; repeats stay."""
    return _parse(lines).where(_valid()).select("id", "dst", "rank")


def rank_state_quarantine(lines: DataFrame) -> DataFrame:
    """The input rows whose ``line`` is not a valid state line."""
    return _parse(lines).where(~_valid()).drop("n_fields", "id", "dst", "rank")
