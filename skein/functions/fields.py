"""Strict parsing of the numeric fields found in raw graph and rank text.

Raw exports are only trusted after every field passes a whole-string pattern.
Patterns end in ``\\z`` rather than ``$``: Java's ``$`` also matches before a
final line break, which would let a stray ``\\r`` through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal integer: optional sign, ASCII digits only, leading zeros allowed.
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
# An unsigned decimal integer, as page ids in rank state are written.
UNSIGNED_INTEGER = r"^[0-9]+\z"
# A non-negative decimal with optional fraction and exponent (no sign, NaN or infinity).
NON_NEGATIVE_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_trailing_cr(line: Column) -> Column:
    """Drop one trailing carriage return left by CRLF files."""
    return F.regexp_replace(line, r"\r\z", "")


def signed_long(field: Column) -> Column:
    """The field as a 64-bit integer, or null when it is not a strict integer in range."""
    return F.when(field.rlike(SIGNED_INTEGER), field.try_cast("bigint"))


def unsigned_long(field: Column) -> Column:
    """The field as a 64-bit integer when it is plain ASCII digits in range, else null."""
    return F.when(field.rlike(UNSIGNED_INTEGER), field.try_cast("bigint"))


def non_negative_double(field: Column) -> Column:
    """The field as a finite non-negative double, else null."""
    value = field.try_cast("double")
    return F.when(
        field.rlike(NON_NEGATIVE_DECIMAL) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))),
        value,
    )


def comma_fields(line: Column) -> Column:
    """All comma-separated fields of a line, empty ones included."""
    return F.split(line, ",", -1)


def all_signed_longs(fields: Column) -> Column:
    """The fields parsed as integers, or null when any field is not a strict integer."""
    parsed = F.transform(fields, signed_long)
    return F.when(F.forall(parsed, lambda v: v.isNotNull()), parsed)
