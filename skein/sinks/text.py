"""Headerless text outputs: delimited rows, ``(k,v)`` tuples, rank state
snapshots and hash-partitioned sorted files.

Writers never delete anything they did not make: by default they fail when
the target exists; ``overwrite=True`` asks Spark's own overwrite mode to
replace it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def write_lines(lines: DataFrame, path: str, overwrite: bool = False, line_sep: str = "\n") -> None:
    """Writes the single string column of ``lines`` as text part files."""
    lines.write.mode(_mode(overwrite)).option("lineSep", line_sep).text(path)


def delimited(df: DataFrame, cols: list[str], sep: str = ",") -> DataFrame:
    """``(line)``: the columns in plain decimal joined by ``sep``."""
    return df.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]).alias("line"))


def write_delimited(df: DataFrame, path: str, sep: str = ",", overwrite: bool = False) -> DataFrame:
    """Writes every row as ``v1<sep>v2...`` with no header or quotes; returns the lines."""
    lines = delimited(df, df.columns, sep)
    write_lines(lines, path, overwrite)
    return lines


def tuple_line(key: Column, value: Column, brackets: str = "()") -> Column:
    """``(key,value)`` -- or ``[key,value]`` with ``brackets='[]'`` -- as text."""
    if len(brackets) != 2:
        raise ValueError("brackets must be two characters such as '()' or '[]'")
    return F.concat(F.lit(brackets[0]), key.cast("string"), F.lit(","), value.cast("string"), F.lit(brackets[1]))


def tuples(df: DataFrame, key: str, value: str, brackets: str = "()") -> DataFrame:
    return df.select(tuple_line(F.col(key), F.col(value), brackets).alias("line"))


def write_tuples(df: DataFrame, path: str, key: str, value: str, brackets: str = "()", overwrite: bool = False) -> DataFrame:
    """Writes ``(key,value)`` lines; returns them."""
    lines = tuples(df, key, value, brackets)
    write_lines(lines, path, overwrite)
    return lines


def snapshot_lines(state: DataFrame) -> DataFrame:
    """``page toPage rank`` with the rank to exactly 10 decimals, rounded half-up."""
    return state.select(F.format_string("%d %d %.10f", "id", "dst", "rank").alias("line"))


def write_rank_snapshot(state: DataFrame, out: str, iteration: int, overwrite: bool = False) -> str:
    """Writes ``state`` (``id, dst, rank``) under ``<out>/<iteration>``; returns the folder."""
    folder = f"{out.rstrip('/')}/{iteration}"
    write_lines(snapshot_lines(state), folder, overwrite)
    return folder


def write_partition_sorted(
    df: DataFrame, path: str, key: str, n: int, sep: str = ",", overwrite: bool = False
) -> None:
    """``n`` files hash-partitioned by ``key``, each sorted by ``key``.

    Each key lands in exactly one file; the sort runs inside each task, so
    there is no global sort.
    """
    arranged = df.repartition(n, key).sortWithinPartitions(key)
    write_lines(delimited(arranged, df.columns, sep), path, overwrite)
