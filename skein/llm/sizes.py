"""Broadcasting a side of a join only where its measured size allows it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest table, in bytes of its values, that is sent to every executor.
MOST_BYTES = 32 << 20


def broadcast_if_small(table: DataFrame, row_bytes: int | Column = 32) -> DataFrame:
    """``table`` marked for broadcast if its rows fit ``MOST_BYTES``, else as it is, for a shuffled join.

    ``table`` should be cheap to read again, such as a checkpoint.
    """
    width = F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes
    size = table.agg(F.sum(width.cast("long"))).first()[0] or 0
    return F.broadcast(table) if size <= MOST_BYTES else table
