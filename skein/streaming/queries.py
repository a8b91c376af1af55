"""Streaming queries over a folder of tables.

A table is replayed as a stream: its rows land file by file in the order they
arrived, and each job below consumes what has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.session import fresh_folder
from skein.sources.tables import read_table


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    work = fresh_folder(spark, name)
    return f"{work}/out", f"{work}/checkpoint"
