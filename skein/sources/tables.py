"""Loading the follower-network tables and turning them into edge lists.

Tables are Parquet folders or files named after the table under one root
folder.  Loading is lazy: the column selection and filters of each query
reach the Parquet scan as ``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def follow_edges(follows: DataFrame) -> DataFrame:
    """The follow table as a bag of directed edges ``src -> dst``.

    One row per follows row: repeated deliveries, re-follows and self-follows
    all stay, because every row counts as a link.
    """
    return follows.select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))


def edges_from_root(spark: SparkSession, root: str) -> DataFrame:
    """``follow_edges`` of the ``follows`` table under ``root``."""
    return follow_edges(read_table(spark, root, "follows"))
