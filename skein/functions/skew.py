"""Splitting hot join keys across tasks.

Follower graphs are heavily skewed: one celebrity can be the followee of a
tenth -- or, in the worst case planned for, a third -- of all rows.  A plain
shuffle join sends all rows of such a key to one task.  ``salted_join``
spreads the rows of every hot key of the larger side over several salt
buckets and copies the matching rows of the other side into each bucket, so
the work of a hot key is shared by many tasks while cold keys join as usual.

Hot keys are those whose share of the work exceeds one average shuffle
partition.  There can be at most ``partitions`` of them, which is the proven
size bound that makes broadcasting the hot-key table safe.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.session import checkpoint_root

SALT = "_salt"
SALTS = "_salts"
ADAPTIVE = "spark.sql.adaptive.enabled"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_salts(
    weights: DataFrame,
    key: str,
    weight: str,
    partitions: int | None = None,
    key_type: T.DataType = T.LongType(),
) -> DataFrame:
    """``(key, _salts)`` for keys whose weight exceeds ``total / partitions``.

    ``weights`` holds one row per key with its work estimate (rows, or the
    number of join results).  ``_salts`` is the number of buckets that bring
    the key down to about one average partition.  The result has fewer than
    ``partitions`` rows, so it is collected and broadcast safely.
    """
    spark = weights.sparkSession
    parts = partitions or shuffle_partitions(spark)
    schema = T.StructType([T.StructField(key, key_type), T.StructField(SALTS, T.IntegerType())])
    if parts <= 1:
        return spark.createDataFrame([], schema)
    w = F.col(weight).cast("double")
    # One job: the total and the heaviest ``parts`` keys (only they can exceed
    # an average partition); the weights' shuffle is shared by both branches.
    heaviest = weights.select(F.col(key).cast(key_type).alias("k"), w.alias("w"), F.lit(False).alias("is_total"))
    heaviest = heaviest.orderBy(F.col("w").desc()).limit(parts)
    total = weights.agg(F.sum(w).alias("w")).select(F.lit(None).cast(key_type).alias("k"), "w", F.lit(True).alias("is_total"))
    rows = heaviest.unionByName(total).collect()
    grand = next((r.w for r in rows if r.is_total), None) or 0.0
    if grand <= 0:
        return spark.createDataFrame([], schema)
    share = grand / parts
    hot = [(r.k, int(min(parts, math.ceil(r.w / share)))) for r in rows if not r.is_total and r.w > share]
    return spark.createDataFrame(hot, schema)


def _salts_for(df: DataFrame, key_col: str, salts: DataFrame, salts_key: str) -> DataFrame:
    lookup = salts.withColumnRenamed(salts_key, "_hot_key")
    return df.join(F.broadcast(lookup), F.col(key_col) == F.col("_hot_key"), "left").drop("_hot_key")


def salted_join(
    spread: DataFrame,
    copied: DataFrame,
    spread_key: str,
    copied_key: str,
    salts: DataFrame,
    salts_key: str,
    spread_by: list[str],
    how: str = "inner",
) -> DataFrame:
    """Inner equi-join ``spread[spread_key] == copied[copied_key]`` with hot keys split.

    Rows of ``spread`` with a hot key go to bucket
    ``hash(spread_by) mod salts``; rows of ``copied`` with that key are
    copied once per bucket.  Cold keys use bucket 0 on both sides, so the
    result equals the plain join.  The hash is of row content, so a retried
    task puts every row in the same bucket again.
    """
    left = _salts_for(spread, spread_key, salts, salts_key)
    left = left.withColumn(
        SALT,
        F.when(
            F.col(SALTS).isNull(), F.lit(0)
        ).otherwise(F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.col(SALTS)).cast("int")),
    ).drop(SALTS)
    right = _salts_for(copied, copied_key, salts, salts_key)
    right = right.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(SALTS), F.lit(1)) - 1))
    ).drop(SALTS)
    cond: Column = (left[spread_key] == right[copied_key]) & (left[SALT] == right[SALT])
    return left.join(right, cond, how).drop(left[SALT]).drop(right[SALT])


def grid_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_by: str, right_by: str, salts: DataFrame
) -> DataFrame:
    """Inner equi-join that splits the hot keys of both sides; ``salts`` is ``(id, _salts)``.

    A hot key gets a square of at least ``_salts`` buckets.  A left row goes to
    all buckets of one row of the square and a right row to all of one column,
    so each pair meets once, and neither side's rows of a key stay together.
    """

    def dealt(rows: DataFrame, key: str, by: str, own: str, other: str) -> DataFrame:
        side = F.coalesce(F.ceil(F.sqrt(SALTS)), F.lit(1)).cast("int")
        keyed = _salts_for(rows, key, salts, "id").withColumn(own, F.pmod(F.xxhash64(by), side).cast("int"))
        return keyed.withColumn(other, F.explode(F.sequence(F.lit(0), side - 1))).drop(SALTS)

    ours = dealt(left, left_key, left_by, "_row", "_column")
    theirs = dealt(right, right_key, right_by, "_in_column", "_in_row")
    same = (F.col(left_key) == F.col(right_key)) & (F.col("_row") == F.col("_in_row")) & (F.col("_column") == F.col("_in_column"))
    return ours.join(theirs, same).drop("_row", "_column", "_in_row", "_in_column")


def spread_rows(rows: DataFrame, key: str, by: str, salts: DataFrame) -> DataFrame:
    """Deals the rows of a hot ``key`` over its buckets by a hash of column ``by``."""
    bucket = F.when(F.col(SALTS).isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(by), F.col(SALTS)).cast("int"))
    return _salts_for(rows, key, salts, "id").withColumn(SALT, bucket).drop(SALTS)


def copied_rows(rows: DataFrame, salts: DataFrame) -> DataFrame:
    """Copies the row of a hot ``id`` into each of its buckets."""
    buckets = F.sequence(F.lit(0), F.coalesce(F.col(SALTS), F.lit(1)) - 1)
    return _salts_for(rows, "id", salts, "id").withColumn(SALT, F.explode(buckets)).drop(SALTS)


@contextmanager
def _partitioning_kept(spark: SparkSession) -> Iterator[None]:
    """A checkpoint written without adaptive execution still knows how it is partitioned, so joins on its key leave it in place."""
    before = spark.conf.get(ADAPTIVE)
    spark.conf.set(ADAPTIVE, "false")
    try:
        yield
    finally:
        spark.conf.set(ADAPTIVE, before)


class PlacedLinks:
    """Links ``(src, dst, ...)`` that stay where they are while values of their sources travel to them.

    For loops that send a value along every link in each round.  The links are
    partitioned by source and bucket once, in the shared checkpoint folder.
    """

    def __init__(self, spread: DataFrame, salts: DataFrame, partitions: int | None = None):
        """``spread`` has gone through ``spread_rows`` with the same ``salts``."""
        spark = spread.sparkSession
        parts = partitions or shuffle_partitions(spark)
        self.salts = salts
        with _partitioning_kept(spark):
            self.rows = spread.repartition(parts, "src", SALT).checkpoint(eager=True)

    @classmethod
    def of(cls, links: DataFrame) -> PlacedLinks:
        """Places plain ``(src, dst)`` links; sources with many of them are split."""
        sizes = links.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("n"))
        salts = hot_key_salts(sizes, "id", "n")
        return cls(spread_rows(links, "src", "dst", salts), salts)

    def with_values(self, values: DataFrame) -> DataFrame:
        """The links whose source is in ``values`` ``(id, ...)``, with its other columns."""
        copied = copied_rows(values, self.salts)
        matches = (self.rows["src"] == copied["id"]) & (self.rows[SALT] == copied[SALT])
        return self.rows.join(copied, matches).drop("id", SALT)


def running_total(rows: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows of their ``key`` up to them as ``name``; nulls come first.

    Rows are dealt in ranges of ``key`` and ``order``, so a hot key spans many tasks.
    Each range is summed up on its own.  Only its first key can have
    begun in an earlier one, so at most one row a range is broadcast to carry sums on.
    """
    checkpoint_root(rows.sparkSession)
    parts = shuffle_partitions(rows.sparkSession)
    dealt = rows.repartitionByRange(parts, key, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sums = dealt.groupBy(key, "_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(F.col(key).alias("_key"), F.col("_part").alias("_in"), F.sum("_sum").over(earlier).alias("_carried")).where("_carried is not null")
    own = F.sum(value).over(Window.partitionBy("_part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    summed = dealt.withColumn("_own", own).join(F.broadcast(carried), (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_in")), "left")
    return summed.select(*rows.columns, (F.col("_own") + F.coalesce("_carried", F.lit(0))).alias(name))
