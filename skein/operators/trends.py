"""Hashtags that win users from one week to the next."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A '#' that no tag character stands before, and the run of them after it, with a letter inside.
HASHTAG = r"(?<![\p{L}\p{M}\p{Nd}_])#([\p{M}\p{Nd}_]*+\p{L}[\p{L}\p{M}\p{Nd}_]*+)"


def composed_lower(text: Column) -> Column:
    """``text`` in lower case and composed form (NFC), which Spark has no function for."""

    def composed(texts: pa.Array) -> pa.Array:
        return pa.array([t and unicodedata.normalize("NFC", t.lower()) for t in texts.to_pylist()], pa.string())

    composed.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(composed, T.StringType())(text)


def trending_hashtags(posts: DataFrame, most: int = 10) -> DataFrame:
    """``(week_start, position, hashtag, users, rise)``: per week, the tags that gained most users over the week before.

    Weeks start on Monday.  Ties go to more users, then to the smaller tag in code point order.
    """
    week = F.date_trunc("week", "created_at").cast("date").alias("week_start")
    tags = posts.select("user_id", week, F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(HASHTAG), F.lit(1)))).alias("spelt"))
    used = tags.distinct().withColumn("hashtag", composed_lower(F.col("spelt"))).groupBy("week_start", "hashtag").agg(F.count_distinct("user_id").alias("users"))
    earlier = used.select(F.date_add("week_start", 7).alias("week_start"), "hashtag", F.col("users").alias("before"))
    risen = used.join(earlier, ["week_start", "hashtag"], "left").withColumn("rise", F.col("users") - F.coalesce("before", F.lit(0))).where("rise > 0")
    position = F.row_number().over(Window.partitionBy("week_start").orderBy(F.col("rise").desc(), F.col("users").desc(), "hashtag"))
    return risen.withColumn("position", position).where(F.col("position") <= most).select("week_start", "position", "hashtag", "users", "rise")
