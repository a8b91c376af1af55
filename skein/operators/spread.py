"""When news from one user can reach everyone else, if all who hear it pass it on with their next posts.

A follow passes on the author's first post that comes after both the follow and the
author's own arrival.  That is the later one of two first posts, of which one belongs
to the follow and is looked up once, and the other belongs to the author alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.skew import PlacedLinks, hot_key_salts, spread_rows
from skein.session import checkpoint_root


def first_posts_after_follows(follows: DataFrame, posts: DataFrame) -> DataFrame:
    """``(src, dst, first_post)``: from author to follower, the author's first post at or after the follow; pairs without one are absent."""
    pairs = follows.where("follower_id <> followee_id").groupBy("followee_id", "follower_id")
    since = pairs.agg(F.bool_or(F.col("followed_at").isNull()).alias("always"), F.min("followed_at").alias("at"))
    since = since.select(F.col("followee_id").alias("src"), F.col("follower_id").alias("dst"), F.when(~F.col("always"), F.col("at")).alias("at"))
    # Follows and posts of one moment and author are merged before they are put in order.
    moments = since.select("src", "at").distinct().unionByName(posts.select(F.col("user_id").alias("src"), F.col("created_at").alias("at")).distinct().withColumn("post", F.col("at")), True)
    moments = moments.groupBy("src", "at").agg(F.max("post").alias("post"))
    # From the last moment back, as a window that looks ahead reads the rest of the author's moments again for each of them.
    later = Window.partitionBy("src").orderBy(F.col("at").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    nearest = moments.withColumn("first_post", F.last("post", ignorenulls=True).over(later)).where("first_post is not null")
    same = (F.col("f.src") == F.col("n.src")) & F.col("f.at").eqNullSafe(F.col("n.at"))
    return since.alias("f").join(nearest.alias("n"), same).select("f.src", "f.dst", "n.first_post")


def busiest_author(posts: DataFrame) -> int | None:
    """The user with the most posts, the smallest id of several."""
    top = posts.groupBy("user_id").agg(F.count("*").alias("n")).orderBy(F.col("n").desc(), "user_id").first()
    return top.user_id if top else None


def post_spread_times(follows: DataFrame, posts: DataFrame, seed: int | None = None) -> DataFrame:
    """``(user_id, arrival)``: the earliest time at which each user can have heard; users never reached are absent.

    ``seed`` defaults to the busiest author; all their posts carry the news,
    and their own arrival is their first post.
    """
    spark = follows.sparkSession
    checkpoint_root(spark)
    seed = busiest_author(posts) if seed is None else seed
    links = first_posts_after_follows(follows, posts).checkpoint()
    salts = hot_key_salts(links.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("n")), "id", "n")
    placed = PlacedLinks(spread_rows(links, "src", "dst", salts), salts)
    times = posts.select(F.col("user_id").alias("id"), F.col("created_at").alias("post")).distinct().checkpoint()
    first = times.where(F.col("id") == F.lit(seed)).groupBy("id").agg(F.min("post").alias("arrival"))
    known = first.withColumn("news", F.lit(True)).checkpoint()
    while not known.where("news").isEmpty():
        told = times.join(known.where("news"), "id").where((F.col("post") > F.col("arrival")) | (F.col("id") == F.lit(seed)))
        told = told.groupBy("id").agg(F.min("post").alias("next_post"))
        heard = placed.with_values(told).groupBy(F.col("dst").alias("id")).agg(F.min(F.greatest("first_post", "next_post")).alias("heard"))
        better = F.coalesce(F.col("heard") < F.col("arrival"), F.col("arrival").isNull()) & (F.col("id") != F.lit(seed))
        both = known.drop("news").join(heard, "id", "full")
        known = both.select("id", F.when(F.col("id") == F.lit(seed), F.col("arrival")).otherwise(F.least("arrival", "heard")).alias("arrival"), better.alias("news")).checkpoint()
    return known.select(F.col("id").alias("user_id"), "arrival")
