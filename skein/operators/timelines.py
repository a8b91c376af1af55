"""Home timelines: the newest posts of the accounts a user follows.

No timeline needs more posts of one author than it has places, so each
author's newest posts are packed into one short array before they meet the
followers.  A followee with many followers is split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.skew import hot_key_salts, salted_join
from skein.operators.edges import distinct_edges


def home_timelines(edges: DataFrame, posts: DataFrame, places: int = 20) -> DataFrame:
    """``(user_id, position, post_id, author_id, created_at)``, newest first, then larger ``post_id``.

    Posts with null text are deleted and left out.  Nobody's own posts are in
    their timeline, and users without any post to see have no row.
    """
    newest = [F.col("created_at").desc(), F.col("post_id").desc()]
    latest = (
        posts.where(F.col("text").isNotNull())
        .select(F.col("user_id").alias("author_id"), "created_at", "post_id")
        .withColumn("nth", F.row_number().over(Window.partitionBy("author_id").orderBy(*newest)))
        .where(F.col("nth") <= places)
    )
    walls = latest.groupBy("author_id").agg(F.collect_list(F.struct("created_at", "post_id")).alias("posts"))
    follows = distinct_edges(edges)
    followers = follows.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("n"))
    seen = salted_join(follows, walls, "dst", "author_id", hot_key_salts(followers, "id", "n"), "id", spread_by=["src"])
    rows = seen.select(F.col("src").alias("user_id"), "author_id", F.inline("posts"))
    position = F.row_number().over(Window.partitionBy("user_id").orderBy(*newest))
    return rows.withColumn("position", position).where(F.col("position") <= places).select(
        "user_id", "position", "post_id", "author_id", "created_at"
    )
