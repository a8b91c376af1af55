"""Who followed whom at any time, from the follow snapshot and the change feed.

Each pair's events are put in order and only the turns are kept, where a follow
comes into force or ends.  Audiences are counted from these turns by a running
total over time, not by joining posts with periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.skew import running_total
from skein.operators.changes import PAIR


def follow_history(follows: DataFrame, changes: DataFrame) -> DataFrame:
    """``(follower_id, followee_id, period, valid_from, valid_to)``: every longest unbroken period in force.

    A pair of the snapshot starts at its earliest known ``followed_at``, or before all
    time (null) if none is known.  Of events at one time the last counts: the
    snapshot's comes first, then larger ``change_id``s, then an unfollow.
    ``valid_to`` is null while a follow is in force.
    """
    start = follows.groupBy(*PAIR).agg(F.min("followed_at").alias("at"))
    start = start.select(*PAIR, "at", F.lit(0).alias("of_feed"), F.lit(None).cast("bigint").alias("change_id"), F.lit("follow").alias("op"))
    feed = changes.where(F.col("op").isin("follow", "unfollow"))
    feed = feed.select(*PAIR, F.col("changed_at").alias("at"), F.lit(1).alias("of_feed"), "change_id", "op")
    # Dealt by pair once; all that follows stays where it is.
    events = start.unionByName(feed).repartition(*PAIR).groupBy(*PAIR, "at").agg(F.max(F.struct("of_feed", "change_id", "op")).alias("last"))
    in_time = Window.partitionBy(*PAIR).orderBy(F.col("at").asc_nulls_first())
    states = events.select(*PAIR, "at", (F.col("last.op") == "follow").alias("on"))
    turns = states.withColumn("before", F.coalesce(F.lag("on").over(in_time), F.lit(False))).where(F.col("on") != F.col("before"))
    periods = turns.select(*PAIR, "on", F.col("at").alias("valid_from"), F.lead("at").over(in_time).alias("valid_to"))
    number = F.row_number().over(Window.partitionBy(*PAIR).orderBy(F.col("valid_from").asc_nulls_first()))
    return periods.where("on").select(*PAIR, number.alias("period"), "valid_from", "valid_to")


def post_audiences(history: DataFrame, posts: DataFrame) -> DataFrame:
    """``(post_id, user_id, created_at, followers)``: how many others followed the author when the post appeared.

    ``history`` is the result of ``follow_history``; periods include their start and not their end.
    """

    def turns(at: str, step: int) -> DataFrame:
        return others.select(F.col("followee_id").alias("user_id"), F.col(at).alias("at"), F.lit(step).alias("step"))

    others = history.where("follower_id <> followee_id")
    moves = turns("valid_from", 1).unionByName(turns("valid_to", -1).where("at is not null"))
    moves = moves.groupBy("user_id", "at").agg(F.sum("step").alias("step"))
    none: Column = F.lit(None).cast("bigint")
    shown = posts.select("user_id", F.col("created_at").alias("at"), F.lit(0).cast("bigint").alias("step"), "post_id")
    # Turns at the very time of a post come before it, because nulls do.
    timeline = running_total(moves.withColumn("post_id", none).unionByName(shown), "user_id", ["at", "post_id"], "step", "followers")
    return timeline.where("post_id is not null").select("post_id", "user_id", F.col("at").alias("created_at"), "followers")
