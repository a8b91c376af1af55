"""Merging the follow/unfollow change feed into the follow snapshot.

The feed is delivered at least once: a replay carries the same
``change_id`` and content with a later arrival.  The state of a pair is
decided by its winning change -- the latest ``changed_at``, ties broken by
the larger ``change_id`` -- so replays and arrival order never matter.  The
winner is a ``max`` over a ``(changed_at, change_id, op)`` struct per pair,
which Spark aggregates partially before the exchange and which is immune to
replays, so no separate deduplication shuffle is needed.  Pair keys are
(near) unique, so no join here has a hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["follower_id", "followee_id"]


def follow_changes_dedup(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` with its content and earliest arrival."""
    return changes.groupBy("change_id").agg(
        F.min("follower_id").alias("follower_id"),
        F.min("followee_id").alias("followee_id"),
        F.min("op").alias("op"),
        F.min("changed_at").alias("changed_at"),
        F.min("arrived_at").alias("arrived_at"),
    )


def replayed_rows(changes: DataFrame) -> int:
    """How many feed rows are replays of an earlier delivery."""
    row = changes.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("change_id").alias("ids")).first()
    return int(row.rows - row.ids)


def winning_changes(changes: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """``(follower_id, followee_id, changed_at, change_id, op)`` of each pair's winner.

    With ``as_of``, a UTC time without zone, only changes with
    ``changed_at <= as_of`` take part, whatever the session's time zone.
    """
    if as_of is not None:
        changes = changes.where(F.col("changed_at") <= F.lit(as_of.isoformat(" ")).cast("timestamp_ntz"))
    best = changes.groupBy(*PAIR).agg(F.max(F.struct("changed_at", "change_id", "op")).alias("w"))
    return best.select(*PAIR, "w.changed_at", "w.change_id", "w.op")


def base_pairs(follows: DataFrame) -> DataFrame:
    """``(follower_id, followee_id, base_followed_at)``: distinct snapshot pairs
    with their latest non-null follow time."""
    return follows.groupBy(*PAIR).agg(F.max("followed_at").alias("base_followed_at"))


def _merged(follows: DataFrame, changes: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    base = base_pairs(follows).withColumn("_in_base", F.lit(True))
    win = winning_changes(changes, as_of)
    joined = base.join(win, PAIR, "full_outer")
    present = F.when(F.col("op").isNull(), F.col("_in_base").isNotNull()).otherwise(F.col("op") == "follow")
    return joined.where(present)


def follows_upsert(follows: DataFrame, changes: DataFrame) -> DataFrame:
    """``(follower_id, followee_id, followed_at)``: the current set of follow pairs.

    ``followed_at`` is the winning change's time when it is a follow, else
    the snapshot's latest non-null follow time.  Applying the same feed to
    the result again changes nothing.
    """
    merged = _merged(follows, changes, None)
    followed_at = F.when(F.col("op") == "follow", F.col("changed_at")).otherwise(F.col("base_followed_at"))
    return merged.select(*PAIR, followed_at.alias("followed_at"))


def follows_as_of(follows: DataFrame, changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``(follower_id, followee_id)``: pairs present at ``as_of``."""
    return _merged(follows, changes, as_of).select(*PAIR)
