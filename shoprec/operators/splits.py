"""Train/test splits: session holdout windows and a per-user stratified split.

Sessions are short, so their events are numbered in one shuffle. Positions inside
a user's history come from the skew-proof `rank_within`, so a user with a large
share of all events is numbered across many tasks. Random choices are seeded hashes of keys, so a
split never depends on file order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprec.functions.hashing import seeded_hash
from shoprec.operators.ranking import rank_in_small_groups, rank_within


def session_sizes(events: DataFrame) -> DataFrame:
    """(session_id, events) over one row per event_id."""
    return events.groupBy("session_id").agg(F.count(F.lit(1)).alias("events"))


def session_gaps(events: DataFrame) -> DataFrame:
    """(event_id, session_id, previous_event_id, gap_seconds) for events with a predecessor in their session.

    The difference is taken between local timestamps, so no time zone's clock
    change shows up as a gap.
    """
    order = Window.partitionBy("session_id").orderBy("timestamp", "event_id")
    before = events.select(
        "event_id",
        "session_id",
        F.lag("event_id").over(order).alias("previous_event_id"),
        (F.col("timestamp") - F.lag("timestamp").over(order)).alias("gap"),
    ).where(F.col("previous_event_id").isNotNull())
    seconds = F.expr("cast(cast(cast(gap as interval second) as decimal(18, 6)) as double)")
    return before.withColumn("gap_seconds", seconds).drop("gap")


def long_session_events(events: DataFrame, n_min: int = 8) -> DataFrame:
    """Events of sessions with strictly more than `n_min` events."""
    long_ids = session_sizes(events).where(F.col("events") > n_min).select("session_id")
    return events.join(long_ids, "session_id", "left_semi")


def split_sessions(events: DataFrame, n_min: int = 8, seed: int = 42, window: int = 3) -> DataFrame:
    """Add `position`, `session_events`, `window_start` and `split` to every event.

    Events of a session are ordered by timestamp then event_id, from position
    0. A session with more than `n_min` events holds out `window` adjacent
    events starting at md5-hash(seed, session_id) mod (n - window + 1); those
    are 'test', every other event is 'train'.
    """
    ranked = rank_in_small_groups(
        events, ["session_id"], [F.col("timestamp").asc(), F.col("event_id").asc()], "_rank", "session_events"
    )
    n = F.col("session_events")
    start = F.when(n > n_min, F.pmod(seeded_hash(seed, "session_id"), n - (window - 1)))
    pos = (F.col("_rank") - 1).cast("int")
    return (
        ranked.withColumn("position", pos)
        .withColumn("window_start", start.cast("int"))
        .withColumn(
            "split",
            F.when(
                F.col("window_start").isNotNull()
                & (F.col("position") >= F.col("window_start"))
                & (F.col("position") < F.col("window_start") + window),
                F.lit("test"),
            ).otherwise(F.lit("train")),
        )
        .drop("_rank")
    )


def stratified_split(events: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add `split`: per user, the first round(test_fraction·n) events in hash order are 'test'.

    Order is md5-hash(seed, event_id) then event_id; the quota is
    floor(test_fraction·n + 0.5), so a one-event user stays in train.
    """
    users = events.where(F.col("user_id").isNotNull()).withColumn("_g", seeded_hash(seed, "event_id"))
    ranked = rank_within(users, ["user_id"], [F.col("_g").asc(), F.col("event_id").asc()], "_rank", "_n")
    quota = F.floor(F.col("_n") * F.lit(test_fraction) + F.lit(0.5))
    return ranked.withColumn("split", F.when(F.col("_rank") <= quota, "test").otherwise("train")).drop(
        "_g", "_rank", "_n"
    )
