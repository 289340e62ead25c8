"""Split jobs: session sizes, held-out session windows, training complement,
and the per-user stratified split used to train the profile model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators import curation, splits
from shoprec.plans import reference_sql as R
from shoprec.schemas import EVENT_COLUMNS
from shoprec.sources import tables

SESSION_SIZES_SQL = R.with_(R.EVENTS) + "SELECT session_id, count(*) AS events FROM ev GROUP BY session_id"

LONG_SESSION_EVENTS_SQL = R.with_(R.EVENTS) + (
    "SELECT * FROM ev WHERE session_id IN (SELECT session_id FROM ev GROUP BY session_id HAVING count(*) > 8)"
)

HOLDOUT_WINDOWS_SQL = R.with_(R.EVENTS, R.HOLDOUT) + (
    "SELECT event_id, session_id, CAST(position AS INTEGER) AS position, timestamp, user_id, product_id FROM hold"
)

TRAIN_COMPLEMENT_SQL = R.with_(R.EVENTS, R.HOLDOUT) + (
    "SELECT * FROM ev WHERE event_id NOT IN (SELECT event_id FROM hold)"
)

SESSION_SPLIT_SQL = R.with_(R.EVENTS, R.HOLDOUT) + (
    "SELECT event_id, session_id, CASE WHEN event_id IN (SELECT event_id FROM hold) THEN 'test' ELSE 'train' END "
    "AS split FROM ev"
)

STRATIFIED_SPLIT_SQL = R.with_(
    R.EVENTS,
    "g AS (SELECT event_id, user_id, CAST('0x' || substr(md5('42:' || CAST(event_id AS VARCHAR)), 1, 8) AS BIGINT) "
    "AS h FROM ev WHERE user_id IS NOT NULL)",
    "r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY h, event_id) AS rn, "
    "count(*) OVER (PARTITION BY user_id) AS n FROM g)",
) + "SELECT event_id, user_id, CASE WHEN rn <= floor(0.2 * n + 0.5) THEN 'test' ELSE 'train' END AS split FROM r"

SESSION_GAPS_SQL = R.with_(R.EVENTS) + (
    "SELECT event_id, session_id, lag(event_id) OVER w AS previous_event_id, "
    "date_diff('microsecond', lag(timestamp) OVER w, timestamp) / 1e6 AS gap_seconds FROM ev "
    "WINDOW w AS (PARTITION BY session_id ORDER BY timestamp, event_id) QUALIFY previous_event_id IS NOT NULL"
)


def events_with_split(spark: SparkSession, data_dir: str, n_min: int = 8, seed: int = 42) -> DataFrame:
    """Every event (one per event_id) with its session position and split label."""
    events = curation.unique_events(tables.read_events(spark, data_dir))
    return splits.split_sessions(events, n_min=n_min, seed=seed)


def session_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per session."""
    events = curation.unique_events(tables.read_events(spark, data_dir), ["session_id"])
    return splits.session_sizes(events)


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each event's predecessor in its session, to check that session ids fit the activity."""
    events = curation.unique_events(tables.read_events(spark, data_dir), ["session_id", "timestamp"])
    return splits.session_gaps(events)


def long_session_events(spark: SparkSession, data_dir: str, n_min: int = 8) -> DataFrame:
    """Events of sessions with more than `n_min` events."""
    events = curation.unique_events(tables.read_events(spark, data_dir))
    return splits.long_session_events(events, n_min).select(*EVENT_COLUMNS)


def holdout_windows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Three adjacent events at a seeded offset in each session of more than eight events."""
    split = events_with_split(spark, data_dir, seed=seed)
    return split.where(F.col("split") == "test").select(
        "event_id", "session_id", "position", "timestamp", "user_id", "product_id"
    )


def train_complement(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every event not held out, by event identity: the training set."""
    split = events_with_split(spark, data_dir, seed=seed)
    return split.where(F.col("split") == "train").select(*EVENT_COLUMNS)


def session_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every event labelled 'train' or 'test' in one pass."""
    return events_with_split(spark, data_dir, seed=seed).select("event_id", "session_id", "split")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each user's events split 80/20 in seeded hash order."""
    events = curation.unique_events(
        tables.read_events(spark, data_dir).where(F.col("user_id").isNotNull()), ["user_id"]
    )
    return splits.stratified_split(events, 0.2, seed).select("event_id", "user_id", "split")
