"""Segment jobs under a fixed assignment (group_id = user_id mod 8).

The fixed rule stands in for the learned clustering so that activity grids,
top-ten lists, user profiles, profile rankings, model files and serving can
be checked exactly; the learned model (see `learning`) feeds the same
operators with its own assignment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators import curation, profiling, segments
from shoprec.plans import reference_sql as R
from shoprec.sources import model_json, tables
from shoprec.sources.written import sub, write_and_reload
from shoprec.workspace import resolve_out_dir

SEGMENTS = 8

EVENTS_WITH_SEGMENT_SQL = R.with_(R.EVENTS) + (
    "SELECT event_id, user_id, product_id, CAST(user_id % 8 AS INTEGER) AS group_id FROM ev WHERE user_id IS NOT NULL"
)

SEGMENT_PRODUCT_ACTIVITY_SQL = R.with_(R.EVENTS, R.CURRENT, R.CAST, R.SEGMENT_LISTS) + (
    "SELECT group_id, product_id, CAST(activities AS BIGINT) AS activities FROM grid"
)

SEGMENT_TOP_PRODUCTS_SQL = R.with_(R.EVENTS, R.CURRENT, R.CAST, R.SEGMENT_LISTS) + "SELECT * FROM lists"

USER_PROFILES_SQL = R.with_(R.EVENTS, R.CURRENT, R.CAST, R.PROFILES) + "SELECT * FROM profiles"

SEGMENT_PROFILE_RANKING_SQL = R.with_(R.EVENTS, R.CURRENT, R.CAST, R.PROFILES, R.PROFILE_RANKING) + (
    "SELECT * FROM ranking"
)

USER_RECOMMENDATIONS_BATCH_SQL = R.with_(R.EVENTS, R.CURRENT, R.CAST, R.SEGMENT_LISTS) + (
    "SELECT u.user_id, l.category, list(l.product_id ORDER BY l.rank) AS recommendations FROM "
    "(SELECT DISTINCT user_id FROM ev WHERE user_id IS NOT NULL AND product_id IS NOT NULL) u "
    "JOIN lists l ON l.group_id = CAST(u.user_id % 8 AS INTEGER) GROUP BY u.user_id, l.category"
)

LOAD_SEGMENT_MODEL_SQL = R.with_(R.EVENTS, R.CURRENT, R.CAST, R.SEGMENT_LISTS) + (
    "SELECT group_id, category, rank, product_id FROM lists"
)

LOAD_PROFILE_MODEL_SQL = R.with_(R.EVENTS, R.CURRENT, R.CAST, R.PROFILES) + (
    "SELECT category, product_id, interactions FROM profiles WHERE user_id = 1"
)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event_id with a user, keeping only the columns segments use."""
    return curation.unique_events(
        tables.read_events(spark, data_dir).where(F.col("user_id").isNotNull()), ["user_id", "product_id"]
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.interaction_counts(_events(spark, data_dir))


def castable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.castable_products(curation.latest_listings(tables.read_catalog(spark, data_dir)))


def active_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed assignment of every user with at least one event."""
    return segments.modulo_assignment(_events(spark, data_dir), SEGMENTS)


def events_with_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with its user's segment.

    Under the fixed rule every user with an event has segment user_id mod 8, so
    the segment is a column expression and the events need no join; a learned
    assignment goes through `segments.tag_events`.
    """
    events = _events(spark, data_dir)
    return events.select(
        "event_id", "user_id", "product_id", F.pmod(F.col("user_id"), F.lit(SEGMENTS)).cast("int").alias("group_id")
    )


def segment_product_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's events per product, 0 for products other segments saw."""
    pairs = _pairs(spark, data_dir)
    return segments.segment_activity(pairs, segments.modulo_assignment(pairs, SEGMENTS))


def segment_lists(spark: SparkSession, data_dir: str, assignment: DataFrame | None = None, n: int = 10) -> DataFrame:
    """Top n products per segment and category; the fixed assignment unless one is given."""
    pairs = _pairs(spark, data_dir)
    if assignment is None:
        assignment = segments.modulo_assignment(pairs, SEGMENTS)
    return segments.segment_top_products(pairs, assignment, castable_products(spark, data_dir), n)


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products per segment and category by segment activity, zero-padded."""
    return segment_lists(spark, data_dir)


def profile_counts(spark: SparkSession, data_dir: str, events: DataFrame | None = None) -> DataFrame:
    """(user_id, category, product_id, interactions) over listed, castable products.

    Events are counted per (user, product) first; only those pairs meet the
    catalogue.
    """
    if events is None:
        events = _events(spark, data_dir)
    pairs = profiling.interaction_counts(events)
    return pairs.join(castable_products(spark, data_dir).select("product_id", "category"), "product_id", "inner")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and category, products at or above the pair's 90th count percentile."""
    return segments.user_profiles(profile_counts(spark, data_dir))


def segment_profile_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members' profile counts summed per segment, category and product, ranked."""
    profiles = segments.user_profiles(profile_counts(spark, data_dir))
    return segments.segment_profile_ranking(profiles, segments.modulo_assignment(profiles, SEGMENTS))


def user_recommendations_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The segment list of every active user for every category, precomputed and written.

    Lists are at most segments × categories rows, so they are broadcast to the
    user table.
    """
    out = resolve_out_dir(spark, "user_recommendations", out_dir)
    pairs = _pairs(spark, data_dir)
    assignment = segments.modulo_assignment(pairs, SEGMENTS)
    lists = segments.segment_top_products(pairs, assignment, castable_products(spark, data_dir))
    arrays = segments.ranked_arrays(lists, ["group_id", "category"])
    per_user = assignment.join(F.broadcast(arrays), "group_id", "inner").select(
        "user_id", "category", "recommendations"
    )
    return write_and_reload(per_user, sub(out, "user_recommendations"))


def save_segment_tables(assignment: DataFrame, lists: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the assignment and list tables under `out`."""
    return write_and_reload(assignment, sub(out, "assignment")), write_and_reload(lists, sub(out, "lists"))


def save_segment_documents(assignment: DataFrame, lists: DataFrame, out: str) -> None:
    """Write the tables and, from them, the two JSON documents that other systems read.

    A document is one row, so it suits models whose users fit in memory.
    """
    saved_assignment, saved_lists = save_segment_tables(assignment, lists, out)
    model_json.save_segment_documents(
        saved_assignment, saved_lists, sub(out, "user_to_group.json"), sub(out, "group_recommendations.json")
    )


def save_segment_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the segment model as two JSON documents; return (name, document)."""
    out = resolve_out_dir(spark, "segment_model", out_dir)
    save_segment_documents(active_assignment(spark, data_dir), segment_lists(spark, data_dir), out)
    user_doc = model_json.read_document(spark, sub(out, "user_to_group.json"))
    lists_doc = model_json.read_document(spark, sub(out, "group_recommendations.json"))
    return user_doc.select(F.lit("user_to_group").alias("name"), "document").unionByName(
        lists_doc.select(F.lit("group_recommendations").alias("name"), "document")
    )


def load_segment_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the segment model, then restore its lists (and assignment table) from JSON."""
    out = resolve_out_dir(spark, "segment_model", out_dir)
    save_segment_documents(active_assignment(spark, data_dir), segment_lists(spark, data_dir), out)
    write_and_reload(model_json.load_assignment(spark, sub(out, "user_to_group.json")), sub(out, "restored_assignment"))
    return model_json.load_group_lists(spark, sub(out, "group_recommendations.json"))


def save_profile_tables(assignment: DataFrame, profiles: DataFrame, rankings: DataFrame, out: str) -> DataFrame:
    """Write the three profile-model tables; return (name, rows) from what was written."""
    written = {
        "assignment": write_and_reload(assignment, sub(out, "assignment")),
        "profiles": write_and_reload(profiles, sub(out, "profiles")),
        "rankings": write_and_reload(rankings, sub(out, "rankings")),
    }
    spark = assignment.sparkSession
    counts = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(counts, "name string, rows bigint")


def _profile_model(spark: SparkSession, data_dir: str):
    profiles = segments.user_profiles(profile_counts(spark, data_dir))
    assignment = active_assignment(spark, data_dir)
    return assignment, profiles, segments.segment_profile_ranking(profiles, assignment)


def save_profile_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Persist assignment, user profiles and segment rankings; report their row counts."""
    out = resolve_out_dir(spark, "profile_model", out_dir)
    return save_profile_tables(*_profile_model(spark, data_dir), out)


def load_profile(spark: SparkSession, model_dir: str, user_id: int) -> DataFrame:
    """One user's saved profile: (category, product_id, interactions)."""
    profiles = spark.read.parquet(sub(model_dir, "profiles"))
    return profiles.where(F.col("user_id") == F.lit(user_id)).select("category", "product_id", "interactions")


def load_profile_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, user_id: int = 1) -> DataFrame:
    """Save the profile model, restore it and fetch one user's profile."""
    out = resolve_out_dir(spark, "profile_model", out_dir)
    save_profile_tables(*_profile_model(spark, data_dir), out)
    return load_profile(spark, out, user_id)
