"""Learning jobs: scaled interactions, SVD factors, k-means segments, and the
segment and profile models built on them, plus the comparison of both models
on held-out session windows.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators import clustering, curation, evaluation, factors, popularity, profiling, segments, splits
from shoprec.plans import reference_sql as R
from shoprec.plans import popularity as popularity_plans
from shoprec.plans import segments as segment_plans
from shoprec.plans import serving
from shoprec.plans.splits import events_with_split
from shoprec.sources import tables
from shoprec.sources.written import sub, write_and_reload
from shoprec.workspace import resolve_out_dir

SEGMENTS = 8
RANK = 10

MINMAX_INTERACTIONS_SQL = R.with_(
    R.EVENTS,
    "pairs AS (SELECT user_id, product_id, count(*) AS n FROM ev WHERE user_id IS NOT NULL "
    "AND product_id IS NOT NULL GROUP BY ALL)",
    "st AS (SELECT product_id, CASE WHEN count(*) = (SELECT count(DISTINCT user_id) FROM pairs) THEN min(n) "
    "ELSE 0 END AS lo, max(n) AS hi FROM pairs GROUP BY product_id)",
) + (
    "SELECT user_id, product_id, CASE WHEN hi = lo THEN 0.0 ELSE (n - lo) / (hi - lo) END AS scaled "
    "FROM pairs JOIN st USING (product_id)"
)


def _pairs(events: DataFrame) -> DataFrame:
    return profiling.interaction_counts(events)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.unique_events(
        tables.read_events(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()),
        ["user_id", "product_id"],
    )


def minmax_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction counts scaled per product to [0, 1], implicit zeros included."""
    return factors.minmax_scale(_pairs(_events(spark, data_dir)))


def user_factors(spark: SparkSession, data_dir: str, rank: int = RANK) -> DataFrame:
    """Users projected onto the top singular directions of the raw count matrix."""
    _, users, _ = factors.truncated_svd(_pairs(_events(spark, data_dir)), "interactions", rank)
    return users


def item_factors(spark: SparkSession, data_dir: str, rank: int = RANK) -> DataFrame:
    """Products projected onto the same directions (V·Σ)."""
    _, _, items = factors.truncated_svd(_pairs(_events(spark, data_dir)), "interactions", rank)
    return items


def learn_segments(
    pairs: DataFrame, value: str = "interactions", k: int = SEGMENTS, n_init: int = 50, seed: int = 0
) -> DataFrame:
    """(user_id, group_id): SVD factors of the matrix, then best-of-n_init k-means."""
    _, users, _ = factors.truncated_svd(pairs, value, RANK)
    return clustering.kmeans_assignment(users, "user_id", "factors", k=k, n_init=n_init, seed=seed)


def segment_users(spark: SparkSession, data_dir: str, n_init: int = 50) -> DataFrame:
    """Eight user segments by k-means on SVD factors, best of many starts."""
    return learn_segments(_pairs(_events(spark, data_dir)), n_init=n_init)


def segment_model(events: DataFrame, castable: DataFrame, n_init: int = 50, k: int = SEGMENTS):
    """(assignment, top-ten lists) of the segment model fit on `events`, listing `castable` products."""
    pairs = _pairs(events).checkpoint(eager=True)
    assignment = learn_segments(pairs, k=k, n_init=n_init)
    return assignment, segments.segment_top_products(pairs, assignment, castable)


def build_segment_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_init: int = 50, k: int = SEGMENTS
) -> DataFrame:
    """Fit the segment model on all events and save its assignment and lists."""
    out = resolve_out_dir(spark, "segment_model", out_dir)
    castable = segment_plans.castable_products(spark, data_dir)
    assignment, lists = segment_model(_events(spark, data_dir), castable, n_init, k)
    _, saved_lists = segment_plans.save_segment_tables(assignment, lists, out)
    return saved_lists


def profile_model(spark: SparkSession, data_dir: str, events: DataFrame, n_init: int = 1000):
    """(assignment, user profiles, segment rankings) of the profile model fit on `events`.

    `events` holds event_id, user_id and product_id. Segments come from min-max
    scaled counts of its stratified training split, whose quota per user counts
    every event, product or not; profiles use all of it. Users outside the
    assignment add nothing.
    """
    events = events.where(F.col("user_id").isNotNull())
    train = splits.stratified_split(events).where(F.col("split") == "train")
    assignment = learn_segments(factors.minmax_scale(_pairs(train)), "scaled", n_init=n_init)
    profiles = segments.user_profiles(segment_plans.profile_counts(spark, data_dir, events)).checkpoint(eager=True)
    return assignment, profiles, segments.segment_profile_ranking(profiles, assignment)


def build_profile_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_init: int = 1000
) -> DataFrame:
    """Fit the profile model on all events and save its assignment, user profiles and segment rankings."""
    out = resolve_out_dir(spark, "profile_model", out_dir)
    events = curation.unique_events(tables.read_events(spark, data_dir), ["user_id", "product_id"])
    segment_plans.save_profile_tables(*profile_model(spark, data_dir, events, n_init), out)
    return spark.read.parquet(sub(out, "rankings"))


def written_windows(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """The training events, and the next-item pairs of the held-out windows, from one written split."""
    split = write_and_reload(events_with_split(spark, data_dir), sub(out, "split"))
    castable = segment_plans.castable_products(spark, data_dir)
    pairs = evaluation.next_event_pairs(split.where(F.col("split") == "test"), castable)
    return split.where(F.col("split") == "train").select("event_id", "user_id", "product_id"), pairs


def _popular_score(spark: SparkSession, data_dir: str, train: DataFrame, pairs: DataFrame) -> DataFrame:
    current = curation.latest_listings(tables.read_catalog(spark, data_dir))
    model = popularity.top_products(popularity.scored_products(current, popularity.product_popularity(train)), 10)
    return evaluation.popular_hits(pairs, model).select(F.lit("basic").alias("model"), "*")


def _segment_score(
    spark: SparkSession, data_dir: str, train: DataFrame, pairs: DataFrame, out: str, n_init: int
) -> DataFrame:
    complete = train.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    castable = segment_plans.castable_products(spark, data_dir)
    assignment, lists = segment_plans.save_segment_tables(*segment_model(complete, castable, n_init), out)
    return evaluation.segment_hits(pairs, assignment, lists).select(F.lit("advanced").alias("model"), "*")


def evaluate_models(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_init: int = 50) -> DataFrame:
    """Fit both models on the training events and score them on the same held-out windows."""
    out = resolve_out_dir(spark, "evaluate_models", out_dir)
    train, pairs = written_windows(spark, data_dir, out)
    return _popular_score(spark, data_dir, train, pairs).unionByName(
        _segment_score(spark, data_dir, train, pairs, sub(out, "advanced"), n_init)
    )


def release_best_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_init: int = 50,
    profile_n_init: int = 1000,
    further_models: Mapping[str, tuple[DataFrame, DataFrame]] | None = None,
) -> DataFrame:
    """Score every recommender on the same held-out windows and publish the best one, fit again on all events.

    `further_models` maps names to models fit elsewhere on the training events, as
    (user_id, group_id) and (group_id, category, product_id) tables. They are
    scored the same way; if one of them wins, its tables are published as they
    are. The winner's tables lie in `released/<model>` of the run's folder.
    """
    out = resolve_out_dir(spark, "release_best_model", out_dir)
    further = dict(further_models or {})
    train, pairs = written_windows(spark, data_dir, out)
    scores = _popular_score(spark, data_dir, train, pairs).unionByName(
        _segment_score(spark, data_dir, train, pairs, sub(out, "advanced"), n_init)
    )
    segment_plans.save_profile_tables(*profile_model(spark, data_dir, train, profile_n_init), sub(out, "profile"))
    profile = (
        spark.read.parquet(sub(out, "profile", "assignment")),
        spark.read.parquet(sub(out, "profile", "rankings")).where("rank <= 10"),
    )
    for name, model in {"profile": profile, **further}.items():
        scores = scores.unionByName(evaluation.segment_hits(pairs, *model).select(F.lit(name).alias("model"), "*"))
    scores = write_and_reload(scores, sub(out, "scores"))
    best = scores.where("pairs > 0").orderBy(F.desc("accuracy"), "model").first()
    if best:
        released = sub(out, "released", best["model"])
        if best["model"] in further:
            segment_plans.save_segment_tables(*further[best["model"]], released)
        elif best["model"] == "basic":
            popularity_plans.build_popularity_model(spark, data_dir, released)
        elif best["model"] == "advanced":
            build_segment_model(spark, data_dir, released, n_init)
        else:
            build_profile_model(spark, data_dir, released, profile_n_init)
    return scores.withColumn("released", F.col("model") == F.lit(best["model"]) if best else F.lit(False))


def place_new_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2022-10-01 00:00:00",
    n_init: int = 50,
) -> DataFrame:
    """Give users who first appear at `cutoff` or later a segment of the model fit on the events before it.

    Saves the model's assignment, product directions and segment means, then adds
    the new users to the assignment; known users and the means stay as they are.
    Events on products that the model doesn't know don't count.
    """
    out = resolve_out_dir(spark, "place_new_users", out_dir)
    complete = tables.read_events(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    )
    events = curation.unique_events(complete, ["user_id", "product_id", "timestamp"])
    early = F.col("timestamp") < F.lit(cutoff).cast("timestamp_ntz")
    sigma, users, items = factors.truncated_svd(_pairs(events.where(early)), "interactions", RANK)
    assigned = clustering.kmeans_assignment(users, "user_id", "factors", k=SEGMENTS, n_init=n_init)
    known = write_and_reload(assigned, sub(out, "assignment"))
    loadings = factors.directions(sigma, items)
    directions = write_and_reload(
        loadings.select("product_id", *[F.col("factors")[j].alias(f"v{j}") for j in range(len(sigma))]),
        sub(out, "directions"),
    )
    means = write_and_reload(
        users.join(known, "user_id").groupBy("group_id").agg(
            F.array(*[F.avg(F.col("factors")[j]) for j in range(len(sigma))]).alias("mean")
        ),
        sub(out, "means"),
    )
    segment_means = means.orderBy("group_id").collect()
    if not segment_means:
        return spark.createDataFrame([], "user_id bigint, group_id int, interactions bigint")
    counts = _pairs(events.where(~early).join(known, "user_id", "left_anti")).join(directions, "product_id", "left")
    placed = counts.groupBy("user_id").agg(
        F.sum(F.when(F.col("v0").isNotNull(), F.col("interactions")).otherwise(0)).alias("interactions"),
        F.array(
            *[F.coalesce(F.sum(F.col("interactions") * F.col(f"v{j}")), F.lit(0.0)) for j in range(len(sigma))]
        ).alias("factors"),
    )
    placed = clustering.nearest(placed, np.array([r["mean"] for r in segment_means]), "factors", "group_id")
    placed = write_and_reload(placed.select("user_id", "group_id", "interactions"), sub(out, "new_users"))
    placed.select("user_id", "group_id").write.mode("append").parquet(sub(out, "assignment"))
    return placed


def segment_sizes(spark: SparkSession, data_dir: str, n_init: int = 50) -> DataFrame:
    """Users and events per learned segment; one huge segment beside single users shows a poor clustering."""
    pairs = _pairs(_events(spark, data_dir)).checkpoint(eager=True)
    per_user = pairs.groupBy("user_id").agg(F.sum("interactions").alias("events"))
    return learn_segments(pairs, n_init=n_init).join(per_user, "user_id").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("users"), F.sum("events").alias("events")
    )


def serve_saved_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Answer the request table from the models saved in `model_dir`, without fitting anything again.

    `model_dir` holds what `build_popularity_model` saved under `popularity` and
    `build_segment_model` under `segments`; without it, both are built first.
    """
    if model_dir is None:
        model_dir = resolve_out_dir(spark, "saved_models", None)
        popularity_plans.build_popularity_model(spark, data_dir, sub(model_dir, "popularity"))
        build_segment_model(spark, data_dir, sub(model_dir, "segments"))
    models = serving.load_serving_models(
        spark, sub(model_dir, "popularity", "model"), sub(model_dir, "segments", "assignment"),
        sub(model_dir, "segments", "lists"),
    )
    return serving.serve_table(spark, data_dir, models, resolve_out_dir(spark, "serve_saved", out_dir))
