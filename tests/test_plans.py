"""Physical plans of event-scale jobs: no Python UDFs, filters reach the scan, no global windows."""

from __future__ import annotations

import re

import pytest

from shoprec.plans import curation, popularity, profiling, segments, splits, statistics

JOBS = [
    curation.curate_events,
    popularity.product_popularity,
    popularity.hot_product_events,
    profiling.enrich_events,
    profiling.category_event_counts,
    profiling.interaction_counts,
    profiling.events_by_type,
    profiling.purchase_events,
    profiling.daily_activity,
    segments.segment_top_products,
    segments.user_profiles,
    splits.session_split,
    splits.stratified_split,
    statistics.user_category_nmi,
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def global_windows(plan: str) -> list[str]:
    """Window operators without a partition key.

    In `windowspecdefinition(...)` the partition expressions come first; a
    window without them starts with a sort order or with its frame.
    """
    found = []
    for line in plan.splitlines():
        for first in re.findall(r"windowspecdefinition\(([^,]*)", line):
            if " ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe"):
                found.append(line.strip())
    return found


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation_and_no_global_window(spark, sf0001, job):
    plan = physical_plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert global_windows(plan) == []


def test_filters_and_columns_reach_the_event_scan(spark, sf0001):
    plan = physical_plan(profiling.purchase_events(spark, sf0001))
    assert "PushedFilters: [IsNotNull(purchase_id)]" in plan
    plan = physical_plan(popularity.product_popularity(spark, sf0001))
    assert "ReadSchema: struct<event_id:bigint,product_id:bigint>" in plan
    assert "IsNotNull(product_id)" in plan


def test_events_are_not_sorted_to_find_those_of_hot_products(spark, sf0001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical_plan(popularity.hot_product_events(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "LeftSemi" in plan


def test_the_global_window_check_detects_one(spark, sf0001):
    # The top list numbers its ten rows with a global window; the check must see it.
    plan = physical_plan(popularity.popularity_model(spark, sf0001))
    assert len(global_windows(plan)) == 1
