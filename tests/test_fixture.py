"""Every boundary of the hand-worked shop, checked against values worked out by hand."""

from __future__ import annotations

import json

import pytest

from shoprec.operators import segments
from shoprec.plans import learning, popularity, profiling, segments as segment_plans, splits, statistics
from tests import fixture
from tests.fixture import A, B


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return fixture.write_tables(str(tmp_path_factory.mktemp("shop")))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_product_popularity(spark, shop):
    assert as_dict(popularity.product_popularity(spark, shop), "product_id", "events") == {
        1: 9, 2: 7, 3: 2, 4: 5, 5: 2, 6: 1
    }


def test_priors_and_scores(spark, shop):
    priors = popularity.score_priors(spark, shop).collect()[0]
    assert priors["avg_rating"] == pytest.approx(3.0)
    assert priors["min_popularity"] == pytest.approx(7.0)
    model = popularity.build_popularity_model(spark, shop).orderBy("rank").collect()
    assert [(r["rank"], r["product_id"]) for r in model] == [(1, 1), (2, 2)]
    assert model[0]["score"] == pytest.approx(3.5625)
    assert model[1]["score"] == pytest.approx(2.5)


def test_saved_popularity_model_round_trip(spark, shop):
    doc = popularity.save_popularity_model(spark, shop).collect()[0]["document"]
    assert json.loads(doc) == [1, 2]
    loaded = popularity.load_popularity_model(spark, shop).orderBy("rank").collect()
    assert [(r["rank"], r["product_id"]) for r in loaded] == [(1, 1), (2, 2)]


def test_density_hot_products_bands(spark, shop):
    dens = profiling.interaction_density(spark, shop).collect()[0]
    assert (dens["pairs"], dens["users"], dens["products"]) == (10, 3, 6)
    assert dens["density"] == pytest.approx(10 / 18)
    assert [r["product_id"] for r in popularity.hot_products(spark, shop).collect()] == [1]
    assert as_dict(statistics.price_bands(spark, shop), "band", "products") == {"cheap": 5, "expensive": 2}
    assert sorted(r["product_id"] for r in statistics.cheapest_products(spark, shop).collect()) == [3, 5]


def test_daily_activity_counts_empty_days(spark, shop):
    days = profiling.daily_activity(spark, shop).orderBy("day").collect()
    assert [r["events"] for r in days] == [9, 9, 0, 8]


def test_long_sessions_exclude_exactly_eight(spark, shop):
    ids = {r["session_id"] for r in splits.long_session_events(spark, shop).collect()}
    assert ids == {1, 2}


def test_holdout_windows_are_three_adjacent_events(spark, shop):
    rows = splits.holdout_windows(spark, shop).collect()
    by_session = {}
    for r in rows:
        by_session.setdefault(r["session_id"], []).append(r["position"])
    assert set(by_session) == {1, 2}
    for positions in by_session.values():
        positions.sort()
        assert positions == list(range(positions[0], positions[0] + 3))
        assert 0 <= positions[0] <= 9 - 3


def test_train_and_test_partition_the_events(spark, shop):
    split = splits.session_split(spark, shop)
    counts = as_dict(split.groupBy("split").count(), "split", "count")
    assert counts == {"train": 26 - 6, "test": 6}


def _given_assignment(spark):
    return spark.createDataFrame([(1, 0), (3, 0), (2, 1)], "user_id bigint, group_id int")


def test_segment_lists_pad_with_zero_activity(spark, shop):
    pairs = profiling.interaction_counts(spark, shop)
    activity = segments.segment_activity(pairs, _given_assignment(spark))
    lists = segments.segment_top_products(pairs, _given_assignment(spark), segment_plans.castable_products(spark, shop))
    got = {}
    for r in lists.orderBy("group_id", "category", "rank").collect():
        got.setdefault((r["group_id"], r["category"]), []).append(r["product_id"])
    assert got == {(0, A): [1, 2, 3], (0, B): [4, 5, 6], (1, A): [2, 1, 3], (1, B): [4, 5, 6]}


def test_user_profiles_and_segment_ranking(spark, shop):
    profiles = segment_plans.user_profiles(spark, shop)
    got = {(r["user_id"], r["category"], r["product_id"], r["interactions"]) for r in profiles.collect()}
    assert got == {(1, A, 1, 5), (2, A, 2, 1), (2, B, 4, 5), (3, A, 1, 4)}
    ranking = segments.segment_profile_ranking(profiles, _given_assignment(spark))
    lists = {}
    for r in ranking.orderBy("group_id", "category", "rank").collect():
        lists.setdefault((r["group_id"], r["category"]), []).append(r["product_id"])
    assert lists == {(0, A): [1], (1, A): [2], (1, B): [4]}


def test_minmax_keeps_implicit_zeros(spark, shop):
    scaled = learning.minmax_interactions(spark, shop)
    got = {(r["user_id"], r["product_id"]): r["scaled"] for r in scaled.collect()}
    assert got[(1, 1)] == pytest.approx(1.0)
    assert got[(3, 1)] == pytest.approx(0.8)
    assert (2, 1) not in got
    assert [got[(u, 2)] for u in (1, 2, 3)] == pytest.approx([1.0, 0.0, 1.0])


def test_statistics_of_the_fixture(spark, shop):
    nmi = {(r["kind"], r["level"]): r["nmi"] for r in statistics.user_category_nmi(spark, shop).collect()}
    assert nmi[("view", "category")] == pytest.approx(0.579218, abs=1e-6)
    assert nmi[("buy", "category")] is None
    rating = as_dict(statistics.popularity_rating_corr(spark, shop), "kind", "r")
    price = as_dict(statistics.popularity_price_corr(spark, shop), "kind", "r")
    assert rating["view"] == pytest.approx(0.088273, abs=1e-6)
    assert price["view"] == pytest.approx(0.219555, abs=1e-6)
    assert rating["buy"] is None
