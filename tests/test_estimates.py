"""Queries without a SQL reference: checked by brute force or exact round trips."""

from __future__ import annotations

import json
import math
import os

import duckdb
import numpy as np
import pytest

from shoprec.plans import evaluation, learning, popularity, profiling, segments, statistics
from tests.compare import assert_same, duckdb_result


def test_minmax_matches_reference_sql(spark, odd):
    assert_same(learning.minmax_interactions(spark, odd), learning.MINMAX_INTERACTIONS_SQL, odd)


def _current(data_dir):
    return duckdb_result(
        "SELECT * FROM catalog QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY listed_at DESC) = 1",
        data_dir,
    )


def test_kernel_density_matches_brute_force(spark, odd):
    cur = _current(odd)
    price = cur.price.dropna().astype(float).to_numpy()
    series = {
        "price": price,
        "price_cheap": price[price < 100],
        "price_expensive": price[price >= 100],
        "rating": cur.user_rating.dropna().astype(float).to_numpy(),
    }
    got = statistics.value_density(spark, odd).toPandas()
    for name, v in series.items():
        part = got[got.series == name].sort_values("point")
        if len(v) < 2 or v.std(ddof=1) == 0:
            assert part.empty
            continue
        h = v.std(ddof=1) * len(v) ** -0.2
        x = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
        dens = np.exp(-0.5 * ((x[:, None] - v[None]) / h) ** 2).mean(1) / (h * math.sqrt(2 * math.pi))
        assert list(part.point) == list(range(200))
        assert np.allclose(part.x, x) and np.allclose(part.density, dens, rtol=1e-9)


def test_approximate_distinct_counts_within_five_percent(spark, sf0001):
    got = {r["column_name"]: r["approx_distinct"] for r in profiling.approx_key_profile(spark, sf0001).collect()}
    path = os.path.join(sf0001, "session_events.parquet")
    for col in ("user_id", "product_id", "session_id", "event_id"):
        exact = duckdb.sql(f"SELECT count(DISTINCT {col}) FROM '{path}'").fetchall()[0][0]
        assert abs(got[col] - exact) <= 0.05 * exact


def test_approximate_cutoff_has_bounded_rank_error(spark, odd):
    row = popularity.approx_popularity_cutoff(spark, odd).collect()[0]
    values = np.sort([r["popularity"] for r in popularity.products_with_popularity(spark, odd)
                      .where("user_rating IS NOT NULL").collect()])
    k = len(values)
    assert row["products"] == k
    ranks = np.flatnonzero(values == row["min_popularity"])
    assert ranks.size and np.min(np.abs(ranks + 1 - 0.8 * k)) <= 0.01 * k + 1


def test_column_completeness_counts(spark, odd):
    got = profiling.column_completeness(spark, odd).toPandas()
    for table in ("session_events", "catalog", "shop_users", "rec_requests"):
        raw = duckdb.sql(f"SELECT * FROM '{os.path.join(odd, table + '.parquet')}'").df()
        part = got[got.table_name == table].set_index("column_name")
        assert list(part.index) == list(raw.columns)
        assert set(part.rows) == {len(raw)}
        for c in raw.columns:
            assert part.loc[c, "non_null"] == raw[c].notna().sum()
    assert set(got.data_type) <= {"bigint", "int", "double", "string", "timestamp_ntz"}


def test_segment_documents_round_trip(spark, sf0001):
    docs = {r["name"]: json.loads(r["document"]) for r in segments.save_segment_model(spark, sf0001).collect()}
    users = docs["user_to_group"]
    assert list(users) == sorted(users, key=int)
    assert all(v == int(k) % 8 for k, v in users.items())
    groups = docs["group_recommendations"]
    assert list(groups) == sorted(groups, key=int)
    lists = segments.segment_top_products(spark, sf0001)
    for r in lists.collect():
        assert groups[str(r["group_id"])][r["category"]][r["rank"] - 1] == r["product_id"]
    loaded = segments.load_segment_model(spark, sf0001)
    assert sorted(map(tuple, loaded.collect())) == sorted(
        map(tuple, lists.select("group_id", "category", "rank", "product_id").collect()))


def test_profile_model_tables_hold_the_query_results(spark, sf0001, tmp_path):
    counts = {r["name"]: r["rows"] for r in segments.save_profile_model(spark, sf0001, str(tmp_path)).collect()}
    assert counts["profiles"] == segments.user_profiles(spark, sf0001).count()
    assert counts["rankings"] == segments.segment_profile_ranking(spark, sf0001).count()
    assert spark.read.parquet(str(tmp_path / "assignment")).count() == counts["assignment"]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_profile_and_evaluation_models_run(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    ranking = learning.build_profile_model(spark, data_dir, str(tmp_path / "p"), n_init=3)
    assert ranking.where("rank < 1").count() == 0
    result = {r["model"]: r for r in learning.evaluate_models(spark, data_dir, str(tmp_path / "e"), n_init=2).collect()}
    documented = evaluation.next_item_accuracy(spark, data_dir).collect()[0]
    popularity_accuracy = result["basic"]
    assert (popularity_accuracy["pairs"], popularity_accuracy["hits"]) == (documented["pairs"], documented["hits"])
    assert result["advanced"]["pairs"] == documented["pairs"]


def test_interaction_pivot_matches_pandas(spark, sf0001):
    wide = profiling.interaction_pivot(spark, sf0001).toPandas().set_index("user_id").sort_index()
    ids = [int(c.removeprefix("product_")) for c in wide.columns]
    assert len(ids) == 10
    pairs = profiling.interaction_counts(spark, sf0001).toPandas()
    want = pairs.pivot_table(index="user_id", columns="product_id", values="interactions", aggfunc="sum",
                             fill_value=0).reindex(columns=ids, fill_value=0).sort_index()
    assert (wide.to_numpy() == want.to_numpy()).all()
    assert list(wide.index) == list(want.index)


def test_json_lines_round_trip(spark, odd, tmp_path):
    from shoprec.sources import tables

    for name in ("session_events", "catalog", "shop_users", "rec_requests"):
        parquet = tables.read_table(spark, os.path.join(odd, f"{name}.parquet"), name)
        path = str(tmp_path / f"{name}.jsonl")
        parquet.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
        back = tables.read_json_lines(spark, path, name)
        assert back.schema == parquet.schema
        assert back.exceptAll(parquet).count() == 0 and parquet.exceptAll(back).count() == 0
    assert_same(popularity.build_popularity_model(spark, str(tmp_path)), popularity.POPULARITY_MODEL_SQL, odd)
