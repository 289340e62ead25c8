"""Edge cases: category casting, request parsing and serving, and large-group ranking."""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoprec.functions.category import TARGET_CATEGORIES, cast_category, cast_failure
from shoprec.operators import curation, ranking
from shoprec.operators.profiling import integrity_offenders, interaction_pivot
from shoprec.plans.statistics import user_category_nmi
from tests import fixture

TARGETS = ("A", "B", "Sprzęt RTV")


@pytest.mark.parametrize(
    "path,expected",
    [
        ("r;A;x", "A"),
        ("A;A", "A"),
        ("Dom;Sprzęt RTV;TV", "Sprzęt RTV"),
        ("r;Ax", None),
        ("A;B", None),
        ("a", None),
        ("A ", None),
        ("", None),
        (None, None),
    ],
)
def test_cast_category(spark, path, expected):
    df = spark.createDataFrame([(path,)], "p string")
    row = df.select(cast_category("p", TARGETS).alias("c"), cast_failure("p", TARGETS).alias("why")).collect()[0]
    assert row["c"] == expected
    assert (row["why"] is None) == (expected is not None)


def test_decomposed_accents_do_not_cast(spark):
    decomposed = unicodedata.normalize("NFD", "Sprzęt RTV")
    assert decomposed != "Sprzęt RTV"
    df = spark.createDataFrame([(decomposed + ";TV",)], "p string")
    assert df.select(cast_category("p", TARGETS)).collect()[0][0] is None


# Request parameters as a client might send them; all made up for the test.
REQUESTS = [
    (1, None, "Komputery", "basic"),
    (2, "1", None, "basic"),
    (3, "1", "Komputery", None),
    (4, None, None, None),
    (5, "12x", "Komputery", "basic"),
    (6, " 42", "Komputery", "Advanced"),
    (7, "4.0", "Komputery", "basic"),
    (8, "", "Komputery", "basic"),
    (9, "４２", "Komputery", "basic"),
    (10, "99999999999999999999", "Komputery", "basic"),
    (11, "1", "Komputery", "BASIC "),
    (12, "1", "Komputery", "basic"),
    (13, "1", "Komputery", "advanced"),
    (14, "77", "Komputery", "advanced"),
    (15, "77", "Komputery", "basic"),
    (16, "1", "Ogród", "advanced"),
    (17, "+2", "Sprzęt RTV", "advanced"),
    (18, "1", "", "advanced"),
]


@pytest.fixture(scope="module")
def shop_with_requests(tmp_path_factory):
    folder = fixture.write_tables(str(tmp_path_factory.mktemp("requests")))
    fixture.write_requests(folder, REQUESTS + [REQUESTS[11]])
    return folder


def _with_heavy_group(spark):
    rng = np.random.default_rng(7)
    rows = [(int(g), float(rng.integers(0, 5)), i) for i, g in enumerate(rng.choice([1, 2, 3], 400, p=[.8, .1, .1]))]
    rows += [(None, 1.0, 1000), (None, 0.0, 1001)]
    return spark.createDataFrame(rows, "g long, v double, id long")


def test_large_groups_rank_like_a_window(spark):
    df = _with_heavy_group(spark)
    order = [F.desc("v"), F.asc("id")]
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    want = {(r["id"], r["rank"]) for r in want.collect()}
    for partitions in (1, 7, 50):
        got = ranking.rank_within(df, ["g"], order, "rank", "size", num_partitions=partitions)
        rows = got.collect()
        assert {(r["id"], r["rank"]) for r in rows} == want
        sizes = {}
        for r in rows:
            sizes[r["g"]] = sizes.get(r["g"], 0) + 1
        assert all(r["size"] == sizes[r["g"]] for r in rows)


def test_global_ranking_and_exact_percentiles(spark):
    df = _with_heavy_group(spark)
    got = ranking.rank_within(df, [], [F.asc("id")], "r", num_partitions=5)
    assert sorted(r["r"] for r in got.collect()) == list(range(1, df.count() + 1))
    vals = np.array([r["v"] for r in df.collect()])
    assert ranking.exact_percentiles(df, "v", [0.25, 0.5, 0.8]) == pytest.approx(list(np.percentile(vals, [25, 50, 80])))


def test_percentiles_are_found_by_counting(spark):
    rng = np.random.default_rng(1)
    # Most values equal, a few far away and some next to each other.
    values = np.concatenate([np.full(700, 9.99), rng.lognormal(3, 4, 300), 5 + np.arange(40) * 1e-15, [-1e12, 1e-300]])
    rows = [(float(v),) for v in values] + [(None,), (float("nan"),)]
    column = spark.createDataFrame(rows, "v double").repartition(5)
    probs = [0, 0.04, 0.25, 0.5, 0.75, 0.9, 0.999, 1]
    wanted = np.percentile(values, [100 * p for p in probs]).tolist()
    for bins in (2, 1024):
        assert ranking.exact_percentiles(column, "v", probs, bins) == pytest.approx(wanted, rel=1e-12)
    assert ranking.exact_percentiles(column.where("v is null"), "v", [0.5]) == [None]


def test_pivot_shows_counts_or_hits(spark):
    pairs = spark.createDataFrame([(1, 7, 3), (2, 8, 1)], "user_id bigint, product_id bigint, interactions bigint")
    counts, hits = (interaction_pivot(pairs, pairs, [7, 8], hits=h).orderBy("user_id").collect() for h in (False, True))
    assert [tuple(r) for r in counts] == [(1, 3, 0), (2, 0, 1)]
    assert [tuple(r) for r in hits] == [(1, 1, None), (2, None, 1)]


def test_the_integrity_audit_lists_the_offending_ids(spark):
    events = spark.createDataFrame(
        [(1, 10, 100), (1, 10, 100), (2, None, 100), (3, 11, None), (4, 12, 101), (5, 12, 101)],
        "event_id bigint, user_id bigint, product_id bigint",
    )
    users = spark.createDataFrame([(10,), (11,), (11,), (13,), (13,), (None,), (None,)], "user_id bigint")
    catalog = spark.createDataFrame([(100,), (100,), (102,)], "product_id bigint")
    found = {(r["check"], r["id"]) for r in integrity_offenders(events, catalog, users).collect()}
    assert found == {
        ("users_without_events", 13), ("products_without_events", 102), ("repeated_user_ids", 11),
        ("repeated_user_ids", 13), ("repeated_product_ids", 100), ("repeated_event_ids", 1),
        ("events_null_user", 2), ("events_null_product", 3), ("events_unknown_user", 4), ("events_unknown_user", 5),
        ("events_unknown_product", 4), ("events_unknown_product", 5),
    }


def test_a_task_looks_for_copies_among_a_bounded_number_of_events(spark, monkeypatch):
    monkeypatch.setattr(curation, "EVENTS_PER_TASK", 100)
    events = spark.range(3000).select((F.col("id") % 2500).alias("event_id"), F.lit(7).alias("session_id"))
    found = curation.unique_events(events, ["session_id"])
    per_task = found.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert per_task.sum() == 2500 and per_task.max() <= 150


def test_mutual_information_of_a_long_log_is_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    events = spark.range(2000).selectExpr(
        "id % 1900 AS event_id", "id % 1900 % 41 AS user_id", "id % 1900 * 7 % 23 AS product_id",
        "if(id % 1900 % 5 = 0, 'BUY_PRODUCT', 'VIEW_PRODUCT') AS event_type", "if(id % 1900 % 5 = 0, id % 1900, null) AS purchase_id",
    )
    products = spark.range(23).selectExpr(
        "id AS product_id", f"concat('{TARGET_CATEGORIES[0]};', id % 4) AS category_path", "timestamp_ntz'2022-01-01 00:00:00' AS listed_at"
    )
    events.write.parquet(str(tmp_path / "session_events.parquet"))
    products.write.parquet(str(tmp_path / "catalog.parquet"))
    wanted = {(r["kind"], r["level"]): (r["events"], r["nmi"]) for r in user_category_nmi(spark, str(tmp_path)).collect()}
    assert wanted["view", "path"][0] == 1520 and wanted["buy", "category"] == (380, 0.0)
    monkeypatch.setattr(curation, "EVENTS_PER_TASK", 200)
    found = user_category_nmi(spark, str(tmp_path))
    dealt = re.findall(r"hashpartitioning\(user_id#\d+L?, (\d+)\)", found._jdf.queryExecution().executedPlan().toString())
    assert set(dealt) == {"10"}
    for r in found.collect():
        events, nmi = wanted.pop((r["kind"], r["level"]))
        assert r["events"] == events and r["nmi"] == pytest.approx(nmi, rel=1e-9)
    assert not wanted
