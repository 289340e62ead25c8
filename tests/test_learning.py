"""SVD factors against NumPy, and k-means on planted segments."""

from __future__ import annotations

import datetime as dt
import tracemalloc
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoprec.operators import curation
from shoprec.plans import learning, popularity, profiling, segments
from shoprec.sources import tables


def _dense(pdf, value):
    users = np.sort(pdf.user_id.unique())
    prods = np.sort(pdf.product_id.unique())
    x = np.zeros((len(users), len(prods)))
    x[np.searchsorted(users, pdf.user_id), np.searchsorted(prods, pdf.product_id)] = pdf[value]
    return users, prods, x


def _numpy_svd(x, rank):
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    r = min(rank, *x.shape)
    v = vt[:r].T
    v = v * np.sign(v[np.argmax(np.abs(v), axis=0), np.arange(r)])
    return s[:r], v


def _check(sigma, user_df, item_df, users, prods, x, rank, tol):
    s, v = _numpy_svd(x, rank)
    u = user_df.toPandas().sort_values("user_id")
    i = item_df.toPandas().sort_values("product_id")
    assert list(u.user_id) == list(users) and list(i.product_id) == list(prods)
    uf, itf = np.stack(u.factors.to_numpy()), np.stack(i.factors.to_numpy())
    assert np.allclose(sigma, s, rtol=tol, atol=tol * s[0])
    assert np.abs(uf - x @ v).max() <= tol * np.abs(x @ v).max()
    assert np.abs(itf - v * s).max() <= tol * np.abs(v * s).max()


def _jobs(spark, work):
    """How many Spark jobs `work` starts; each costs time, however little data it reads."""
    group = f"jobs-{uuid.uuid4()}"
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        work()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def _planted(spark, seed=11):
    # 8 planted segments of 25 users; 90% of a user's events fall in the segment's 10 products.
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(8):
        for j in range(25):
            user = g * 100 + j
            own = rng.choice(np.arange(g * 10, g * 10 + 10), 45)
            other = rng.choice(np.arange(80), 5)
            for p in np.concatenate([own, other]):
                rows.append((user, int(p)))
    counts = {}
    for u, p in rows:
        counts[(u, p)] = counts.get((u, p), 0) + 1
    return spark.createDataFrame([(u, p, c) for (u, p), c in counts.items()],
                                 "user_id long, product_id long, interactions long")


def test_planted_segments_are_recovered(spark):
    assignment = learning.learn_segments(_planted(spark), n_init=10).toPandas()
    assert sorted(assignment.group_id.unique()) == list(range(8))
    planted = assignment.user_id // 100
    for g in range(8):
        assert assignment[planted == g].group_id.nunique() == 1
    firsts = assignment.groupby("group_id").user_id.min().sort_index().to_numpy()
    assert list(firsts) == sorted(firsts)


@pytest.mark.parametrize("n_init", [1, 4])
def test_segment_model_lists_follow_the_assignment(spark, sf0001, n_init, tmp_path):
    lists = learning.build_segment_model(spark, sf0001, str(tmp_path / "m"), n_init=n_init)
    assignment = spark.read.parquet(str(tmp_path / "m" / "assignment"))
    group = {r["user_id"]: r["group_id"] for r in assignment.collect()}
    category = {r["product_id"]: r["category"] for r in segments.castable_products(spark, sf0001).collect()}
    counts = profiling.interaction_counts(spark, sf0001).collect()
    activity = Counter()
    for r in counts:
        activity[group[r["user_id"]], r["product_id"]] += r["interactions"]
    expected = []
    for g in set(group.values()):
        for c in set(category.values()):
            seen = {r["product_id"] for r in counts if category.get(r["product_id"]) == c}
            best = sorted(seen, key=lambda p: (-activity[g, p], p))[:10]
            expected += [(g, c, i + 1, p, activity[g, p]) for i, p in enumerate(best)]
    assert sorted(tuple(r) for r in lists.collect()) == sorted(expected)


def test_profile_rankings_follow_the_assignment(spark, sf0001, tmp_path):
    rankings = learning.build_profile_model(spark, sf0001, str(tmp_path / "m"), n_init=2)
    group = {r["user_id"]: r["group_id"] for r in spark.read.parquet(str(tmp_path / "m" / "assignment")).collect()}
    category = {r["product_id"]: r["category"] for r in segments.castable_products(spark, sf0001).collect()}
    touched = defaultdict(dict)
    for r in profiling.interaction_counts(spark, sf0001).collect():
        if r["product_id"] in category:
            touched[r["user_id"], category[r["product_id"]]][r["product_id"]] = r["interactions"]
    sums = defaultdict(Counter)
    for (user, c), own in touched.items():
        least = np.percentile(list(own.values()), 90)
        if user in group:
            sums[group[user], c].update({p: n for p, n in own.items() if n >= least - 1e-9})
    expected = [
        (g, c, i + 1, p, n)
        for (g, c), found in sums.items()
        for i, (p, n) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0])))
    ]
    assert sorted(tuple(r) for r in rankings.collect()) == sorted(expected)


def test_saved_models_are_served_again_without_change(spark, sf0001, tmp_path):
    models, out = str(tmp_path / "models"), str(tmp_path / "out")
    popularity.build_popularity_model(spark, sf0001, models + "/popularity")
    learning.build_segment_model(spark, sf0001, models + "/segments", n_init=2)
    first = learning.serve_saved_models(spark, sf0001, models, out + "1").drop("id", "date")
    again = learning.serve_saved_models(spark, sf0001, models, out + "2").drop("id", "date")
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0
    active = {r["user_id"] for r in spark.read.parquet(models + "/segments/assignment").collect()}
    advanced = first.where("model = 'advanced' and status in (200, 404)").collect()
    assert advanced and all((r["message"] == "unknown user!") == (r["user_id"] not in active) for r in advanced)


def test_segment_sizes_add_up(spark, sf0001):
    sizes = learning.segment_sizes(spark, sf0001, n_init=2).collect()
    pairs = profiling.interaction_counts(spark, sf0001)
    assert sorted(r["group_id"] for r in sizes) == list(range(len(sizes)))
    assert sum(r["users"] for r in sizes) == pairs.select("user_id").distinct().count()
    assert sum(r["events"] for r in sizes) == sum(r["interactions"] for r in pairs.collect())


def test_best_model_is_released(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    nobody = spark.createDataFrame([], "user_id long, group_id int")
    nothing = spark.createDataFrame([], "group_id int, category string, product_id long")
    scores = learning.release_best_model(spark, sf0001, out, 2, 2, {"empty": (nobody, nothing)}).collect()
    rows = {r["model"]: r for r in scores}
    assert set(rows) == {"basic", "advanced", "profile", "empty"} and len({r["pairs"] for r in scores}) == 1
    assert rows["empty"]["hits"] == 0
    best = min(scores, key=lambda r: (-r["accuracy"], r["model"]))
    assert [r["model"] for r in scores if r["released"]] == [best["model"]]
    assert [p.name for p in (tmp_path / "out" / "released").iterdir()] == [best["model"]]

    # The advanced model's hits, counted again from its saved tables.
    group = {r["user_id"]: r["group_id"] for r in spark.read.parquet(out + "/advanced/assignment").collect()}
    lists = {(r["group_id"], r["category"], r["product_id"])
             for r in spark.read.parquet(out + "/advanced/lists").collect()}
    _, pairs = learning.written_windows(spark, sf0001, out + "-again")
    hits = sum((group.get(r["user_id"]), r["category"], r["next_product_id"]) in lists for r in pairs.collect())
    assert rows["advanced"]["hits"] == hits


def test_new_users_join_the_nearest_segment(spark, sf0001, tmp_path):
    out, cutoff = str(tmp_path / "out"), dt.datetime(2022, 6, 1)
    placed = {r["user_id"]: r for r in learning.place_new_users(spark, sf0001, out, str(cutoff), n_init=2).collect()}
    events = curation.unique_events(tables.read_events(spark, sf0001)).where(
        "user_id is not null and product_id is not null").toPandas()
    early = events[events.timestamp < cutoff]
    late = events[~events.user_id.isin(early.user_id)]
    assert placed and set(placed) == set(late.user_id)
    directions = {r[0]: np.array(r[1:]) for r in spark.read.parquet(out + "/directions").collect()}
    means = {r["group_id"]: np.array(r["mean"]) for r in spark.read.parquet(out + "/means").collect()}
    assert set(directions) == set(early.product_id)
    for user, own in late.groupby("user_id"):
        known = [directions[p] for p in own.product_id if p in directions]
        assert placed[user]["interactions"] == len(known)
        at = np.sum(known, axis=0) if known else np.zeros(10)
        distance = {g: np.linalg.norm(at - m) for g, m in means.items()}
        assert distance[placed[user]["group_id"]] <= min(distance.values()) + 1e-9
    saved = [r["user_id"] for r in spark.read.parquet(out + "/assignment").collect()]
    assert sorted(saved) == sorted(set(events.user_id))
