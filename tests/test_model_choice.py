"""Personal lists against NumPy, backtests against reference SQL, and the choice of the number of segments."""

from __future__ import annotations

import numpy as np
import pytest

from shoprec.operators import personal
from shoprec.plans import segments


@pytest.mark.parametrize("chunk", [personal.CHUNK, 7])
def test_personal_lists_equal_a_full_comparison(spark, tmp_path, chunk):
    rng = np.random.default_rng(5)
    users = rng.normal(size=(40, 3)) * rng.random((40, 1)) * 5
    users[3] = 0
    users[4] = users[5]
    vectors = rng.normal(size=(60, 3)) * rng.random((60, 1)) ** 3
    vectors[10] = vectors[20] = vectors[30]
    category = ["few" if p % 20 == 1 else "ab"[p % 2] for p in range(60)]
    found = personal.personal_lists(
        spark.createDataFrame([(u, users[u].tolist()) for u in range(40)], "user_id bigint, factors array<double>"),
        spark.createDataFrame(
            [(p, category[p], vectors[p].tolist()) for p in range(60)],
            "product_id bigint, category string, factors array<double>",
        ),
        str(tmp_path / "lists"), 5, chunk,
    )
    scores = np.round(users @ vectors.T, 6)
    wanted = {}
    for u in range(40):
        for c in set(category):
            best = sorted((-scores[u, p], p) for p in range(60) if category[p] == c)[:5]
            wanted.update({(u, c, i): (p, -s) for i, (s, p) in enumerate(best, 1)})
    rows = found.collect()
    assert len(rows) == len(wanted) == 40 * (5 + 5 + 3)
    for r in rows:
        product, score = wanted[r["user_id"], r["category"], r["rank"]]
        assert r["product_id"] == product and abs(r["score"] - score) < 1e-9


def test_personal_lists_without_products(spark, tmp_path):
    users = spark.createDataFrame([(1, [1.0])], "user_id bigint, factors array<double>")
    products = spark.createDataFrame([], "product_id bigint, category string, factors array<double>")
    assert personal.personal_lists(users, products, str(tmp_path / "lists")).count() == 0
