"""Jobs over a log that grows: results don't depend on how its rows arrive."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoprec.operators import related
from shoprec.plans import reach
from shoprec.sources import tables


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_reach_day_by_day(spark, request, which, tmp_path):
    data_dir, folder = request.getfixturevalue(which), str(tmp_path / "sketches")
    events = tables.read_events(spark, data_dir)
    # A third of the rows arrives later, whatever their day, and one batch is sent twice.
    late = F.pmod("event_id", F.lit(3)) == 0
    for batch, rows in (("1", events.where(~late)), ("2", events.where(late)), ("2", events)):
        reach.add_events(rows, folder, batch)
    found = {(r["day"], r["column_name"]): r for r in reach.reach_to_date(spark, folder).collect()}
    seen = {c: set() for c in reach.COLUMNS}
    log = events.toPandas()
    for day, rows in log.groupby(log.timestamp.dt.date):
        for c in reach.COLUMNS:
            today = set(rows[c].dropna())
            seen[c] |= today
            row = found.pop((day, c))
            assert row["in_day"] == pytest.approx(len(today), rel=0.05) and row["to_date"] == pytest.approx(len(seen[c]), rel=0.05)
    assert not found
    once = {(r["day"], r["column_name"]): r["to_date"] for r in reach.daily_reach(spark, data_dir, str(tmp_path / "once")).collect()}
    added = {(r["day"], r["column_name"]): r["to_date"] for r in reach.reach_to_date(spark, folder).collect()}
    assert once == pytest.approx(added, rel=0.05)


def test_related_products_are_counted_in_as_many_tasks_as_their_pairs_need(spark, monkeypatch):
    monkeypatch.setattr(related, "PAIRS_PER_TASK", 20)
    rows = [(visit, product) for visit in range(60) for product in (-5, 7 * visit % 11, 10**12 + visit % 4, visit % 3)]
    visits, together = defaultdict(set), Counter()
    for visit, product in rows:
        visits[visit].add(product)
    for products in visits.values():
        together.update(permutations(products, 2))
    seen = Counter(p for products in visits.values() for p in products)
    expected = set()
    for product in seen:
        alike = {o: (n, n / (seen[p] + seen[o] - n)) for (p, o), n in together.items() if p == product}
        best = sorted(alike, key=lambda o: (-alike[o][1], o))[:3]
        expected |= {(product, i + 1, o, *alike[o]) for i, o in enumerate(best)}
    found = related.related_products(spark.createDataFrame(rows * 2, "session_id long, product_id long"), 3)
    assert {tuple(r) for r in found.collect()} == expected
