"""Column drift against exact distributions."""

import os
import tempfile
from bisect import bisect_right
from collections import defaultdict

import pytest

from gridledger.plans import drift
from gridledger.schemas import ENTITIES, columns, history_schema
from gridledger.sources.tables import read_history


def exact(rows, names):
    """Share of nulls and greatest distance of two exact distributions, by date and column."""
    loads = defaultdict(lambda: defaultdict(list))
    for r in rows:
        for name in names:
            value = r[name]
            loads[r.source_file[:8]][name].append(value.encode() if isinstance(value, str) else value)
    days, found = sorted(loads), {}
    for before, day in zip(days, days[1:]):
        for name in names:
            sides = [sorted(v for v in loads[d][name] if v is not None) for d in (before, day)]
            apart = max((abs(bisect_right(sides[0], v) / len(sides[0]) - bisect_right(sides[1], v) / len(sides[1])) for v in {*sides[0], *sides[1]}), default=None) if all(sides) else None
            found[day, name] = (1 - len(sides[1]) / len(loads[day][name]), apart)
    return found


def check(got, want):
    assert {(f"{r.snapshot_date:%Y%m%d}", r.column_name) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        nulls, apart = want[f"{r.snapshot_date:%Y%m%d}", r.column_name]
        assert r.null_share == pytest.approx(nulls, abs=1e-12)
        assert (r.drift is None) == (apart is None) and (apart is None or abs(r.drift - apart) <= 0.01), (r, apart)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_drift_is_right_to_a_hundredth(spark, data_root, table, warehouse):
    folder = os.path.join(data_root, table)
    got = drift.column_drift_by_snapshot(spark, folder, warehouse).collect()
    for entity in ENTITIES:
        check([r for r in got if r.entity == entity], exact(read_history(spark, folder, entity).collect(), columns(entity)))


def test_only_new_loads_are_read(spark, warehouse, monkeypatch):
    """A load that repeats the one before has no drift; a second run reads no load again."""
    folder = tempfile.mkdtemp(prefix="gridledger-drift-")
    schema = history_schema("products")

    def deliver(day, ids, times=1):
        rows = [(i, 0, None, "x", None, "gas", "u", None, f"{day}_products.csv") for i in ids] * times
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{folder}/product_snapshots.parquet")

    read, summarize = [], drift.summarize
    monkeypatch.setattr(drift, "summarize", lambda loads, *a: read.append({str(r[0]) for r in loads.select("snapshot_date").distinct().collect()}) or summarize(loads, *a))
    result = lambda: {(str(r.snapshot_date), r.column_name): r.drift for r in drift.distances(drift.load_summaries(spark, folder, "products", warehouse)).collect()}
    deliver("20200101", range(1000))
    deliver("20200201", range(1000), times=2)
    assert result()["2020-02-01", "id"] == 0
    deliver("20200301", range(500, 1500))
    found = result()
    assert found["2020-03-01", "id"] == pytest.approx(0.5, abs=0.01) and found["2020-03-01", "productname"] is None
    assert result() == found and read == [{"2020-01-01", "2020-02-01"}, {"2020-03-01"}]
