"""Drivers and sources of revenue figures, and the demand forecast, against plain loops."""

import itertools
import tempfile
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from fixture_data import write_fixture
from gridledger.plans import explain, forecast, revenue
from gridledger.sources.tables import read_history


def test_effects_are_means_over_all_orders(spark):
    # Made-up products: grown, new, gone, without consumption on one side or both, without revenue.
    old = {"a": (100.0, 500.0), "gone": (40.0, 80.0), "idle": (0.0, 7.0), "free": (0.0, 5.0), "x": (10.0, 0.0)}
    new = {"a": (300.0, 900.0), "new": (50.0, 10.0), "idle": (0.0, 9.0), "free": (20.0, 60.0), "x": (10.0, 3.0)}
    frames = [spark.createDataFrame([(k, *v) for k, v in side.items()], "productname string, consumption double, revenue double") for side in (old, new)]
    got = {r.productname: tuple(r)[1:] for r in explain.revenue_changes(*frames).collect()}
    volumes = [sum(c for c, _ in side.values()) for side in (old, new)]
    assert set(got) == set(old) | set(new)
    for name, found in got.items():
        sides = [side.get(name, (0.0, 0.0)) for side in (old, new)]
        price = [r / c if c else None for c, r in sides]
        price = [p if p is not None else price[1 - k] or 0.0 for k, p in enumerate(price)]
        factors = [(volumes[k], sides[k][0] / volumes[k], price[k]) for k in (0, 1)]
        effects = defaultdict(list)
        for order in itertools.permutations(range(3)):
            state = list(factors[0])
            for k in order:
                before = state[0] * state[1] * state[2]
                state[k] = factors[1][k]
                effects[k].append(state[0] * state[1] * state[2] - before)
        change = sides[1][1] - sides[0][1]
        volume, mix = mean(effects[0]), mean(effects[1])
        assert found == pytest.approx((sides[0][1], sides[1][1], volume, mix, change - volume - mix)), name
    turned = {r.productname: tuple(r)[3:] for r in explain.revenue_changes(*frames[::-1]).collect()}
    assert all(turned[k] == pytest.approx(tuple(-x for x in v[2:])) for k, v in got.items())


@pytest.mark.parametrize("table", ["fixture", "odd", "sf0.001"])
def test_sources_recompute_every_figure(spark, data_root, table):
    folder = write_fixture(spark, tempfile.mkdtemp(prefix="gridledger-sources-")) if table == "fixture" else f"{data_root}/{table}"
    sources = explain.revenue_figure_sources(spark, folder).collect()
    prices = {}
    for row in sources:
        key = (row.contractid, row.createdat, row.usage, row.productname)
        total = prices.setdefault(key, {}).setdefault(row.productcomponent, [0.0, 0])
        total[0] += float(row.price) * row.lines
        total[1] += row.lines
        assert row.priceids == sorted(set(row.priceids)) and row.priceids
    figures = defaultdict(list)
    for (contract, day, usage, _), parts in prices.items():
        base, working = (parts[c][0] / parts[c][1] for c in ("baseprice", "workingprice"))
        figures[contract, day].append(base + usage * working)
    report = revenue.revenue_by_contract(spark, folder).where("revenue is not null and contractid is not null").collect()
    assert {(r.contractid, r.createdat): r.revenue for r in report} == pytest.approx({k: mean(v) for k, v in figures.items()}, rel=1e-9)
    # Lines of the report, counted one by one.
    lines = revenue.priced_contract_lines(spark, folder).where("price is not null").collect()
    own, of_cell = defaultdict(int), defaultdict(int)
    for r in lines:
        cell = (r.createdat, r.usage, r.productname, r.productcomponent, r.price)
        own[r.contractid, *cell] += 1
        of_cell[cell] += 1
    for r in sources:
        cell = (r.createdat, r.usage, r.productname, r.productcomponent, r.price)
        assert r.lines == (of_cell[cell] if r.productcomponent == "baseprice" else own[r.contractid, *cell])
        assert r.borrowed == ((r.contractid, *cell) not in own)


def test_demand_forecast(spark, sf_small):
    got = forecast.delivery_demand_forecast(spark, sf_small).collect()
    greatest = defaultdict(int)
    for r in read_history(spark, sf_small, "contracts").where("status = 'indelivery' and id is not null and usage is not null").collect():
        key = (r.source_file[:8], r.energy, r.id)
        greatest[key] = max(greatest[key], r.usage)
    demand = defaultdict(int)
    for (day, energy, _), usage in greatest.items():
        demand[day, energy] += usage
    days = sorted({r[0] for r in read_history(spark, sf_small, "contracts").select(F.substring("source_file", 1, 8)).distinct().collect()})
    assert len(got) == 2 * (len(days) - 12 + 1)
    errors = defaultdict(lambda: [0.0, 0.0])
    for r in got:
        if r.actual is not None:
            day = f"{r.snapshot_date:%Y%m%d}"
            assert r.actual == demand[day, r.energy]
            errors[r.energy][0] += abs(r.actual - r.forecast)
            errors[r.energy][1] += abs(r.actual - demand[days[days.index(day) - 1], r.energy])
    assert all(ours <= 0.6 * repeating for ours, repeating in errors.values())
