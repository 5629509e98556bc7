"""Current tables and revenue compared with plain loops over all rows, clean and odd."""

import datetime
import os
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from gridledger.plans import current, revenue
from gridledger.schemas import columns
from gridledger.sources.tables import read_history


def latest(spark, folder, entity):
    """Every different row at its id's greatest modification date."""
    rows = {tuple(r) for r in read_history(spark, folder, entity).select(*columns(entity)).collect()}
    names = columns(entity)
    key, date = names.index("id"), names.index("modificationdate")
    rows = [r for r in rows if r[key] is not None and r[date] is not None]
    greatest = {}
    for r in rows:
        greatest[r[key]] = max(greatest.get(r[key], r[date]), r[date])
    return [r for r in rows if r[date] == greatest[r[key]]]


def named(spark, folder, entity):
    return [dict(zip(columns(entity), r)) for r in latest(spark, folder, entity)]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("entity", ["products", "prices", "contracts"])
def test_current_tables(spark, folder, entity):
    got = current.current_table(spark, folder, entity).select(*columns(entity)).collect()
    assert Counter(map(tuple, got)) == Counter(latest(spark, folder, entity))


def test_revenue_by_product_day(spark, folder):
    products, prices = defaultdict(list), defaultdict(list)
    for p in named(spark, folder, "products"):
        products[p["id"], p["energy"]].append(p)
    for p in named(spark, folder, "prices"):
        if p["valid_until"] == datetime.date(9999, 12, 31):
            prices[p["productid"]].append((p["pricecomponentid"], p["productcomponent"], p["price"]))
    lines = {
        (c["createdat"], c["usage"], p["productname"], p["productcode"], *price)
        for c in named(spark, folder, "contracts")
        if c["energy"] is not None
        for p in products[c["productid"], c["energy"]]
        for price in prices[p["id"]]
    }
    cells = defaultdict(lambda: defaultdict(list))
    for day, usage, name, _, _, component, price in lines:
        if None not in (day, usage, name):
            cells[day, usage, name][component].append(price)
    want = defaultdict(lambda: [0, 0.0, 0])
    for (day, usage, name), found in cells.items():
        if "baseprice" in found and "workingprice" in found:
            means = [[float(x) for x in found[c] if x is not None] for c in ("baseprice", "workingprice")]
            total = want[day, name]
            total[0] += usage
            if all(means):
                total[1] += fmean(means[0]) + usage * fmean(means[1])
                total[2] += 1
    got = {(r.createdat, r.productname): (r.consumption, r.revenue) for r in revenue.revenue_by_product_day(spark, folder).collect()}
    assert got == {k: (usage, pytest.approx(total) if n else None) for k, (usage, total, n) in want.items()}
