"""Reports over the current tables compared with plain loops, clean and odd."""

import os
import unicodedata
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean
from types import SimpleNamespace

import pytest

from gridledger.plans import delivery, quality, revenue
from test_brute_force import named

OPEN = date(9999, 12, 31)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    found = {e: [SimpleNamespace(**r) for r in named(spark, folder, e)] for e in ("products", "prices", "contracts")}
    return SimpleNamespace(folder=folder, **found)


@pytest.fixture()
def rows(spark, tables):
    """The rows a job returns, rounded and counted."""
    plain = lambda v: round(v, 6) if isinstance(v, float) else v
    return lambda job: Counter(tuple(map(plain, r)) for r in job(spark, tables.folder).collect())


def ids_by(rows, key):
    groups = defaultdict(set)
    for r in rows:
        groups[key(r)].add(r.id)
    return groups


def delivering(tables):
    return [c for c in tables.contracts if c.status == "indelivery"]


def test_status_domain(tables, rows):
    assert rows(delivery.status_domain) == Counter({(c.status,) for c in tables.contracts})


def test_new_contracts_by_month(tables, rows):
    created = ids_by((c for c in tables.contracts if c.createdat), lambda c: (c.createdat.replace(day=1), c.energy))
    assert rows(delivery.new_contracts_by_month) == Counter((*k, len(v)) for k, v in created.items())


def test_references_to_products(tables, rows):
    known = defaultdict(set)
    for p in tables.products:
        known[p.id].add(p.energy)
    named_ids = [(e, r.id, r.productid) for e in ("contracts", "prices") for r in getattr(tables, e) if r.productid is not None]
    assert rows(delivery.orphan_product_references) == Counter({r for r in named_ids if r[2] not in known})
    wrong = {(c.id, c.productid, c.energy) for c in tables.contracts if c.productid in known and (c.energy is None or c.energy not in known[c.productid])}
    assert rows(delivery.energy_mismatch_contracts) == Counter(wrong)


def test_tied_latest_versions(tables, rows):
    counts = Counter((e, r.id) for e in ("products", "prices", "contracts") for r in getattr(tables, e))
    assert rows(quality.tied_latest_versions) == Counter((*k, n) for k, n in counts.items() if n > 1)


def test_open_prices(tables, rows):
    groups, products = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for p in tables.prices:
        if p.valid_until == OPEN and p.productid is not None:
            groups[p.productid, p.productcomponent].append(p)
            products[p.productid][p.productcomponent].append(p)
    several = []
    for key, found in groups.items():
        prices, starts = [p.price for p in found if p.price is not None], [p.valid_from for p in found if p.valid_from]
        n = len({p.id for p in found})
        if n > 1:
            several.append((*key, n, min(prices, default=None), max(prices, default=None), max(starts, default=None)))
    assert rows(quality.multiple_open_prices) == Counter(several)
    means = []
    for product, parts in products.items():
        prices = [{float(p.price) for p in parts[c] if p.price is not None} for c in ("baseprice", "workingprice")]
        counts = [len({p.id for p in parts[c]}) for c in ("baseprice", "workingprice")]
        means.append((product, *(round(fmean(v), 6) if v else None for v in prices), *counts))
    assert rows(quality.open_component_prices) == Counter(means)


def test_products_in_use(tables, rows):
    deleted = {(p.id, p.energy) for p in tables.products if p.deleted == 1 and p.energy is not None}
    used = ids_by((c for c in delivering(tables) if (c.productid, c.energy) in deleted), lambda c: c.productid)
    assert rows(delivery.deleted_products_in_use) == Counter((k, len(v)) for k, v in used.items())
    counts = ids_by((c for c in delivering(tables) if c.productid is not None), lambda c: c.productid)
    best = sorted((-len(v), k) for k, v in counts.items())[:10]
    name = lambda k: min((p.productname for p in tables.products if p.id == k and p.productname is not None), default=None)
    assert rows(delivery.top_products_by_contracts) == Counter((at, k, name(k), -n) for at, (n, k) in enumerate(best, 1))


def test_contracts_delivering_on_day(tables, rows):
    day = date(2021, 1, 1)
    found = [c for c in delivering(tables) if c.startdate and c.startdate <= day and (c.enddate is None or c.enddate >= day)]
    assert rows(delivery.contracts_delivering_on_day) == Counter((k, len(v)) for k, v in ids_by(found, lambda c: c.energy).items())


def test_consumption_by_city(tables, rows):
    usages, ids = defaultdict(set), defaultdict(set)
    for c in delivering(tables):
        key = unicodedata.normalize("NFC", (c.city or "").strip()).lower() or None
        ids[key].add(c.id)
        if c.usage is not None:
            usages[key].add((c.id, c.usage))
    want = {(k, len(v), sum(u for _, u in usages[k]) if usages[k] else None) for k, v in ids.items()}
    assert rows(delivery.consumption_by_city) == Counter(want)


def test_lifecycle_durations(tables, rows):
    groups = defaultdict(set)
    for c in tables.contracts:
        groups[c.type].add((c.id, c.createdat, c.startdate, c.fillingdatecancellation, c.status))
    mean = lambda days: round(fmean(days), 6) if days else None
    want = [
        (
            kind,
            len({r[0] for r in found}),
            mean([(r[2] - r[1]).days for r in found if r[1] and r[2]]),
            mean([(r[3] - r[2]).days for r in found if r[4] == "cancelled" and r[2] and r[3]]),
        )
        for kind, found in groups.items()
    ]
    assert rows(delivery.contract_lifecycle_durations) == Counter(want)


def test_contract_product_by_id(tables, rows):
    products = defaultdict(list)
    for p in tables.products:
        products[p.id].append((p.id, p.productcode, p.productname))
    want = Counter((*vars(c).values(), *p) for c in tables.contracts for p in products.get(c.productid, [(None, None, None)]))
    assert rows(revenue.contract_product_by_id) == want


def test_lines_with_all_prices(tables, rows):
    products, prices = defaultdict(list), defaultdict(list)
    for p in tables.products:
        products[p.id, p.energy].append(p)
    for p in tables.prices:
        prices[p.productid].append((p.pricecomponentid, p.productcomponent, p.price))
    want = set()
    for c in tables.contracts:
        found = products[c.productid, c.energy] if None not in (c.productid, c.energy) else []
        for p in found or [SimpleNamespace(id=None, productcode=None, productname=None)]:
            for price in (prices.get(p.id) if p.id is not None else None) or [(None, None, None)]:
                want.add((c.createdat, c.usage, p.productcode, p.productname, *price))
    assert rows(revenue.priced_lines_all_prices) == Counter(want)


def test_revenue_by_product_month(spark, tables, rows):
    months = defaultdict(list)
    for r in revenue.revenue_by_product_day(spark, tables.folder).collect():
        months[r.createdat.replace(day=1), r.productname].append(r)
    got = {r[:2]: r[2:] for r in rows(revenue.revenue_by_product_month)}
    assert set(got) == set(months)
    for key, found in months.items():
        known = [r.revenue for r in found if r.revenue is not None]
        assert got[key] == (sum(r.consumption for r in found), pytest.approx(sum(known)) if known else None, len(found))
