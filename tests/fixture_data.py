"""A small hand-worked data folder with two monthly loads (A = 2020-11-01, B = 2020-12-01).

Made up for the tests: a few products, prices and contracts whose expected
current tables and reports are worked out by hand.
"""

import datetime as dt
import os
from decimal import Decimal

from gridledger.schemas import history_schema

A = "20201101220000"
B = "20201201220000"


def d(text):
    return dt.date.fromisoformat(text) if text else None


def _files(which, entity):
    return [f"{A}_{entity}.csv"] * ("A" in which) + [f"{B}_{entity}.csv"] * ("B" in which)


PRODUCTS = [
    ("A", 1, "Grün Alt", "electricity", 0, "2020-06-01"),
    ("B", 1, "Grün Neu", "electricity", 0, "2020-11-20"),
    ("A", 2, "Gas Plus", "gas", 0, "2020-06-01"),
    ("B", 2, "Gas Stale", "gas", 0, "2020-01-01"),
    ("B", 3, "Grün Neu", "electricity", 1, "2020-11-20"),
]

PRICES = [
    ("AB", 1, 1, 1, "baseprice", "8", "2019-01-01", "2020-05-31"),
    ("AB", 2, 1, 1, "baseprice", "10", "2020-06-01", "9999-12-31"),
    ("AB", 3, 1, 2, "workingprice", "30", "2019-01-01", "9999-12-31"),
    ("AB", 4, 2, 1, "baseprice", "14", "2019-01-01", "9999-12-31"),
    ("AB", 5, 2, 2, "workingprice", "5", "2019-01-01", "9999-12-31"),
    ("B", 6, 2, 2, "workingprice", "6", "2021-10-01", "9999-12-31"),
    ("B", 7, 3, 2, "workingprice", "20", "2019-01-01", "9999-12-31"),
]

CONTRACTS = [
    ("AB", 1, 1, "electricity", 1000, "2020-10-01", "2020-11-01", "indelivery", "2020-11-01"),
    ("A", 2, 1, "electricity", 1000, "2020-10-01", "2021-01-01", "pending", "2020-10-01"),
    ("B", 2, 1, "electricity", 1000, "2020-10-01", "2021-01-01", "indelivery", "2020-11-15"),
    ("B", 3, 3, "electricity", 1000, "2020-10-01", "2021-02-01", "indelivery", "2020-11-15"),
    ("AB", 4, 2, "gas", 2000, "2020-09-30", "2020-10-15", "indelivery", "2020-10-15"),
    ("B", 4, 2, "gas", 2000, "2020-09-30", "2020-10-15", "indelivery", "2020-10-15"),
    ("A", 5, 2, "gas", 100, "2021-01-01", "2021-01-01", "pending", "2020-10-20"),
    ("B", 5, 2, "gas", 300, "2021-01-01", "2021-01-01", "pending", "2020-10-20"),
    ("AB", 6, 1, "gas", 500, "2020-10-05", "2020-11-01", "indelivery", "2020-11-01"),
    ("AB", 7, 1, "electricity", None, "2020-10-05", "2020-11-01", "cancelled", "2020-11-01"),
    ("B", 8, 1, "electricity", 700, "2020-10-05", "2020-11-01", "indelivery", None),
    ("B", 8, 1, "electricity", 700, "2020-10-05", "2020-11-01", "indelivery", None),
]


def product_rows():
    for which, pid, name, energy, deleted, md in PRODUCTS:
        for f in _files(which, "products"):
            yield (pid, deleted, None, "energy", name, energy, "universal", d(md), f)


def price_rows():
    for which, pid, product, comp_id, comp, price, vf, vu in PRICES:
        unit = "€/year" if comp == "baseprice" else "ct/kwh"
        for f in _files(which, "prices"):
            yield (pid, product, comp_id, comp, Decimal(price), unit, d(vf), d(vu), d("2020-01-01"), f)


def contract_rows():
    for which, cid, product, energy, usage, created, start, status, md in CONTRACTS:
        for f in _files(which, "contracts"):
            yield (cid, "household", energy, usage, None, d(created), d(start), None, None, None, "Berlin", status, product, d(md), f)


def write_fixture(spark, folder):
    """Writes the three history tables into ``folder`` and returns it."""
    tables = {
        "product_snapshots": (list(product_rows()), history_schema("products")),
        "price_snapshots": (list(price_rows()), history_schema("prices")),
        "contract_snapshots": (list(contract_rows()), history_schema("contracts")),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
