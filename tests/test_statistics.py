"""Approximate and interval queries checked against brute force on whole tables or made-up rows."""

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from gridledger.functions.text import city_key_of, with_city_key
from gridledger.plans import delivery
from gridledger.schemas import history_schema


def test_city_keys():
    assert city_key_of(" Köln  ") == "köln"
    assert city_key_of("Mu\u0308nchen") == city_key_of("München") == "münchen"
    assert city_key_of("KÖLN") == "köln"
    assert city_key_of("   ") is None
    assert city_key_of(None) is None


def test_with_city_key_maps_every_row(spark):
    # Made-up city spellings for the test.
    df = spark.createDataFrame([("Köln",), (" KÖLN",), ("Köln ",), (None,), ("",)], "city string")
    keys = sorted((r.city_key or "") for r in with_city_key(df).collect())
    assert keys == ["", "", "köln", "köln", "köln"]


def test_approx_distinct_within_ten_percent(spark, sf_mid):
    approx = {r.city_key: r.contracts for r in delivery.approx_distinct_contracts_by_city(spark, sf_mid).collect()}
    hist = spark.read.parquet(os.path.join(sf_mid, "contract_snapshots.parquet")).where("id is not null")
    exact = {
        r.city_key: r.n
        for r in with_city_key(hist.select("id", "city"))
        .groupBy("city_key")
        .agg(F.count_distinct("id").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.1 * n, (key, approx[key], n)


def _price_folder(spark, rows):
    folder = tempfile.mkdtemp(prefix="gridledger-prices-")
    full = [
        (i, pid, 1, comp, None, "€/year", dt.date.fromisoformat(a), dt.date.fromisoformat(b), dt.date(2020, 1, 1), "20210101_prices.csv")
        for i, pid, comp, a, b in rows
    ]
    spark.createDataFrame(full, history_schema("prices")).write.parquet(os.path.join(folder, "price_snapshots.parquet"))
    return folder


# Made-up price validity ranges for the tests.
RANGES = [
    (1, 10, "baseprice", "2019-01-01", "2019-03-31"),
    (2, 10, "baseprice", "2019-03-01", "2019-05-31"),
    (3, 10, "baseprice", "2019-07-01", "2019-07-31"),
    (4, 10, "baseprice", "2019-08-02", "9999-12-31"),
    (5, 10, "baseprice", "2019-02-01", "2019-02-10"),
    (6, 10, "workingprice", "2019-01-01", "2019-12-31"),
    (7, 11, "baseprice", "2020-01-01", "2020-01-01"),
    (8, 11, "baseprice", "2020-01-01", "2020-06-30"),
]
