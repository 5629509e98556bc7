"""Jobs over whole histories move and read each row once."""

import datetime as dt

import pytest
from gridledger.plans import current, drift, explain, history, models, quality
from gridledger.plans.duplicates import duplicate_contracts
from gridledger.schemas import HISTORY_TABLES, history_schema
from pyspark.sql import functions as F

LOADS = ("20200101", "20200201", "20200301")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Contract 1 changes, 2 goes missing for a load, 3 has two rows, and no id is no contract."""
    root = str(tmp_path_factory.mktemp("history"))
    row = lambda id, load, **other: {"id": id, "status": "indelivery", "modificationdate": dt.date(2020, 1, 5), "source_file": f"{load}_contracts.csv"} | other
    rows = [row(1, d) for d in LOADS[:2]] + [row(1, LOADS[2], status="cancelled", city=None, modificationdate=dt.date(2019, 1, 1))]
    rows += [row(2, LOADS[0]), row(2, LOADS[2])] + [row(3, d, usage=n) for d in LOADS for n in (1, 2)] + [row(None, d) for d in LOADS for _ in "ab"]
    for entity, table in HISTORY_TABLES.items():
        schema = history_schema(entity)
        found = [tuple(r.get(f.name) for f in schema) for r in rows] if entity == "contracts" else []
        spark.createDataFrame(found, schema).write.parquet(f"{root}/{table}.parquet")
    return root


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def reads(df, table):
    return any(table in name for name in df.inputFiles())


@pytest.mark.parametrize("name", ["rerun_duplicate_loads", "snapshot_has_duplicates"])
def test_repeated_rows_are_counted_by_digest(spark, folder, name):
    found = getattr(quality, name)(spark, folder)
    grouped = [line for line in plan(found).splitlines() if "Aggregate [" in line]
    assert grouped and not any("cancellationreason" in line for line in grouped)
    if name == "snapshot_has_duplicates":
        assert [r.has_duplicates for r in found.collect()] == [True] * 3


def test_contracts_are_read_once_to_link_them(spark, folder):
    contracts = spark.read.parquet(f"{folder}/{HISTORY_TABLES['contracts']}.parquet")
    found = duplicate_contracts(contracts.select("id", "type", "energy", "usage", "createdat", "startdate", "city", "productid").fillna({"usage": 5}).withColumn("createdat", F.lit("2020-01-01").cast("date")).fillna({"productid": 7}))
    assert not reads(found, "contract_snapshots")
    assert all(r.id_a < r.id_b for r in found.collect())


def test_contracts_are_read_once_to_fill_in_usage(spark, folder):
    found = models.usage_imputation_model(spark, folder)
    assert not reads(found, "contract_snapshots")
    assert {r.id: (r.usage, r.imputed) for r in found.collect()} == {1: (2, True), 2: (2, True), 3: (2, False)}


def test_each_revenue_report_is_made_once_to_compare_two(spark, folder):
    found = explain.revenue_change_drivers(spark, folder, "2020-01-01", "2020-02-01")
    assert not reads(found, "contract_snapshots") and found.collect() == []


def test_latest_rows_are_found_after_one_shuffle(spark, folder):
    found = current.current_contracts(spark, folder)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.id, r.usage or 0) for r in found.collect()) == [(1, 0), (2, 0), (3, 1), (3, 2)]
