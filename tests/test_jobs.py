"""Stored-table jobs: loads, exports, incremental maintenance and their rerun behaviour."""

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridledger.operators.versions import latest_versions, merge_into_current
from gridledger.plans import current, exports, history
from gridledger.schemas import columns
from gridledger.sinks.export import current_export
from gridledger.sources.tables import read_history
from oracle import normalize


def test_export_round_trip(spark, sf_small, warehouse):
    back = exports.export_current_prices(spark, sf_small, warehouse=warehouse)
    want = current.current_prices(spark, sf_small).select(
        *[
            (F.col(c).cast("decimal(38,10)").cast("string") if c == "price" else F.col(c).cast("string")).alias(c)
            for c in columns("prices")
        ]
    )
    assert normalize(back.collect()) == normalize(want.collect())
    path = current_export(spark, os.path.join(warehouse, "exports", "current_prices"))
    path = path[len("file:"):] if path.startswith("file:") else path
    with open(path, newline="", encoding="utf-8") as fh:
        raw = fh.read()
    assert "\r" not in raw
    ids = [int(r[0]) for r in list(csv.reader(raw.splitlines()))[1:]]
    assert ids == sorted(ids)
    assert all(len(p.split(".")[1]) == 10 for p in (r.price for r in back.collect()) if p)


def test_latest_is_idempotent_and_incremental(spark, sf_small):
    cols = columns("contracts")
    hist = read_history(spark, sf_small, "contracts")
    full = latest_versions(hist, cols)
    assert normalize(latest_versions(full, cols).collect()) == normalize(full.collect())
    early = hist.where(F.col("source_file") < "20200601")
    late = hist.where(F.col("source_file") >= "20200601")
    folded = merge_into_current(latest_versions(early, cols), late, cols)
    assert normalize(folded.collect()) == normalize(full.collect())


def test_incremental_replay_sizes_match_point_in_time_tables(spark, sf_small, warehouse):
    sizes = {r.snapshot_date: r.current_rows for r in history.incremental_latest_replay(spark, sf_small, warehouse=warehouse).collect()}
    assert sizes[max(sizes)] == current.current_contracts(spark, sf_small).count()
    day = dt.date(2020, 6, 1)
    assert sizes[day] == history.contracts_as_of_snapshot(spark, sf_small, "2020-06-01").count()
    again = {r.snapshot_date: r.current_rows for r in history.incremental_latest_replay(spark, sf_small, warehouse=warehouse).collect()}
    assert again == sizes


def test_merge_twice_changes_nothing(spark, sf_small, warehouse):
    once = history.merge_snapshot_into_current(spark, sf_small, warehouse=warehouse).collect()
    twice = history.merge_snapshot_into_current(spark, sf_small, warehouse=warehouse).collect()
    assert normalize(once) == normalize(twice)


def test_version_history_extends_with_a_later_load(spark, sf_small):
    from gridledger.sources.tables import read_loads

    loads_df = read_loads(spark, sf_small, "contracts")
    last = loads_df.agg(F.max("snapshot_date")).first()[0]
    earlier = history.version_history_from(loads_df.where(F.col("snapshot_date") < F.lit(last)))
    extended = history.extend_version_history(earlier, loads_df.where(F.col("snapshot_date") == F.lit(last)), last.isoformat())
    full = history.version_history_from(loads_df)
    assert normalize(extended.collect()) == normalize(full.collect())
