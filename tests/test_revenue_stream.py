"""The streamed revenue report and the alerts for missing files."""

import os
import random
import tempfile
from datetime import UTC, date, datetime

import pytest

from gridledger.plans.revenue import revenue_by_product_day
from gridledger.streaming.alerts import ARRIVAL_SCHEMA
from gridledger.streaming.missing import Watch, read_missing_file_alerts, start_missing_file_alerts
from oracle import normalize


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


# Made-up arrivals: entity, file date, arrival.
ARRIVALS = [
    ("products", "20200101", utc(2020, 1, 1, 22)), ("prices", "20200101", utc(2020, 1, 1, 23)),
    ("contracts", "20200101", utc(2020, 1, 1, 23, 0, 0, 1)), ("contracts", "20200101", utc(2020, 1, 2)),
    ("prices", "20200301", utc(2020, 1, 20)), ("prices", "20200102", utc(2020, 2, 1, 22)),
    ("products", "20200301", utc(2020, 3, 1, 22, 30)), ("products", "20200201", utc(2020, 3, 1, 22, 40)),
    ("contracts", "20200301", utc(2020, 3, 1, 23, 0, 0)), ("contracts", "20200401", utc(2020, 4, 1, 23, 0, 0)),
]
EXPECTED = {
    (date(2020, 1, 1), "contracts"): ARRIVALS[2][2], (date(2020, 2, 1), "contracts"): None,
    (date(2020, 2, 1), "products"): ARRIVALS[7][2], (date(2020, 2, 1), "prices"): None,
}


@pytest.mark.parametrize("cut", [0, 3, 7])
def test_missing_files_across_a_restart(spark, cut):
    root = tempfile.mkdtemp(prefix="gridledger-missing-")
    rows = [(f"{day}220000_{entity}.csv", entity, at, 1) for entity, day, at in ARRIVALS]
    for part in filter(None, (rows[:cut], rows[cut:])):
        spark.createDataFrame(part, ARRIVAL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        start_missing_file_alerts(spark, f"{root}/landing", f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
    got = read_missing_file_alerts(spark, f"{root}/alerts").collect()
    assert {(r.due_date, r.entity): r.resolved_at and r.resolved_at.astimezone(UTC) for r in got} == EXPECTED


def test_a_timer_ends_the_wait_without_another_file():
    micros = lambda t: int(t.timestamp()) * 1_000_000
    watch = Watch()
    assert list(watch.arrival(micros(utc(2020, 1, 5)), None)) == []
    watch = Watch(watch.stored())
    assert list(watch.until(micros(utc(2020, 2, 1, 23)))) == []
    assert list(watch.until(micros(utc(2020, 2, 1, 23)) + 1)) == [(date(2020, 2, 1), None)]
    assert list(Watch(watch.stored()).until(micros(utc(2020, 2, 2)))) == []
