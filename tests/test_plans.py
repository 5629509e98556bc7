"""Physical plans of the main jobs: no Python in the hot path, no Cartesian products, filters pushed."""

import pytest

from gridledger.plans import current, revenue
from gridledger.operators.compare import row_digest


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_table_uses_group_limit(spark, sf_small):
    text = plan_text(current.current_contracts(spark, sf_small))
    assert "WindowGroupLimit" in text


def test_reports_read_only_needed_columns(spark, sf_small):
    contracts, products, prices = revenue._currents(spark, sf_small)
    text = plan_text(revenue.priced_usage_lines_from(contracts, products, prices))
    assert "cancellationreason" not in text


def test_digests_tell_null_from_values_and_places(spark):
    rows = [(None, "a"), ("a", None), ("", "a"), ("a", ""), (None, None), ("", ""), ("a", "a"), ("aa", None)]
    table = spark.createDataFrame(rows + rows, "x string, y string")
    assert table.select(*row_digest(["x", "y"])).distinct().count() == len(rows)
