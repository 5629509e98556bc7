"""Hand-worked two-load fixture pinning the reports' easy-to-miss semantics."""

import tempfile

import pytest

from fixture_data import write_fixture
from gridledger.plans import current, delivery, revenue


@pytest.fixture(scope="module")
def folder(spark):
    return write_fixture(spark, tempfile.mkdtemp(prefix="gridledger-fixture-"))


def test_latest_products_date_decides_not_file_order(spark, folder):
    rows = sorted((r.id, r.productname) for r in current.current_products(spark, folder).collect())
    assert rows == [(1, "Grün Neu"), (2, "Gas Plus"), (3, "Grün Neu")]


def test_latest_contracts_keep_ties_and_drop_null_dates(spark, folder):
    ids = sorted(r.id for r in current.current_contracts(spark, folder).collect())
    assert ids == [1, 2, 3, 4, 5, 5, 6, 7]


def test_priced_lines_counts(spark, folder):
    c, p, pr = (current.current_table(spark, folder, e) for e in ("contracts", "products", "prices"))
    usage_lines = revenue.priced_usage_lines_from(c, p, pr).collect()
    contract_lines = revenue.priced_contract_lines_from(c, p, pr).collect()
    assert len(usage_lines) == 15
    assert len(contract_lines) == 17
    six = [r for r in contract_lines if r.contractid == 6]
    assert len(six) == 1 and six[0].productname is None and six[0].price is None


def test_revenue_by_product_day(spark, folder):
    c, p, pr = (current.current_table(spark, folder, e) for e in ("contracts", "products", "prices"))
    report = revenue.revenue_by_product_day_from(revenue.priced_usage_lines_from(c, p, pr)).collect()
    got = sorted((str(r.createdat), r.productname, r.consumption, round(r.revenue, 6)) for r in report)
    assert got == [
        ("2020-09-30", "Gas Plus", 2000, 11014.0),
        ("2020-10-01", "Grün Neu", 1000, 25010.0),
        ("2021-01-01", "Gas Plus", 400, 2228.0),
    ]


def test_revenue_by_contract_borrows_base_price(spark, folder):
    c, p, pr = (current.current_table(spark, folder, e) for e in ("contracts", "products", "prices"))
    report = revenue.revenue_by_contract_from(revenue.priced_contract_lines_from(c, p, pr)).collect()
    got = sorted((r.contractid, round(r.revenue, 6)) for r in report)
    assert got == [(1, 30010.0), (2, 30010.0), (3, 20010.0), (5, 1114.0)]


def test_contracts_in_delivery_counts_rows_without_date_test(spark, folder):
    assert delivery.contracts_in_delivery(spark, folder).first().in_delivery == 5


def test_delivery_start_check(spark, folder):
    rows = delivery.delivery_start_check(spark, folder, "2021-01-01").collect()
    assert sorted((r.id, r.start_check) for r in rows) == [(2, "on"), (3, "after")]


def test_sorted_report_puts_nulls_last(spark):
    from gridledger.operators.pricing import sort_report

    df = spark.createDataFrame([(2, "b"), (None, "a"), (1, None), (1, "a")], "createdat int, productname string")
    rows = [tuple(r) for r in sort_report(df, ["createdat", "productname"]).collect()]
    assert rows == [(1, "a"), (1, None), (2, "b"), (None, "a")]
