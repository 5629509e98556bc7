"""The monthly report run: current tables first, then every report built from them.

Data flow sets the order: the three current tables are rebuilt and stored,
and each report reads the *stored* current tables (so a report can never run
on inputs that do not exist yet, nor recompute the history reduction).
Reports are replaced as a whole, never appended to, so a rerun gives the same
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import warehouse as warehouse_for
from .current import current_table, store_current
from .delivery import contracts_in_delivery_from
from .revenue import (
    REPORT_HI,
    REPORT_LO,
    priced_contract_lines_from,
    priced_usage_lines_from,
    revenue_by_contract_from,
    revenue_by_product_day_from,
    store_report,
)


def monthly_reports(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuilds the current tables and the five revenue and delivery reports; returns each report's row count."""
    wh = warehouse or warehouse_for(spark, data_dir)
    stored = {e: store_current(spark, current_table(spark, data_dir, e), data_dir, e, wh) for e in ("products", "prices", "contracts")}
    contracts, products, prices = stored["contracts"], stored["products"], stored["prices"]

    usage_lines = store_report(spark, priced_usage_lines_from(contracts, products, prices), data_dir, "priced_usage_lines", wh)
    by_day = store_report(spark, revenue_by_product_day_from(usage_lines), data_dir, "revenue_by_product_day", wh)
    contract_lines = store_report(
        spark, priced_contract_lines_from(contracts, products, prices), data_dir, "priced_contract_lines", wh
    )
    by_contract = store_report(
        spark, revenue_by_contract_from(contract_lines, REPORT_LO, REPORT_HI), data_dir, "revenue_by_contract", wh
    )
    in_delivery = store_report(spark, contracts_in_delivery_from(contracts), data_dir, "contracts_in_delivery", wh)

    reports = {
        "priced_usage_lines": usage_lines,
        "revenue_by_product_day": by_day,
        "priced_contract_lines": contract_lines,
        "revenue_by_contract": by_contract,
        "contracts_in_delivery": in_delivery,
    }
    counts = None
    for name, df in reports.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts
