"""Revenue reports over the current tables.

Every job takes a data folder, computes the current tables from its histories,
and (where the report is a stored table) replaces the stored report in the
warehouse and returns it. Pure ``*_from`` functions take DataFrames so other
jobs, streams and tests can reuse them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..operators.pricing import (
    contract_lines,
    open_prices,
    revenue_per_contract,
    revenue_per_product_day,
    usage_lines,
)
from ..schemas import columns
from ..sinks.tables import read_current, replace_table
from ..sources.tables import read_history
from ..storage import table_location
from .current import (
    current_columns,
    current_contracts,
    current_prices,
    current_products,
)

REPORT_LO = "2020-10-01"
REPORT_HI = "2021-01-01"


def report_dir(spark: SparkSession, data_dir: str, name: str, warehouse: str | None = None) -> str:
    if warehouse:
        return os.path.join(warehouse, "reports", name)
    return table_location(spark, data_dir, "reports", name)


def store_report(
    spark: SparkSession, df: DataFrame, data_dir: str, name: str, warehouse: str | None = None
) -> DataFrame:
    """Replaces the stored report ``name`` with ``df`` and returns the stored table."""
    table_dir = report_dir(spark, data_dir, name, warehouse)
    replace_table(df, table_dir)
    return read_current(spark, table_dir)


# Contract columns the priced lines read; the reduction runs on these alone.
PRICED_CONTRACT_COLUMNS = ["id", "createdat", "usage", "productid", "energy"]


def _currents(spark: SparkSession, data_dir: str, contract_columns: list[str] | None = PRICED_CONTRACT_COLUMNS):
    contracts = (
        current_contracts(spark, data_dir)
        if contract_columns is None
        else current_columns(spark, data_dir, "contracts", contract_columns)
    )
    return (
        contracts,
        current_products(spark, data_dir),
        current_prices(spark, data_dir),
    )


def dimension_bounds(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """Upper bounds on the current product and price rows: their history row counts.

    A current table is a subset of its history's distinct rows, so the
    history's count (read from Parquet footers, no shuffle) bounds it.
    """
    return (
        read_history(spark, data_dir, "products").count(),
        read_history(spark, data_dir, "prices").count(),
    )


def priced_usage_lines_from(
    contracts: DataFrame, products: DataFrame, prices: DataFrame, bounds: tuple | None = None
) -> DataFrame:
    return usage_lines(contracts, products, prices, open_only=True, bounds=bounds)


def priced_usage_lines(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Distinct (createdat, usage, product, open price) lines; contracts sharing them collapse."""
    lines = priced_usage_lines_from(*_currents(spark, data_dir), bounds=dimension_bounds(spark, data_dir))
    return store_report(spark, lines, data_dir, "priced_usage_lines", warehouse)


def revenue_by_product_day_from(lines: DataFrame) -> DataFrame:
    return revenue_per_product_day(lines)


def revenue_by_product_day(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Consumption and tariff revenue per contract creation date and current product name.

    Contracts sharing a cell (creation date, usage, product name) count once,
    and products sharing a name merge.
    """
    lines = priced_usage_lines_from(*_currents(spark, data_dir), bounds=dimension_bounds(spark, data_dir))
    report = revenue_by_product_day_from(lines)
    return store_report(spark, report, data_dir, "revenue_by_product_day", warehouse)


def priced_contract_lines_from(
    contracts: DataFrame, products: DataFrame, prices: DataFrame, bounds: tuple | None = None
) -> DataFrame:
    return contract_lines(contracts, products, prices, bounds=bounds)


def priced_contract_lines(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Distinct priced lines per contract id against open prices."""
    lines = priced_contract_lines_from(*_currents(spark, data_dir), bounds=dimension_bounds(spark, data_dir))
    return store_report(spark, lines, data_dir, "priced_contract_lines", warehouse)


def revenue_by_contract_from(lines: DataFrame, lo: str | None = REPORT_LO, hi: str | None = REPORT_HI) -> DataFrame:
    return revenue_per_contract(lines, lo, hi)


def revenue_by_contract(
    spark: SparkSession, data_dir: str, lo: str = REPORT_LO, hi: str = REPORT_HI, warehouse: str | None = None
) -> DataFrame:
    """Mean tariff revenue per contract and creation date for contracts created in [lo, hi]."""
    contracts, products, prices = _currents(spark, data_dir)
    # createdat is part of every cell, so the date range can be applied before the joins.
    in_range = contracts.where(F.col("createdat").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    lines = priced_contract_lines_from(in_range, products, prices, bounds=dimension_bounds(spark, data_dir))
    report = revenue_by_contract_from(lines, lo, hi)
    return store_report(spark, report, data_dir, "revenue_by_contract", warehouse)


def revenue_by_product_month_from(report: DataFrame) -> DataFrame:
    return report.groupBy(F.trunc("createdat", "month").alias("month"), "productname").agg(
        F.sum("consumption").cast("bigint").alias("consumption"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("days"),
    )


def revenue_by_product_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-day revenue report rolled up to the calendar month of contract creation."""
    return revenue_by_product_month_from(
        revenue_by_product_day_from(
            priced_usage_lines_from(*_currents(spark, data_dir), bounds=dimension_bounds(spark, data_dir))
        )
    )


def priced_lines_all_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like priced_usage_lines, but every current price joins, expired ones included."""
    contracts, products, prices = _currents(spark, data_dir)
    return usage_lines(contracts, products, prices, open_only=False, bounds=dimension_bounds(spark, data_dir))


def contract_product_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contracts with their current product's id, code and name, matched on id only.

    A contract row matching several product rows (ties) appears once per match.
    """
    contracts, products, _ = _currents(spark, data_dir, contract_columns=None)
    p = products.select(F.col("id").alias("product_id"), "productcode", "productname")
    joined = contracts.join(broadcast_if_small(p), F.col("productid") == F.col("product_id"), "left")
    return joined.select(*columns("contracts"), "product_id", "productcode", "productname")


def price_as_of_contract_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base and working price valid on each current contract's start date (validity-based variant).

    Distinct (productid, energy, startdate) keys are priced once against the
    price list of their matched product, then joined back to the contracts
    holding them. A product's price list is a dimension, so each key meets only
    its own product's few prices.
    """
    contracts, products, prices = _currents(spark, data_dir, ["id", "productid", "energy", "startdate"])
    tuples = (
        contracts.where(F.col("id").isNotNull() & F.col("startdate").isNotNull())
        .select("id", "productid", "energy", "startdate")
        .distinct()
    )
    keys = tuples.select("productid", "energy", "startdate").distinct()
    p = products.select(F.col("id").alias("_product_id"), F.col("energy").alias("_product_energy")).distinct()
    matched = keys.join(
        broadcast_if_small(p),
        (F.col("productid") == F.col("_product_id")) & (F.col("energy") == F.col("_product_energy")),
        "left_semi",
    )
    pr = prices.select(F.col("productid").alias("_pp"), "productcomponent", "price", "valid_from", "valid_until")
    priced = matched.join(
        broadcast_if_small(pr),
        (F.col("productid") == F.col("_pp"))
        & (F.col("valid_from") <= F.col("startdate"))
        & (F.col("valid_until") >= F.col("startdate")),
        "inner",
    )
    per_key = priced.groupBy("productid", "energy", "startdate").agg(
        F.avg(F.when(F.col("productcomponent") == "baseprice", F.col("price").cast("double"))).alias("baseprice"),
        F.avg(F.when(F.col("productcomponent") == "workingprice", F.col("price").cast("double"))).alias(
            "workingprice"
        ),
    )
    out = tuples.join(per_key, ["productid", "energy", "startdate"], "left")
    return out.select("id", "productid", "energy", "startdate", "baseprice", "workingprice")
