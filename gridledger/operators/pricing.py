"""Priced lines and the tariff-revenue pivot.

A priced line is a current contract joined to its current product (same product
id *and* same energy) and, through the matched product, to that product's
current prices. Contracts without a matched product keep one line with NULL
product and price. Several matched products or prices multiply lines.

The revenue pivot turns base and working lines of a *cell*
``(createdat, usage, productname)`` into two mean prices and prices the cell as
``baseprice + usage * workingprice``. Units are deliberately ignored: base
prices are in EUR/year, working prices in ct/kWh, and no conversion is made, so
the figure is a tariff index rather than euros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import OPEN_END
from .joins import broadcast_if_small

CELL = ("createdat", "usage", "productname")
WORKING = "workingprice"
BASE = "baseprice"


def open_prices(prices: DataFrame) -> DataFrame:
    """Prices whose validity is open-ended (valid_until = 9999-12-31), whatever they start on."""
    return prices.where(F.col("valid_until") == F.lit(OPEN_END).cast("date"))


def priced_lines(
    contracts: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    contract_columns: Sequence[str],
    match_energy: bool = True,
    product_rows: int | None = None,
    price_rows: int | None = None,
) -> DataFrame:
    """Contracts (only ``contract_columns`` kept) left-joined to products and then prices.

    The contract side is made distinct over the columns the lines need before
    joining, so repeated tuples (many contracts share a creation day, usage and
    product) are looked up once. Products and prices are dimension tables and
    are broadcast after a size check.
    """
    keep = list(dict.fromkeys([*contract_columns, "productid", "energy"]))
    c = contracts.select(*keep).distinct()
    p = products.select(
        F.col("id").alias("_product_id"),
        "productcode",
        "productname",
        F.col("energy").alias("_product_energy"),
    )
    cond = F.col("productid") == F.col("_product_id")
    if match_energy:
        cond = cond & (F.col("energy") == F.col("_product_energy"))
    with_product = c.join(broadcast_if_small(p, row_bound=product_rows), cond, "left")
    pr = prices.select(
        F.col("productid").alias("_price_productid"), F.col("id").alias("priceid"), "pricecomponentid", "productcomponent", "price"
    )
    return with_product.join(
        broadcast_if_small(pr, row_bound=price_rows), F.col("_product_id") == F.col("_price_productid"), "left"
    )


LINE_COLUMNS = ("createdat", "usage", "productcode", "productname", "pricecomponentid", "productcomponent", "price")


def usage_lines(
    contracts: DataFrame, products: DataFrame, prices: DataFrame, open_only: bool = True, bounds: tuple | None = None
) -> DataFrame:
    """Distinct priced lines without contract id.

    ``bounds`` optionally gives known upper bounds on the product and price rows.
    """
    pr = open_prices(prices) if open_only else prices
    lines = priced_lines(contracts, products, pr, ["createdat", "usage"], True, *(bounds or (None, None)))
    return lines.select(*LINE_COLUMNS).distinct()


def contract_lines(
    contracts: DataFrame, products: DataFrame, prices: DataFrame, bounds: tuple | None = None
) -> DataFrame:
    """Distinct priced lines per contract, against open prices."""
    c = contracts.withColumnRenamed("id", "contractid")
    lines = priced_lines(
        c, products, open_prices(prices), ["contractid", "createdat", "usage"], True, *(bounds or (None, None))
    )
    return lines.select("contractid", *LINE_COLUMNS).distinct()


def _price() -> Column:
    """The price in floating point, which holds every price that can be loaded."""
    return F.col("price").cast("double")


def _cell_present() -> Column:
    return F.col("createdat").isNotNull() & F.col("usage").isNotNull() & F.col("productname").isNotNull()


def tariff_revenue(base: Column, working: Column, usage: Column) -> Column:
    """Base price plus usage times working price, with no unit conversion."""
    return base + usage * working


def priced_cells(lines: DataFrame) -> DataFrame:
    """One row per complete cell: mean working and base price and the cell's revenue.

    A cell is complete when it has at least one working and one base line; a
    line with a NULL price still counts as present, its price is just not
    averaged. A conditional aggregate replaces a self-join of working and base
    lines, so a cell costs one pass however many lines it holds.
    """
    is_working = F.col("productcomponent") == WORKING
    is_base = F.col("productcomponent") == BASE
    cells = (
        lines.where(_cell_present())
        .groupBy(*CELL)
        .agg(
            F.avg(F.when(is_working, _price())).alias("workingprice"),
            F.avg(F.when(is_base, _price())).alias("baseprice"),
            F.count_if(is_working).alias("_working_lines"),
            F.count_if(is_base).alias("_base_lines"),
        )
        .where((F.col("_working_lines") > 0) & (F.col("_base_lines") > 0))
    )
    return cells.select(
        *CELL,
        "workingprice",
        "baseprice",
        tariff_revenue(F.col("baseprice"), F.col("workingprice"), F.col("usage")).alias("revenue"),
    )


def revenue_per_product_day(lines: DataFrame) -> DataFrame:
    """Consumption and revenue per (createdat, productname) over complete cells."""
    return (
        priced_cells(lines)
        .groupBy("createdat", "productname")
        .agg(
            F.sum("usage").cast("bigint").alias("consumption"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )


def revenue_per_contract(lines: DataFrame, lo: str | None, hi: str | None) -> DataFrame:
    """Mean cell revenue per (contractid, createdat) for creation dates in ``[lo, hi]``; None leaves an end open.

    The working price is the contract's own mean in the cell; the base price is
    the mean over every contract's base lines in the same cell, so a contract
    can borrow a base price from another product with the same name. Both are
    aggregated first and joined on the cell, never line by line.
    """
    in_range = lines.where(_cell_present())
    if lo is not None:
        in_range = in_range.where(F.col("createdat") >= F.lit(lo).cast("date"))
    if hi is not None:
        in_range = in_range.where(F.col("createdat") <= F.lit(hi).cast("date"))
    working = (
        in_range.where(F.col("productcomponent") == WORKING)
        .groupBy("contractid", *CELL)
        .agg(F.avg(_price()).alias("workingprice"))
    )
    base = in_range.where(F.col("productcomponent") == BASE).groupBy(*CELL).agg(F.avg(_price()).alias("baseprice"))
    cells = working.join(base, list(CELL), "inner")
    return cells.groupBy("contractid", "createdat").agg(
        F.avg(tariff_revenue(F.col("baseprice"), F.col("workingprice"), F.col("usage"))).cast("double").alias("revenue")
    )


# Presentation order of the revenue reports (NULLs last, as analysts read them).
REPORT_ORDER = {
    "revenue_by_product_day": ("createdat", "productname"),
    "revenue_by_contract": ("contractid", "createdat"),
    "revenue_by_product_month": ("month", "productname"),
}


def sort_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sorts a report ascending by ``keys`` with NULLs last; a range-partitioned sort, for presentation only."""
    return report.orderBy(*[F.asc_nulls_last(k) for k in keys])
