"""Contracts against the prices valid on each day of their delivery.

The revenue reports use open-ended prices, whatever their start. These jobs use
the prices of a contract's product that were valid while it was delivered. Prices
change a few times a year, so a contract's cost is worked out once for every span
of days with the same prices, never day by day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..operators.pricing import BASE, WORKING, tariff_revenue
from .current import current_columns
from .revenue import PRICED_CONTRACT_COLUMNS, dimension_bounds, priced_contract_lines_from, revenue_by_contract_from

DELIVERY_COLUMNS = ["id", "createdat", "usage", "productid", "energy", "startdate", "enddate"]
PRICE_COLUMNS = ["id", "productid", "pricecomponentid", "productcomponent", "price", "unit", "valid_from", "valid_until"]
# Costs closer than this share of their size are equal; floating point adds less.
ROUNDING = 1e-13


def contract_price_history_from(
    contracts: DataFrame, products: DataFrame, prices: DataFrame, bounds: tuple[int, int] | None = None
) -> DataFrame:
    """Distinct prices of each contract's product, with the days on which they meet its delivery."""
    product_rows, price_rows = bounds or (None, None)
    known = products.select(F.col("id").alias("_product"), F.col("energy").alias("_energy"))
    delivered = contracts.where("startdate is not null").join(
        broadcast_if_small(known, row_bound=product_rows),
        (F.col("productid") == F.col("_product")) & (F.col("energy") == F.col("_energy")),
        "left_semi",
    )
    listed = prices.where("valid_from is not null and valid_until is not null").select(
        F.col("id").alias("priceid"), F.col("productid").alias("_priced"), *PRICE_COLUMNS[2:]
    )
    # A missing end date is skipped by least(): such a delivery runs on.
    first, last = F.greatest("startdate", "valid_from"), F.least("enddate", "valid_until")
    return (
        delivered.join(
            broadcast_if_small(listed, row_bound=price_rows), (F.col("productid") == F.col("_priced")) & (first <= last)
        )
        .select(
            F.col("id").alias("contractid"),
            "createdat",
            "usage",
            "productid",
            "priceid",
            "pricecomponentid",
            "productcomponent",
            "price",
            "unit",
            first.alias("applies_from"),
            last.alias("applies_until"),
        )
        .distinct()
    )


def contract_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price a contract's product had during the contract's delivery."""
    return contract_price_history_from(
        current_columns(spark, data_dir, "contracts", DELIVERY_COLUMNS),
        current_columns(spark, data_dir, "products", ["id", "energy"]),
        current_columns(spark, data_dir, "prices", PRICE_COLUMNS),
        dimension_bounds(spark, data_dir),
    )


def _mean_price(component: str, day: Column) -> Column:
    """Mean of the distinct prices of a component in ``_prices`` that apply on ``day``; NULL without any."""
    applying = F.filter(
        "_prices",
        lambda p: (p["productcomponent"] == component) & (p["applies_from"] <= day) & (day <= p["applies_until"]),
    )
    values = F.array_sort(F.array_distinct(F.transform(applying, lambda p: p["price"])))
    total = F.aggregate(values, F.lit(0.0), lambda found, price: found + price.cast("double"))
    return total / F.nullif(F.size(values), F.lit(0))


def cost_periods(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Yearly cost of every usage of each key, per span of days with the same prices.

    ``history`` is a contract price history. A span goes from ``first_day`` to the
    day before ``until``. Days without both a base and a working price are left out.
    """
    price = F.struct("applies_from", "applies_until", "productcomponent", "price")
    grouped = (
        history.where(F.col("usage").isNotNull() & F.col("price").isNotNull() & F.col("productcomponent").isin(BASE, WORKING))
        .groupBy(*keys, "usage")
        .agg(F.collect_set(price).alias("_prices"))
    )
    ends = F.transform("_prices", lambda p: F.array(p["applies_from"], F.date_add(p["applies_until"], 1)))
    days = grouped.withColumn("_days", F.array_sort(F.array_distinct(F.flatten(ends))))
    spans = F.transform("_days", lambda day, k: F.struct(day.alias("first_day"), F.get("_days", k + 1).alias("until")))
    day = F.col("first_day")
    return (
        days.select(*keys, "usage", "_prices", F.inline(spans))
        .select(
            *keys,
            "usage",
            "first_day",
            "until",
            tariff_revenue(_mean_price(BASE, day), _mean_price(WORKING, day), F.col("usage")).alias("cost"),
        )
        .where("cost is not null")
    )


def valid_revenue_from(history: DataFrame, first: str, last: str) -> DataFrame:
    """Mean cost of each (contractid, createdat) over the days from ``first`` to ``last``, and how many days have one."""
    keys = ["contractid", "createdat"]
    begin, end = F.lit(first).cast("date"), F.date_add(F.lit(last).cast("date"), 1)
    inside = (
        cost_periods(history, keys)
        .withColumns({"first_day": F.greatest("first_day", begin), "until": F.least("until", end)})
        .where("first_day < until")
    )
    # Contracts with several usages have overlapping spans; a day counts once.
    earlier = Window.partitionBy(*keys).orderBy("first_day", "until").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.datediff("until", F.greatest("first_day", F.max("until").over(earlier)))
    days = F.datediff("until", "first_day")
    return (
        inside.withColumn("_fresh", F.greatest(fresh, F.lit(0)))
        .groupBy(*keys)
        .agg((F.sum(F.col("cost") * days) / F.sum(days)).alias("valid_revenue"), F.sum("_fresh").alias("priced_days"))
    )


def revenue_validity_check(
    spark: SparkSession, data_dir: str, first: str = "2020-01-01", last: str = "2020-12-31"
) -> DataFrame:
    """Each contract's reported revenue beside the one that the prices valid from ``first`` to ``last`` give."""
    lines = priced_contract_lines_from(
        current_columns(spark, data_dir, "contracts", PRICED_CONTRACT_COLUMNS),
        current_columns(spark, data_dir, "products", ["id", "productcode", "productname", "energy"]),
        current_columns(spark, data_dir, "prices", PRICE_COLUMNS),
        dimension_bounds(spark, data_dir),
    )
    report = revenue_by_contract_from(lines, None, None)
    valid = valid_revenue_from(contract_price_history(spark, data_dir), first, last)
    return report.join(valid, ["contractid", "createdat"], "left").select(
        "contractid", "createdat", "revenue", "valid_revenue", F.coalesce("priced_days", F.lit(0)).cast("long").alias("priced_days")
    )


def price_changes_of(history: DataFrame) -> DataFrame:
    """Days on which a contract's cost went up or down against the day before: contractid, day, direction."""
    by_day = Window.partitionBy("contractid", "usage").orderBy("first_day")
    change = F.col("cost") - F.col("_before")
    return (
        cost_periods(history, ["contractid"])
        .withColumns({"_before": F.lag("cost").over(by_day), "_until_before": F.lag("until").over(by_day)})
        .where(F.col("_until_before") == F.col("first_day"))
        .where(F.abs(change) > ROUNDING * (F.abs("cost") + F.abs("_before")))
        .select("contractid", F.col("first_day").alias("day"), F.when(change > 0, "up").otherwise("down").alias("direction"))
    )


def cancellations_after_price_changes_from(history: DataFrame, contracts: DataFrame, within: int = 90) -> DataFrame:
    """Per month and direction of price changes: contracts met, and those cancelled ``within`` days after one."""
    filed = (
        contracts.where("fillingdatecancellation is not null")
        .groupBy(F.col("id").alias("contractid"))
        .agg(F.min("fillingdatecancellation").alias("filed"))
    )
    met = price_changes_of(history).join(filed, "contractid", "left").where("filed is null or day <= filed")
    soon = F.coalesce(F.datediff("filed", "day") <= within, F.lit(False))
    return (
        met.groupBy(F.trunc("day", "month").alias("month"), "direction", "contractid")
        .agg(F.max(soon).alias("_cancelled"))
        .groupBy("month", "direction")
        .agg(F.count(F.lit(1)).alias("contracts"), F.count_if("_cancelled").alias("cancelled"))
    )


def cancellations_after_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many contracts are cancelled within 90 days of a price rise or price cut during their delivery."""
    return cancellations_after_price_changes_from(
        contract_price_history(spark, data_dir),
        current_columns(spark, data_dir, "contracts", ["id", "fillingdatecancellation"]),
    )
