"""What stands behind the revenue figures: what moved them, and which prices they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.files import file_date
from ..operators.pricing import BASE, CELL, LINE_COLUMNS, WORKING, open_prices, priced_lines, revenue_per_product_day, usage_lines
from ..schemas import SOURCE_FILE
from ..sinks.tables import stored_once
from ..sources.tables import read_history
from .current import current_from_history, current_slice
from .revenue import PRICED_CONTRACT_COLUMNS, REPORT_HI, REPORT_LO, _currents, dimension_bounds


def _revenue_by_product(spark: SparkSession, data_dir: str, day: str, bounds: tuple[int, int]) -> DataFrame:
    """Consumption and revenue of each product name, as reported when the load of ``day`` was the last."""
    known = {
        e: read_history(spark, data_dir, e).where(file_date(SOURCE_FILE) <= F.lit(day).cast("date"))
        for e in ("contracts", "products", "prices")
    }
    lines = usage_lines(
        current_slice(known["contracts"], PRICED_CONTRACT_COLUMNS),
        current_from_history(known["products"], "products"),
        current_from_history(known["prices"], "prices"),
        bounds=bounds,
    )
    return revenue_per_product_day(lines).groupBy("productname").agg(
        F.sum("consumption").cast("double").alias("consumption"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    )


def shared_effect(switched: tuple[Column, Column], others: list[tuple[Column, Column]]) -> Column:
    """Mean change of a product of three factors when one goes from old to new, over all orders of switching the three."""
    (a0, a1), (b0, b1) = others
    # First to switch in a third of the orders, last in a third, between the others in a sixth each.
    return (switched[1] - switched[0]) * (2 * a0 * b0 + a0 * b1 + a1 * b0 + 2 * a1 * b1) / 6


def revenue_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Splits each product's change of revenue into the effects of total volume, product mix and price.

    Revenue is the volume of all products, times the product's share of it, times
    its revenue for each unit. A product without consumption on one side has the
    other side's price there. What volume and mix don't explain is the effect of price.
    """
    sides = []
    for name, side in (("old", old), ("new", new)):
        volume = side.agg(F.coalesce(F.sum("consumption"), F.lit(0.0))).first()[0]
        sides.append((F.lit(volume), side.select("productname", *(F.col(c).alias(f"{name}_{c}") for c in ("consumption", "revenue")))))
    (old_volume, old_side), (new_volume, new_side) = sides
    both = old_side.join(new_side, "productname", "full").fillna(0.0)
    price = {n: F.when(F.col(f"{n}_consumption") != 0, F.col(f"{n}_revenue") / F.col(f"{n}_consumption")) for n in ("old", "new")}
    none = F.lit(0.0)
    prices = (F.coalesce(price["old"], price["new"], none), F.coalesce(price["new"], price["old"], none))
    volumes = (old_volume, new_volume)
    mix = tuple(F.coalesce(F.try_divide(F.col(f"{n}_consumption"), v), none) for n, v in zip(("old", "new"), volumes))
    split = both.withColumns(
        {"volume_effect": shared_effect(volumes, [mix, prices]), "mix_effect": shared_effect(mix, [volumes, prices])}
    )
    rest = F.col("new_revenue") - F.col("old_revenue") - F.col("volume_effect") - F.col("mix_effect")
    return split.select("productname", "old_revenue", "new_revenue", "volume_effect", "mix_effect", rest.alias("price_effect"))


def revenue_change_drivers(spark: SparkSession, data_dir: str, old: str = "2020-11-01", new: str = "2020-12-01") -> DataFrame:
    """Why each product's reported revenue changed between two monthly loads."""
    bounds = dimension_bounds(spark, data_dir)
    # Each report is read for its volume and again for its products.
    return revenue_changes(*(stored_once(_revenue_by_product(spark, data_dir, day, bounds)) for day in (old, new)))


def figure_sources(lines: DataFrame) -> DataFrame:
    """The prices behind every revenue figure of a contract and cell.

    ``lines`` are priced lines of contracts with the ``priceid`` that gave them,
    repeated for each such id. A contract's working prices are its own; base
    prices are those of all contracts in the cell, so they are gathered once a
    cell and then joined to its contracts.
    """
    priced = lines.where(F.col("price").isNotNull()).dropna(subset=list(CELL))
    of_line = ["contractid", *LINE_COLUMNS]
    # Lines that differ in nothing but the price's id are one line.
    counted = F.count_distinct(F.struct(*of_line)).alias("lines")
    ids = F.array_sort(F.collect_set("priceid")).alias("priceids")
    working = priced.where((F.col("productcomponent") == WORKING) & F.col("contractid").isNotNull())
    own = working.groupBy("contractid", *CELL, "productcomponent", "price").agg(counted, ids)
    base = priced.where(F.col("productcomponent") == BASE)
    # A cell may hold very many contracts, each with the same few prices.
    base_lines = base.select(*of_line).distinct().groupBy(*CELL, "price").agg(F.count("*").alias("lines"))
    base_ids = base.select(*CELL, "price", "priceid").distinct().groupBy(*CELL, "price").agg(ids)
    of_cell = base_lines.join(base_ids, [*CELL, "price"])

    figures = own.select("contractid", *CELL).distinct().join(of_cell, list(CELL))
    held = base.select("contractid", *CELL, "price", F.lit(True).alias("held")).distinct()
    borrowed = figures.join(held, ["contractid", *CELL, "price"], "left").withColumn("borrowed", F.col("held").isNull())
    shown = ["contractid", *CELL, "productcomponent", "price", "lines", "priceids", "borrowed"]
    complete = own.join(of_cell.select(*CELL).distinct(), list(CELL), "left_semi").withColumn("borrowed", F.lit(False))
    return complete.select(*shown).unionByName(borrowed.withColumn("productcomponent", F.lit(BASE)).select(*shown))


def revenue_figure_sources(spark: SparkSession, data_dir: str, lo: str = REPORT_LO, hi: str = REPORT_HI) -> DataFrame:
    """The prices behind every figure of the per-contract revenue report, borrowed base prices included."""
    contracts, products, prices = _currents(spark, data_dir)
    chosen = contracts.where(F.col("createdat").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    lines = priced_lines(
        chosen.withColumnRenamed("id", "contractid"), products, open_prices(prices), ["contractid", "createdat", "usage"], True,
        *dimension_bounds(spark, data_dir),
    )
    return figure_sources(lines.select("contractid", *LINE_COLUMNS, "priceid").distinct())
