"""How much energy the contracts in delivery will need next month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import SNAPSHOT_DATE
from ..sources.tables import read_loads

ENERGIES = ("electricity", "gas")
#: Loads before the first forecast, and changes that a forecast carries on.
LOADS_BEFORE, CHANGES = 12, 3


def demand_by_load(loads: DataFrame) -> DataFrame:
    """Yearly consumption in delivery for each load and energy; an id counts once, with its greatest usage."""
    delivered = loads.where((F.col("status") == "indelivery") & F.col("energy").isin(*ENERGIES) & F.col("id").isNotNull())
    of_id = delivered.groupBy(SNAPSHOT_DATE, "energy", "id").agg(F.max("usage").alias("usage"))
    found = of_id.groupBy(SNAPSHOT_DATE, "energy").agg(F.sum("usage").alias("demand"))
    every = loads.select(SNAPSHOT_DATE).distinct().withColumn("energy", F.explode(F.array(*map(F.lit, ENERGIES))))
    return every.join(found, [SNAPSHOT_DATE, "energy"], "left").fillna(0, "demand")


def delivery_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected against actual demand of each load from the thirteenth on, and of the month to come.

    Demand goes on as it changed over the last three loads, but not below zero.
    Only earlier loads count, so a forecast stays as it was made.
    """
    demand = demand_by_load(read_loads(spark, data_dir, "contracts")).withColumnRenamed("demand", "actual")
    last = demand.groupBy("energy").agg(F.max(SNAPSHOT_DATE).alias("last"))
    coming = last.where("last is not null").select(
        F.add_months(F.trunc("last", "month"), 1).alias(SNAPSHOT_DATE), "energy", F.lit(None).cast("bigint").alias("actual")
    )
    # One row for each load.
    w = Window.partitionBy("energy").orderBy(SNAPSHOT_DATE)
    before, earlier = F.lag("actual").over(w), F.lag("actual", CHANGES + 1).over(w)
    expected = F.greatest(before + (before - earlier) / CHANGES, F.lit(0.0))
    found = demand.unionByName(coming).withColumns({"forecast": expected, "load": F.row_number().over(w)})
    return found.where(F.col("load") > LOADS_BEFORE).select(SNAPSHOT_DATE, "energy", "actual", F.col("forecast").cast("double"))
