"""How long contracts last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .current import current_columns

PERIOD_DAYS = 30


def survival_curve(contracts: DataFrame, as_of: str) -> DataFrame:
    """Share of contracts not yet cancelled after each 30 days of delivery, per type (Kaplan-Meier).

    Contracts still running on ``as_of`` count as at risk up to then and never as
    cancelled. Ids without a start, with a start after ``as_of`` or with a
    cancellation filed before their start are left out.
    """
    end = F.lit(as_of).cast("date")
    ids = (
        contracts.groupBy("id")
        .agg(F.min("type").alias("type"), F.min("startdate").alias("start"), F.min("fillingdatecancellation").alias("filed"))
        .where((F.col("start") <= end) & (F.col("filed").isNull() | (F.col("filed") >= F.col("start"))))
    )
    is_cancelled = F.coalesce(F.col("filed") <= end, F.lit(False))
    tenure = F.floor(F.datediff(F.when(is_cancelled, F.col("filed")).otherwise(end), "start") / PERIOD_DAYS)
    ended = ids.groupBy("type", tenure.cast("int").alias("period")).agg(
        F.count(F.lit(1)).alias("ended"), F.count_if(is_cancelled).alias("cancelled")
    )
    periods = ended.groupBy("type").agg(F.max("period").alias("_last")).select(
        "type",
        F.explode(F.sequence(F.lit(0), "_last")).alias("period"),
        F.lit(0).cast("long").alias("ended"),
        F.lit(0).cast("long").alias("cancelled"),
    )
    counts = ended.unionByName(periods).groupBy("type", "period").agg(F.sum("ended").alias("ended"), F.sum("cancelled").alias("cancelled"))
    later = Window.partitionBy("type").orderBy(F.desc("period"))
    earlier = Window.partitionBy("type").orderBy("period")
    return counts.withColumn("at_risk", F.sum("ended").over(later)).select(
        "type",
        "period",
        "at_risk",
        "cancelled",
        F.product(1 - F.col("cancelled") / F.col("at_risk")).over(earlier).alias("survival"),
    )


def contract_survival_curve(spark: SparkSession, data_dir: str, as_of: str = "2021-01-01") -> DataFrame:
    """Survival of the current contracts as seen on ``as_of``."""
    rows = current_columns(spark, data_dir, "contracts", ["id", "type", "startdate", "fillingdatecancellation"])
    return survival_curve(rows, as_of)
