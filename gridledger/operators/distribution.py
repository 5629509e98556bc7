"""Running totals over values in order, without a window over a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sinks.tables import read_current, replace_table
from .joins import broadcast_if_small


def running_total(counts: DataFrame, group: Sequence[str], order: Sequence[str], amount: str, work_dir: str) -> DataFrame:
    """Adds ``below``: the sum of ``amount`` over all rows of the same group that come earlier in the order.

    Rows are dealt to tasks by ranges of group and order, and stored so under
    ``work_dir``. A task adds up its own range; what earlier ranges of a group
    hold is one number for each range. So a group may have any number of rows.
    """
    group, order = list(group), list(order)
    dealt = counts.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id())
    replace_table(dealt, work_dir)
    stored = read_current(counts.sparkSession, work_dir)
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy(*group, "_range").agg(F.sum(amount).alias("_sum")).select(
        *group, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = stored.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    joined = summed.join(broadcast_if_small(offsets), [*group, "_range"])
    return joined.withColumn("below", F.col("_before") + F.col("_within")).drop("_range", "_within", "_before")
