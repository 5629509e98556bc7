"""Positions of rows in a total order, without a window over all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.scratch import Scratch

# monotonically_increasing_id puts the partition above the lower 33 bits.
ROW_BITS = 33


def with_position(frame: DataFrame, keys: list, scratch: Scratch, name: str = "position") -> DataFrame:
    """Add the 0-based position of every row in the order of ``keys``.

    Rows are range-partitioned and sorted; a row's position is its place in its
    partition plus the rows of all earlier partitions. Only one count for each
    partition is gathered. End ``keys`` with a unique column: it spreads equal
    leading keys over partitions and settles ties.
    """
    placed = scratch.save(
        frame.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    )
    part = F.shiftright("_at", ROW_BITS)
    sizes = placed.groupBy(part.alias("_part")).count()
    before = sizes.select(
        "_part",
        (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"),
    )
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(before), "_part")
        .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND((1 << ROW_BITS) - 1))
        .drop("_at", "_part", "_before")
    )
