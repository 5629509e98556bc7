"""Rows given back as often as they were counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Copies that one task makes of a row at once.
CHUNK = 1 << 16


def repeat_rows(groups: DataFrame, copies: Column, number: str, chunk: int = CHUNK) -> DataFrame:
    """Every row ``copies`` times, numbered from 0 in the column ``number``; none for 0 copies.

    A row with more than ``chunk`` copies is first cut into runs of that many, which
    are dealt out over the tasks. So no array is longer than a run, and the copies of
    one row are made in parallel.
    """
    counted = groups.withColumn("_copies", copies.cast("long"))
    first = F.lit(0).cast("long")
    few = counted.where(F.col("_copies").between(1, chunk)).withColumn(number, F.explode(F.sequence(first, F.col("_copies") - 1)))
    runs = (
        counted.where(F.col("_copies") > chunk)
        .withColumn("_from", F.explode(F.sequence(first, F.col("_copies") - 1, F.lit(chunk).cast("long"))))
        .repartition("_from")
    )
    last = F.least(F.col("_from") + chunk, F.col("_copies")) - 1
    many = runs.withColumn(number, F.explode(F.sequence(F.col("_from"), last))).drop("_from")
    return few.unionByName(many).drop("_copies")
