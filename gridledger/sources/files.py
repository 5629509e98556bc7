"""Reading delivered CSV files straight from a folder.

Delivered files are read as text in ordinary splittable blocks, so a large
file is spread over many tasks. Line numbers are rebuilt without bringing a
file into one task: each row knows its file, the start offset of its block and
its position within the block; per-block line counts are summed in block
order, which gives every block its first line number.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small


def day_glob(folder: str, entity: str, run_date: str) -> str:
    """Glob of one day's files of an entity: ``<yyyyMMdd>*_<entity>.csv``."""
    return os.path.join(folder, f"{run_date.replace('-', '')}*_{entity}.csv")


def read_delivered_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of delivered files as ``(file_name, line_no, line)``; line 1 is the header.

    Fails with Spark's path-not-found error when a path or glob matches no file.
    """
    raw = spark.read.option("wholetext", "false").text(paths).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "_block").agg(F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_lines"))
    # Blocks per file are few (file size / split size), so this window is small.
    w = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        F.col("file_name").alias("_file"),
        F.col("_block").alias("_b"),
        "_first_row",
        F.coalesce(F.sum("_lines").over(w), F.lit(0)).alias("_before"),
    )
    joined = raw.join(
        broadcast_if_small(offsets), (F.col("file_name") == F.col("_file")) & (F.col("_block") == F.col("_b")), "inner"
    )
    return joined.select(
        "file_name",
        (F.col("_before") + (F.col("_row") - F.col("_first_row")) + 1).cast("int").alias("line_no"),
        "line",
    )


def read_day_files(spark: SparkSession, folder: str, entity: str, run_date: str) -> DataFrame:
    """All of one day's delivered files of an entity, as lines."""
    return read_delivered_files(spark, day_glob(folder, entity, run_date))
