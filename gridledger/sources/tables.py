"""Readers for the history tables and delivery logs kept in a data folder.

A data folder holds one Parquet table per name (``<name>.parquet``). History
tables carry every row ever loaded with the ``source_file`` it came from; the
snapshot date of a row is the date in its file name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.files import file_date
from ..schemas import HISTORY_TABLES, SNAPSHOT_DATE, SOURCE_FILE, columns, history_schema


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_history(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """History rows of an entity: stored columns plus ``source_file``.

    The schema is given, not inferred, so no file footers are read to plan a
    query; Parquet binds the columns by name.
    """
    df = spark.read.schema(history_schema(entity)).parquet(table_path(data_dir, HISTORY_TABLES[entity]))
    return df.select(*columns(entity), SOURCE_FILE)


def with_snapshot_date(history: DataFrame) -> DataFrame:
    """Adds ``snapshot_date``: the date of the file that delivered each row."""
    return history.withColumn(SNAPSHOT_DATE, file_date(SOURCE_FILE))


def read_loads(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Monthly loads of an entity: stored columns plus ``snapshot_date``, without ``source_file``.

    A load is every row of the history whose file name starts with the load's date.
    """
    hist = read_history(spark, data_dir, entity)
    return hist.select(*columns(entity), file_date(SOURCE_FILE).alias(SNAPSHOT_DATE)).where(
        F.col(SNAPSHOT_DATE).isNotNull()
    )


def read_load(spark: SparkSession, data_dir: str, entity: str, day: str) -> DataFrame:
    """One monthly load of an entity (rows whose source_file starts with day as yyyyMMdd)."""
    hist = read_history(spark, data_dir, entity)
    return hist.where(F.col(SOURCE_FILE).startswith(day.replace("-", ""))).select(*columns(entity))


def read_snapshot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_lines").select("file_name", "line_no", "line")


def read_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_arrivals").select(
        "file_name", "entity", "arrived_at", "size_bytes"
    )
