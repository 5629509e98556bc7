"""Current tables: each id's rows at its greatest modification date.

``current_*`` functions return the lazy current table of an entity computed
from the whole history in a data folder. ``latest_*`` jobs also store it in the
warehouse, replacing the previous version as a whole, and return the stored
table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators.versions import latest_versions
from ..schemas import columns, current_schema
from ..sinks.tables import read_current, replace_table
from ..sources.tables import read_history
from ..storage import table_location


def current_from_history(history: DataFrame, entity: str) -> DataFrame:
    return latest_versions(history, columns(entity))


def current_table(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    return current_from_history(read_history(spark, data_dir, entity), entity)


def current_columns(spark: SparkSession, data_dir: str, entity: str, keep: list[str]) -> DataFrame:
    """Distinct values of ``keep`` over the rows of the current table.

    Equal to ``current_table(...).select(*keep).distinct()``, but the reduction
    runs on ``id``, the version date and ``keep`` only, so wide text columns a
    report never reads are neither hashed nor shuffled.
    """
    return current_slice(read_history(spark, data_dir, entity), keep)


def current_slice(history: DataFrame, keep: list[str], key: str = "id", version: str = "modificationdate") -> DataFrame:
    cols = list(dict.fromkeys([key, version, *keep]))
    return latest_versions(history.select(*cols), cols, key, version).select(*keep).distinct()


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_table(spark, data_dir, "products")


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_table(spark, data_dir, "prices")


def current_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_table(spark, data_dir, "contracts")


def current_table_dir(spark: SparkSession, data_dir: str, entity: str, warehouse: str | None = None) -> str:
    if warehouse:
        return os.path.join(warehouse, "current", entity)
    return table_location(spark, data_dir, "current", entity)


def store_current(
    spark: SparkSession,
    current: DataFrame,
    data_dir: str,
    entity: str,
    warehouse: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Replaces the stored current table of ``entity`` and returns what was stored."""
    table_dir = current_table_dir(spark, data_dir, entity, warehouse)
    replace_table(current.select(*columns(entity)), table_dir, version=version)
    return read_current(spark, table_dir, current_schema(entity))


def latest_products(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuilds and stores the current products table; deleted products are kept."""
    return store_current(spark, current_products(spark, data_dir), data_dir, "products", warehouse)


def latest_prices(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuilds and stores the current prices table; closed prices are kept."""
    return store_current(spark, current_prices(spark, data_dir), data_dir, "prices", warehouse)


def latest_contracts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuilds and stores the current contracts table; status is not looked at."""
    return store_current(spark, current_contracts(spark, data_dir), data_dir, "contracts", warehouse)
