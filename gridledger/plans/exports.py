"""Exports of current tables and reports as single CSV files for analysts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.pricing import REPORT_ORDER
from ..schemas import columns, current_schema
from ..sinks.export import export_folder, parts_of, read_export, read_typed_export, read_with_position, write_single_csv
from ..storage import warehouse as warehouse_for
from .current import current_table
from .revenue import revenue_by_contract, revenue_by_product_day


def _write_current(spark: SparkSession, data_dir: str, entity: str, warehouse: str | None) -> str:
    root = warehouse or warehouse_for(spark, data_dir)
    return write_single_csv(current_table(spark, data_dir, entity), export_folder(root, f"current_{entity}"), entity)


def export_current(
    spark: SparkSession, data_dir: str, entity: str, warehouse: str | None = None
) -> DataFrame:
    """Writes the current ``entity`` table as a new CSV export and returns the file read back."""
    return read_export(spark, parts_of(_write_current(spark, data_dir, entity, warehouse)), columns(entity))


def export_current_products(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    return export_current(spark, data_dir, "products", warehouse)


def export_current_prices(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    return export_current(spark, data_dir, "prices", warehouse)


def export_current_contracts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    return export_current(spark, data_dir, "contracts", warehouse)


def read_exported_contracts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Exports the current contracts and reads the file back as typed rows; empty text comes back as NULL."""
    path = _write_current(spark, data_dir, "contracts", warehouse)
    return read_typed_export(spark, parts_of(path), current_schema("contracts"))


def export_revenue_reports(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Writes both revenue reports as CSV files in report order and returns their rows with their positions."""
    root = warehouse or warehouse_for(spark, data_dir)
    reports = {
        "revenue_by_product_day": revenue_by_product_day(spark, data_dir, warehouse=warehouse),
        "revenue_by_contract": revenue_by_contract(spark, data_dir, warehouse=warehouse),
    }
    written = []
    for name, report in reports.items():
        path = write_single_csv(report, export_folder(root, name), name, REPORT_ORDER[name])
        rows = read_with_position(spark, path, report.schema)
        written.append(rows.select(F.lit(name).alias("report"), "position", *report.columns))
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), written)
    return both.select("report", "position", "contractid", "createdat", "productname", "consumption", "revenue")
