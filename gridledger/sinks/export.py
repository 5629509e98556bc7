"""CSV export of stored tables for analysts.

The export format: header, ``,`` separator, LF line ends, plain values
unquoted, NULL as an empty field, dates ``yyyy-MM-dd``, decimals with exactly
ten decimal places, text unchanged (never trimmed), text holding a comma,
quote or line break quoted with ``""`` doubling, rows ascending by id (reports: by their own keys).

The rows are sorted and written in parallel, one ordered part per task
(range partitioning on id keeps the parts in id order). The parts are then
joined into the single export file in part order: a metadata-only ``concat``
where the file system supports it, otherwise a streamed byte copy through the
Hadoop file system API. The finished file becomes the current export
only once it is complete; earlier exports are left in place. The parts stay
beside the file: Spark cannot split a CSV file whose text may hold line breaks,
but reads several at once.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import current_version_path, switch_version

PARTS = ".parts"

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def export_columns(df: DataFrame) -> list:
    """Columns rendered as the export writes them (decimals with ten places)."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DecimalType):
            c = c.cast("decimal(38,10)").cast("string")
        elif isinstance(field.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        out.append(c.alias(field.name))
    return out


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_single_csv(df: DataFrame, export_dir: str, name: str, order_by: Sequence[str] = ("id",)) -> str:
    """Writes ``df`` as one new CSV file in ``export_dir`` and makes it the current export.

    Returns the path of the written file. Earlier exports stay where they are;
    readers follow the folder's version pointer to the newest complete one.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    parts_dir = os.path.join(export_dir, f"{name}-{run}{PARTS}")
    rendered = df.orderBy(*(F.asc_nulls_first(c) for c in order_by)).select(*export_columns(df))
    rendered.write.mode("errorifexists").options(**CSV_OPTIONS).option("header", "false").csv(parts_dir)

    fs, parts_path = _fs(spark, parts_dir)
    parts = sorted(
        str(s.getPath().getName()) for s in fs.listStatus(parts_path) if str(s.getPath().getName()).startswith("part-")
    )
    file_name = f"{name}-{run}.csv"
    final_path = jvm.org.apache.hadoop.fs.Path(os.path.join(export_dir, file_name))
    tmp_file = jvm.org.apache.hadoop.fs.Path(os.path.join(export_dir, f"{file_name}.tmp"))
    out = fs.create(tmp_file, False)
    try:
        out.write(bytearray((",".join(df.columns) + "\n").encode("utf-8")))
        for part in parts:
            src = fs.open(jvm.org.apache.hadoop.fs.Path(parts_path, part))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(src, out, 1 << 20, False)
            finally:
                src.close()
    finally:
        out.close()
    if not fs.rename(tmp_file, final_path):
        raise OSError(f"could not publish {final_path}")
    switch_version(spark, export_dir, file_name)
    return str(final_path)


def current_export(spark: SparkSession, export_dir: str) -> str | None:
    """Path of the newest complete export in ``export_dir``."""
    return current_version_path(spark, export_dir)


def parts_of(path: str) -> str:
    """Folder with the sorted parts of the export at ``path``."""
    return path.removesuffix(".csv") + PARTS


def read_export(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Reads an export, or the folder of its parts, back with every column as string."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return (
        spark.read.schema(schema)
        .option("header", not path.endswith(PARTS))  # the parts have none
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_typed_export(spark: SparkSession, path: str, schema: T.StructType, more: Sequence[Column] = ()) -> DataFrame:
    """Reads an export back with the stored table's column types, and ``more`` columns; an empty field is NULL."""
    text = read_export(spark, path, schema.names)
    return text.select(*(F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) for f in schema.fields), *more)


def read_with_position(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads an export's parts back as typed rows with their ``position`` in the file, from 1 on."""
    part = F.col("_metadata.file_name").alias("_part")
    rows = read_typed_export(spark, parts_of(path), schema, [part, F.monotonically_increasing_id().alias("_at")])
    sizes = rows.groupBy("_part").count()
    before = sizes.select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy("_at"))
    return (
        rows.withColumn("_inside", inside)
        .join(F.broadcast(before), "_part")
        .select(*schema.names, (F.col("_before") + F.col("_inside")).alias("position"))
    )


def export_folder(root: str, name: str) -> str:
    return os.path.join(root, "exports", name)
