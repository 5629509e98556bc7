"""Publishing history tables to a relational database over JDBC.

Columns are created with explicit types so nothing is narrowed on the way:
prices keep ``DECIMAL(38,10)``, dates stay dates (``9999-12-31`` included) and
text is written unchanged. Each publish replaces the target table, so running
it again does not duplicate rows. Spark writes in parallel, one connection per
partition; ``num_partitions`` bounds the load the database sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import ENTITIES, HISTORY_TABLES
from ..sources.tables import read_history


def column_types(df: DataFrame, text_length: int = 4000) -> str:
    """``createTableColumnTypes`` clause that keeps every column's precision."""
    parts = []
    for field in df.schema.fields:
        t = field.dataType
        if isinstance(t, T.DecimalType):
            sql = f"DECIMAL({t.precision},{t.scale})"
        elif isinstance(t, T.StringType):
            sql = f"VARCHAR({text_length})"
        elif isinstance(t, T.LongType):
            sql = "BIGINT"
        elif isinstance(t, T.IntegerType):
            sql = "INTEGER"
        elif isinstance(t, T.ShortType):
            sql = "SMALLINT"
        elif isinstance(t, T.DateType):
            sql = "DATE"
        else:
            continue
        parts.append(f"{field.name} {sql}")
    return ", ".join(parts)


def publish_table(df: DataFrame, url: str, table: str, properties: dict | None = None, num_partitions: int = 8) -> None:
    (
        df.coalesce(num_partitions)
        .write.mode("overwrite")
        .option("createTableColumnTypes", column_types(df))
        .jdbc(url, table, properties=properties or {})
    )


def publish_histories(
    spark: SparkSession, data_dir: str, url: str, properties: dict | None = None, num_partitions: int = 8
) -> DataFrame:
    """Writes the three history tables to same-named database tables; returns the prices table read back."""
    for entity in ENTITIES:
        publish_table(read_history(spark, data_dir, entity), url, HISTORY_TABLES[entity], properties, num_partitions)
    return spark.read.jdbc(url, HISTORY_TABLES["prices"], properties=properties or {})
