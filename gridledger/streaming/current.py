"""Keeping the current contracts table up to date as snapshot files stream in.

Each landed file holds the history rows of one delivered file. Every
micro-batch puts its rows beside the stored ones, so its work follows its files and
not the table. Readers reduce what is stored with the same rule as the batch job;
``latest(latest(a) ∪ b)`` equals ``latest(a ∪ b)``, so it does not matter what was
reduced before. The table lies in buckets of ids: once a bucket has been added to
``ADDED`` times, its rows are reduced and stored anew, which bounds what a reader
has to reduce. A manifest names the present files. So readers never see a
half-written table, a replayed batch adds rows that change nothing, and the state is
the stored table itself (no watermark, no state expiry: a row dated long ago still
competes on its date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.versions import latest_versions
from ..schemas import columns, current_schema, history_schema
from ..sinks.buckets import BucketedTable

BUCKETS = 32  # of a new table; about one gigabyte each is a good size
ADDED = 8  # micro-batches that a bucket takes before its rows are reduced


def fold_batch(spark: SparkSession, batch: DataFrame, table_dir: str, entity: str = "contracts", buckets: int = BUCKETS) -> None:
    cols = columns(entity)
    table = BucketedTable(spark, table_dir, current_schema(entity), buckets=buckets)
    table.add(batch.select(*cols).where(F.col("id").isNotNull() & F.col("modificationdate").isNotNull()))
    full = table.added_to(ADDED)
    if full:
        table.replace(latest_versions(table.read(full), cols), full)


def start_current_table_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    entity: str = "contracts",
    available_now: bool = True,
    buckets: int = BUCKETS,
    files_per_batch: int = 8,
) -> StreamingQuery:
    """Starts the stream that refreshes the current table as files land.

    The table does not depend on the order of the files, so up to
    ``files_per_batch`` that wait at once are read side by side.
    """
    stream = spark.readStream.schema(history_schema(entity)).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: fold_batch(df.sparkSession, df, table_dir, entity, buckets)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_table(spark: SparkSession, table_dir: str, entity: str = "contracts") -> DataFrame:
    stored = BucketedTable(spark, table_dir, current_schema(entity)).read()
    return latest_versions(stored, columns(entity))
