"""Streaming report of new or changed rows per snapshot date.

Each landed file holds the history rows of one delivered file. The stream keeps
a compact state table: per (snapshot date, source file) a digest of every
distinct row value and its count, stored as its own partition. A replayed batch rewrites the
same partitions, so the state stays exact. After each batch only the report
rows that can have changed are recomputed — the dates of the batch and the
load that follows each of them — from the state, never from raw history, and
written over those report partitions. Files of one date may arrive apart or
after later dates; the final report does not depend on arrival order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.files import file_date
from ..operators.compare import DIGEST, NEW_SIDE, PAIR_DATE, load_date_map, new_and_gone, row_digest
from ..operators.joins import broadcast_if_small
from ..schemas import SNAPSHOT_DATE, SOURCE_FILE, columns, history_schema
from ..sinks.tables import overwrite_partitions, path_exists


STATE_SCHEMA = T.StructType(
    [
        *(T.StructField(name, T.LongType()) for name in (*DIGEST, "_copies")),
        T.StructField(SNAPSHOT_DATE, T.DateType()),
        T.StructField(SOURCE_FILE, T.StringType()),
    ]
)
REPORT_SCHEMA = T.StructType([T.StructField("new_rows", T.LongType()), T.StructField(SNAPSHOT_DATE, T.DateType())])


def update_batch(batch: DataFrame, state_dir: str, report_dir: str, entity: str = "contracts") -> None:
    spark = batch.sparkSession
    dated = batch.select(file_date(SOURCE_FILE).alias(SNAPSHOT_DATE), SOURCE_FILE, *row_digest(columns(entity))).where(
        F.col(SNAPSHOT_DATE).isNotNull()
    )
    counted = dated.groupBy(SNAPSHOT_DATE, SOURCE_FILE, *DIGEST).agg(F.count(F.lit(1)).alias("_copies"))
    overwrite_partitions(counted.select(*DIGEST, "_copies", SNAPSHOT_DATE, SOURCE_FILE), state_dir, [SNAPSHOT_DATE, SOURCE_FILE])

    state = spark.read.schema(STATE_SCHEMA).parquet(state_dir)
    dates = load_date_map(state.select(SNAPSHOT_DATE))
    # Dates touched by this batch: one per delivered file, a short list.
    touched = [r[0] for r in dated.select(SNAPSHOT_DATE).distinct().collect()]
    touched_map = dates.where(F.col("_map_date").isin(touched))
    pair_dates = touched_map.select(F.col("_map_date").alias("_p")).union(
        touched_map.where(F.col("next_date").isNotNull()).select(F.col("next_date").alias("_p"))
    ).distinct()
    # Each touched date affects itself and the next load: at most twice as many dates as touched.
    bound = 2 * len(touched)
    affected = dates.join(
        broadcast_if_small(pair_dates, row_bound=bound), F.col("_map_date") == F.col("_p"), "left_semi"
    ).where(F.col("prev_date").isNotNull())
    affected = broadcast_if_small(affected, row_bound=bound)
    new_side = state.join(affected, F.col(SNAPSHOT_DATE) == F.col("_map_date")).select(
        F.col(SNAPSHOT_DATE).alias(PAIR_DATE), *DIGEST, F.col("_copies"), F.lit(1).alias(NEW_SIDE)
    )
    old_side = state.join(affected, F.col(SNAPSHOT_DATE) == F.col("prev_date")).select(
        F.col("_map_date").alias(PAIR_DATE), *DIGEST, F.col("_copies"), F.lit(0).alias(NEW_SIDE)
    )
    tagged = new_side.unionByName(old_side)
    counts = tagged.groupBy(PAIR_DATE, *DIGEST).agg(
        F.sum(F.when(F.col(NEW_SIDE) == 1, F.col("_copies")).otherwise(0)).cast("bigint").alias("n_new"),
        F.sum(F.when(F.col(NEW_SIDE) == 0, F.col("_copies")).otherwise(0)).cast("bigint").alias("n_old"),
    )
    report = new_and_gone(counts, [PAIR_DATE]).select("new_rows", F.col(PAIR_DATE).alias(SNAPSHOT_DATE))
    # A compared date whose rows all match still needs its zero written.
    report = affected.select(F.col("_map_date").alias("_d")).join(
        report, F.col("_d") == F.col(SNAPSHOT_DATE), "left"
    ).select(F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"), F.col("_d").alias(SNAPSHOT_DATE))
    overwrite_partitions(report, report_dir, [SNAPSHOT_DATE])


def start_new_rows_stream(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    report_dir: str,
    checkpoint_dir: str,
    entity: str = "contracts",
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Starts the report stream; a batch may hold any number of files (all dates it touches are recomputed)."""
    reader = spark.readStream.schema(history_schema(entity))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(
        lambda df, _batch_id: update_batch(df, state_dir, report_dir, entity)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    if not path_exists(spark, os.path.join(report_dir)):
        return spark.createDataFrame([], "snapshot_date date, new_rows bigint")
    return spark.read.schema(REPORT_SCHEMA).parquet(report_dir).select(SNAPSHOT_DATE, "new_rows")
