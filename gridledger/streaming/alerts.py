"""Alerts for files that land after their monthly load window.

The delivery log arrives as a stream of rows ``(file_name, entity, arrived_at,
size_bytes)``. Each late file produces one alert row in a Parquet sink. The
query is stateless (every file is judged on its own row), so no watermark is
needed and a file is flagged however late it arrives; the sink's commit log
and the checkpoint give each alert exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans.arrivals import late_files

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("minutes_late", T.LongType()),
    ]
)


def start_late_file_alerts(
    spark: SparkSession, landing_dir: str, alert_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    arrivals = spark.readStream.schema(ARRIVAL_SCHEMA).parquet(landing_dir)
    writer = (
        late_files(arrivals)
        .writeStream.format("parquet")
        .option("path", alert_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, alert_dir: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(alert_dir)
