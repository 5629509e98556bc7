"""Checks on the delivery log: file names, missing months, late and overtaken files.

Files are due at 22:00 UTC on their name's date and the monthly load waits 60
minutes for them. Time arithmetic uses epoch microseconds, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.files import file_date, parse_file_name
from ..operators.joins import broadcast_if_small
from ..sources.tables import read_file_arrivals

MONTHLY_ENTITIES = ("products", "prices", "contracts")

# The load window closes 23:00:00 UTC on the file's date (due 22:00, plus a 60-minute wait).
WINDOW_CLOSE_SECONDS = 23 * 3600


def snapshot_date_of_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity, snapshot date and optional HHmmss time parsed from every delivered file name."""
    arrivals = read_file_arrivals(spark, data_dir)
    parsed = arrivals.select("file_name", parse_file_name(F.col("file_name")).alias("_p"))
    return parsed.select("file_name", "_p.entity", "_p.snapshot_date", "_p.file_time")


def late_files(arrivals: DataFrame) -> DataFrame:
    """Files that landed after 23:00:00 UTC of their name's date, with whole minutes late."""
    close_micros = (F.unix_date(file_date("file_name")).cast("bigint") * 86400 + WINDOW_CLOSE_SECONDS) * 1_000_000
    late_micros = F.unix_micros(F.col("arrived_at")) - close_micros
    return arrivals.where(late_micros > 0).select(
        "file_name",
        "entity",
        "arrived_at",
        F.floor(late_micros / F.lit(60_000_000)).cast("bigint").alias("minutes_late"),
    )


def late_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_files(read_file_arrivals(spark, data_dir))


def missing_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """(month, entity) pairs between the first and last file month with no file of that entity."""
    files = read_file_arrivals(spark, data_dir).select(
        F.trunc(file_date("file_name"), "month").alias("month"), "entity"
    ).where(F.col("month").isNotNull())
    span = files.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    entities = F.array(*[F.lit(e) for e in MONTHLY_ENTITIES])
    expected = months.select("month", F.explode(entities).alias("entity"))
    present = files.distinct()
    return expected.join(present, ["month", "entity"], "left_anti")


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that arrived after a file of the same entity carrying a later date.

    Counting, for each file, the earlier-arrived files with a later date is a
    dominance count. Each file is offered once per earlier distinct date of its
    entity (a month list), and a running count over arrival time within
    (entity, date) then counts the overtaking files — a sorted pass, not a
    comparison of every pair of files.
    """
    files = read_file_arrivals(spark, data_dir).select(
        "file_name", "entity", "arrived_at", file_date("file_name").alias("_date")
    )
    dates = files.select(F.col("entity").alias("_e"), F.col("_date").alias("_key")).distinct()
    overtakers = files.join(
        broadcast_if_small(dates), (F.col("entity") == F.col("_e")) & (F.col("_key") < F.col("_date")), "inner"
    ).select("entity", "_key", "arrived_at", F.lit(None).cast("string").alias("file_name"), F.lit(0).alias("_is_file"))
    targets = files.select(
        "entity", F.col("_date").alias("_key"), "arrived_at", "file_name", F.lit(1).alias("_is_file")
    )
    events = overtakers.unionByName(targets)
    w = (
        Window.partitionBy("entity", "_key")
        .orderBy(F.col("arrived_at").asc(), F.col("_is_file").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = events.withColumn("overtaken_by", F.sum(1 - F.col("_is_file")).over(w))
    return counted.where((F.col("_is_file") == 1) & (F.col("overtaken_by") > 0)).select(
        "file_name", "entity", F.col("overtaken_by").cast("bigint")
    )


# Reference SQL (DuckDB) for the delivery-log checks.
LATE_FILE_ARRIVALS_SQL = """
SELECT file_name, entity, arrived_at,
       CAST(floor((epoch_us(arrived_at) - (epoch_us(strptime(substr(file_name, 1, 8), '%Y%m%d')::TIMESTAMP) + 82800000000)) / 60000000) AS BIGINT) AS minutes_late
FROM file_arrivals
WHERE epoch_us(arrived_at) > epoch_us(strptime(substr(file_name, 1, 8), '%Y%m%d')::TIMESTAMP) + 82800000000
"""

OUT_OF_ORDER_ARRIVALS_SQL = """
WITH f AS (SELECT file_name, entity, arrived_at, strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE AS d FROM file_arrivals)
SELECT a.file_name, a.entity, count(*) AS overtaken_by
FROM f a JOIN f b ON a.entity = b.entity AND b.d > a.d AND b.arrived_at < a.arrived_at
GROUP BY 1, 2
"""

MISSING_SNAPSHOT_FILES_SQL = """
WITH f AS (SELECT date_trunc('month', strptime(substr(file_name, 1, 8), '%Y%m%d'))::DATE AS month, entity FROM file_arrivals),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM f),
grid AS (SELECT month, entity FROM months, (VALUES ('products'), ('prices'), ('contracts')) e(entity))
SELECT month, entity FROM grid EXCEPT SELECT month, entity FROM f
"""

SNAPSHOT_DATE_OF_FILE_SQL = """
SELECT file_name,
       CASE WHEN ok THEN regexp_extract(file_name, '_([^_]*)\\.csv$', 1) END AS entity,
       CASE WHEN ok THEN d END AS snapshot_date,
       CASE WHEN ok AND regexp_extract(file_name, '^[0-9]{8}([0-9]{6})?_', 1) <> ''
            THEN regexp_extract(file_name, '^[0-9]{8}([0-9]{6})?_', 1) END AS file_time
FROM (SELECT file_name, try_strptime(substr(file_name, 1, 8), '%Y%m%d')::DATE AS d,
             regexp_matches(file_name, '^[0-9]{8}([0-9]{6})?_.*\\.csv$')
             AND try_strptime(substr(file_name, 1, 8), '%Y%m%d') IS NOT NULL AS ok
      FROM file_arrivals)
"""
