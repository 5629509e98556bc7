"""How far each column's values shifted from one monthly load to the next.

Every load leaves a summary of each column: at most ``STEPS`` values, with the
shares of rows below and up to each. All values between two of them hold less
than one step of the rows. Two summaries so give the greatest distance between
two loads' distributions to within two steps, whatever the type and however the
values are spread. Summaries are kept, and a load is only read again if its data
files have changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.files import file_date
from ..operators.compare import load_date_map
from ..operators.distribution import running_total
from ..operators.joins import broadcast_if_small
from ..schemas import ENTITIES, ENTITY_COLUMNS, HISTORY_TABLES, SNAPSHOT_DATE, SOURCE_FILE, columns, history_schema
from ..sinks.tables import overwrite_partitions, path_exists, stored_once
from ..sources.tables import table_path
from ..storage import table_location

STEPS = 400
SUMMARY = (
    "column_name string, rows bigint, present bigint, bounds array<struct<number:decimal(38,10),text:string,below:double,upto:double>>, "
    f"signature bigint, {SNAPSHOT_DATE} date"
)


def _value(name: str, kind: T.DataType) -> Column:
    """The column's name and value: as a number, or as text that sorts by code point."""
    text = isinstance(kind, T.StringType)
    number = F.unix_date(name) if isinstance(kind, T.DateType) else F.lit(None) if text else F.col(name)
    return F.struct(
        F.lit(name).alias("column_name"),
        number.cast("decimal(38,10)").alias("number"),
        (F.col(name) if text else F.lit(None)).cast("string").alias("text"),
    )


def summarize(loads: DataFrame, entity: str, work_dir: str) -> DataFrame:
    """One row for each load and column: numbers of rows and of values, and the values where a step ends."""
    key = [SNAPSHOT_DATE, "column_name"]
    # Values are counted column by column in their own type, and only the different ones are converted.
    counts = [
        loads.groupBy(SNAPSHOT_DATE, name).agg(F.count("*").alias("n")).select(SNAPSHOT_DATE, _value(name, kind).alias("c"), "n")
        for name, kind in ENTITY_COLUMNS[entity]
    ]
    summed = running_total(reduce(DataFrame.unionByName, counts).select(SNAPSHOT_DATE, "c.*", "n"), key, ["number", "text"], "n", work_dir)
    is_value = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals = summed.groupBy(*key).agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(is_value, F.col("n"))), F.lit(0)).alias("present")
    )
    # Nulls sort first, so they stand below all values.
    found = summed.where(is_value).join(broadcast_if_small(totals), key)
    below = F.col("below") - (F.col("rows") - F.col("present"))
    step = lambda rows: F.floor(rows * STEPS / F.col("present"))
    ends = found.where(step(below + F.col("n")) > step(below)).select(
        *key, F.struct("number", "text", (below / F.col("present")).alias("below"), ((below + F.col("n")) / F.col("present")).alias("upto")).alias("b")
    )
    return totals.join(ends.groupBy(*key).agg(F.sort_array(F.collect_list("b")).alias("bounds")), key, "left")


def load_summaries(spark: SparkSession, data_dir: str, entity: str, root: str) -> DataFrame:
    """The stored summaries of all loads of an entity, with new and changed loads summarised first."""
    source = spark.read.schema(history_schema(entity)).parquet(table_path(data_dir, HISTORY_TABLES[entity]))
    date = file_date(SOURCE_FILE).alias(SNAPSHOT_DATE)
    # Only the file names of rows are read to tell which data files hold a load.
    data_file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")
    held = source.select(SOURCE_FILE, data_file).distinct().select(date, "file").where(F.col(SNAPSHOT_DATE).isNotNull()).distinct()
    found = held.groupBy(SNAPSHOT_DATE).agg(F.bit_xor("file").alias("signature")).collect()  # one for each month at most
    signatures = spark.createDataFrame(found, f"{SNAPSHOT_DATE} date, signature bigint")
    path = f"{root}/{entity}/loads"
    if path_exists(spark, path):
        known = spark.read.schema(SUMMARY).parquet(path).select(SNAPSHOT_DATE, "signature").distinct()
        new = signatures.join(known, [SNAPSHOT_DATE, "signature"], "left_anti")
    else:
        new = signatures
    if not new.isEmpty():
        # Every column's count needs the dates, so they are worked out once for each delivered file.
        files = source.select(SOURCE_FILE).distinct().select(SOURCE_FILE, date).join(F.broadcast(new.select(SNAPSHOT_DATE)), SNAPSHOT_DATE)
        loads = source.join(broadcast_if_small(stored_once(files)), SOURCE_FILE).select(*columns(entity), SNAPSHOT_DATE)
        found = summarize(loads, entity, f"{root}/{entity}/work").join(F.broadcast(signatures), SNAPSHOT_DATE)
        overwrite_partitions(found.select("column_name", "rows", "present", "bounds", "signature", SNAPSHOT_DATE), path, [SNAPSHOT_DATE])
    elif not path_exists(spark, path):
        return spark.createDataFrame([], SUMMARY)
    # Summaries of loads that are gone stay stored, but don't count.
    return spark.read.schema(SUMMARY).parquet(path).join(F.broadcast(signatures.select(SNAPSHOT_DATE)), SNAPSHOT_DATE, "left_semi")


def distances(summaries: DataFrame) -> DataFrame:
    """Each load's columns against the load before: share of nulls and greatest distance of the distributions."""
    dates = F.broadcast(load_date_map(summaries))  # one row for each month
    pairs = summaries.join(dates, F.col(SNAPSHOT_DATE) == F.col("_map_date"))
    key = ["pair", "column_name"]
    sides = [
        pairs.select(F.col(day).alias("pair"), "column_name", F.lit(side).alias("side"), F.explode("bounds").alias("b"))
        for day, side in ((SNAPSHOT_DATE, "new"), ("next_date", "old"))
    ]
    points = sides[0].unionByName(sides[1]).where("pair is not null").groupBy(*key, "b.number", "b.text").agg(
        *(F.max(F.when(F.col("side") == s, F.col(f"b.{at}"))).alias(f"{s}_{at}") for s in ("new", "old") for at in ("below", "upto"))
    )
    # At most two summaries' values in each window.
    earlier = Window.partitionBy(*key).orderBy("number", "text").rowsBetween(Window.unboundedPreceding, -1)

    def share(side: str, at: str) -> Column:
        return F.coalesce(F.col(f"{side}_{at}"), F.last(f"{side}_upto", ignorenulls=True).over(earlier), F.lit(0.0))

    apart = F.greatest(*(F.abs(share("new", at) - share("old", at)) for at in ("below", "upto")))
    drift = points.withColumn("apart", apart).groupBy(*key).agg(
        F.when(F.count("new_upto") * F.count("old_upto") > 0, F.max("apart")).alias("drift")
    )
    return (
        pairs.where(F.col("prev_date").isNotNull())
        .withColumn("pair", F.col(SNAPSHOT_DATE))
        .join(drift, key, "left")
        .select(SNAPSHOT_DATE, "column_name", (1 - F.col("present") / F.col("rows")).alias("null_share"), "drift")
    )


def column_drift_by_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Shift of every column between consecutive monthly loads, from 0 (none) to 1, right to within 0.01."""
    root = root or table_location(spark, data_dir, "summaries")
    found = [
        distances(load_summaries(spark, data_dir, e, root)).select(F.lit(e).alias("entity"), SNAPSHOT_DATE, "column_name", "null_share", "drift")
        for e in ENTITIES
    ]
    return reduce(DataFrame.unionByName, found)
