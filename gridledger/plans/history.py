"""Point-in-time and incremental views of the contract history.

``contracts_as_of_snapshot`` answers "what did the current table look like
right after a given load". ``merge_snapshot_into_current`` and
``incremental_latest_replay`` maintain the current table load by load, reading
only the previous current table and the new load instead of the whole history;
this is exact because the current-table rule is idempotent:
``latest(latest(a) ∪ b) = latest(a ∪ b)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.files import file_date
from ..operators.versions import latest_versions, merge_into_current
from ..schemas import HISTORY_TABLES, SNAPSHOT_DATE, SOURCE_FILE, columns, current_schema, history_schema
from ..sinks.tables import current_version_path, folder_fingerprint, has_version, read_current, replace_table
from ..sources.tables import read_history, read_load, read_loads, table_path
from ..storage import table_location

CONTRACTS = columns("contracts")


def _state(spark: SparkSession, data_dir: str) -> str:
    """Names the present state of the contract history."""
    return folder_fingerprint(spark, table_path(data_dir, HISTORY_TABLES["contracts"]))


def contracts_as_of(history: DataFrame, as_of: str) -> DataFrame:
    """Current contracts computed only from files dated on or before ``as_of``."""
    rows = history.where(file_date(SOURCE_FILE) <= F.lit(as_of).cast("date"))
    return latest_versions(rows, CONTRACTS)


def contracts_as_of_snapshot(spark: SparkSession, data_dir: str, as_of: str = "2020-06-01") -> DataFrame:
    """The current contracts table as it was right after the ``as_of`` load; later files are ignored."""
    return contracts_as_of(read_history(spark, data_dir, "contracts"), as_of)


def merge_snapshot_into_current(
    spark: SparkSession,
    data_dir: str,
    base: str = "2020-12-01",
    new: str = "2021-01-01",
    warehouse: str | None = None,
) -> DataFrame:
    """Upserts the ``new`` contracts load into the stored current table as of ``base``.

    The stored current table at ``base`` is built once for each state of the
    history; the merge then reads only that table and the new load, and replaces
    the stored result as a whole. Merging the same load again gives the same table.
    """
    root = os.path.join(warehouse or table_location(spark, data_dir), "as_of", "contracts", _state(spark, data_dir))
    base_dir = os.path.join(root, base)
    existing = read_current(spark, base_dir, current_schema("contracts"))
    if existing is None:
        replace_table(contracts_as_of_snapshot(spark, data_dir, base), base_dir)
        existing = read_current(spark, base_dir, current_schema("contracts"))
    merged = merge_into_current(existing, read_load(spark, data_dir, "contracts", new), CONTRACTS)
    target = os.path.join(root, new)
    replace_table(merged, target)
    return read_current(spark, target, current_schema("contracts"))


def incremental_latest_replay(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Folds contract loads into the current table one date at a time, recording its size after each.

    Every step is stored as its own version (named by the load date) before
    the next begins, so a stopped run resumes after the last stored date and
    each step reads only the previous step's table, never the whole lineage. A
    history that has changed, by a late file say, is replayed from its start.
    """
    root = warehouse or table_location(spark, data_dir)
    replay_dir = os.path.join(root, "replay", "contracts", _state(spark, data_dir))
    loads = read_loads(spark, data_dir, "contracts")
    # The load dates are one per month: a short list of metadata, not data.
    dates = [r[0] for r in loads.select(SNAPSHOT_DATE).distinct().orderBy(SNAPSHOT_DATE).collect()]
    if not all(has_version(spark, os.path.join(replay_dir, day.isoformat())) for day in dates):
        # Each step then reads its own load's files, not the whole history.
        by_date = os.path.join(replay_dir, "loads")
        replace_table(loads, by_date, partition_by=[SNAPSHOT_DATE])
        loads = read_current(spark, by_date, current_schema("contracts").add(SNAPSHOT_DATE, T.DateType()))
    previous = None
    for day in dates:
        step_dir = os.path.join(replay_dir, day.isoformat())
        if has_version(spark, step_dir):
            previous = read_current(spark, step_dir, current_schema("contracts"))
            continue
        rows = loads.where(F.col(SNAPSHOT_DATE) == F.lit(day)).select(*CONTRACTS)
        current = latest_versions(rows, CONTRACTS) if previous is None else merge_into_current(previous, rows, CONTRACTS)
        replace_table(current, step_dir)
        previous = read_current(spark, step_dir, current_schema("contracts"))
    sizes = []
    for day in dates:
        step = read_current(spark, os.path.join(replay_dir, day.isoformat()), current_schema("contracts"))
        sizes.append((day, step.count()))
    return spark.createDataFrame(sizes, "snapshot_date date, current_rows bigint")


def version_history_from(loads: DataFrame) -> DataFrame:
    """Every distinct contract row value with the first and last load listing it and its number of loads."""
    return (
        loads.where(F.col("id").isNotNull())
        # Equal rows have one id, so both the loads and the versions are counted after this one shuffle.
        .repartition("id")
        .groupBy(*CONTRACTS)
        .agg(
            F.min(SNAPSHOT_DATE).alias("first_seen"),
            F.max(SNAPSHOT_DATE).alias("last_seen"),
            F.count_distinct(SNAPSHOT_DATE).alias("loads"),
        )
    )


def extend_version_history(history: DataFrame, load_rows: DataFrame, load_date: str) -> DataFrame:
    """Adds one later load to a stored version history without rereading older loads.

    ``load_date`` must be later than every ``last_seen`` already stored, which
    is what makes adding 1 to ``loads`` exact.
    """
    d = F.lit(load_date).cast("date")
    new = (
        load_rows.where(F.col("id").isNotNull())
        .select(*CONTRACTS)
        .distinct()
        .select(*CONTRACTS, d.alias("first_seen"), d.alias("last_seen"), F.lit(1).cast("bigint").alias("loads"))
    )
    return (
        history.select(*CONTRACTS, "first_seen", "last_seen", "loads")
        .unionByName(new)
        .groupBy(*CONTRACTS)
        .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("loads").cast("bigint").alias("loads"))
    )


def contract_version_history(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Builds and stores the contract version history table; later loads extend it."""
    root = warehouse or table_location(spark, data_dir)
    target = os.path.join(root, "version_history", "contracts")
    replace_table(version_history_from(read_loads(spark, data_dir, "contracts")), target)
    return read_current(spark, target)


def dedupe_history(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Compacts the contract history so each file's identical rows are stored once.

    The compacted table is written partitioned by snapshot date as a new
    version; readers switch to it only after the write has completed.
    """
    root = warehouse or table_location(spark, data_dir)
    target = os.path.join(root, "compacted_history", "contracts")
    history = read_history(spark, data_dir, "contracts")
    compact = history.distinct().withColumn(SNAPSHOT_DATE, file_date(SOURCE_FILE))
    replace_table(compact, target, partition_by=[SNAPSHOT_DATE])
    stored_schema = history_schema("contracts").add(SNAPSHOT_DATE, T.DateType())
    return spark.read.schema(stored_schema).parquet(current_version_path(spark, target)).select(*CONTRACTS, SOURCE_FILE)


DEDUPE_HISTORY_SQL = "SELECT DISTINCT * FROM contract_snapshots"

CONTRACT_VERSION_HISTORY_SQL = (
    "SELECT " + ", ".join(CONTRACTS) + ", min(d) AS first_seen, max(d) AS last_seen, count(DISTINCT d) AS loads "
    "FROM (SELECT *, strptime(substr(source_file, 1, 8), '%Y%m%d')::DATE AS d FROM contract_snapshots "
    "WHERE id IS NOT NULL) GROUP BY ALL"
)
