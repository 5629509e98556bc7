"""Data-quality checks over histories, loads and current tables.

Checks that look for repeated rows group on every column (NULL equal to NULL)
and count; the aggregation combines map-side, so even one row repeated across a
third of the table costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.files import file_date
from ..operators.compare import DIGEST, row_digest, row_fingerprint
from ..operators.copies import repeat_rows
from ..operators.joins import broadcast_if_small
from ..operators.pricing import open_prices, priced_cells, usage_lines
from ..schemas import DELIVERED_COLUMN_COUNT, ENTITIES, ENTITY_COLUMNS, HISTORY_TABLES, SOURCE_FILE, columns
from ..sources.tables import read_history, read_load, read_loads, read_table
from .current import current_columns, current_prices, current_products, current_table


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def snapshot_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per loaded file and the column count of the entity's delivered file."""
    return _union_all(
        [
            read_history(spark, data_dir, e)
            .groupBy(SOURCE_FILE)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(e).alias("entity"),
                SOURCE_FILE,
                "row_count",
                F.lit(DELIVERED_COLUMN_COUNT[e]).cast("int").alias("column_count"),
            )
            for e in ENTITIES
        ]
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per history table and column: Spark type, present values and table rows (one pass per table)."""
    frames = []
    for e in ENTITIES:
        name = HISTORY_TABLES[e]
        df = read_table(spark, data_dir, name)
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)])
        entries = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                    F.col(f"_nn_{i}").alias("non_null"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
        frames.append(
            counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"), F.explode(entries).alias("_e")).select(
                "table_name", "_e.column_name", "_e.data_type", "_e.non_null", "row_count"
            )
        )
    return _union_all(frames)


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded file, rows that can never be current because id or modification date is NULL."""
    frames = []
    for e in ENTITIES:
        counts = read_history(spark, data_dir, e).groupBy(SOURCE_FILE).agg(
            F.count_if(F.col("id").isNull()).alias("null_id_rows"),
            F.count_if(F.col("modificationdate").isNull()).alias("null_date_rows"),
        )
        frames.append(
            counts.where((F.col("null_id_rows") > 0) | (F.col("null_date_rows") > 0)).select(
                F.lit(e).alias("entity"), SOURCE_FILE, "null_id_rows", "null_date_rows"
            )
        )
    return _union_all(frames)


def rows_dated_after_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows whose modification date is later than their file's date."""
    frames = []
    for e in ENTITIES:
        h = read_history(spark, data_dir, e)
        frames.append(
            h.where(F.col("modificationdate") > file_date(SOURCE_FILE))
            .select(F.lit(e).alias("entity"), SOURCE_FILE, "id", "modificationdate")
            .distinct()
        )
    return _union_all(frames)


def rerun_duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose every row value appears at least twice: the whole file was appended again."""
    frames = []
    for e in ENTITIES:
        rows = read_history(spark, data_dir, e).select(SOURCE_FILE, *row_digest(columns(e)))
        groups = rows.groupBy(SOURCE_FILE, *DIGEST).agg(F.count(F.lit(1)).alias("_n"))
        times = groups.groupBy(SOURCE_FILE).agg(F.min("_n").alias("times"))
        frames.append(times.where(F.col("times") >= 2).select(F.lit(e).alias("entity"), SOURCE_FILE, "times"))
    return _union_all(frames)


def snapshot_has_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity and load: whether two rows are equal in every column."""
    frames = []
    for e in ENTITIES:
        rows = read_loads(spark, data_dir, e).select("snapshot_date", *row_digest(columns(e)))
        groups = rows.groupBy("snapshot_date", *DIGEST).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            groups.groupBy("snapshot_date")
            .agg((F.max("_n") > 1).alias("has_duplicates"))
            .select(F.lit(e).alias("entity"), "snapshot_date", "has_duplicates")
        )
    return _union_all(frames)


def flag_duplicate_rows(spark: SparkSession, data_dir: str, load: str = "2020-05-01") -> DataFrame:
    """Every row of one contracts load, with all copies after the first flagged.

    Rows are grouped and counted, then each group is emitted again as its
    count of rows, the first one unflagged: no group is ever sorted or held in
    memory, however many copies it has.
    """
    cols = columns("contracts")
    groups = read_load(spark, data_dir, "contracts", load).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return repeat_rows(groups, F.col("_n"), "_k").select(*cols, (F.col("_k") > 0).alias("is_duplicate"))


def replayed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads equal, as multisets of rows, to an earlier load of the same entity.

    Each load gets an order-free fingerprint (row count and two sums of 64-bit
    row hashes) in one aggregation. Only loads whose fingerprints match an
    earlier load's are then compared exactly, by grouping both loads' rows.
    """
    frames = []
    for e in ENTITIES:
        cols = columns(e)
        loads = read_loads(spark, data_dir, e)
        h = row_fingerprint(cols)
        prints = loads.groupBy("snapshot_date").agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum(h.cast("decimal(20,0)")).alias("_h1"),
            F.sum(F.hash(*cols, F.lit(e)).cast("decimal(20,0)")).alias("_h2"),
        )
        a, b = prints.alias("a"), prints.alias("b")
        candidates = a.join(
            b,
            (F.col("a._rows") == F.col("b._rows"))
            & (F.col("a._h1") == F.col("b._h1"))
            & (F.col("a._h2") == F.col("b._h2"))
            & (F.col("b.snapshot_date") < F.col("a.snapshot_date")),
        ).select(F.col("a.snapshot_date").alias("later"), F.col("b.snapshot_date").alias("earlier"))
        candidates = broadcast_if_small(candidates)
        later_rows = loads.join(candidates, F.col("snapshot_date") == F.col("later")).select(
            "later", "earlier", *cols, F.lit(1).alias("_side")
        )
        earlier_rows = loads.join(candidates, F.col("snapshot_date") == F.col("earlier")).select(
            "later", "earlier", *cols, F.lit(-1).alias("_side")
        )
        balance = later_rows.unionByName(earlier_rows).groupBy("later", "earlier", *cols).agg(F.sum("_side").alias("_d"))
        unequal = balance.where(F.col("_d") != 0).select("later", "earlier").distinct()
        equal = candidates.join(unequal, ["later", "earlier"], "left_anti")
        frames.append(
            equal.groupBy("later").agg(F.min("earlier").alias("same_as")).select(
                F.lit(e).alias("entity"), F.col("later").alias("snapshot_date"), "same_as"
            )
        )
    return _union_all(frames)


def tied_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that keep several differing rows in their current table because of ties on the latest date."""
    return _union_all(
        [
            current_table(spark, data_dir, e)
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1)
            .select(F.lit(e).alias("entity"), "id", "versions")
            for e in ENTITIES
        ]
    )


def multiple_open_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product components with more than one current open-ended price."""
    rows = open_prices(current_prices(spark, data_dir)).where(F.col("productid").isNotNull())
    groups = rows.groupBy("productid", "productcomponent").agg(
        F.count_distinct("id").alias("open_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max("valid_from").alias("latest_valid_from"),
    )
    return groups.where(F.col("open_prices") > 1)


def open_component_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: mean of distinct open base and working prices and how many open prices each has."""
    rows = open_prices(current_prices(spark, data_dir)).where(F.col("productid").isNotNull())
    is_base = F.col("productcomponent") == "baseprice"
    is_working = F.col("productcomponent") == "workingprice"
    distinct_prices = rows.select("productid", "productcomponent", "price").distinct()
    means = distinct_prices.groupBy("productid").agg(
        F.avg(F.when(is_base, F.col("price").cast("double"))).alias("baseprice"),
        F.avg(F.when(is_working, F.col("price").cast("double"))).alias("workingprice"),
    )
    counts = rows.select("productid", "productcomponent", "id").distinct().groupBy("productid").agg(
        F.count(F.when(is_base & F.col("id").isNotNull(), True)).alias("open_base"),
        F.count(F.when(is_working & F.col("id").isNotNull(), True)).alias("open_working"),
    )
    return means.join(counts, "productid").select("productid", "baseprice", "workingprice", "open_base", "open_working")


def unpriced_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contracts left out of the revenue reports, with the first reason that excludes them.

    Reasons, tested in order: ``no_product`` (no current product with the same
    id and energy), ``no_open_price`` (none of the matched products has an open
    price), ``null_cell`` (creation date, usage or every matched product name
    is NULL) and ``incomplete_cell`` (none of the row's cells has both a
    working and a base line).
    """
    contracts = current_columns(spark, data_dir, "contracts", ["id", "createdat", "usage", "productid", "energy"])
    products = current_products(spark, data_dir)
    prices = current_prices(spark, data_dir)
    rows = contracts.where(F.col("id").isNotNull()).select("id", "createdat", "usage", "productid", "energy").distinct()
    p = products.select(
        F.col("id").alias("_pid"), F.col("energy").alias("_penergy"), "productname"
    ).distinct()
    priced_ids = open_prices(prices).select(F.col("productid").alias("_open_pid")).distinct()
    complete = (
        priced_cells(usage_lines(contracts, products, prices))
        .select(F.col("createdat").alias("_c_created"), F.col("usage").alias("_c_usage"), F.col("productname").alias("_c_name"))
        .withColumn("_complete", F.lit(True))
    )
    matched = rows.join(
        broadcast_if_small(p), (F.col("productid") == F.col("_pid")) & (F.col("energy") == F.col("_penergy")), "left"
    )
    matched = matched.join(broadcast_if_small(priced_ids), F.col("_pid") == F.col("_open_pid"), "left")
    matched = matched.join(
        complete,
        (F.col("createdat") == F.col("_c_created"))
        & (F.col("usage") == F.col("_c_usage"))
        & (F.col("productname") == F.col("_c_name")),
        "left",
    )
    per_row = matched.groupBy("id", "createdat", "usage", "productid", "energy").agg(
        F.count("_pid").alias("_products"),
        F.count("_open_pid").alias("_open"),
        F.count("productname").alias("_names"),
        F.count("_complete").alias("_complete_cells"),
    )
    reason = (
        F.when(F.col("_products") == 0, F.lit("no_product"))
        .when(F.col("_open") == 0, F.lit("no_open_price"))
        .when(F.col("createdat").isNull() | F.col("usage").isNull() | (F.col("_names") == 0), F.lit("null_cell"))
        .when(F.col("_complete_cells") == 0, F.lit("incomplete_cell"))
    )
    return per_row.select("id", reason.alias("reason")).where(F.col("reason").isNotNull()).distinct()


_ENTITY_TABLES = (("products", "product_snapshots"), ("prices", "price_snapshots"), ("contracts", "contract_snapshots"))


def _file_date_sql() -> str:
    return "strptime(substr(source_file, 1, 8), '%Y%m%d')::DATE"


# Reference SQL (DuckDB) for the quality checks.
SNAPSHOT_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, source_file, count(*) AS row_count, {DELIVERED_COLUMN_COUNT[e]} AS column_count "
    f"FROM {t} GROUP BY source_file"
    for e, t in _ENTITY_TABLES
)

NULL_KEY_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, source_file, count(*) FILTER (WHERE id IS NULL) AS null_id_rows, "
    f"count(*) FILTER (WHERE modificationdate IS NULL) AS null_date_rows FROM {t} GROUP BY source_file "
    "HAVING count(*) FILTER (WHERE id IS NULL OR modificationdate IS NULL) > 0"
    for e, t in _ENTITY_TABLES
)

ROWS_DATED_AFTER_FILE_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{e}' AS entity, source_file, id, modificationdate FROM {t} "
    f"WHERE modificationdate > {_file_date_sql()}"
    for e, t in _ENTITY_TABLES
)

RERUN_DUPLICATE_LOADS_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, source_file, min(k) AS times FROM (SELECT source_file, count(*) AS k FROM {t} "
    f"GROUP BY source_file, {', '.join(columns(e))}) GROUP BY source_file HAVING min(k) >= 2"
    for e, t in _ENTITY_TABLES
)

SNAPSHOT_HAS_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, sd AS snapshot_date, max(k) > 1 AS has_duplicates FROM (SELECT {_file_date_sql()} AS sd, "
    f"count(*) AS k FROM {t} WHERE regexp_matches(source_file, '^[0-9]{{8}}') GROUP BY sd, {', '.join(columns(e))}) GROUP BY sd"
    for e, t in _ENTITY_TABLES
)

FLAG_DUPLICATE_ROWS_SQL = (
    "SELECT " + ", ".join(columns("contracts")) + ", row_number() OVER (PARTITION BY "
    + ", ".join(columns("contracts"))
    + " ORDER BY 1) > 1 AS is_duplicate FROM contract_snapshots WHERE source_file LIKE '20200501%'"
)


REPLAYED_SNAPSHOTS_SQL = " UNION ALL ".join(
    f"SELECT * FROM (WITH l AS (SELECT {_file_date_sql()} AS sd, {', '.join(columns(e))} FROM {t} "
    f"WHERE regexp_matches(source_file, '^[0-9]{{8}}')), "
    f"g AS (SELECT sd, {', '.join(columns(e))}, count(*) AS k FROM l GROUP BY ALL), "
    "s AS (SELECT DISTINCT sd FROM l) "
    f"SELECT '{e}' AS entity, a.sd AS snapshot_date, min(b.sd) AS same_as FROM s a JOIN s b ON b.sd < a.sd "
    "WHERE NOT EXISTS (SELECT 1 FROM g x WHERE x.sd = a.sd AND NOT EXISTS (SELECT 1 FROM g y WHERE y.sd = b.sd AND y.k = x.k AND "
    + " AND ".join(f"y.{c} IS NOT DISTINCT FROM x.{c}" for c in columns(e))
    + ")) AND NOT EXISTS (SELECT 1 FROM g y WHERE y.sd = b.sd AND NOT EXISTS (SELECT 1 FROM g x WHERE x.sd = a.sd AND x.k = y.k AND "
    + " AND ".join(f"y.{c} IS NOT DISTINCT FROM x.{c}" for c in columns(e))
    + ")) GROUP BY a.sd)"
    for e, t in _ENTITY_TABLES
)


def _profile_sql(entity: str, table: str) -> str:
    fields = [(name, t.simpleString()) for name, t in ENTITY_COLUMNS[entity]] + [(SOURCE_FILE, "string")]
    parts = [
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{kind}' AS data_type, "
        f"count({name}) AS non_null, count(*) AS row_count FROM {table}"
        for name, kind in fields
    ]
    return " UNION ALL ".join(parts)


PROFILE_COLUMNS_SQL = " UNION ALL ".join(_profile_sql(e, t) for e, t in _ENTITY_TABLES)
