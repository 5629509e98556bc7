"""Questions about current contracts: delivery counts, starts, cities, lifecycles.

Unless a query says otherwise, status and other text values are compared
exactly: ``'InDelivery'`` or ``'indelivery '`` are not in delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import with_city_key
from ..operators.joins import broadcast_if_small
from ..schemas import columns
from ..sources.tables import read_history, read_load
from .current import (
    current_columns,
    current_contracts,
    current_prices,
    current_products,
)

IN_DELIVERY = "indelivery"
CANCELLED = "cancelled"


def in_delivery(contracts: DataFrame) -> DataFrame:
    return contracts.where(F.col("status") == IN_DELIVERY)


def contracts_in_delivery_from(contracts: DataFrame) -> DataFrame:
    """Counts current rows in delivery; tied rows of one id count separately, no date test."""
    return in_delivery(contracts).agg(F.count(F.lit(1)).alias("in_delivery"))


def contracts_in_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return contracts_in_delivery_from(current_contracts(spark, data_dir))


def delivery_start_check_from(contracts: DataFrame, day: str) -> DataFrame:
    d = F.lit(day).cast("date")
    rows = in_delivery(contracts).where(F.col("startdate") >= d)
    return rows.select(
        *columns("contracts"),
        F.when(F.col("startdate") == d, F.lit("on")).otherwise(F.lit("after")).alias("start_check"),
    )


def delivery_start_check(spark: SparkSession, data_dir: str, day: str = "2021-01-01") -> DataFrame:
    """In-delivery current contracts starting on ``day`` ('on') or later ('after')."""
    return delivery_start_check_from(current_contracts(spark, data_dir), day)


def status_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct status values of the current contracts, NULL included."""
    return current_columns(spark, data_dir, "contracts", ["status"])


def contracts_starting_on(
    spark: SparkSession, data_dir: str, load: str = "2021-01-01", day: str = "2021-01-01"
) -> DataFrame:
    """Distinct contract ids of one monthly load starting delivery on ``day``; NULL counts as one id."""
    rows = read_load(spark, data_dir, "contracts", load).where(F.col("startdate") == F.lit(day).cast("date"))
    return rows.agg(
        (
            F.count_distinct("id") + F.max(F.when(F.col("id").isNull(), 1).otherwise(0)).cast("bigint")
        ).alias("ids_starting")
    ).select(F.coalesce("ids_starting", F.lit(0)).cast("bigint").alias("ids_starting"))


def contracts_delivering_on_day(spark: SparkSession, data_dir: str, day: str = "2021-01-01") -> DataFrame:
    """Opt-in date-based variant: contracts actually delivering on ``day``, per energy; ids count once."""
    d = F.lit(day).cast("date")
    rows = in_delivery(current_columns(spark, data_dir, "contracts", ["id", "status", "startdate", "enddate", "energy"])).where(
        F.col("id").isNotNull()
        & (F.col("startdate") <= d)
        & (F.col("enddate").isNull() | (F.col("enddate") >= d))
    )
    return rows.groupBy("energy").agg(F.count_distinct("id").alias("contracts"))


def new_contracts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts created per calendar month and energy (distinct ids)."""
    rows = current_columns(spark, data_dir, "contracts", ["id", "createdat", "energy"]).where(
        F.col("id").isNotNull() & F.col("createdat").isNotNull()
    )
    return rows.groupBy(F.trunc("createdat", "month").alias("month"), "energy").agg(
        F.count_distinct("id").alias("contracts")
    )


def cancellations_by_reason_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled current contracts per month of filing and trimmed cancellation reason."""
    keep = ["id", "status", "fillingdatecancellation", "cancellationreason"]
    rows = current_columns(spark, data_dir, "contracts", keep).where(F.col("id").isNotNull() & (F.col("status") == CANCELLED))
    return rows.groupBy(
        F.trunc("fillingdatecancellation", "month").alias("month"),
        F.regexp_replace("cancellationreason", r"^\s+|\s+$", "").alias("reason"),
    ).agg(F.count_distinct("id").alias("contracts"))


def contract_lifecycle_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days from creation to start and from start to cancellation filing, per contract type."""
    keep = ["id", "type", "createdat", "startdate", "fillingdatecancellation", "status"]
    t = current_columns(spark, data_dir, "contracts", keep).where(F.col("id").isNotNull())
    to_start = F.datediff("startdate", "createdat")
    to_cancel = F.when(F.col("status") == CANCELLED, F.datediff("fillingdatecancellation", "startdate"))
    return t.groupBy("type").agg(
        F.count_distinct("id").alias("contracts"),
        F.avg(to_start).cast("double").alias("days_to_start"),
        F.avg(to_cancel).cast("double").alias("days_to_cancel"),
    )


def consumption_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts in delivery and their yearly consumption per normalised city.

    Consumption sums usage over distinct (id, usage) pairs, so tied rows of an
    id with the same usage count once.
    """
    rows = in_delivery(current_columns(spark, data_dir, "contracts", ["id", "usage", "city", "status"])).where(
        F.col("id").isNotNull()
    )
    keyed = with_city_key(rows.select("id", "usage", "city"), "city")
    pairs = keyed.select("city_key", "id", "usage").distinct()
    return pairs.groupBy("city_key").agg(
        F.count_distinct("id").alias("contracts"),
        F.sum("usage").cast("bigint").alias("consumption"),
    )


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities spelled more than one way across the whole contract history.

    Raw spellings are counted first (one partial aggregation over the history),
    then their keys are computed once per distinct spelling.
    """
    spellings = (
        read_history(spark, data_dir, "contracts")
        .where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keyed = with_city_key(spellings, "city").where(F.col("city_key").isNotNull())
    grouped = keyed.groupBy("city_key").agg(
        F.array_sort(F.collect_set("city")).alias("spellings"),
        F.sum("rows").cast("bigint").alias("rows"),
    )
    return grouped.where(F.size("spellings") > 1)


def approx_distinct_contracts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct contract ids ever listed per normalised city.

    Each raw spelling gets a mergeable HyperLogLog sketch of its ids in one
    partial aggregation over the history; sketches of spellings sharing a key
    are then unioned. Nothing but sketches crosses the shuffle, and a city
    holding most rows is summarised map-side like any other.
    """
    sketches = (
        read_history(spark, data_dir, "contracts")
        .where(F.col("id").isNotNull())
        .groupBy("city")
        .agg(F.hll_sketch_agg("id", 14).alias("sketch"))
    )
    keyed = with_city_key(sketches, "city")
    return keyed.groupBy("city_key").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("contracts")
    )


def deleted_products_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-deleted current products still supplying contracts in delivery (same id and energy)."""
    products = current_products(spark, data_dir).where(F.col("deleted") == 1).select(
        F.col("id").alias("product_id"), F.col("energy").alias("_pe")
    ).distinct()
    contracts = in_delivery(current_columns(spark, data_dir, "contracts", ["id", "productid", "energy", "status"])).where(
        F.col("id").isNotNull()
    )
    joined = contracts.join(
        broadcast_if_small(products),
        (F.col("productid") == F.col("product_id")) & (F.col("energy") == F.col("_pe")),
        "inner",
    )
    return joined.groupBy("product_id").agg(F.count_distinct("id").alias("contracts"))


def top_products_by_contracts(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` products with the most distinct contracts in delivery; ties go to the smaller id."""
    counts = (
        in_delivery(current_columns(spark, data_dir, "contracts", ["id", "productid", "status"]))
        .where(F.col("id").isNotNull() & F.col("productid").isNotNull())
        .select("productid", "id")
        .distinct()
        .groupBy("productid")
        .agg(F.count(F.lit(1)).alias("contracts"))
    )
    leaders = counts.orderBy(F.col("contracts").desc(), F.col("productid").asc()).limit(top)
    names = current_products(spark, data_dir).groupBy(F.col("id").alias("_pid")).agg(
        F.min("productname").alias("productname")
    )
    ranked = leaders.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("contracts").desc(), F.col("productid").asc()))
    )
    out = ranked.join(names, F.col("productid") == F.col("_pid"), "left")
    return out.select(F.col("rank").cast("int"), "productid", "productname", "contracts")


def energy_mismatch_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contracts whose product exists, but never with the contract's energy."""
    products = current_products(spark, data_dir)
    ids = products.select(F.col("id").alias("_pid")).distinct()
    pairs = products.where(F.col("energy").isNotNull()).select(
        F.col("id").alias("_eid"), F.col("energy").alias("_energy")
    ).distinct()
    c = current_columns(spark, data_dir, "contracts", ["id", "productid", "energy"])
    known = c.join(broadcast_if_small(ids), F.col("productid") == F.col("_pid"), "left_semi")
    mismatched = known.join(
        broadcast_if_small(pairs),
        (F.col("productid") == F.col("_eid")) & (F.col("energy") == F.col("_energy")),
        "left_anti",
    )
    return mismatched


def orphan_product_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contracts and prices naming a product id that no current product has."""
    ids = current_products(spark, data_dir).select(F.col("id").alias("_pid")).where(F.col("_pid").isNotNull()).distinct()
    ids = broadcast_if_small(ids)
    refs = (
        current_columns(spark, data_dir, "contracts", ["id", "productid"]).select(
            F.lit("contracts").alias("entity"), "id", "productid"
        )
        .unionByName(current_prices(spark, data_dir).select(F.lit("prices").alias("entity"), "id", "productid"))
        .where(F.col("productid").isNotNull())
        .distinct()
    )
    return refs.join(ids, F.col("productid") == F.col("_pid"), "left_anti")


CONTRACTS_STARTING_ON_SQL = """
SELECT CAST(count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS ids_starting
FROM contract_snapshots WHERE source_file LIKE '20210101%' AND startdate = DATE '2021-01-01'
"""


_CITY_KEY_SQL = "nullif(lower(nfc_normalize(trim(city, ' \t\n\r'))), '')"


CITY_NAME_VARIANTS_SQL = (
    "SELECT k AS city_key, list_sort(list(DISTINCT city)) AS spellings, count(*) AS rows FROM "
    "(SELECT " + _CITY_KEY_SQL + " AS k, city FROM contract_snapshots WHERE city IS NOT NULL) "
    "WHERE k IS NOT NULL GROUP BY k HAVING count(DISTINCT city) > 1"
)
