"""Stored schemas of the three snapshot entities.

Each entity has a history table (every row ever loaded, plus ``source_file``)
and a current table (the same columns without ``source_file``).  Column order
is the stored order; files bind to these columns by header name.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENTITIES = ("products", "prices", "contracts")

# Columns of each entity in stored order, with their Spark types.
PRODUCT_COLUMNS = (
    ("id", T.LongType()),
    ("deleted", T.ShortType()),
    ("releasedversion", T.ShortType()),
    ("productcode", T.StringType()),
    ("productname", T.StringType()),
    ("energy", T.StringType()),
    ("consumptiontype", T.StringType()),
    ("modificationdate", T.DateType()),
)

PRICE_COLUMNS = (
    ("id", T.LongType()),
    ("productid", T.IntegerType()),
    ("pricecomponentid", T.IntegerType()),
    ("productcomponent", T.StringType()),
    ("price", T.DecimalType(38, 10)),
    ("unit", T.StringType()),
    ("valid_from", T.DateType()),
    ("valid_until", T.DateType()),
    ("modificationdate", T.DateType()),
)

CONTRACT_COLUMNS = (
    ("id", T.LongType()),
    ("type", T.StringType()),
    ("energy", T.StringType()),
    ("usage", T.IntegerType()),
    ("usagenet", T.IntegerType()),
    ("createdat", T.DateType()),
    ("startdate", T.DateType()),
    ("enddate", T.DateType()),
    ("fillingdatecancellation", T.DateType()),
    ("cancellationreason", T.StringType()),
    ("city", T.StringType()),
    ("status", T.StringType()),
    ("productid", T.IntegerType()),
    ("modificationdate", T.DateType()),
)

ENTITY_COLUMNS = {
    "products": PRODUCT_COLUMNS,
    "prices": PRICE_COLUMNS,
    "contracts": CONTRACT_COLUMNS,
}

# History table of each entity inside a data folder.
HISTORY_TABLES = {
    "products": "product_snapshots",
    "prices": "price_snapshots",
    "contracts": "contract_snapshots",
}

# Number of columns in each entity's delivered file (products omit releasedversion).
DELIVERED_COLUMN_COUNT = {"products": 7, "prices": 9, "contracts": 14}

# Columns a delivered file may leave out; they load as NULL.
OPTIONAL_FILE_COLUMNS = {"products": ("releasedversion",), "prices": (), "contracts": ()}

SOURCE_FILE = "source_file"
SNAPSHOT_DATE = "snapshot_date"

# Open-ended validity of a price.
OPEN_END = "9999-12-31"


def columns(entity: str) -> list[str]:
    """Stored column names of an entity, without lineage columns."""
    return [name for name, _ in ENTITY_COLUMNS[entity]]


def current_schema(entity: str) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in ENTITY_COLUMNS[entity]])


def history_schema(entity: str) -> T.StructType:
    return current_schema(entity).add(SOURCE_FILE, T.StringType(), True)
