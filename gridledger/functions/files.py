"""Column expressions over delivered file names.

Delivered files are named ``<yyyyMMdd>[HHmmss]_<entity>.csv``; the date part is
the snapshot date of the monthly load the file belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a delivered file name: date, optional time, entity.
FILE_NAME_PATTERN = r"^([0-9]{8})([0-9]{6})?_(.*)\.csv$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_date(name) -> Column:
    """Date given by the first eight digits (yyyyMMdd) of a file name; NULL if not a date."""
    name = _col(name)
    # A cast takes a fraction of the time of a date pattern, and every history row is dated so.
    parts = [F.substring(name, start, length) for start, length in ((1, 4), (5, 2), (7, 2))]
    return F.when(name.rlike("^(?!0000)[0-9]{8}"), F.concat_ws("-", *parts).try_cast("date"))


def starts_with_date(name, day: str) -> Column:
    """True for file names of the given ISO day (names starting with its yyyyMMdd)."""
    return _col(name).startswith(day.replace("-", ""))


def parse_file_name(name) -> Column:
    """Struct of (entity, snapshot_date, file_time) parsed from a file name; all NULL if malformed."""
    name = _col(name)
    ok = name.rlike(FILE_NAME_PATTERN)
    day = F.try_to_date(F.regexp_extract(name, FILE_NAME_PATTERN, 1), "yyyyMMdd")
    valid = ok & day.isNotNull()
    time_part = F.regexp_extract(name, FILE_NAME_PATTERN, 2)
    entity = F.regexp_extract(name, r"_([^_]*)\.csv$", 1)
    return F.struct(
        F.when(valid, entity).alias("entity"),
        F.when(valid, day).alias("snapshot_date"),
        F.when(valid & (time_part != ""), time_part).alias("file_time"),
    )


def entity_of_file(name) -> Column:
    """Entity from a name's suffix: _products.csv, _prices.csv or _contracts.csv."""
    name = _col(name)
    return (
        F.when(name.endswith("_products.csv"), F.lit("products"))
        .when(name.endswith("_prices.csv"), F.lit("prices"))
        .when(name.endswith("_contracts.csv"), F.lit("contracts"))
    )
