"""Greatest-version-per-key reduction.

The current table of an entity keeps, for every id, each distinct row whose
modification date equals the greatest one that id ever had. Differing rows tied
on that date all survive, so ids are not unique afterwards. Rows with a NULL id
or NULL date never qualify. The date decides, never the order files arrived in.

Plan shape: rows are dealt out by key once, and both copies and older versions
are dropped where they arrive. Monthly dumps repeat a row in different files, so
tasks that read them meet few copies; making whole rows distinct before the
shuffle would fill their memory and save little. After it, a task holds one row
for any number of copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import DEFAULT_BROADCAST_ROWS, fits_broadcast


def latest_versions(
    rows: DataFrame,
    value_columns: Sequence[str],
    key: str = "id",
    version: str = "modificationdate",
) -> DataFrame:
    """Distinct rows of ``value_columns`` at each key's greatest ``version``."""
    cols = list(value_columns)
    distinct_rows = (
        rows.select(*cols).where(F.col(key).isNotNull() & F.col(version).isNotNull()).repartition(key).distinct()
    )
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (
        distinct_rows.withColumn("_version_rank", F.rank().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def merge_into_current(
    current: DataFrame,
    new_rows: DataFrame,
    value_columns: Sequence[str],
    key: str = "id",
    version: str = "modificationdate",
    max_broadcast_ids: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Folds new rows into an existing current table.

    Because the reduction keeps exactly the rows at the greatest date, applying
    it to ``current ∪ new`` equals applying it to the whole history: rows the
    current table had already dropped can never come back as maxima.

    When the new rows name few ids (a single delivered file, say), only those
    ids are reduced again: the rest of the current table passes through a
    broadcast anti join, with no shuffle of the table at all. When they name
    many (a whole monthly load), the union is reduced in one pass.
    """
    cols = list(value_columns)
    new = new_rows.select(*cols).where(F.col(key).isNotNull() & F.col(version).isNotNull())
    existing = current.select(*cols)
    touched = new.select(key).distinct()
    if not fits_broadcast(touched, max_broadcast_ids):
        return latest_versions(existing.unionByName(new), cols, key, version)
    touched = F.broadcast(touched)
    untouched = existing.join(touched, key, "left_anti")
    revisited = existing.join(touched, key, "left_semi").unionByName(new)
    return untouched.unionByName(latest_versions(revisited, cols, key, version))
