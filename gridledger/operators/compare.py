"""Multiset comparison of monthly loads without joins.

Comparing two loads "row for row, NULL equal to NULL" is done by grouping the
union of both loads on every column and counting each side per group: grouping
treats NULLs as equal, combines map-side (a value repeated millions of times is
one partial row per task), and needs a single shuffle. A row value of the new
load is *new* when the old side has no copy of it; all its copies count.

Consecutive loads are paired through a small date map (one row per load date
of an entity, with its previous and next load date). Each history row is
emitted once as part of its own load and once as the "old" side of the next
load, so every comparison of every month runs in the same single aggregation.
Comparisons of ids deal the rows out by id and look at each id's next load there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEW_SIDE = "_is_new"
PAIR_DATE = "pair_date"


def load_date_map(loads: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """One row per load date with ``prev_date`` and ``next_date`` (NULL at the ends).

    The window sees only the distinct dates of one entity (one per month), so
    its single partition stays tiny.
    """
    dates = loads.select(F.col(date_col).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    w = Window.partitionBy(F.lit(1)).orderBy("_d")
    return dates.select(
        F.col("_d").alias("_map_date"),
        F.lag("_d").over(w).alias("prev_date"),
        F.lead("_d").over(w).alias("next_date"),
    )


def paired_loads(loads: DataFrame, value_columns: Sequence[str], date_col: str = "snapshot_date") -> DataFrame:
    """Rows tagged with the comparison they belong to.

    Output columns: ``pair_date`` (the later load of a compared pair),
    ``_is_new`` (1 for rows of the later load, 0 for rows of the earlier one)
    and the value columns. The earliest load appears only as an old side.
    """
    # One row for each month, so always small.
    dates = F.broadcast(load_date_map(loads, date_col))
    tagged = loads.join(dates, F.col(date_col) == F.col("_map_date"), "inner")
    sides = F.array(
        F.struct(F.when(F.col("prev_date").isNotNull(), F.col(date_col)).alias("d"), F.lit(1).alias("n")),
        F.struct(F.col("next_date").alias("d"), F.lit(0).alias("n")),
    )
    exploded = tagged.select(*value_columns, F.explode(sides).alias("_side"))
    return exploded.where(F.col("_side.d").isNotNull()).select(
        F.col("_side.d").alias(PAIR_DATE), F.col("_side.n").alias(NEW_SIDE), *value_columns
    )


def next_loads(loads: DataFrame, aggregates: dict[str, Column], date_col: str = "snapshot_date") -> DataFrame:
    """What each id had in a load beside what it had in the next one.

    ``aggregates`` sum up an id's rows in one load. Output: ``id``, ``pair_date``
    (the later load), ``listed`` (whether it has the id), the aggregates, and those
    of the later load as ``next_<name>``, NULL if it lacks the id. Rows are dealt
    out by id once; an id has one row a load from there on.
    """
    # One row for each month, so always small.
    dates = F.broadcast(load_date_map(loads, date_col).select("_map_date", "next_date"))
    dealt = loads.where(F.col("id").isNotNull()).repartition("id")
    found = [c.alias(name) for name, c in aggregates.items()]
    per_load = dealt.groupBy("id", date_col).agg(*found) if found else dealt.select("id", date_col).distinct()
    w = Window.partitionBy("id").orderBy(date_col)
    ahead = per_load.select("*", F.lead(date_col).over(w).alias("_next"), *(F.lead(n).over(w).alias(f"_next_{n}") for n in aggregates))
    pairs = ahead.join(dates, F.col(date_col) == F.col("_map_date")).where(F.col("next_date").isNotNull())
    listed = F.col("_next").eqNullSafe(F.col("next_date"))
    return pairs.select(
        "id",
        F.col("next_date").alias(PAIR_DATE),
        listed.alias("listed"),
        *aggregates,
        *(F.when(listed, F.col(f"_next_{n}")).alias(f"next_{n}") for n in aggregates),
    )


def side_counts(tagged: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Per group: ``n_new`` and ``n_old`` row counts."""
    return tagged.groupBy(*group_columns).agg(
        F.sum(F.col(NEW_SIDE)).cast("bigint").alias("n_new"),
        F.sum(1 - F.col(NEW_SIDE)).cast("bigint").alias("n_old"),
    )


def new_and_gone(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows of the new side matching nothing old, and old rows matching nothing new."""
    return counts.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col("n_old") == 0, F.col("n_new"))), F.lit(0)).cast("bigint").alias("new_rows"),
        F.coalesce(F.sum(F.when(F.col("n_new") == 0, F.col("n_old"))), F.lit(0)).cast("bigint").alias("gone_rows"),
    )


def tag_two_loads(new: DataFrame, old: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    cols = list(value_columns)
    return new.select(*cols, F.lit(1).alias(NEW_SIDE)).unionByName(old.select(*cols, F.lit(0).alias(NEW_SIDE)))


#: Names of the two numbers that stand for a whole row.
DIGEST = ["_digest_a", "_digest_b"]


def row_digest(value_columns: Sequence[str]) -> list[Column]:
    """128 bits that tell different rows apart, NULL from any value too, as the columns ``DIGEST``.

    Comparisons that only count rows shuffle these instead of the values.
    """
    missing = [F.col(c).isNull() for c in value_columns]
    return [F.xxhash64(F.lit(k), *value_columns, *missing).alias(name) for k, name in enumerate(DIGEST)]


def only_row(loads: DataFrame, value_columns: Sequence[str], told_apart_by: Sequence[str]) -> DataFrame:
    """Values of the ids that have one distinct row in a load and one in the next, as ``next_loads`` gives them.

    Rows are distinct if they differ in ``told_apart_by``; of these columns just a digest travels.
    """
    slim = loads.select("snapshot_date", "id", *value_columns, row_digest(told_apart_by)[0])
    digest = F.col(DIGEST[0])
    values = {c: F.first(c) for c in value_columns}
    sides = next_loads(slim, {**values, "_one": F.min(digest) == F.max(digest)})
    return sides.where("_one and next__one")


def row_fingerprint(value_columns: Sequence[str]):
    """A 64-bit hash of a whole row that tells NULL apart from any value."""
    null_mask = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in value_columns])
    return F.xxhash64(*[F.col(c) for c in value_columns], null_mask)
