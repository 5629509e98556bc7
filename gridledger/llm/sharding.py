"""Shards along a Hilbert curve through the documents' metadata.

Rows close on the curve are close in every dimension, so each shard covers a
narrow range of all of them, and a reader that filters by any dimension skips
most files by their minima and maxima.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.ranking import with_position
from gridledger.llm.scratch import Scratch

BITS = 4
LEADING_BYTES = 6


def hilbert_index(cell: tuple[int, ...], bits: int) -> int:
    """Place on the Hilbert curve of a cell with ``bits`` bits in each dimension."""
    at, n = list(cell), len(cell)
    high = 1 << (bits - 1)
    side = high
    while side > 1:  # undo the turns of the curve from the coarsest cube down
        low = side - 1
        for k in range(n):
            if at[k] & side:
                at[0] ^= low
            else:
                swap = (at[0] ^ at[k]) & low
                at[0] ^= swap
                at[k] ^= swap
        side >>= 1
    for k in range(1, n):  # Gray code
        at[k] ^= at[k - 1]
    turn = 0
    side = high
    while side > 1:
        if at[-1] & side:
            turn ^= side - 1
        side >>= 1
    at = [x ^ turn for x in at]
    return reduce(lambda index, bit: index << 1 | bit, (x >> b & 1 for b in range(bits - 1, -1, -1) for x in at), 0)


def curve_cells(spark: SparkSession, dimensions: int, bits: int) -> DataFrame:
    """The index of every cell: ``cell`` (the coordinates as one number) and ``curve``."""
    size = 1 << bits * dimensions
    split = lambda cell: tuple(cell >> bits * k & (1 << bits) - 1 for k in range(dimensions))
    return spark.createDataFrame([(cell, hilbert_index(split(cell), bits)) for cell in range(size)], "cell int, curve int")


def _as_numbers(docs: DataFrame, columns: list[str]) -> list[Column]:
    """Each column as a number in its own order; text by its leading bytes after those all values share."""
    kinds = dict(docs.dtypes)
    texts = [c for c in columns if kinds[c] == "string"]
    ends = docs.agg(*(f(c).alias(f"{name}_{k}") for k, c in enumerate(texts) for name, f in (("least", F.min), ("most", F.max)))).first() if texts else None
    out = []
    for c in columns:
        if c not in texts:
            out.append(F.col(c).cast("double"))
            continue
        k = texts.index(c)
        shared = len(os.path.commonprefix([ends[f"least_{k}"] or "", ends[f"most_{k}"] or ""]))
        rest = F.substring(F.encode(F.substring(F.col(c), shared + 1, LEADING_BYTES), "UTF-8"), 1, LEADING_BYTES)
        out.append(F.conv(F.rpad(F.hex(rest), 2 * LEADING_BYTES, "0"), 16, 10).cast("double"))
    return out


def assign_shards(docs: DataFrame, dimensions: list[str], shards: int, ties: list[str], bits: int = BITS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0) to every row.

    Each dimension is quantised at its own quantiles over all rows; null comes
    first. Rows are sorted by the curve, then by ``ties``, and cut into runs
    whose row counts differ by at most one. End ``ties`` with a unique column.
    The table may have other columns with any names but ``shard`` and ``slot``.
    """
    spark = docs.sparkSession
    cells = 1 << bits
    numbers = _as_numbers(docs, dimensions)
    cuts = docs.agg(*(F.percentile_approx(n, [k / cells for k in range(1, cells)], 1000).alias(f"d{k}") for k, n in enumerate(numbers))).first()
    code = F.lit(0)
    for k, n in enumerate(numbers):
        bounds = sorted(set(cuts[k] or []))
        step = sum((F.when(n > b, 1).otherwise(0) for b in bounds), F.lit(0))
        code = code + F.shiftleft(F.coalesce(step, F.lit(0)), bits * k)
    scratch = Scratch(spark)
    curve = F.broadcast(curve_cells(spark, len(dimensions), bits))
    placed = docs.select("*", code.cast("int").alias("cell")).join(curve, "cell").drop("cell")
    ranked = with_position(placed, ["curve", *ties], scratch, "_rank")
    rows = F.lit(ranked.count())
    shard = F.expr("_rank * _shards div _rows")
    return (
        ranked.withColumns({"_rows": rows, "_shards": F.lit(shards).cast("long")})
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("_rank") - F.expr("(shard * _rows + _shards - 1) div _shards"))
        .drop("_rank", "_rows", "_shards", "curve")
    )


def write_shards(docs: DataFrame, path: str) -> None:
    """Write rows that have a ``shard`` as one folder of Parquet files for each shard."""
    docs.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
