"""Near-duplicate vectors by collisions on one-dimensional projections.

Every vector is projected on many random lines and filed under the few on which
it lies furthest out. There the lines are thinly peopled, and close vectors lie
far out on the same ones. On each line a vector meets those within a window
around it. Pairs that meet often enough are compared exactly; how often is
calibrated on simulated pairs, so that nearly all pairs at the least similarity
pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.components import connected_components
from gridledger.llm.scratch import Scratch

RECALL = 0.995
PER_LINE = 0.35  # times the root of their number: vectors filed on a line, which balances projecting and meeting
BLOCK = 64  # vectors projected at once
WINDOW = 2.5  # half width, in standard deviations of the least similar pair's difference


def _lines(dimensions: int, count: int) -> np.ndarray:
    return np.random.default_rng(5).standard_normal((dimensions, count), dtype=np.float32)


def _furthest(vectors: np.ndarray, lines: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the ``kept`` lines with the largest projections, and these."""
    values = vectors.astype(np.float32) @ lines
    at = np.argpartition(values, -kept, axis=1)[:, -kept:]
    return at.astype(np.int32), np.take_along_axis(values, at, axis=1)


def _meetings(a: np.ndarray, b: np.ndarray, lines: np.ndarray, kept: int, width: float) -> np.ndarray:
    """For each pair of rows the number of lines on which they meet."""
    (at, x), (bt, y) = (_furthest(v, lines, kept) for v in (a, b))
    return ((at[:, :, None] == bt[:, None, :]) & (np.abs(x[:, :, None] - y[:, None, :]) <= width)).sum(axis=(1, 2))


def calibrate(dimensions: int, vectors: int, similarity: float) -> tuple[int, int, int]:
    """Number of lines, lines kept for each vector, and the least count of collisions.

    Simulates pairs of exactly ``similarity`` on the very lines that are used and
    takes the fewest kept lines with which two collisions find ``RECALL`` of them.
    """
    chance = np.random.default_rng(6)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in chance.standard_normal((2, 1000, dimensions)))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = similarity * a + np.sqrt(1 - similarity**2) * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    width = window(similarity)
    for kept in (8, 12, 16, 24, 32, 48, 64, 96, 128):
        count = max(2 * kept, 256, int(vectors * kept / max(24, PER_LINE * vectors**0.5)))
        lines = _lines(dimensions, count)
        meet = np.concatenate([_meetings(a[k : k + BLOCK], b[k : k + BLOCK], lines, kept, width) for k in range(0, len(a), BLOCK)])
        if (meet >= 2).mean() >= RECALL:
            return count, kept, 2
    return count, kept, 1


def window(similarity: float) -> float:
    return WINDOW * float(np.sqrt(2 - 2 * similarity))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _file(count: int, kept: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = None
        for batch in batches:
            for k in range(0, len(batch), BLOCK):
                part = batch.slice(k, BLOCK)
                vectors = _matrix(part.column(1))
                if not len(vectors):
                    continue
                lines = _lines(vectors.shape[1], count) if lines is None else lines
                at, value = _furthest(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), lines, kept)
                owner = pa.array(np.repeat(np.arange(len(part)), kept))
                yield pa.record_batch([part.column(0).take(owner), pa.array(at.ravel().astype(np.int32)), pa.array(value.ravel())], names=["node", "line", "value"])

    return run


def _compare(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, y = _matrix(batch.column(2)), _matrix(batch.column(3))
            cosine = (x * y).sum(axis=1) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(cosine)], names=["a", "b", "cosine"]).filter(pa.array(cosine >= similarity))

    return run


def close_vectors(vectors: DataFrame, similarity: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with at least that cosine, and
    ``component_id`` is the smallest id reachable over such links; ``kept`` marks
    the vectors that have it. Equal vectors are compared once. Vectors that are
    null, zero, of another length than most or hold null or non-finite numbers
    link with nothing. Rows without an id are no one's neighbours.
    """
    scratch = Scratch(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    size = rows.where(finite).groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    sound = F.coalesce(finite & (F.size("v") == F.lit(size["size"] if size else 0)) & F.col("vec_id").isNotNull(), F.lit(False))
    groups = scratch.save(rows.where(sound).groupBy("v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    count, kept, least = calibrate(size["size"], groups.count(), similarity) if size else (1, 1, 1)
    filed = scratch.save(groups.select("node", "v").repartition("node").mapInArrow(_file(count, kept), "node long, line int, value float"))
    a, b = (filed.select("line", F.col("node").alias(x), F.col("value").alias(f"at_{x}")) for x in "ab")
    near = (F.col("a") < F.col("b")) & (F.abs(F.col("at_a") - F.col("at_b")) <= window(similarity))
    pairs = a.join(b, "line").where(near).groupBy("a", "b").count().where(F.col("count") >= least)
    first, second = (groups.select(F.col("node").alias(x), F.col("v").alias(f"v_{x}")) for x in "ab")
    links = scratch.save(
        pairs.join(first, "a").join(second, "b").select("a", "b", "v_a", "v_b").mapInArrow(_compare(similarity), "a long, b long, cosine double")
    )
    both = links.select("a", "b").union(links.select("b", "a"))
    linked = both.join(groups.select(F.col("node").alias("b"), "copies"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    labels = groups.join(linked, "node", "left").join(connected_components(links, scratch), "node", "left").select(
        "v", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    alone = rows.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return rows.where(sound).join(labels, "v").select("vec_id", "n_links", "component_id").union(alone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
