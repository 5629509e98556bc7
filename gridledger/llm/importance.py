"""Sampling of documents that resemble a target text collection.

Two generative models hold how often each hashed word and word pair occurs, one
in the target texts and one in all texts. The logarithm of their ratio is a
document's importance weight. Adding Gumbel noise to it and taking the largest
sums draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.buffers import LETTERS, Words, joined, slices, text_bytes, window_hashes
from gridledger.llm.ranking import with_position
from gridledger.llm.scratch import Scratch

BUCKETS = 10_000
WORDS = 50  # a weight is that of so many typical words of the document, whatever its length


def _grams(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word and word pair."""
    words = Words(*joined([t.translate(LETTERS) for t in texts]))
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    hashes = words.hashes()
    pairs = window_hashes(hashes, 2)
    inside = owner[: len(pairs)] == owner[1 : len(pairs) + 1]
    return np.concatenate([owner, owner[: len(pairs)][inside]]), np.concatenate([hashes, pairs[inside]]) % np.uint64(buckets)


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many words and word pairs of all texts fall in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in slices(batches):
            total += np.bincount(_grams(text_bytes(batch.column(0)), buckets)[1].astype(np.int64), minlength=buckets)
        yield pa.record_batch([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "bucket long, n long")
    out = np.zeros(buckets)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def sample(
    docs: DataFrame, target: DataFrame, share: float, seed: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Draw ``share`` of all documents; ``target`` has the texts to resemble.

    Returns every document with ``log_weight``, ``noisy_weight``, ``place`` (0: drawn
    first) and ``selected``. Null and empty texts weigh as an average text of
    the table. The noise comes from a hash of id and seed, so a repeated task
    draws the same documents; ties go by id.
    """
    wanted, raw = (bucket_counts(d, text_col) + 1 for d in (target, docs))
    ratio = np.log(wanted / wanted.sum()) - np.log(raw / raw.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, bucket = _grams(text_bytes(batch.column(1)), len(ratio))
            n = np.bincount(owner, minlength=len(batch))
            weight = WORDS * np.bincount(owner, ratio[bucket.astype(np.int64)], minlength=len(batch)) / np.maximum(n, 1)
            yield pa.record_batch([batch.column(0), pa.array(weight)], names=["doc_id", "log_weight"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = texts.mapInArrow(run, "doc_id long, log_weight double").withColumn(
        "noisy_weight", F.col("log_weight") - F.log(-F.log(uniform))
    )
    scratch = Scratch(docs.sparkSession)
    ranked = with_position(weighed, [F.desc("noisy_weight"), F.col("doc_id")], scratch, "place")
    return ranked.withColumn("selected", F.col("place") < F.lit(round(share * ranked.count())))
