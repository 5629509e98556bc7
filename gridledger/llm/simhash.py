"""Near-duplicate texts by SimHash fingerprints that differ in at most two bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.buffers import forget, slices, text_bytes
from gridledger.llm.components import connected_components
from gridledger.llm.scratch import Scratch

SEED = 42
HALF, QUARTER = 32, 16


def fingerprint(text: bytes, shingle: int) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    hashed = xxhash.xxh64_intdigest
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((hashed(gram, SEED) for gram in grams), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 4096):
        block = hashes[k : k + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint with the same 64 bits) of every text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget("encoders")
        for batch in slices(batches):
            values = np.array([fingerprint(t, shingle) for t in text_bytes(batch.column(1))], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def variants() -> list[tuple[int, int]]:
    """(kept bits, wildcard bit) of every signature under which a fingerprint is filed.

    Cut in two halves, two fingerprints at most two bits apart agree in one half
    up to at most one bit. That half is kept whole or with one wildcard bit. The
    other half then has so few bits left to differ that one of its quarters
    agrees too, or agrees up to a wildcard; it joins the key, so that a crowd of
    similar texts does not meet in one bucket. Wildcard 0 means none.
    """
    half = [((1 << HALF) - 1) << HALF, (1 << HALF) - 1]
    quarter = [((1 << QUARTER) - 1) << (QUARTER * k) for k in range(4)]
    found = [(half[0] | quarter[k], 0) for k in (0, 1)] + [(half[1] | quarter[k], 0) for k in (2, 3)]
    for kept, other in ((half[0], 0), (half[1], 2)):
        found += [(kept | quarter[other] & ~(1 << bit), 1 << bit) for bit in range(QUARTER * other, QUARTER * other + QUARTER)]
    for bit in range(HALF, 2 * HALF):
        found += [(half[0] & ~(1 << bit) | quarter[k], 1 << bit) for k in (0, 1)]
    return found


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def close_pairs(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of different fingerprints at most ``distance`` (0 to 2) bits apart, each once."""
    if not 0 <= distance <= 2:
        raise ValueError("the signatures cover distances up to 2")
    kept, wild = zip(*variants())
    filed = prints.select("fingerprint").distinct().select(
        "fingerprint",
        F.posexplode(F.transform(F.lit([_signed(k) for k in kept]), lambda k: F.col("fingerprint").bitwiseAND(k))).alias("variant", "part"),
    )
    a, b = (filed.select("variant", "part", F.col("fingerprint").alias(x)) for x in "ab")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    wildcard = F.element_at(F.lit([_signed(w) for w in wild]), F.col("variant") + 1)
    # Spark judges the size of a side by its fingerprints, not by their many signatures, and would broadcast it.
    return (
        a.join(b.hint("merge"), ["variant", "part"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(differ) <= distance) & (differ.bitwiseAND(wildcard) == wildcard))
        .select("a", "b")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest document id reachable over links of at most
    ``distance`` bits. Equal fingerprints are one node of the graph, so copies
    cost one row each. Null and empty texts have fingerprint 0 and link like
    any other. Rows without an id get the component of their fingerprint.
    """
    scratch = Scratch(docs.sparkSession)
    prints = scratch.save(fingerprints(docs, shingle, id_col, text_col))
    groups = connected_components(close_pairs(prints, distance), scratch)
    firsts = scratch.save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(
        groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint")))
    named = firsts.select("fingerprint", "component").join(
        firsts.groupBy("component").agg(F.min("first").alias("component_id")), "component"
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
