"""Judges addresses by a list of hosts and paths, through a cascade of Bloom filters.

A Bloom filter never misses a listed key, but takes some others for listed.
Here the keys of all addresses in the table are known. So the first filter
holds the listed keys, the second those of the table's other keys that pass the
first by mistake, the third the listed keys that pass the second by mistake,
and so on, until a filter makes no mistake. The first filter that a key fails
then tells exactly whether it is listed, and no address has to be joined with
the list. A second cascade over the listed keys tells which of them let pass.

A key is a host or the end of one, with the beginning of a path.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.buffers import mix
from gridledger.llm.scratch import Scratch

#: Bits of all filters of a cascade, which every task holds: 1 GB. A list of 300 million rules takes about that.
MOST_BITS = 1 << 33
#: Share of the other keys that may pass a filter after the first.
PASS = 0.5
KEY = "a long, b long"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def _key(host: Column, path: Column) -> Column:
    """128 bits that stand for a host and a path."""
    return F.struct(F.xxhash64(host, path).alias("a"), F.xxhash64(F.lit(1), path, host).alias("b"))


class Cascade:
    """Filters as arrays of bits, in the order in which keys meet them."""

    def __init__(self):
        self.filters: list[tuple[np.ndarray, int]] = []

    @staticmethod
    def places(a: np.ndarray, b: np.ndarray, level: int, bits: int, hashes: int) -> np.ndarray:
        """The bits of each key in the filter of a level, one row for each hash."""
        first = mix(a.view(np.uint64) + np.uint64(level))
        step = mix(b.view(np.uint64) ^ np.uint64(level)) | np.uint64(1)
        return (first + np.arange(hashes, dtype=np.uint64)[:, None] * step) % np.uint64(bits)

    def passes(self, a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
        words, hashes = self.filters[level]
        at = self.places(a, b, level, 64 * len(words), hashes)
        return (words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=0)

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether keys of the universe are members."""
        member, left = np.zeros(len(a), dtype=bool), np.arange(len(a))
        for level in range(len(self.filters)):
            left = left[self.passes(a[left], b[left], level)]
            # Filters of members and of others take turns.
            member[left] = level % 2 == 0
            if not len(left):
                break
        return member


def _passing(keys: DataFrame, cascade: Cascade, level: int) -> DataFrame:
    """Those of ``keys`` that pass the filter of a level."""
    filters = keys.sparkSession.sparkContext.broadcast(cascade)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(k).to_numpy() for k in (0, 1))
            yield batch.filter(pa.array(filters.value.passes(a, b, level)))

    return keys.mapInArrow(run, KEY)


def _add_filter(cascade: Cascade, keys: DataFrame, count: int, share: float) -> None:
    """Add a filter of ``count`` different keys that about ``share`` of all others pass."""
    level, hashes = len(cascade.filters), max(1, round(-math.log2(share)))
    words = max(1, math.ceil(count * hashes / math.log(2) / 64))
    if 64 * (words + sum(len(w) for w, _ in cascade.filters)) > MOST_BITS:
        raise ValueError("the list has too many rules for filters in memory; judge by parts of it")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(k).to_numpy() for k in (0, 1))
            at = Cascade.places(a, b, level, 64 * words, hashes).ravel()
            bit = np.uint64(1) << (at & np.uint64(63))
            yield pa.record_batch([pa.array((at >> np.uint64(6)).view(np.int64)), pa.array(bit.view(np.int64))], names=["word", "bits"])

    table = np.zeros(words, dtype=np.uint64)
    found = keys.mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    cascade.filters.append((table, hashes))


def build(members: DataFrame, others: DataFrame, most_others: int, scratch: Scratch) -> Cascade:
    """Filters that tell ``members`` from ``others`` (columns ``a``, ``b``) without error.

    ``members`` are distinct. ``others`` may repeat keys and hold members, which
    are left out; ``most_others`` bounds their number.
    """
    cascade, own = Cascade(), members.count()
    if not own:
        return cascade
    _add_filter(cascade, members, own, min(PASS, own / max(1, most_others)))
    wrong = scratch.save(_passing(others, cascade, 0).distinct().join(members, ["a", "b"], "left_anti"))
    sides = [wrong, members]
    while count := sides[0].count():
        _add_filter(cascade, sides[0], count, PASS)
        sides = [scratch.save(_passing(sides[1], cascade, len(cascade.filters) - 1)), sides[0]]
    return cascade


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages, in place of columns of these names.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule
    fits its host and all below it if the address's path begins with the rule's.
    The longest rule that fits decides, and of rules as long the one with the
    longer host; ``rule`` is its host and path. A rule listed both ways blocks.
    Rules with a null are left out. Addresses that no rule fits, null ones
    among them, get the verdict ``default`` and no rule.
    """
    scratch = Scratch(pages.sparkSession)
    listed = scratch.save(
        rules.where("host is not null and path is not null")
        .groupBy("host", "path")
        .agg(F.max(F.col("verdict") == "block").alias("blocks"))
        .select(_key(F.col("host"), F.col("path")).alias("key"), "blocks", F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"))
    )
    # Only ends of hosts and beginnings of paths as long as some rule's can be listed.
    shapes = [tuple(row) for row in listed.select("labels", "chars").distinct().collect()]
    host, path = host_and_path(F.col(url_col))
    rows = pages.withColumns({"host": host, "path": path, "rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    if not shapes:
        return rows

    def candidate(labels: int, chars: int) -> Column:
        end, start = F.substring_index("host", ".", -labels), F.substring("path", 1, chars)
        fits = (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= chars)
        key = _key(end, start)
        return F.when(
            fits,
            F.struct((F.length(end) + chars).alias("length"), F.length(end).alias("host"), F.concat(end, start).alias("rule"), key["a"].alias("a"), key["b"].alias("b")),
        )

    candidates = F.sort_array(F.array_compact(F.array(*[candidate(*shape) for shape in shapes])), asc=False)
    keys = rows.select(F.explode(candidates).alias("c")).select("c.a", "c.b")
    own = listed.select("key.a", "key.b")
    known = build(own, keys, pages.count() * len(shapes), scratch)
    blocked = listed.where("blocks").select("key.a", "key.b")
    blocking = build(blocked, own, own.count(), scratch)
    filters = pages.sparkSession.sparkContext.broadcast((known, blocking))

    @F.arrow_udf("struct<at:int,blocks:boolean>")
    def decide(a: pa.Array, b: pa.Array) -> pa.Array:
        listed, blocking = filters.value
        sizes, first, second = a.value_lengths().to_numpy(), a.flatten().to_numpy(), b.flatten().to_numpy()
        hits = np.flatnonzero(listed.holds(first, second))
        page, one = np.unique(np.repeat(np.arange(len(sizes)), sizes)[hits], return_index=True)
        hits, at, blocks = hits[one], np.full(len(sizes), -1), np.zeros(len(sizes), dtype=bool)
        at[page] = hits - (np.cumsum(sizes) - sizes)[page]
        blocks[page] = blocking.holds(first[hits], second[hits])
        return pa.StructArray.from_arrays([pa.array(at, pa.int32()), pa.array(blocks)], ["at", "blocks"])

    found = decide(candidates["a"], candidates["b"])
    judged = rows.withColumn("rule", F.struct(candidates["rule"].alias("rules"), found.alias("found")))
    ruled = F.col("rule.found.at") >= 0
    verdict = F.when(F.col("rule.found.blocks"), F.lit("block")).otherwise(F.lit("allow"))
    return judged.withColumns(
        {"verdict": F.when(ruled, verdict).otherwise(F.lit(default)), "rule": F.when(ruled, F.get("rule.rules", F.col("rule.found.at")))}
    )
