"""Removal of word sequences that an earlier document already has.

A window is a fixed number of consecutive words. Rabin-Karp hashes of all
windows are compared through Spark; covered words merge into maximal intervals.

Comparing every window of a corpus would shuffle a row for each word. Most
windows are unique, and that shows cheaply: each window has an anchor, the
least hash among its short word groups. Equal windows have equal anchors, and
neighbouring windows mostly share theirs, so a fifth as many anchors are
counted first. Only windows whose anchor occurs in two documents can repeat;
all of these are then counted by their own hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.buffers import Words, joined, slices, text_bytes, window_hashes
from gridledger.llm.scratch import Scratch

ANCHOR_WORDS = 4
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _windows(batch: pa.RecordBatch, window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, window hashes, window anchors, and the text of each window (-1: it crosses texts)."""
    words = Words(*joined(text_bytes(batch.column(1))))
    hashes = words.hashes()
    whole = window_hashes(hashes, window)
    size = min(ANCHOR_WORDS, window)
    least, reach, groups = window_hashes(hashes, size), 1, window - size + 1
    while reach < groups:  # the minimum over a run of groups, doubling its length
        step = min(reach, groups - reach)
        least, reach = np.minimum(least[: len(least) - step], least[step:]), reach + step
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    own = text[: len(whole)].copy()
    own[own != text[window - 1 :]] = -1
    return words, whole, least, own


def _rows(ids: pa.Array, text: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """A row for each value that a text has, however often it has it."""
    _, once = np.unique(values + text.astype(np.uint64) * _SPREAD, return_index=True)
    text, values = text[once], values[once]
    return pa.record_batch([ids.take(pa.array(text)), pa.array(values.view(np.int64))], names=["doc_id", "hash"])


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, _, anchor, text = _windows(batch, window)
            new = text >= 0
            new[1:] &= (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            yield _rows(batch.column(0), text[new], anchor[new])

    return run


def _listed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of all entries of the list column."""
    lists = batch.column(2)
    sizes = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def _among(text: np.ndarray, values: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Which windows have their value in the list beside their own text."""
    owner, listed = _listed(batch)
    return (text >= 0) & np.isin(values + text.astype(np.uint64) * _SPREAD, listed + owner.astype(np.uint64) * _SPREAD)


def _repeatable(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, whole, anchor, text = _windows(batch, window)
            may = _among(text, anchor, batch)
            yield _rows(batch.column(0), text[may], whole[may])

    return run


def _shared(rows: DataFrame, scratch: Scratch, later: bool) -> DataFrame:
    """For each document the hashes that others have too; with ``later``, only those that a smaller id has."""
    ends = rows.groupBy("hash").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
    # Stored first, so that the join deals out both sides itself and can split a hash that very many documents have.
    repeated = scratch.save(ends.where("_first < _last"))
    kept = rows.join(repeated, "hash")
    if later:
        kept = kept.where("doc_id > _first")
    found = scratch.save(kept.groupBy("doc_id").agg(F.collect_set("hash").alias("hashes")))
    scratch.drop(repeated)
    return found


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = text_bytes(batch.column(1))
            words, whole, _, text = _windows(batch, window)
            starts = np.flatnonzero(_among(text, whole, batch))
            depth = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(depth, starts, 1)
            np.add.at(depth, starts + window, -1)
            covered = np.cumsum(depth[:-1]) > 0
            out = []
            for k, (doc_id, raw) in enumerate(zip(batch.column(0).to_pylist(), texts)):
                own = covered[words.first[k] : words.first[k + 1]]
                found = raw.split()
                edges = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])).view(np.int8)))
                spans = edges.reshape(-1, 2).tolist()
                kept = b" ".join([w for w, gone in zip(found, own.tolist()) if not gone] if spans else found)
                new = None if not batch.column(1)[k].is_valid else (kept if spans else raw).decode()
                out.append((doc_id, new, len(found), int(own.sum()), [{"start": a, "end": b} for a, b in spans], hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), _TYPES)]
            yield pa.record_batch([*columns, *batch.columns[3:]], names=[*_NAMES, *batch.schema.names[3:]])

    return run


_NAMES = ["doc_id", "text", "n_words", "n_removed", "removed", "kept_sha256"]
_TYPES = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.string()]
_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept_sha256 string"


def remove_repeats(
    docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Cut every word covered by a window that also starts in a document with a smaller id.

    One row per input row: ``doc_id``, ``text`` (unchanged if nothing goes, else
    the kept words joined by one space), ``n_words``, ``n_removed``, ``removed``
    (maximal word intervals, end exclusive) and ``kept_sha256`` of the kept words
    joined by one space. All windows are judged on the input texts. A null text
    stays null and has no words. Texts of one repeated id count as one document;
    rows without an id lose nothing and take nothing from others. Different
    windows are taken for equal if their 64-bit hashes agree. Columns named in
    ``carry`` come along in the struct ``carried``.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pairs = "doc_id long, hash long"
    known = texts.where("doc_id is not null")
    anchors = scratch.save(known.mapInArrow(_anchors(window), pairs))
    wanted = _shared(anchors, scratch, later=False)
    scratch.drop(anchors)
    windows = scratch.save(known.join(wanted, "doc_id").mapInArrow(_repeatable(window), pairs))
    repeated = _shared(windows, scratch, later=True)
    scratch.drop(wanted, windows)
    if not carry:
        return texts.join(repeated, "doc_id", "left").mapInArrow(_cut(window), _SCHEMA)
    rest = F.struct(*carry).alias("carried")
    whole = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), rest)
    kind = whole.schema["carried"].dataType.simpleString()
    joined_rows = whole.join(repeated, "doc_id", "left").select("doc_id", "text", "hashes", "carried")
    return joined_rows.mapInArrow(_cut(window), f"{_SCHEMA}, carried {kind}")
