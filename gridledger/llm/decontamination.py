"""Documents that hold benchmark passages, also in other words.

Passages of all documents become TF-IDF vectors over the benchmark's terms. A
randomised singular value decomposition, summed up in Spark over all different
passages, gives the directions in which terms go together. Every passage is a
candidate for the items close to it by the cosine there, and also
for those of whose weight it covers half, as surrounding text can hide an item
from the cosine. Both are compared word by word: by their longest common
subsequence, and by whether the item's answer is there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.buffers import LETTERS, Words, forget, joined, slices, span_hashes, text_bytes
from gridledger.llm.lookup import Lookup
from gridledger.llm.scratch import Scratch

STRIDE = 64  # a passage has two strides; longer items are searched in parts of one
RANK = 64  # latent dimensions
COMMON = 0.01  # share of a block's passages from which on a term's weights are multiplied as a full column
CLOSE = 0.5  # least latent cosine of a candidate
ITEMS = 5_000  # items searched at once; more are taken in blocks
SHORTEST = 8  # words; chance repeats parts of shorter items, so these must be there word for word
SHARED, SUBSEQUENCE, ANSWER = 0.5, 0.6, 0.5
CELLS = 1 << 21  # pairs of passage and item that are added up at once

# Calculations differ by their signs; scripts without spaces between words are read letter by letter.
_ALONE = re.compile("([-+*/=<>^%\u00d7\u00f7\u2212\u0e00-\u109f\u1780-\u17ff\u1950-\u1aaf\u2e80-\u2fff\u3040-\u9fff\ua980-\ua9df\uf900-\ufaff\U00020000-\U0003ffff])")
_MARKS = re.compile("[\u00a0\u00a1\u00ab\u00bb\u00bf\u2000-\u206f\u3000-\u303f\uff01-\uff0f\uff1a-\uff20]")
_POINT = re.compile("(?<=[0-9])[.,](?=[0-9])")
_EXACT = bytes(b if b >= 128 or chr(b).isalnum() or chr(b) in "-+*/=<>^%" else 32 for b in range(256))


@dataclass
class Items:
    """Parts of benchmark items as numbers of their terms."""

    ids: np.ndarray
    terms: np.ndarray  # hashes, sorted
    words: list[np.ndarray]
    answers: list[np.ndarray]  # terms of the last sentence


def _items(rows: list) -> Items:
    ids, words, answers = [], [], []
    for item_id, text in rows:
        raw = (text or "").encode()
        hashes = Words(*joined([raw.translate(LETTERS)])).hashes()
        if len(hashes) < SHORTEST or item_id is None:
            continue
        last = max(raw.rstrip(b" .!?\n").rfind(mark) for mark in (b". ", b".\n", b"? ", b"! ", b"\n"))
        answer = Words(*joined([raw[last + 1 :].translate(LETTERS)])).hashes()
        for part in np.array_split(hashes, -(-len(hashes) // STRIDE)):
            ids.append(item_id)
            words.append(part)
            own = np.intersect1d(part, answer)
            answers.append(own if len(own) else np.unique(part))
    terms = np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64)
    return Items(np.array(ids), terms, *([np.searchsorted(terms, x) for x in part] for part in (words, answers)))


class _Passages:
    """The benchmark's terms in all passages of a batch."""

    def __init__(self, texts: list[bytes], lookup: Lookup):
        words = Words(*joined([t.translate(LETTERS) for t in texts]))
        self.hashes = words.hashes()
        self.first, self.term = words.first, lookup.find(self.hashes)
        strides = -(-np.diff(words.first) // STRIDE)
        self.begin = np.cumsum(strides) - strides  # first passage of each text
        self.count = int(strides.sum())
        at = np.flatnonzero(self.term >= 0)
        text = np.searchsorted(words.first, at, side="right") - 1
        inside = (at - words.first[text]) // STRIDE
        passage = self.begin[text] + inside
        earlier = inside > 0
        n = max(1, len(lookup.keys))
        key = np.concatenate([passage, passage[earlier] - 1]) * n + np.concatenate([self.term[at], self.term[at[earlier]]])
        key, self.times = np.unique(key, return_counts=True)
        #: passage and term of every entry of the matrix, by passage
        self.row, self.column = np.divmod(key, n)

    def bounds(self, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text of each passage, its first word and the end of its words."""
        text = np.searchsorted(self.begin, passage, side="right") - 1
        start = self.first[text] + (passage - self.begin[text]) * STRIDE
        return text, start, np.minimum(start + 2 * STRIDE, self.first[text + 1])


def _weighted(row: np.ndarray, column: np.ndarray, times: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row starts, columns and normalised TF-IDF of the passages that have terms, and which these are."""
    passages, start, of = np.unique(row, return_index=True, return_inverse=True)
    value = (1 + np.log(times)) * idf[column]
    value /= np.sqrt(np.bincount(of, value**2))[of]
    return start, column, value.astype(np.float32), passages


def _different_passages(texts: DataFrame, items: Items) -> DataFrame:
    """``terms`` of every passage, once for all copies: number of the term and how often it occurs, packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(items.terms)
        for batch in slices(batches):
            found = _Passages(text_bytes(batch.column(1)), lookup)
            _, start, end = found.bounds(np.arange(found.count))
            packed = (found.column * (2 * STRIDE) + found.times - 1).astype(np.uint32)
            ends = 4 * np.searchsorted(found.row, np.arange(found.count + 1))
            terms = pa.Array.from_buffers(pa.binary(), found.count, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(packed)])
            key, at = np.unique(span_hashes(found.hashes, start, end), return_index=True)
            yield pa.record_batch([pa.array(key.view(np.int64)), terms.take(pa.array(at))], names=["passage", "terms"])

    return texts.mapInArrow(run, "passage long, terms binary").groupBy("passage").agg(F.first("terms").alias("terms")).select("terms")


def _entries(terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage, term and count of the entries that ``_different_passages`` has packed."""
    packed = np.frombuffer(b"".join(terms.to_pylist()), dtype=np.uint32).astype(np.int64)
    row = np.repeat(np.arange(len(terms)), pa.compute.binary_length(terms).to_numpy() // 4)
    return row, packed // (2 * STRIDE), packed % (2 * STRIDE) + 1


def _frequencies(passages: DataFrame, n: int) -> tuple[np.ndarray, int]:
    """In how many passages each of ``n`` terms occurs, and the number of all passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n + 1, dtype=np.int64)
        for batch in batches:
            total += np.append(np.bincount(_entries(batch.column(0))[1], minlength=n), batch.num_rows)
        yield pa.record_batch([pa.array(np.arange(n + 1)), pa.array(total)], names=["term", "n"])

    out = np.zeros(n + 1, dtype=np.int64)
    for row in passages.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out[:-1], int(out[-1])


def _add(start: np.ndarray, column: np.ndarray, value: np.ndarray, probe: np.ndarray, into: np.ndarray) -> None:
    """Add Y'Y and Y'A to ``into``, where A has the given rows and Y = A x ``probe``."""
    if not len(start):
        return
    rank, rows = probe.shape[1], len(start)
    row = np.repeat(np.arange(rows), np.diff(np.append(start, len(column))))
    # Few terms make most entries: these are full columns, the others stay sparse.
    often = np.bincount(column, minlength=len(probe)) > COMMON * rows
    common, full = np.flatnonzero(often), often[column]
    dense = np.zeros((rows, len(common)), dtype=np.float32)
    dense[row[full], np.searchsorted(common, column[full])] = value[full]
    y = dense @ probe[common]
    row, column, value = row[~full], column[~full], value[~full, None]
    if len(row):
        some, at = np.unique(row, return_index=True)
        y[some] += np.add.reduceat(probe[column] * value, at)
        order = np.argsort(column, kind="stable")
        terms, at = np.unique(column[order], return_index=True)
        into[:, rank + terms] += np.add.reduceat(y[row[order]] * value[order], at).T
    into[:, :rank] += y.T @ y
    into[:, rank + common] += y.T @ dense


def _latent(passages: DataFrame, idf: np.ndarray, own: tuple) -> np.ndarray:
    """Right singular vectors (terms x rank) of the passages' TF-IDF matrix.

    The items join it as further rows that weigh as much as all passages
    together, so their terms have their place among the leading directions.
    """
    n = len(idf)
    rank = min(RANK, n)
    probe = np.random.default_rng(11).standard_normal((n, rank)).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank, rank + n))
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                _add(*_weighted(*_entries(batch.column(0).slice(at, 1_000)), idf)[:3], probe, total)
        rows = [row.astype(np.float32).tobytes() for row in total]
        yield pa.record_batch([pa.array(np.arange(rank)), pa.array(rows, pa.binary())], names=["row", "part"])

    def add_up(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(rank + n)
        for batch in batches:
            for part in batch.column("part").to_pylist():
                total += np.frombuffer(part, dtype=np.float32)
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int64()), pa.array([total.tobytes()], pa.binary())], names=["row", "part"])

    sums = np.zeros((rank, rank + n))
    for row in passages.mapInArrow(run, "row long, part binary").groupBy("row").applyInArrow(add_up, "row long, part binary").collect():
        sums[row["row"]] = np.frombuffer(row["part"])
    ours = np.zeros_like(sums)
    _add(*own, probe, ours)
    sums += ours * max(1.0, np.trace(sums[:, :rank]) / max(np.trace(ours[:, :rank]), 1e-9))
    power, base = np.linalg.eigh(sums[:, :rank])
    good = power > power[-1] * 1e-9
    return np.linalg.svd((base[:, good] / np.sqrt(power[good])).T @ sums[:, rank:], full_matrices=False)[2].T.astype(np.float32)


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, one bit for each member of ``a``."""
    places: dict = {}
    for k, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << k
    row = full = (1 << len(a)) - 1
    for x in b:
        if x in places:
            match = row & places[x]
            row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def _unit(start: np.ndarray, column: np.ndarray, value: np.ndarray, latent: np.ndarray) -> np.ndarray:
    rows = np.add.reduceat(latent[column] * value[:, None], start) if len(start) else np.zeros((0, latent.shape[1]), np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _unit_passages(found: _Passages, idf: np.ndarray, latent: np.ndarray) -> np.ndarray:
    """Every passage in the latent space, with length 1, or 0 without terms."""
    out = np.zeros((found.count, latent.shape[1]), np.float32)
    for low in range(0, found.count, 500):
        part = slice(*np.searchsorted(found.row, (low, low + 500)))
        start, column, value, used = _weighted(found.row[part], found.column[part], found.times[part], idf)
        out[used] = _unit(start, column, value, latent)
    return out


def _close(passages: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of passage and item whose latent cosine is at least ``CLOSE``."""
    step = max(1, CELLS // len(directions))
    found = [np.argwhere(passages[low : low + step] @ directions.T >= CLOSE) + (low, 0) for low in range(0, len(passages), step)]
    return tuple(np.concatenate([np.zeros((0, 2), np.int64), *found]).T)


def _either(a: tuple, b: tuple, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that are in one of two lists or both, by passage; items are below ``n``."""
    return np.divmod(np.union1d(a[0] * n + a[1], b[0] * n + b[1]), n)


class _Coverage:
    """Finds the items whose terms a passage holds by at least the share ``SHARED`` of their weight."""

    def __init__(self, sets: list[np.ndarray], idf: np.ndarray):
        item, term = np.repeat(np.arange(len(sets)), [len(t) for t in sets]), np.concatenate(sets)
        order = np.argsort(term, kind="stable")
        self.items, self.idf = item[order], idf
        self.begin = np.searchsorted(term[order], np.arange(len(idf) + 1))
        self.least = SHARED * np.bincount(item, idf[term]) * (1 - 1e-9)

    def pairs(self, found: _Passages) -> tuple[np.ndarray, np.ndarray]:
        """Passages and items, by passage."""
        n, out = len(self.least), [np.zeros((2, 0), np.int64)]
        step = max(1, CELLS // n)
        for low in range(0, found.count, step):
            a, b = np.searchsorted(found.row, (low, low + step))
            row, column = found.row[a:b] - low, found.column[a:b]
            times = self.begin[column + 1] - self.begin[column]
            ends = np.cumsum(times)
            at = np.arange(times.sum()) + np.repeat(self.begin[column] - ends + times, times)
            held = np.bincount(np.repeat(row * n, times) + self.items[at], np.repeat(self.idf[column], times), minlength=n)
            passage, item = np.divmod(np.flatnonzero(held >= np.resize(self.least, len(held))), n)
            out.append(np.stack([passage + low, item]))
        return tuple(np.concatenate(out, axis=1))


def _search(texts: DataFrame, rows: list) -> DataFrame | None:
    items = _items(rows)
    if not len(items.ids):
        return None
    scratch = Scratch(texts.sparkSession)
    different = scratch.save(_different_passages(texts, items))
    frequency, passages = _frequencies(different, len(items.terms))
    idf = np.log1p((passages + 1) / (frequency + 1))  # above zero, so wide spread never hides an item
    sets = [np.unique(w, return_counts=True) for w in items.words]
    value = [(1 + np.log(times)) * idf[terms] for terms, times in sets]
    sizes = np.array([len(v) for v in value])
    own = (np.cumsum(sizes) - sizes, np.concatenate([t for t, _ in sets]), np.concatenate([v / np.linalg.norm(v) for v in value]).astype(np.float32))
    latent = _latent(different, idf, own)
    scratch.drop(different)
    directions, coverage = _unit(*own, latent), _Coverage([t for t, _ in sets], idf)

    def matches(region: np.ndarray, k: int) -> float | None:
        """Share of the item's words in the common subsequence, if it and the answer's share suffice."""
        answer = items.answers[k]
        weight = idf[answer]
        if weight[np.isin(answer, region)].sum() < ANSWER * weight.sum():
            return None
        share = common_subsequence(items.words[k].tolist(), region.tolist()) / len(items.words[k])
        return share if share >= SUBSEQUENCE else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget("encoders")
        lookup = Lookup(items.terms)
        for batch in slices(batches):
            found = _Passages(text_bytes(batch.column(1)), lookup)
            near = _unit_passages(found, idf, latent)
            passage, item = _either(coverage.pairs(found), _close(near, directions), len(directions))
            shares = [matches(found.term[a:b], k) for a, b, k in zip(*found.bounds(passage)[1:], item)]
            held = np.array([share is not None for share in shares], dtype=bool)
            passage, item = passage[held], item[held]
            cosine = (near[passage] * directions[item]).sum(axis=1)
            yield pa.record_batch(
                [batch.column(0).take(pa.array(found.bounds(passage)[0])), pa.array(items.ids[item]), pa.array(cosine.astype(float)), pa.array([x for x in shares if x is not None], pa.float64())],
                names=["doc_id", "item_id", "cosine", "subsequence"],
            )

    return texts.mapInArrow(run, "doc_id long, item_id long, cosine double, subsequence double")


def _spelt(texts: list[str | None]) -> Words:
    """Words with their digits, and signs of calculation."""
    plain = (_ALONE.sub(r" \1 ", _MARKS.sub(" ", _POINT.sub("\u00b7", (t or "").lower()))) for t in texts)
    return Words(*joined([t.encode().translate(_EXACT) for t in plain]))


def _verbatim(texts: DataFrame, rows: list) -> DataFrame | None:
    """Pairs with the items of fewer than ``SHORTEST`` words, where a text has all their words in a row."""
    lengths = np.diff(Words(*joined([text.encode().translate(LETTERS) for _, text in rows])).first)
    short = [row for row, n in zip(rows, lengths) if n < SHORTEST]
    words = _spelt([text for _, text in short])
    sizes, hashes = np.diff(words.first), words.hashes()
    used = np.flatnonzero(sizes)
    if not len(used):
        return None
    first, sizes = words.first[used], sizes[used]
    keys, of = np.unique(span_hashes(hashes, first, first + sizes), return_inverse=True)
    ids = np.array([short[k][0] for k in used])[np.argsort(of, kind="stable")]
    begin = np.searchsorted(np.sort(of), np.arange(len(keys) + 1))
    openings, sizes = np.unique(hashes[first]), np.unique(sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening, whole = Lookup(openings), Lookup(keys)
        for batch in slices(batches):
            words = _spelt(batch.column(1).to_pylist())
            hashes = words.hashes()
            start = np.flatnonzero(opening.find(hashes) >= 0)
            text = np.searchsorted(words.first, start, side="right") - 1
            pairs = [np.zeros((2, 0), np.int64)]
            for n in sizes:
                inside = start + n <= words.first[text + 1]
                key = whole.find(span_hashes(hashes, start[inside], start[inside] + n))
                pairs.append(np.stack([text[inside], key])[:, key >= 0])
            text, key = np.unique(np.concatenate(pairs, axis=1), axis=1)
            times = begin[key + 1] - begin[key]
            at = np.arange(times.sum()) + np.repeat(begin[key] - np.cumsum(times) + times, times)
            same = pa.array(np.ones(len(at)))
            yield pa.record_batch([batch.column(0).take(pa.array(np.repeat(text, times))), pa.array(ids[at]), same, same], names=["doc_id", "item_id", "cosine", "subsequence"])

    return texts.mapInArrow(run, "doc_id long, item_id long, cosine double, subsequence double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs of document and benchmark item (``item_id``, ``text``) that it holds, also reworded.

    Columns ``doc_id``, ``item_id``, ``cosine`` and ``subsequence`` (share of the
    item's words found in order), the best of all passages. Clean documents do
    not appear. Items of fewer than 8 words count only where all their words,
    digits and signs of calculation follow each other. Null texts hold nothing;
    null items are not searched for; rows without an id are searched and listed
    under null.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    queries = benchmark.select(F.col("item_id").cast("long"), "text")
    blocks = max(1, -(-queries.count() // ITEMS))
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        rows = sorted({tuple(r) for r in rows if r["text"] is not None and r["item_id"] is not None})
        for part in (_search(texts, rows), _verbatim(texts, rows)):
            found = part if found is None else found if part is None else found.union(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, cosine double, subsequence double")
    return found.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("subsequence").alias("subsequence"))
