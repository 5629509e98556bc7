"""Language identification by prediction by partial matching.

For each language a tree of byte contexts holds how often each byte followed
each context. A byte costs the code length that the longest known context gives
it; a context that has not seen the byte pays for an escape and asks the next
shorter one. The language that codes the text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.buffers import LETTERS, forget, slices, text_bytes
from gridledger.llm.lookup import Lookup

ORDER = 5  # bytes in the longest group: a context of four and the next byte
PIECE = 1 << 17  # bytes whose code lengths are in memory at once
SAMPLE = 2000  # documents of each language that a model is fitted on, about
NO_LANGUAGE = "und"
_PAD = b" " * (ORDER - 1)
_UNKNOWN_BITS = 8.0


def _folded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts in one array, blanks before each, and where each text begins."""
    data = np.frombuffer(_PAD + _PAD.join(texts).translate(LETTERS), dtype=np.uint8)
    sizes = np.array([len(t) + len(_PAD) for t in texts], dtype=np.int64)
    return data, np.cumsum(sizes) - sizes + len(_PAD)


def _groups(data: np.ndarray) -> list[np.ndarray]:
    """For each order the last bytes up to every place, as one number with the order above them."""
    out, code = [], np.zeros(len(data), dtype=np.uint64)
    for k in range(ORDER):
        code = code.copy()
        code[k:] |= data[: len(data) - k].astype(np.uint64) << np.uint64(8 * k)
        out.append(code)
    return out


@dataclass
class Model:
    """Code lengths in bits, one column for each language."""

    languages: list[str]
    groups: list[np.ndarray]  # by order: known byte groups
    costs: list[np.ndarray]  # what the last byte of each costs
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]  # what an unknown byte pays after each context


def _compile(languages: list[str], column: np.ndarray, order: np.ndarray, group: np.ndarray, count: np.ndarray) -> Model:
    model, below = Model(languages, [], [], [], []), None
    for k in range(1, ORDER + 1):
        own = order == k
        keys, at = np.unique(group[own], return_inverse=True)
        seen = np.zeros((len(keys), len(languages)))
        np.add.at(seen, (at, column[own]), count[own])
        contexts, start = np.unique(keys >> np.uint64(8), return_index=True)
        total, kinds = np.add.reduceat(seen, start), np.add.reduceat((seen > 0).astype(float), start)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
            of = np.searchsorted(contexts, keys >> np.uint64(8))
            cost = -np.log2(seen / (total + kinds)[of])
        shorter = _UNKNOWN_BITS if k == 1 else below[np.searchsorted(model.groups[-1], keys & np.uint64((1 << 8 * (k - 1)) - 1))]
        below = np.where(seen > 0, cost, escape[of] + shorter)
        model.groups.append(keys)
        model.costs.append(below.astype(np.float32))
        model.contexts.append(contexts)
        model.escapes.append(escape.astype(np.float32))
    return model


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> Model:
    """Count byte groups of labelled texts; rows without a text or a language are left out.

    About ``sample`` documents of each language are read, drawn by a hash of
    their text, so the model's size does not depend on the table's.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], [], [], [], [])
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    share = F.element_at(F.create_map(*(F.lit(x) for lang in languages for x in (lang, sample / sizes[lang]))), F.col("lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            texts = text_bytes(batch.column(1))
            for lang in sorted(set(names)):
                data, _ = _folded([t for t, name in zip(texts, names) if name == lang])
                for k, code in enumerate(_groups(data)):
                    keys, counts = np.unique(code[len(_PAD) :], return_counts=True)
                    yield pa.record_batch(
                        [pa.array([lang] * len(keys)), pa.array(np.full(len(keys), k + 1, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts)],
                        names=["lang", "size", "bytes", "n"],
                    )

    counted = rows.where(draw < share).mapInArrow(run, "lang string, size int, bytes long, n long")
    table = counted.groupBy("lang", "size", "bytes").agg(F.sum("n").alias("n")).toArrow()
    column = np.searchsorted(languages, table.column("lang").to_pylist()) if table.num_rows else np.zeros(0, int)
    values = [table.column(c).to_numpy() for c in ("size", "bytes", "n")]
    return _compile(languages, column, values[0], values[1].view(np.uint64), values[2])


def _bits(data: np.ndarray, groups: list[Lookup], contexts: list[Lookup], model: Model) -> np.ndarray:
    """Code length of every byte in every language."""
    codes = _groups(data)
    out = np.zeros((len(data), len(model.languages)), dtype=np.float32)
    left = np.arange(len(data))
    for k in range(ORDER, 0, -1):
        at = groups[k - 1].find(codes[k - 1][left])
        known = at >= 0
        out[left[known]] += model.costs[k - 1][at[known]]
        left = left[~known]
        if not len(left):
            return out
        context = codes[k - 2][np.maximum(left - 1, 0)] if k > 1 else np.zeros(len(left), np.uint64)
        at = contexts[k - 1].find(context)
        out[left[at >= 0]] += model.escapes[k - 1][at[at >= 0]]
    out[left] += _UNKNOWN_BITS
    return out


def _total_bits(texts: list[bytes], groups: list[Lookup], contexts: list[Lookup], model: Model) -> np.ndarray:
    """Code length of every text in every language, added up over pieces that overlap by a context."""
    data, begins = _folded(texts)
    ends = begins + np.array([len(t) for t in texts], dtype=np.int64)
    total = np.zeros((len(texts), len(model.languages)))
    for low in range(0, len(data), PIECE):
        start, high = max(0, low - ORDER), min(len(data), low + PIECE)
        sums = np.zeros((high - low + 1, len(model.languages)))
        np.cumsum(_bits(data[start:high], groups, contexts, model)[low - start :], axis=0, out=sums[1:])
        total += sums[np.clip(ends, low, high) - low] - sums[np.clip(begins, low, high) - low]
    return total


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``bits`` (mean code length of a byte) of every whole text.

    ``score`` is the share of the best language if each had been as likely at
    first. Null texts and texts without any letter get ``und``, score 0 and no
    ``bits``; so does everything if the model has learned no language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget("encoders")
        groups, contexts = ([Lookup(keys) for keys in part] for part in (model.groups, model.contexts))
        for batch in slices(batches):
            texts = text_bytes(batch.column(1))
            worded = np.array([any(map(str.isalpha, t.decode())) if not t[:200].translate(LETTERS).strip().isalpha() else True for t in texts])
            if not model.languages:
                worded[:] = False
                total = np.zeros((len(texts), 1))
            else:
                total = _total_bits(texts, groups, contexts, model)
            best = total.argmin(axis=1)
            score = 1 / np.exp2(total.min(axis=1, keepdims=True) - total).sum(axis=1)
            names = np.array([*model.languages, NO_LANGUAGE], dtype=object)[np.where(worded, best, -1)]
            bits = total.min(axis=1) / np.maximum([len(t) for t in texts], 1)
            yield pa.record_batch(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.where(worded, score, 0.0)), pa.array(bits, mask=~worded)],
                names=["doc_id", "lang_pred", "score", "bits"],
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double, bits double")
