"""Toxicity by two Kneser-Ney models, one of toxic and one of ordinary texts.

A word is predicted in two ways. From the word before it: pairs of words are
counted in both classes, and what discounting takes from them (a whole count) goes to a
distribution that the classes share, the number of different words that each word
follows. And from its own letters: a path leads over its first letters to the
whole word, so a rare word, or one never seen, is judged by the words that begin
like it; there the shared distribution is the number of different words that run
through a step. A text's evidence is the difference of its log-likelihoods in both
classes for each word, turned into a probability by a logistic curve.

The model is a table that grows with the labelled texts. Its most frequent entries
go to every task; rarer ones are joined to the texts that may hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.buffers import LETTERS, Words, joined, slices, text_bytes
from gridledger.llm.lookup import Lookup
from gridledger.llm.scratch import Scratch

STEPS = (3, 5, 7)  # bytes of a word's beginnings; the whole word is the last step
COMMON = 1_000_000  # entries at most that every task holds, the most frequent; the others are joined
CALIBRATION = 20_000  # labelled texts that the logistic curve is fitted on, about
MARKED = 1.5  # evidence beyond the median from which a word counts as marked
FILTER_BITS = 25  # the filter of rarer entries has two to this power bits, at any size of the model
_LAST = len(STEPS)
# The lowest three bits of an entry's key: its step, or one of these.
_PAIR, _AFTER = _LAST + 1, _LAST + 2
_CLASSES = ("toxic", "ordinary")


@dataclass
class Model:
    keys: np.ndarray  # of the common entries
    values: np.ndarray  # toxic minus ordinary log-likelihood that each stands for
    root: float  # that of a word whose first letters are new
    rare: DataFrame | None = None  # all other entries: key, value
    filter: np.ndarray = field(default_factory=lambda: np.zeros(1 << (FILTER_BITS - 6), np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))


def _letters(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return joined([t.translate(LETTERS) for t in texts])


def _keys(words: Words, step: int) -> np.ndarray:
    found = words.hashes(None if step == _LAST else STEPS[step])
    return found * np.uint64(8) + np.uint64(step)


def _before(words: Words, hashes: np.ndarray) -> np.ndarray:
    """The hash of the word before each word, zero at the start of a text."""
    before = np.concatenate((np.zeros(1, np.uint64), hashes))[: len(hashes)]
    starts = words.first[:-1]
    before[starts[starts < len(hashes)]] = 0
    return before


def _short(words: Words) -> np.ndarray:
    """Hashes of 48 bits, which keep the table of pairs small."""
    return words.hashes() >> np.uint64(16)


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (before << np.uint64(16)) ^ (word << np.uint64(3)) | np.uint64(_PAIR)


def _after(before: np.ndarray) -> np.ndarray:
    return (before << np.uint64(16)) | np.uint64(_AFTER)


def _pair_key() -> Column:
    """What ``_pair`` makes of the columns ``before`` and ``word``."""
    return F.shiftleft("before", 16).bitwiseXOR(F.shiftleft("word", 3)).bitwiseOR(F.lit(_PAIR))


def _after_key() -> Column:
    return F.shiftleft("before", 16).bitwiseOR(F.lit(_AFTER))


def _counts(rows: DataFrame, names: list[str], columns_of) -> DataFrame:
    """Toxic and ordinary counts of what ``columns_of`` lists for each word: a key, and columns named ``names``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(*_letters(text_bytes(batch.column(1))))
            toxic = np.repeat(batch.column(0).to_numpy(zero_copy_only=False) == 1, np.diff(words.first))
            key, columns = columns_of(words)
            _, at, of = np.unique(key, return_index=True, return_inverse=True)
            counts = [np.bincount(of[kind], minlength=len(at)) for kind in (toxic, ~toxic)]
            yield pa.record_batch([*(pa.array(c[at].view(np.int64)) for c in columns), *map(pa.array, counts)], names=[*names, *_CLASSES])

    fields = ", ".join(f"{n} long" for n in (*names, *_CLASSES))
    return rows.select("label", "text").mapInArrow(run, fields).groupBy(*names).agg(*(F.sum(k).alias(k) for k in _CLASSES))


def _path(words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
    path = [_keys(words, step) for step in range(_LAST + 1)]
    return path[-1], path


def _neighbours(words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
    hashes = _short(words)
    before = _before(words, hashes)
    return _pair(before, hashes), [before, hashes]


def _log_share(own: Column, kinds: Column, total: Column, shared: Column) -> Column:
    """Log of a discounted share, with what discounting took given out by ``shared``."""
    return F.log(F.when(total > 0, F.try_divide(own + kinds * shared, total)).otherwise(shared))


def _spelling(words: DataFrame, weight: float, scratch: Scratch) -> tuple[DataFrame | None, float]:
    """Entries of all path steps, and the evidence of a word that leaves the path at once.

    ``words``, a table of ``scratch`` that is dropped on the way, has the keys of each
    word's steps and its counts; ordinary ones are multiplied by ``weight``. Entries
    add up: an entry's value is what changes in a word's evidence once that step is known.
    """
    steps = F.array(*(F.struct(F.col(f"k{k}").alias("key"), (F.col(f"k{k - 1}") if k else F.lit(0)).alias("parent")) for k in range(_LAST + 1)))
    nodes = scratch.save(
        words.select("toxic", (F.col("ordinary") * weight).alias("ordinary"), F.explode(steps).alias("x"))
        .groupBy("x.key", "x.parent")
        .agg(*(F.sum(k).alias(k) for k in _CLASSES), F.count("*").alias("words"))
    )
    scratch.drop(words)
    taken = {k: F.least(F.col(k), F.lit(1.0)) for k in _CLASSES}
    below = nodes.groupBy("parent").agg(
        F.sum("words").alias("all_words"),
        *(F.sum(k).alias(f"all_{k}") for k in _CLASSES),
        *(F.sum(taken[k]).alias(f"taken_{k}") for k in _CLASSES),
    )
    left = [F.when(F.col(f"all_{k}") > 0, F.try_divide(f"taken_{k}", f"all_{k}")).otherwise(1.0) for k in _CLASSES]
    below = below.withColumn("leaving", F.log(left[0] / left[1]))
    root = below.where("parent = 0").select("leaving").first()
    if root is None:
        return None, 0.0
    shared = F.col("words") / F.col("all_words")
    logs = [_log_share(F.col(k) - taken[k], F.col(f"taken_{k}"), F.col(f"all_{k}"), shared) for k in _CLASSES]
    # A step that keeps no count in either class changes nothing, nor does any after it.
    strong = nodes.where((F.col("toxic") > 1) | (F.col("ordinary") > 1))
    own = strong.join(below, "parent").select("key", (F.col("toxic") + F.col("ordinary")).alias("n"), (logs[0] - logs[1] - F.col("leaving")).alias("change"))
    further = below.select(F.col("parent").alias("key"), "leaving")
    return own.join(further, "key", "left").select("key", "n", (F.col("change") + F.coalesce("leaving", F.lit(0.0))).alias("value")), root["leaving"]


def _history(pairs: DataFrame) -> DataFrame:
    """Entries of word pairs, and of what follows a word in no known pair.

    A pair that keeps no count in either class after discounting has the evidence
    of an unknown one, and a word whose pairs are all like that gives none.
    """
    kept = {k: F.greatest(F.col(k) - 1, F.lit(0.0)) for k in _CLASSES}
    after = pairs.groupBy("before").agg(
        *(F.sum(k).alias(f"all_{k}") for k in _CLASSES), *(F.sum(F.least(F.col(k), F.lit(1.0))).alias(f"taken_{k}") for k in _CLASSES)
    )
    left = [F.when(F.col(f"all_{k}") > 0, F.log(F.try_divide(f"taken_{k}", f"all_{k}"))).otherwise(0.0) for k in _CLASSES]
    leaving = after.select(
        _after_key().alias("key"), (F.col("all_toxic") + F.col("all_ordinary")).alias("n"), (left[0] - left[1]).alias("value")
    ).where("value != 0")
    follows = pairs.groupBy("word").agg(F.count("*").alias("kinds"))
    strong = pairs.where((F.col("toxic") > 1) | (F.col("ordinary") > 1)).join(after, "before").join(follows, "word")
    shared = F.col("kinds") / F.lit(max(1, pairs.count()))
    gain = [F.when(kept[k] > 0, F.log1p(F.try_divide(kept[k], F.col(f"taken_{k}") * shared))).otherwise(0.0) for k in _CLASSES]
    return leaving.union(strong.select(_pair_key(), F.col("toxic") + F.col("ordinary"), gain[0] - gain[1]))


def _split(entries: DataFrame, root: float) -> Model:
    """Take the most frequent entries, ``COMMON`` at most, out of the table, and build a filter of the others."""
    level = F.floor(8 * F.log("n"))
    least, total = None, 0
    for row in entries.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # a few hundred at most
        total += row["count"]
        if total > COMMON:
            break
        least = row["level"]
    common = F.lit(False) if least is None else level >= F.lit(least)
    held = entries.where(common).select("key", "value").toArrow()
    rare = entries.where(~common).select("key", "value")
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bits = rare.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    keys, first = np.unique(held["key"].to_numpy().view(np.uint64), return_index=True)
    model = Model(keys, held["value"].to_numpy()[first].astype(np.float64), root, rare)
    model.filter[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return model


def _evidence(model: Model):
    """What the common entries say of each text, and the keys that the rarer ones may hold."""
    keys, values, root, bits = model.keys, model.values, model.root, model.filter

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Lookup(keys)

        def rarer(wanted: np.ndarray, spots: np.ndarray) -> np.ndarray:
            """Note those of ``wanted`` that the rarer entries may hold."""
            slot = (wanted >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            maybe = (bits[slot >> 6] >> (slot & 63)) & 1 == 1
            open_.append((spots[maybe], wanted[maybe]))
            return spots[maybe]

        for batch in slices(batches):
            open_: list[tuple[np.ndarray, np.ndarray]] = []
            words = Words(*_letters(text_bytes(batch.column(2))))
            n, every = np.diff(words.first), np.arange(len(words))
            of = np.repeat(np.arange(len(n)), n)
            value, held, rare = np.full(len(words), root), every, every[:0]
            for step in range(_LAST + 1):
                # A step is at least as frequent as all that follow it.
                wanted = _keys(words, step)
                at = table.find(wanted[held])
                rare = np.concatenate((held[at < 0], rare))
                held, at = held[at >= 0], at[at >= 0]
                value[held] += values[at]
                rare = rarer(wanted[rare], rare)
            spelt = len(open_)
            hashes = _short(words)
            before = _before(words, hashes)
            paired = np.zeros(len(words))
            for wanted in (_pair(before, hashes), _after(before)):
                at = table.find(wanted)
                paired[at >= 0] += values[at[at >= 0]]
                rarer(wanted[at < 0], every[at < 0])
            ranked = np.append(value[np.lexsort((value, of))], 0.0)
            median = np.where(n > 0, ranked[np.minimum(words.first[:-1] + n // 2, len(words))], 0.0)
            value -= median[of]
            sums = [np.bincount(of, x, len(n)) for x in (value, np.maximum(value - MARKED, 0), paired, np.maximum(paired - MARKED, 0))]
            spots, wanted = (np.concatenate([x[k] for x in open_]) for k in (0, 1))
            base = np.concatenate([(value if k < spelt else paired)[x[0]] for k, x in enumerate(open_)])
            order = np.argsort(of[spots], kind="stable")
            spots, wanted, base = spots[order], wanted[order], base[order]
            inside = pa.StructArray.from_arrays(
                [pa.array(wanted.view(np.int64)), pa.array((spots - words.first[of[spots]]).astype(np.int32)), pa.array(base.astype(np.float32))], ["key", "spot", "base"]
            )
            offsets = np.searchsorted(of[spots], np.arange(len(n) + 1)).astype(np.int32)
            yield pa.record_batch(
                [batch.column(0), batch.column(1), *map(pa.array, (n, *sums)), pa.ListArray.from_arrays(pa.array(offsets), inside)],
                names=["row", "carried", "n", *_SUMS, "open"],
            )

    return run


_SUMS = ("spelt", "spelt_marked", "paired", "paired_marked")


def _features() -> list[Column]:
    n = F.greatest(F.col("n"), F.lit(1)).cast("double")
    spelt, spelt_marked, paired, paired_marked = (F.col(s) for s in _SUMS)
    per_word = [x / n for x in (spelt, spelt_marked, paired)]
    per_root = [x / F.sqrt(n) for x in (spelt, spelt_marked, paired, paired_marked)]
    return [F.lit(1.0), *per_word, *per_root, F.log1p(F.greatest(spelt_marked, F.lit(0.0))), F.log1p(F.greatest(paired_marked, F.lit(0.0))), F.log(n)]


FEATURES = 11


def _judged(rows: DataFrame, model: Model, carried: str, scratch: Scratch) -> DataFrame:
    """``carried`` (a long column) of each row, the number of its words and the sums of their evidence."""
    texts = rows.select(F.monotonically_increasing_id().alias("row"), F.col(carried).cast("long").alias("carried"), "text")
    fields = "row long, carried long, n long, " + ", ".join(f"{s} double" for s in _SUMS)
    found = texts.mapInArrow(_evidence(model), f"{fields}, open array<struct<key: long, spot: int, base: float>>")
    if model.rare is None:
        return found
    found = scratch.save(found)
    # All of a text's entries meet in one shuffle, which serves both groupings.
    met = found.select("row", F.inline("open")).join(model.rare, "key").repartition("row")
    pair = F.col("key").bitwiseAND(7) > _LAST
    words = met.groupBy("row", "spot", pair.alias("pair")).agg(F.first("base").cast("double").alias("base"), F.sum("value").alias("added"))
    marked = F.greatest(F.col("base") + F.col("added") - MARKED, F.lit(0.0)) - F.greatest(F.col("base") - MARKED, F.lit(0.0))
    more = [F.sum(F.when(F.col("pair") == kind, x)).alias(f"more_{s}") for s, (kind, x) in zip(_SUMS, ((k, x) for k in (False, True) for x in (F.col("added"), marked)))]
    sums = words.groupBy("row").agg(*more)
    return found.drop("open").join(sums, "row", "left").select(
        "carried", "n", *((F.col(s) + F.coalesce(f"more_{s}", F.lit(0.0))).alias(s) for s in _SUMS)
    )


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights by Newton's method with a slight pull to zero."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = 1e-3 * np.eye(len(w))
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + pull, x.T @ (y - p) - pull @ w)
    return w


def fit(counted: DataFrame, calibration: DataFrame) -> Model:
    """Fit on two separate sets of labelled texts, each with ``label`` (1: toxic) and ``text``.

    Words and pairs of words are counted over all of ``counted`` and all are kept;
    ordinary counts are weighed so that both classes have as many words. The
    logistic curve is fitted on about ``CALIBRATION`` texts of ``calibration``.
    Rows without a label or a text are left out. Without labels every text scores
    as an ordinary one.
    """
    scratch = Scratch(counted.sparkSession)
    labelled = counted.where("label is not null and text is not null")
    kept = Scratch(counted.sparkSession)
    words = scratch.save(_counts(labelled, [f"k{k}" for k in range(_LAST + 1)], _path))
    sizes = words.agg(*(F.sum(k) for k in _CLASSES)).first()
    weight = (sizes[0] or 0) / (sizes[1] or 1)
    spelling, root = _spelling(words, weight, scratch)
    if spelling is None:
        return Model(np.zeros(0, np.uint64), np.zeros(0), 0.0, weights=np.eye(FEATURES)[0] * -30)
    short = [F.col("key"), F.col("n").cast("float").alias("n"), F.col("value").cast("float").alias("value")]
    spelling = kept.save(spelling.where("n > 0").select(short))
    scratch.clear()
    pairs = scratch.save(_counts(labelled, ["before", "word"], _neighbours))
    history = kept.save(_history(pairs.withColumn("ordinary", F.col("ordinary") * weight)).where("n > 0").select(short))
    scratch.clear()
    model = _split(spelling.union(history), root)
    rows = calibration.where("label is not null and text is not null")
    share = min(1.0, CALIBRATION / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("text", F.lit("fit")), F.lit(1 << 20)) < share * (1 << 20))
    names = [f"x{k}" for k in range(FEATURES)]
    found = _judged(sample, model, "label", scratch).select("carried", *(x.alias(n) for x, n in zip(_features(), names))).toArrow()
    scratch.clear()
    toxic = found["carried"].to_numpy() == 1
    if 0 < toxic.sum() < len(toxic):
        model.weights = _logistic(np.column_stack([found[n].to_numpy() for n in names]), toxic.astype(float))
    else:
        model.weights = np.array([-3.0, 1.0] + [0.0] * (FEATURES - 2))
    return model


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; a null text scores as an empty one."""
    found = _judged(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), model, "doc_id", Scratch(docs.sparkSession))
    total = sum((x * float(w) for x, w in zip(_features(), model.weights)), F.lit(0.0))
    return found.select(F.col("carried").alias("doc_id"), (1 / (1 + F.exp(-F.greatest(F.least(total, F.lit(30.0)), F.lit(-30.0))))).alias("score"))
