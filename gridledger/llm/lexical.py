"""The documents that match the words of each query best, by a search of two trees.

A document scores for every word of a query that it holds: rare words weigh
more, repetition helps less and less, and long documents need more of it. All
scores are whole numbers, so ranks are the same wherever they are computed.

Queries form a tree, and so do the documents of each block: a node holds, for
every word, the most that anything below it has. The product of two nodes
bounds the scores of all their pairs. Where it is below the weakest k-th best
score among the node's queries, the whole batch of pairs is passed over; what
remains is scored in full, so the result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.buffers import slices, text_bytes
from gridledger.llm.ranking import with_position
from gridledger.llm.scratch import Scratch

#: Queries searched for together; their words are the columns of all tables in memory.
ITEMS = 1000
#: Queries and documents under a node of the lowest level, and such nodes under one of the next.
FEW, BATCH, WIDE = 8, 64, 8
#: Numbers in the table of a block of documents; it bounds a task's memory.
CELLS = 1 << 22
#: One in so many documents is scored first, to start the search with k-th best scores.
FIRST = 64
# Rows without an id rank behind all others of the same score.
NO_ID = (1 << 63) - 1

# ASCII digits, letters (lower-cased) and all bytes of other characters belong to words.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def _count_terms(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Every document's number of words (``n``), and how often it holds each of the ``known`` ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, ends, found, times = [], [0], [], []
            for text in text_bytes(batch.column(1)):
                words = terms(text)
                counts = Counter(map(known.get, words))
                counts.pop(None, None)
                sizes.append(len(words))
                found.extend(counts)
                times.extend(counts.values())
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, times)]
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


def _maxima(table: np.ndarray, size: int) -> np.ndarray:
    """Coordinate maxima of every ``size`` consecutive rows."""
    return np.maximum.reduceat(table, np.arange(0, len(table), size), axis=0)


class _Best:
    """The k best documents of each query so far: by score, then by id. None scores below ``floor``."""

    def __init__(self, floor: np.ndarray, k: int):
        self.floor = floor
        self.scores = np.zeros((len(floor), k), dtype=np.int64)
        self.ids = np.full((len(floor), k), NO_ID)

    def weakest(self) -> np.ndarray:
        """What a document needs at least, for each query."""
        return np.maximum(self.floor, self.scores[:, -1])

    def offer(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= max(1, self.floor[query], self.scores[query, -1])
        scores = np.concatenate((self.scores[query], scores[good]))
        ids = np.concatenate((self.ids[query], ids[good]))
        order = np.lexsort((ids, -scores))[: self.scores.shape[1]]
        self.scores[query], self.ids[query] = scores[order], ids[order]


def _search_block(docs: np.ndarray, ids: np.ndarray, levels: list[np.ndarray], best: _Best) -> None:
    """Offer ``best`` every document of a block that may be among the best of a query.

    ``docs`` has what each word adds to a document's score, once for each time a
    query has it; ``levels`` holds the queries' word counts and their nodes' maxima.
    """
    queries, narrow, broad = levels
    batches, weakest = _maxima(docs, BATCH), best.weakest()
    low = np.minimum.reduceat(weakest, np.arange(0, len(queries), FEW))
    lowest = np.minimum.reduceat(low, np.arange(0, len(narrow), WIDE))
    near = _maxima(batches, WIDE) @ broad.T >= lowest
    for wide in np.flatnonzero(near.any(axis=1)):
        under = np.flatnonzero(np.repeat(near[wide], WIDE)[: len(narrow)])
        for batch in range(wide * WIDE, min(len(batches), (wide + 1) * WIDE)):
            nodes = under[narrow[under] @ batches[batch] >= low[under]]
            few = (nodes[:, None] * FEW + np.arange(FEW)).ravel()
            few = few[few < len(queries)]
            used, rows = np.flatnonzero(batches[batch]), slice(batch * BATCH, (batch + 1) * BATCH)
            scores = (docs[rows, used] @ queries[np.ix_(few, used)].T).astype(np.int64)
            for k in np.flatnonzero(scores.max(axis=0, initial=0) >= np.maximum(1, best.weakest()[few])):
                best.offer(few[k], scores[:, k], ids[rows])


def _search(counts: DataFrame, queries: np.ndarray, weights: np.ndarray, total: tuple[int, int], k: int, floor: np.ndarray) -> DataFrame:
    """The best documents of each query in each task: ``query``, ``doc_id``, ``score``.

    ``total`` has the numbers of documents and of words.
    """
    block = max(BATCH, CELLS // queries.shape[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, narrow = _Best(floor, k), _maxima(queries, FEW)
        levels = [queries, narrow, _maxima(narrow, WIDE)]
        for part in (whole.slice(at, block) for whole in batches for at in range(0, whole.num_rows, block)):
            n = part.column(1).to_numpy()
            found, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
            row = np.repeat(np.arange(len(n)), part.column(2).value_lengths().to_numpy())
            length = 25 + 75 * n * total[0] // total[1]
            gain = weights[found] * (1_000_000_000 * times // (1000 * times + 8 * length[row]))
            # Documents that share their commonest word, then their rarest, stand together, so that nodes differ.
            word, common, rare = weights[found] << 32 | found, np.full(len(n), NO_ID), np.zeros(len(n), np.int64)
            np.minimum.at(common, row, word)
            np.maximum.at(rare, row, word)
            order = np.lexsort((rare, common))
            docs = np.zeros((len(n), queries.shape[1]))
            docs[np.argsort(order)[row], found] = gain
            _search_block(docs, part.column(0).to_numpy()[order], levels, best)
        query, place = np.nonzero(best.scores)
        columns = [query, best.ids[query, place], best.scores[query, place]]
        yield pa.record_batch([pa.array(c) for c in columns], names=["query", "doc_id", "score"])

    return counts.mapInArrow(run, "query long, doc_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _search_items(docs: DataFrame, texts: list[bytes], k: int, scratch: Scratch) -> DataFrame | None:
    """The k best documents of each text; ``query`` is its place in the list."""
    counted = [Counter(terms(text)) for text in texts]
    known = {word: at for at, word in enumerate(sorted(set().union(*counted)))}
    if not known:
        return None
    counts = scratch.save(_count_terms(docs, known))
    n_docs, n_words = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(known), dtype=np.int64)
    for word, number in counts.select(F.explode("terms").alias("word")).groupBy("word").count().collect():
        holders[word] = number
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders])

    queries = np.zeros((len(texts), len(known)))
    for at, words in enumerate(counted):
        queries[at, [known[word] for word in words]] = list(words.values())
    # Queries that share their commonest word stand together.
    order = np.argsort(np.where(queries > 0, holders, -1).argmax(axis=1), kind="stable")
    queries, total = queries[order], (n_docs, n_words)
    counts, floor = counts.where(F.size("terms") > 0), np.zeros(len(texts), dtype=np.int64)
    first = _search(counts.where(F.pmod(F.xxhash64("doc_id", "n"), F.lit(FIRST)) == 0), queries, weights, total, k, floor)
    for query, score in _ranked(first, k).where(F.col("rank") == k).select("query", "score").collect():
        floor[query] = score
    places = F.lit([int(at) for at in order])
    return _ranked(_search(counts, queries, weights, total, k, floor), k).withColumn("query", F.get(places, F.col("query").cast("int")))


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of every row of ``items`` (``item_id``, ``text``).

    Columns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (above 0).
    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII; only A-Z are lower-cased. Equal scores rank by ascending id,
    rows without an id last. Null and empty texts match nothing. Repeated items
    are each ranked; repeated documents each take a rank. Items are searched for
    in blocks of ``ITEMS``, each with one pass over the texts. Scores are exact
    up to 2 ** 53.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text_col).alias("text")
    )
    listed = with_position(items.select(F.col("item_id").cast("long"), "text"), ["item_id", "text"], scratch)
    found = None
    for start in range(0, listed.count(), ITEMS):
        rows = listed.where(F.col("position").between(start, start + ITEMS - 1)).collect()
        part = _search_items(texts, [(row["text"] or "").encode() for row in rows], k, scratch)
        if part is not None:
            ids = F.get(F.array(*[F.lit(row["item_id"]).cast("long") for row in rows]), F.col("query").cast("int"))
            part = part.select(ids.alias("item_id"), "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
            found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found
