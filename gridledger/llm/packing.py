"""Best-fit packing of documents into sequences of a fixed number of tokens.

Best fit puts the longest document first, each into the fullest sequence that
still has room. Documents of one length are interchangeable, and so are
sequences with one gap. So the rounds of matching work on sizes, of which there
are no more than the capacity: Spark counts the documents of each length, a round
looks up the next larger gap for a length, hands its sequences to that many
documents by their rank, and files what is left of the gaps. Spark then sorts
the documents by length and gives each, by its rank, its place.
"""

from __future__ import annotations

import bisect
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.buffers import slices, text_bytes
from gridledger.llm.ranking import with_position
from gridledger.llm.scratch import Scratch
from gridledger.llm.tokens import Encoder

CAPACITY = 2048


def pieces(
    docs: DataFrame, model: str, end_id: int, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents' ids, each with its end id, cut only where one is longer than ``capacity``.

    Columns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids
    as little-endian unsigned 32-bit integers) and ``ids`` (little-endian too, of
    16 bits if the vocabulary fits, else 32).
    A null text counts as empty: one piece with only the end id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in slices(batches):
            rows = []
            for k, coded in enumerate(encoder.encode(text_bytes(batch.column(1)))):
                ids = np.append(np.frombuffer(coded, dtype=encoder.dtype), encoder.dtype.type(end_id))
                for n, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((k, n, start, len(part), zlib.crc32(part.astype("<u4")), part.tobytes()))
            owner, *columns = zip(*rows)
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.record_batch(
                [batch.column(0).take(pa.array(owner)), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    )


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places for documents sorted by falling length, as runs.

    ``counts`` has the number of documents of each length. Run ``k`` begins at
    rank ``first[k]``; its documents lie at ``offset[k]`` in sequences numbered
    from ``sequence[k]`` on, one in each.
    """
    gaps: dict[int, deque] = {}  # gap -> runs (first sequence, how many)
    open_gaps: list[int] = []
    first, sequence, offset, rank, opened = [], [], [], 0, 0

    def leave(gap: int, start: int, n: int) -> None:
        if gap:
            if gap not in gaps:
                gaps[gap] = deque()
                bisect.insort(open_gaps, gap)
            gaps[gap].append((start, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(open_gaps, length)
            if at == len(open_gaps):
                n = -(-left // (capacity // length))
                leave(capacity, opened, n)
                opened += n
                continue
            gap = open_gaps[at]
            start, n = gaps[gap].popleft()
            if n > left:
                gaps[gap].appendleft((start + left, n - left))
                n = left
            if not gaps[gap]:
                del gaps[gap], open_gaps[at]
            first.append(rank)
            sequence.append(start)
            offset.append(capacity - gap)
            leave(gap - length, start, n)
            rank, left = rank + n, left - n
    return tuple(np.array(x, dtype=np.int64) for x in (first, sequence, offset))


def place(parts: DataFrame, scratch: Scratch, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``."""
    counts = {r["length"]: r["count"] for r in parts.groupBy("length").count().collect()}
    first, sequence, offset = plan(counts, capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column(batch.num_columns - 1).to_numpy()
            k = np.searchsorted(first, rank, side="right") - 1
            found = [pa.array(sequence[k] + rank - first[k]), pa.array(offset[k])]
            yield pa.record_batch([*batch.columns[:-1], *found], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = with_position(parts, [F.desc("length"), F.col("doc_id"), F.col("piece")], scratch, "rank")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parts.schema)
    return ranked.select(*parts.columns, "rank").mapInArrow(run, f"{fields}, sequence_id long, offset long")


def pack(docs: DataFrame, model: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies: the columns of ``pieces`` but ``ids``, and ``sequence_id``, ``offset``."""
    scratch = Scratch(docs.sparkSession)
    return place(scratch.save(pieces(docs, model, end_id, capacity).drop("ids")), scratch, capacity)


def sequences(docs: DataFrame, model: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``ids`` (as in ``pieces``) and ``parts``.

    ``parts`` lists doc_id, piece, offset and length of what lies in the
    sequence, in order; a sequence has no more parts than tokens.
    """
    scratch = Scratch(docs.sparkSession)
    coded = scratch.save(pieces(docs, model, end_id, capacity))
    placed = place(coded, scratch, capacity)
    scratch.drop(coded)
    inside = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids")))
    return placed.groupBy("sequence_id").agg(inside.alias("_parts")).select(
        "sequence_id",
        F.expr("aggregate(_parts, cast('' as binary), (ids, part) -> concat(ids, part.ids))").alias("ids"),
        F.transform("_parts", lambda p: F.struct(p["doc_id"].alias("doc_id"), p["piece"].alias("piece"), p["offset"].alias("offset"), p["length"].alias("length"))).alias("parts"),
    )
