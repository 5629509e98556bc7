"""Records of the same thing under different ids: probabilistic linkage without labels.

Pairs that agree in some choice of columns are compared field by field. How often
unrelated records agree is seen on random pairs; how often records of one thing
agree is learned from the compared pairs themselves by expectation-maximisation.
A pair's score is the probability, given where it agrees, that it is one thing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sinks.tables import stored_once
from .joins import broadcast_if_small

#: Records that meet each other at random, about, to see how unrelated ones agree.
RANDOM_BUCKET = 16
ROUNDS = 50


def closeness(a: Column, b: Column, near: Column) -> Column:
    """3 for equal values, 2 for near ones, 1 where one is missing, 0 for different ones."""
    return F.when(a == b, 3).when(a.isNull() | b.isNull(), 1).when(near, 2).otherwise(0)


def candidate_pairs(records: DataFrame, blocks: Sequence[Sequence[str]]) -> DataFrame:
    """Pairs (``a``, ``b`` with the smaller id in ``a``) that agree in all columns of at least one block.

    A pair is kept only for the first block it agrees in, so none has to be
    made distinct afterwards. Nulls agree with nothing.
    """
    found = []
    for k, block in enumerate(blocks):
        a, b = (records.dropna(subset=list(block)).alias(side) for side in "ab")
        same = reduce(Column.__and__, (F.col(f"a.{c}") == F.col(f"b.{c}") for c in block))
        pairs = a.join(b, same & (F.col("a.id") < F.col("b.id"))).select(*(F.struct(f"{side}.*").alias(side) for side in "ab"))
        for earlier in blocks[:k]:
            agree = reduce(Column.__and__, (F.col(f"a.{c}") == F.col(f"b.{c}") for c in earlier))
            pairs = pairs.where(~F.coalesce(agree, F.lit(False)))
        found.append(pairs)
    return reduce(DataFrame.unionByName, found)


def random_pairs(records: DataFrame, count: int) -> DataFrame:
    """Pairs that have nothing in common but chance; about ``RANDOM_BUCKET`` / 2 for each record."""
    bucket = F.pmod(F.xxhash64("id", F.lit("random")), F.lit(max(1, count // RANDOM_BUCKET)))
    a, b = (records.select(bucket.alias("bucket"), F.struct(*records.columns).alias(side)) for side in "ab")
    return a.join(b, "bucket").where("a.id < b.id").select("a", "b")


def _table(pairs: DataFrame, fields: dict[str, Column]) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of agreement, one column for each field, and how many pairs have each; a few thousand at most."""
    rows = pairs.select(*(c.cast("int").alias(n) for n, c in fields.items())).groupBy(*fields).count().collect()
    table = np.array([tuple(r) for r in rows], dtype=np.int64).reshape(-1, len(fields) + 1)
    return table[:, :-1], table[:, -1].astype(float)


def _rates(levels: np.ndarray, weight: np.ndarray, sizes: list[int], floor: float) -> list[np.ndarray]:
    """Share of each level of every field."""
    counts = [np.bincount(levels[:, k], weight, minlength=n) + floor for k, n in enumerate(sizes)]
    return [c / c.sum() for c in counts]


def _learn(levels: np.ndarray, weight: np.ndarray, chance: list[np.ndarray], all_pairs: float) -> np.ndarray:
    """Probability of one thing for each pattern; ``chance`` has the levels' shares among unrelated pairs."""
    sizes = [len(c) for c in chance]
    unrelated = sum(np.log(c[levels[:, k]]) for k, c in enumerate(chance))
    # At first, pairs that agree more than chance allows are taken for one thing.
    score = (unrelated < -np.log(all_pairs)).astype(float)
    for _ in range(ROUNDS):
        same = _rates(levels, weight * score, sizes, 1e-3)
        prior = min(0.5, max(1.0, (weight * score).sum()) / all_pairs)
        odds = np.log(prior / (1 - prior)) + sum(np.log(s[levels[:, k]]) for k, s in enumerate(same)) - unrelated
        score = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return score


def linked_records(
    records: DataFrame, blocks: Sequence[Sequence[str]], fields: dict[str, tuple[Column, int]], least: float = 0.9
) -> DataFrame:
    """``id_a``, ``id_b`` and ``score`` of pairs that are one thing with a probability of at least ``least``.

    ``records`` have an ``id``. ``fields`` names comparisons of ``a`` and ``b`` with
    their number of levels. Fields that depend on each other belong in one.
    Records and compared pairs are stored, as both are read several times.
    """
    records = stored_once(records)
    count = records.count()
    compared = {name: column for name, (column, _) in fields.items()}
    pairs = candidate_pairs(records, blocks).select("a.id", F.col("b.id").alias("id_b"), *(c.cast("int").alias(n) for n, c in compared.items()))
    pairs = stored_once(pairs.withColumnRenamed("id", "id_a"))
    levels, weight = _table(pairs, {n: F.col(n) for n in compared})
    if not len(levels):
        return pairs.select("id_a", "id_b", F.lit(0.0).alias("score"))
    chance = _rates(*_table(random_pairs(records, count), compared), [n for _, n in fields.values()], 0.5)
    score = _learn(levels, weight, chance, count * (count - 1) / 2)
    good = [(*map(int, row), float(s)) for row, s in zip(levels, score) if s >= least]
    schema = ", ".join([*(f"{n} int" for n in compared), "score double"])
    judged = broadcast_if_small(records.sparkSession.createDataFrame(good, schema), row_bound=len(good))
    # An id may have several records.
    return pairs.join(judged, list(compared)).groupBy("id_a", "id_b").agg(F.max("score").alias("score"))
