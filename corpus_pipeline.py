"""Prepares a table of documents for training: each stage works on what the one before kept.

Documents without a recognisable language go, one of each group of near
duplicates stays, repeated passages are cut, documents with benchmark passages
go, and the rest is packed into sequences of token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import decontamination, language, packing, simhash, substrings
from gridledger.llm.ranking import with_position
from gridledger.llm.scratch import Scratch
from gridledger.llm.tokens import tokenizer_text

#: Mean bits that the best language may need for a byte of text; random letters need about 5.
MOST_BITS = 4.5


def _keyed(spark: SparkSession, docs: DataFrame, in_order: bool = False) -> DataFrame:
    """``row`` (a number of its own for each row), ``text``, and ``doc`` with the rest.

    That is ``doc_id`` if all rows have different ones. Otherwise the rows are
    stored once with new numbers; with ``in_order`` these ascend with
    ``doc_id``, and rows without one come last.
    """
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("doc")
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.select(F.col("doc_id").alias("row"), "text", rest)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "text", rest)
    if not in_order:
        return Scratch(spark).save(rows)
    keys = [F.col("doc.doc_id").asc_nulls_last(), F.col("row")]
    return with_position(rows, keys, Scratch(spark)).select(F.col("position").alias("row"), "text", "doc")


def _documents(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Back from ``_keyed`` to the columns of documents."""
    return rows.select(*(F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language codes well."""
    rows = _keyed(spark, docs.where("text is not null"))
    found = language.identify(rows, language.fit(docs), id_col="row")
    rejected = found.where((F.col("lang_pred") == language.NO_LANGUAGE) | (F.col("bits") > MOST_BITS))
    return _documents(rows.join(rejected.select(F.col("doc_id").alias("row")), "row", "left_anti"), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, or any if none has an id."""
    rows = _keyed(spark, docs)
    groups = simhash.near_duplicates(rows, shingle=3, distance=2, id_col="row").select(F.col("doc_id").alias("row"), "component_id")
    rank = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.col("row").alias("row"))
    firsts = rows.select("row", rank.alias("rank")).join(groups, "row").groupBy("component_id").agg(F.min("rank").alias("first"))
    return _documents(rows.join(firsts.select("first.row"), "row", "left_semi"), docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 13 words and more that an earlier document has; ``n_chars`` follows the text."""
    found = substrings.remove_repeats(_keyed(spark, docs, in_order=True), window=13, id_col="row", carry=["doc"])
    kept = _documents(found.select("text", "carried.doc"), docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    rows = _keyed(spark, docs)
    leaks = decontamination.find_leaks(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_col="row")
    return _documents(rows.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti"), docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of at most 2048 token ids, with the documents that each holds."""
    model = tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.sequences(docs, model, end_id=0, capacity=2048)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmarks", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again."""
    docs, scratch = spark.read.parquet(f"{data_dir}/documents.parquet"), Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir))
    return docs
