"""The operators applied to the tables of a data folder, each as one job.

Every job takes the session and the folder and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import (
    collisions,
    decontamination,
    importance,
    language,
    lexical,
    manifest,
    packing,
    sharding,
    simhash,
    substrings,
    tokenfiles,
    toxicity,
    urlfilter,
)
from gridledger.llm.tokens import tokenizer_text


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _word_tokenizer() -> str:
    return tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of ``documents`` in Arrow files, read back: each document's place and checksum."""
    return tokenfiles.write_and_read(_table(spark, data_dir, "documents"), _word_tokenizer(), end_id=2)


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` in 40 shards of equal row counts along a curve through language, source and size."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"),
    )
    found = sharding.assign_shards(docs, ["lang", "source", "size"], shards=40, ties=["text_crc32", "doc_id"])
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def _fold(parts: int) -> Column:
    """A document's fold by the checksum of its id; rows without an id are in no fold."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one fold in five is held out of the fitting."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit(docs.where(_fold(5) != 0))
    found = language.identify(docs, model)
    return found.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fold in four is held out of the fitting."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    # Labels grow with the documents: the join is a shuffle at every size, never a broadcast.
    known = docs.join(labels.hint("merge"), "doc_id").where(_fold(4) != 2)
    model = toxicity.fit(known.where(_fold(4) != 3), known.where(_fold(4) == 3))
    return toxicity.score(docs, model).select(
        "doc_id",
        F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all ``documents`` in sequences of 2048 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), _word_tokenizer(), end_id=0, capacity=2048)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: 3-word shingles, at most 2 differing bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, distance=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 13-word windows that earlier documents have."""
    found = substrings.remove_repeats(_table(spark, data_dir, "documents"), window=13)
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of ``documents``, drawn for their likeness to those labelled as good; all are listed."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    good = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return importance.sample(docs, docs.join(good.hint("merge"), "doc_id", "left_semi"), share=0.5)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` that hold passages of ``benchmark``."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def close_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of ``embeddings`` with a cosine of 0.9 or more."""
    return collisions.close_vectors(_table(spark, data_dir, "embeddings"), similarity=0.9)


def provable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hash tree over ``documents``, with every document's proof checked against the root.

    One document in seven is checked as if one character had been added to its
    length after the tree was built: its proof must fail.
    """
    docs = _table(spark, data_dir, "documents")
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    leaf = manifest.row_digest(*map(F.col, fields))
    changed = manifest.row_digest(*(F.col(c) + 1 if c == "n_chars" else F.col(c) for c in fields))
    shown = F.when((_fold(7) == 0) & F.col("n_chars").isNotNull(), changed)
    found = manifest.build(docs, leaf, carry={"doc_id": F.col("doc_id"), "shown": shown})
    root = F.lit(found.root).cast("string")
    return (
        found.proofs()
        .select(
            "row.doc_id",
            "leaf",
            "subroot",
            root.alias("root"),
            manifest.siblings_digest(F.col("siblings")).alias("proof_sha256"),
            manifest.fold(F.coalesce("row.shown", "leaf"), F.col("siblings")).alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten ``documents`` that match the words of each item of ``benchmark`` best."""
    return lexical.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=10)


#: Hosts and paths that ``judged_pages`` blocks or lets pass; the longest that fits decides.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which addresses of ``pages`` the rules block; addresses without a rule pass."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urlfilter.judge(_table(spark, data_dir, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")
