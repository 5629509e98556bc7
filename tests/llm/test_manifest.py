import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from gridledger.llm import manifest
from gridledger.llm.jobs import provable_documents


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    """All levels of a tree, the leaves first."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][k : k + 2]) for k in range(0, len(found[-1]), 2)])
    return found


def siblings(tree, at):
    beside = [(level[at >> k ^ 1 :][:1], (at >> k) & 1) for k, level in enumerate(tree[:-1])]
    return [(found[0] if found and odd else "", found[0] if found and not odd else "") for found, odd in beside]


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def brute_force(rows):
    """Row, leaf, subroot, siblings up to the root, and the root, for rows (doc_id, source, lang, n_chars, text)."""
    key = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    trees = {}
    for row in sorted(rows, key=lambda r: (key(r[2]), key(r[0]), leaf(r))):
        trees.setdefault(row[2], []).append(row)
    built = [levels([leaf(r) for r in own]) for own in trees.values()]
    top = levels([t[-1][0] for t in built])
    return [
        (row[0], tree[0][at], tree[-1][0], siblings(tree, at) + siblings(top, k), top[-1][0])
        for k, (own, tree) in enumerate(zip(trees.values(), built))
        for at, row in enumerate(own)
    ]


@pytest.fixture(scope="module")
def rows(odd_texts):
    """Languages of 1 to 70 rows, null included; made-up sources."""
    langs = [None, "", "en", "en", "en", "é", "zz"]
    found = [(i, None if k % 5 == 0 else "web", langs[k % 7], None if k % 3 == 0 else k, t) for k, (i, t) in enumerate(odd_texts)]
    return found + found[:4] + [(1000, "x", "alone", 1, "only row of its language")]


@pytest.mark.parametrize("height", [1, 2, 12])
def test_proofs_match_brute_force(spark, rows, height):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumn("tree", F.lit("clash")).withColumn("digest", F.lit(1))
    found = manifest.build(docs, manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text"))), height=height)
    expected = brute_force(rows)
    assert found.root == expected[0][-1]
    got = found.proofs().withColumn("folded", manifest.fold(F.col("leaf"), F.col("siblings"))).collect()
    order = lambda r: (r[0] is not None, r[0] or 0, *map(str, r[1:]))
    assert sorted(((r.row.doc_id, r.leaf, r.subroot, [tuple(s) for s in r.siblings], r.folded) for r in got), key=order) == sorted(expected, key=order)


def test_tampered_documents_are_not_verified(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    tampered = {r[0] for r in rows if r[0] is not None and r[3] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0}
    got = provable_documents(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and tampered
    assert {r.doc_id for r in got if not r.verified} == tampered
    assert sorted((r.leaf, r.proof_sha256) for r in got) == sorted(
        (r[1], digest(*(a + b for a, b in r[3]))) for r in brute_force(rows)
    )


def test_empty_table(no_docs):
    found = manifest.build(no_docs, manifest.row_digest(F.col("doc_id")))
    assert found.root is None and found.proofs().collect() == []
