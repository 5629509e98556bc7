import itertools
import re

import xxhash

from gridledger.llm import simhash


def brute_fingerprint(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[k : k + n]) for k in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    """Smallest id reachable over at most two differing bits, by repeated relaxation over all pairs."""
    values = sorted({p for _, p in prints})
    first = {v: min(i for i, p in prints if p == v) for v in values}
    near = [(a, b) for a, b in itertools.combinations(values, 2) if (a ^ b).bit_count() <= 2]
    while True:
        old = dict(first)
        for a, b in near:
            first[a] = first[b] = min(first[a], first[b])
        if first == old:
            return first


def test_groups_match_all_pairs(odd_docs, odd_texts):
    prints = [(i, brute_fingerprint(t)) for i, t in odd_texts]
    groups = brute_groups([(i, p) for i, p in prints if i is not None])
    expected = sorted((i if i is not None else -99, f"{p:016x}", groups[p]) for i, p in prints)
    got = [(r.doc_id if r.doc_id is not None else -99, r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()]
    assert sorted(got) == expected


def test_every_close_pair_is_found(spark):
    base = [0, (1 << 64) - 1, 0x0123456789ABCDEF]
    values = set(base)
    for value in base:
        values |= {value ^ (1 << a) ^ (1 << b) for a in range(0, 64, 3) for b in range(a, 64, 5)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    got = {(r.a, r.b) for r in found.collect()}
    assert got == {
        (a, b) for a, b in itertools.permutations(signed, 2) if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2
    }


def test_signatures_are_never_broadcast(spark, capsys):
    # A few fingerprints look small, yet each has a hundred signatures.
    simhash.close_pairs(spark.range(1000).withColumnRenamed("id", "fingerprint")).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_empty_table(no_docs):
    assert simhash.near_duplicates(no_docs).collect() == []
