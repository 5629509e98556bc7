import hashlib

from gridledger.llm import substrings


def brute(rows, n):
    """(n_words, n_removed, kept words) of each row, by a dictionary of all windows."""
    first = {}
    for i, text in rows:
        words = (text or "").encode().split()
        for k in range(len(words) - n + 1) if i is not None else ():
            key = tuple(words[k : k + n])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - n + 1) if i is not None else ():
            if first[tuple(words[k : k + n])] < i:
                gone |= set(range(k, k + n))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((-99 if i is None else i, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_removal_matches_brute_force(odd_docs, odd_texts):
    for window in (13, 3):
        got = substrings.remove_repeats(odd_docs, window).collect()
        assert sorted((-99 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got) == brute(odd_texts, window)


def test_spans_and_text(spark):
    passage = " ".join(f"p{k}" for k in range(20))
    docs = spark.createDataFrame([(1, f"a  b {passage}"), (2, f"c {passage} d"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in substrings.remove_repeats(docs).collect()}
    assert got[1].text == f"a  b {passage}" and got[1].removed == []
    assert got[2].text == "c d" and [tuple(s) for s in got[2].removed] == [(1, 21)]
    assert got[3].text is None and got[3].n_words == 0


def test_empty_table(no_docs):
    assert substrings.remove_repeats(no_docs).collect() == []
