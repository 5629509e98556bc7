import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridledger.llm import packing, tokenfiles
from gridledger.llm.scratch import Scratch
from gridledger.llm.tokens import Encoder, tokenizer_text


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_encoder_equals_the_tokenizer(path, odd_texts):
    texts = [t or "" for _, t in odd_texts if len(t or "") < 20_000]
    texts += ["<|endoftext|> a<|startoftext|>b", "İ ß ΑΣ ΑΣ. x", "é ́e ﬁ Å ｆ", "it's don't 's 12a3", "a\x1cb \x85e 漢字かな 😀😀 \x00", "L’été, 1,5 ‰ ŉ Ŀ"]
    encoder = Encoder(tokenizer_text(path))
    got = [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode([t.encode() for t in texts])]
    assert got == ids_of(path, texts)


def test_files_hold_the_stream(spark, path, odd_docs, odd_texts):
    scratch = Scratch(spark)
    files = scratch.save(tokenfiles.write(odd_docs, f"{scratch.folder}/tokens", tokenizer_text(path), end_id=2, length=64))
    got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in tokenfiles.read(spark, files).collect())
    coded = dict(zip(((i, t) for i, t in odd_texts), ids_of(path, [t for _, t in odd_texts])))
    sums = sorted((i if i is not None else -99, zlib.crc32(np.array([*ids, 2], "<u4"))) for (i, _), ids in coded.items())
    assert sorted((i if i is not None else -99, c) for _, i, _, c in got) == sums
    assert [i for _, i, _, _ in got if i is not None] == sorted(i for i, _ in odd_texts if i is not None)
    assert [s for s, *_ in got] == np.cumsum([0] + [n for _, _, n, _ in got])[:-1].tolist()
    held = 0
    for row in files.collect():
        reader = tokenfiles.open_file(row.path)
        rows = sum(reader.get_batch(k).num_rows for k in range(reader.num_record_batches))
        found = [tokenfiles.sequence(reader, k) for k in range(rows)]
        assert all(len(ids) == len(mask) == 64 for ids, mask in found) and sum(m.sum() for _, m in found) == row.tokens
        held += row.tokens
    assert held == sum(n for _, _, n, _ in got)


def test_packing_is_whole_and_tight(spark, path, odd_docs, odd_texts):
    rows = packing.pack(odd_docs, tokenizer_text(path), end_id=0, capacity=256).collect()
    used = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in used.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256
    lengths = [len(ids) + 1 for ids in ids_of(path, [t for _, t in odd_texts])]
    assert sum(r.length for r in rows) == sum(lengths)
    assert len(rows) == sum(-(-n // 256) for n in lengths)
    assert len(used) <= 1.05 * sum(lengths) / 256 + 1


def test_sequences_hold_the_ids(spark, path, odd_docs):
    parts = {(r.sequence_id, r.offset): r for r in packing.pack(odd_docs.where("doc_id is not null"), tokenizer_text(path), 0, 256).collect()}
    rows = packing.sequences(odd_docs.where("doc_id is not null"), tokenizer_text(path), 0, 256).collect()
    assert len(parts) == sum(len(r.parts) for r in rows)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u2").astype("<u4")
        for p in r.parts:
            assert zlib.crc32(ids[p.offset : p.offset + p.length]) == parts[r.sequence_id, p.offset].ids_crc32


def test_plan_matches_item_by_item_best_fit():
    rng = np.random.default_rng(1)
    lengths = np.sort(rng.integers(1, 101, 2000))[::-1]
    gaps = []
    for n in lengths.tolist():
        fit = min((g for g in gaps if g >= n), default=None)
        gaps.append((100 if fit is None else fit) - n)
        if fit is not None:
            gaps.remove(fit)
    sizes, counts = np.unique(lengths, return_counts=True)
    first, sequence, offset = packing.plan(dict(zip(sizes.tolist(), counts.tolist())), 100)
    runs = np.diff(np.append(first, len(lengths)))
    assert (sequence + runs).max() == len(gaps)


def test_empty_tables(spark, path, no_docs):
    model = tokenizer_text(path)
    assert tokenfiles.write_and_read(no_docs, model, 2).collect() == []
    assert packing.pack(no_docs, model, 0).collect() == [] and packing.sequences(no_docs, model, 0).collect() == []
