import itertools
from collections import Counter

from gridledger.llm import sharding


def test_curve_steps_to_a_neighbour_each_time():
    for dimensions, bits in ((2, 3), (3, 3)):
        cells = {sharding.hilbert_index(c, bits): c for c in itertools.product(range(1 << bits), repeat=dimensions)}
        path = [cells[k] for k in range(len(cells))]
        assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in itertools.pairwise(path))


def test_shards_are_even_gapless_and_narrow(spark):
    rows = [(k, f"host{k % 16:02d}.org" if k % 50 else None, (k * 7919) % 1000) for k in range(4000)]
    rows += [(5000 + k, "host03.org", 7) for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, curve_x long")
    got = sharding.assign_shards(docs, ["source", "curve_x"], 16, ["doc_id"]).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == 6000 and set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in sizes:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sizes[shard]))
    met = Counter((r.shard, r.source) for r in got)
    assert len(met) < 16 * 17 / 2  # a filter by source reads less than half of the shards
    spread = [max(r.curve_x for r in got if r.shard == s) - min(r.curve_x for r in got if r.shard == s) for s in sizes]
    assert sum(spread) / 16 < 700


def test_odd_and_empty_tables(odd_docs, odd_texts, no_docs):
    got = sharding.assign_shards(odd_docs, ["lang", "hash"], 7, ["doc_id", "hash"])
    assert sorted(r.hash for r in got.collect()) == list(range(len(odd_texts))) and got.columns == [*odd_docs.columns, "shard", "slot"]
    assert sharding.assign_shards(no_docs, ["lang", "hash"], 7, ["doc_id"]).collect() == []
