import numpy as np

from gridledger.llm import collisions


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((300, 32))
    near = base[:60] + rng.standard_normal((60, 32)) * rng.uniform(0.05, 0.42, (60, 1))
    crowd = base[299] + rng.standard_normal((40, 32)) * 0.05
    vectors = np.concatenate([base, near, crowd, base[:5], 3 * base[5:8]]).astype(np.float32)
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31, [1.0], []]
    rows += [(1000 + k, v, None) for k, v in enumerate(odd)] + [(None, vectors[0].tolist(), 1)]
    got = {r.vec_id: r for r in collisions.close_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int")).collect()}
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    links = close.sum(axis=1) - 1
    assert len(got) == len(rows)
    found = np.array([got[k].n_links for k in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    label = np.arange(len(vectors))
    for _ in range(20):
        label = np.where(close, label, len(vectors)).min(axis=1)
    assert np.mean([got[k].component_id == label[k] for k in range(len(vectors))]) >= 0.98
    assert all(got[k].n_links == 0 and got[k].component_id == k and got[k].kept for k in range(1000, 1007))


def test_calibration_reaches_its_recall():
    for dimensions, vectors in ((64, 500), (64, 50_000), (16, 2_000)):
        lines, kept, least = collisions.calibrate(dimensions, vectors, 0.9)
        assert least == 2 and kept < lines


def test_tables_without_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert collisions.close_vectors(none).collect() == []
    assert [r.kept for r in collisions.close_vectors(spark.createDataFrame([(1, None)], none.schema)).collect()] == [True]
