import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row int, row string"


@pytest.fixture(scope="module")
def leak(word):
    return " ".join(word(40, 700))


@pytest.fixture(scope="module")
def folder(spark, leak, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def table(spark, rows):
    return spark.createDataFrame([(i, t, "aa", None, t and len(t), 7, "x") for i, t in rows], SCHEMA)


def test_null_and_repeated_ids_lose_no_clean_document(spark, word, folder, leak):
    """Clean documents stay whole, whatever their ids; columns named like the stages' own stay as they are."""
    texts, shared = {k: " ".join(word(60, 600 + k)) for k in range(12)}, " ".join(word(60, 800))
    clean = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (6, texts[4]), (7, f"{texts[7]} {shared}")]
    rows = clean + [(7, texts[4]), (None, texts[4]), (5, "123 456"), (None, "123 789"), (5, f"{texts[5]} {leak}"), (None, f"{texts[6]} {leak}")]
    rows += [(8, None), (9, f"{texts[8]} {shared}"), (9, f"{texts[9]} {shared}"), (None, f"{shared} {texts[10]}")]
    docs = table(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == table(spark, []).columns
    # The second leak has gone as a repeat of the first before the benchmarks are looked for.
    kept = clean + [(None, texts[6]), (9, texts[8]), (9, texts[9]), (None, texts[10])]
    got = docs.collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted((i or 0, t) for i, t in kept)
    assert {(r._row, r.row) for r in got} == {(7, "x")} and all(r.n_chars == len(r.text) for r in got)


@pytest.mark.parametrize("empty", [True, False])
def test_whole_run(spark, word, folder, empty, tmp_path):
    texts = [] if empty else [(None, " ".join(word(50, 1))), (3, " ".join(word(50, 2))), (3, " ".join(word(3000, 3))), (4, None)]
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert (corpus_pipeline.run(spark, str(tmp_path)).count() == 0) == empty
