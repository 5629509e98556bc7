import random

import numpy as np
from pyspark.sql import functions as F

from gridledger.llm import decontamination


def brute_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for k, y in enumerate(b):
            row.append(last[k] + 1 if x == y else max(last[k + 1], row[k]))
    return row[-1]


def test_common_subsequence():
    chance = random.Random(1)
    for _ in range(200):
        a, b = (chance.choices(range(5), k=chance.randint(0, 30)) for _ in "ab")
        assert decontamination.common_subsequence(a, b) == brute_subsequence(a, b)


def test_leaks_are_found_and_clean_documents_left_alone(spark, word, odd_docs, no_docs):
    items = [(k, " ".join(word(36, 1000 + k)) + ".\n" + " ".join(word(6, 2000 + k)) + ".") for k in range(20)]
    items += [(20, " ".join(word(150, 3000))), (21, None), (22, "too short"), (None, " ".join(word(30, 3001)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(k, " ".join(word(200, 5000 + k))) for k in range(300)]
    expected = set()
    for k in range(20):  # verbatim, in capitals, and with every sixth word changed
        text = items[k][1]
        words = text.split()
        reworded = " ".join(w if j % 6 else "other" for j, w in enumerate(words))
        for j, form in enumerate((text, text.upper(), reworded)):
            rows.append((1000 + 10 * k + j, " ".join(word(90 * j, k)) + " " + form + " " + " ".join(word(100, 50 + k))))
            expected.add((1000 + 10 * k + j, k))
    rows.append((3000, items[20][1]))
    expected.add((3000, 20))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == expected
    assert decontamination.find_leaks(no_docs, benchmark).collect() == []
    assert decontamination.find_leaks(docs, benchmark.where("false")).collect() == []
    assert decontamination.find_leaks(odd_docs, benchmark).collect() == []


def test_an_item_in_most_documents_is_found_in_all_of_them(spark, word):
    benchmark = spark.createDataFrame([(k, " ".join(word(40, 7000 + k))) for k in range(3)], "item_id long, text string")
    leak = " ".join(word(40, 7000))
    rows = [(k, " ".join(word(30, 8000 + k)) + (" " + leak if k % 4 else "")) for k in range(200)]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, 0) for k in range(200) if k % 4}


def test_surroundings_made_of_other_items_words_hide_nothing(spark, word):
    items = [(k, " ".join(word(15 if k < 20 else 60, 9000 + k))) for k in range(100)]
    known = " ".join(text for _, text in items[20:]).split()
    chance = random.Random(8)
    rows = [(k, " ".join([*chance.sample(known, 150), items[k][1], *chance.sample(known, 150)])) for k in range(20)]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(k, k) for k in range(20)}


def test_directions_are_fitted_on_every_different_passage(spark, word, monkeypatch):
    seen, fit = [], decontamination._latent
    monkeypatch.setattr(decontamination, "_latent", lambda passages, *rest: seen.append(passages.count()) or fit(passages, *rest))
    benchmark = spark.createDataFrame([(1, " ".join(word(20, 1)))], "item_id long, text string")
    name = F.translate(F.col("id").cast("string"), "0123456789", "klmnopqrst")
    docs = spark.range(250_000).select(F.col("id").alias("doc_id"), F.concat(name, F.lit(" " + " ".join(word(3, 1)))).alias("text"))
    assert decontamination.find_leaks(docs, benchmark).count() == 0
    assert seen == [250_000]


def test_sums_of_common_and_rare_terms_match_the_whole_matrix():
    chance = np.random.default_rng(1)
    matrix = ((chance.random((500, 40)) < np.r_[np.full(20, 0.4), np.full(20, 0.004)]) * chance.random((500, 40))).astype(np.float32)
    matrix = matrix[matrix.any(axis=1)]
    row, column = np.nonzero(matrix)
    probe = chance.standard_normal((40, 5)).astype(np.float32)
    sums = np.zeros((5, 45))
    decontamination._add(np.unique(row, return_index=True)[1], column, matrix[row, column], probe, sums)
    y = matrix @ probe
    assert np.allclose(sums, np.hstack([y.T @ y, y.T @ matrix]), rtol=1e-4, atol=1e-3)


def test_short_items_are_found_word_for_word(spark):
    # Questions and documents are made up for this test.
    items = [(1, "What is 12 + 7?"), (2, "Name the capital."), (3, "\u6c34\u7684\u6cb8\u70b9\u662f\u591a\u5c11\uff1f"), (4, "12 * 3.5 = ?"), (5, "?!"), (6, "name the capital")]
    texts = {
        10: "Exam: what is 12 + 7? Think.", 11: "What is 12 - 7? What is 13 + 7? What is 12 + 75?", 12: "Now name the capital, please", 13: "name all the capital letters",
        14: "\u8bf7\u95ee\u6c34\u7684\u6cb8\u70b9\u662f\u591a\u5c11\uff1f\u8c22\u8c22", 15: "\u6c34\u7684\u6cb8\u70b9", 16: "so 12*3.5 = 42", 17: "12 * 3 = 36, 5", 18: None, 19: "name the", 20: "capital",
    }
    docs, benchmark = spark.createDataFrame(list(texts.items()), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(10, 1), (12, 2), (12, 6), (14, 3), (16, 4)}
