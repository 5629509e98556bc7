"""Small made-up tables for the operators' tests."""

import random

import pytest


@pytest.fixture(scope="session")
def word():
    """Draws words of a made-up language; the same on every run."""
    chance = random.Random(3)
    known = ["".join(chance.choices("abcdefghij", k=chance.randint(2, 7))) for _ in range(20_000)]
    return lambda n, seed: random.Random(seed).choices(known, k=n)


@pytest.fixture(scope="session")
def odd_texts(word):
    """Ids and texts: nulls, empty and blank ones, copies, near copies, shared passages, a long one, odd characters."""
    base, passage = word(300, 1), word(40, 2)
    rows = [(k, " ".join(word(120, 100 + k))) for k in range(30)]
    rows += [(40 + k, " ".join(base)) for k in range(5)]
    rows += [(50 + k, " ".join(base[: 7 * k] + ["changed"] + base[7 * k + 1 :])) for k in range(12)]
    rows += [(70 + k, " ".join(word(30, 200 + k) + passage + word(k, 300 + k))) for k in range(8)]
    rows += [(80, None), (81, ""), (82, " \t\n"), (83, "one"), (84, "one two"), (85, "Ünï cöde   é\x0bÉ"), (86, None)]
    rows += [(90, " ".join(word(30_000, 5))), (91, "again and " * 200), (92, "again and " * 200)]
    rows += [(-5, " ".join(base)), (None, " ".join(base)), (None, None)]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with further columns whose names operators might use themselves."""
    rows = [(i, t, None if k % 7 == 0 else "en", k, "x", 1.0) for k, (i, t) in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, hash int, component_id string, position double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
