"""Contracts entered twice are found without labels, and others are left alone."""

import random
from datetime import date, timedelta

from gridledger.plans.duplicates import duplicate_contracts

SCHEMA = "id long, type string, energy string, usage int, createdat date, startdate date, city string, productid int"


def test_second_entries_are_found(spark):
    """Made-up contracts over four years, so that dates tell most of them apart; every third was entered again with a slip of the pen, and some have nulls."""
    chance = random.Random(8)
    rows, pairs = [], set()
    for k in range(3000):
        created = date(2020, 1, 1) + timedelta(days=chance.randrange(1500))
        row = [k, chance.choice(["household", "business"]), chance.choice(["gas", "electricity"]), chance.randrange(1000, 9000), created,
               created + timedelta(days=chance.randrange(14, 60)), chance.choice(["Berlin", "Berlin", "Köln", "Bonn", "Ulm"]), 1000 + chance.choice([0, 0, 0, 1, 2, 3])]
        rows.append(tuple(row))
        if k % 3 == 0:
            row[0] = 10_000 + k
            slip = chance.randrange(5)
            if slip < 4:
                row[3:7] = [[row[3] + 100, *row[4:7]], [row[3], row[4] + timedelta(days=2), *row[5:7]], [*row[3:5], None, row[6]], [*row[3:6], row[6][1:]]][slip]
            rows.append(tuple(row))
            pairs.add((k, 10_000 + k))
    rows += [(k, None, None, None, None, None, None, None) for k in (-1, -2)] + [(None, *rows[0][1:]), rows[0]]
    found = duplicate_contracts(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {(r.id_a, r.id_b) for r in found}
    assert len(got) == len(found) and all(0 <= r.score <= 1 for r in found)
    assert len(got & pairs) >= 0.95 * len(got) and len(got & pairs) >= 0.9 * len(pairs)


def test_no_contracts(spark):
    assert duplicate_contracts(spark.createDataFrame([], SCHEMA)).collect() == []
