"""Tables in buckets, and rows given back by their counts."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from gridledger.operators.copies import repeat_rows
from gridledger.sinks.buckets import BucketedTable


def data_files(folder):
    return {os.path.join(at, f) for at, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_a_write_leaves_other_buckets_and_earlier_readers_alone(spark):
    folder = tempfile.mkdtemp(prefix="gridledger-buckets-")
    rows = spark.createDataFrame([(k, f"old {k}") for k in range(200)], "id long, name string")
    table = BucketedTable(spark, folder, rows.schema, buckets=16)
    assert table.read().count() == 0
    table.replace(rows, table.buckets_of(rows))
    before, earlier = data_files(folder), table.read()

    again = BucketedTable(spark, folder, rows.schema, buckets=99)
    assert again.buckets == 16
    changed = again.buckets_of(rows.where("id = 7"))
    assert len(changed) == 1
    inside = again.read(changed)
    assert 0 < inside.count() < 60
    again.replace(inside.withColumn("name", F.when(F.col("id") == 7, "new").otherwise(F.col("name"))), changed)

    assert before < data_files(folder) and len(data_files(folder) - before) == 1
    assert {r.id: r.name for r in earlier.collect()} == {k: f"old {k}" for k in range(200)}
    now = BucketedTable(spark, folder, rows.schema).read().collect()
    assert {r.id: r.name for r in now} == {k: "new" if k == 7 else f"old {k}" for k in range(200)} and len(now) == 200


def test_added_rows_lie_beside_the_stored_ones(spark):
    folder = tempfile.mkdtemp(prefix="gridledger-buckets-")
    rows = spark.createDataFrame([(k, "first") for k in range(50)], "id long, name string")
    table = BucketedTable(spark, folder, rows.schema, buckets=4)
    table.add(rows)
    table.add(rows.where("false"))
    before, more = data_files(folder), rows.where("id = 7").withColumn("name", F.lit("second"))
    table.add(more)
    again = BucketedTable(spark, folder, rows.schema)
    assert len(data_files(folder) - before) == 1 and again.added_to(1) == table.buckets_of(more)
    assert Counter(tuple(r) for r in again.read().collect()) == Counter([(k, "first") for k in range(50)] + [(7, "second")])


def test_rows_are_repeated_in_runs(spark):
    counts = {"none": 0, "one": 1, "full": 10, "more": 11, "many": 2345, None: 3}
    groups = spark.createDataFrame(list(counts.items()), "name string, n long")
    got = repeat_rows(groups, F.col("n"), "k", chunk=10).collect()
    assert Counter(r.name for r in got) == Counter({k: n for k, n in counts.items() if n})
    assert all({r.k for r in got if r.name == name} == set(range(n)) for name, n in counts.items())


def test_many_copies_of_one_row(spark):
    group = spark.createDataFrame([("a", 30_000_000)], "name string, n long")
    found = repeat_rows(group, F.col("n"), "k").agg(F.count("*"), F.max("k")).first()
    assert tuple(found) == (30_000_000, 29_999_999)
