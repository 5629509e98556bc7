"""Properties of the current-table rule on small random tables, against a brute-force version."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridledger.operators.compare import side_counts, tag_two_loads
from gridledger.operators.versions import latest_versions, merge_into_current

SCHEMA = "id bigint, v string, modificationdate date"
COLS = ["id", "v", "modificationdate"]

rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),
        st.sampled_from(["a", "b", None]),
        st.one_of(st.none(), st.sampled_from([dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2020, 3, 1)])),
    ),
    max_size=12,
)


def brute_latest(data):
    best = {}
    for i, v, d in data:
        if i is None or d is None:
            continue
        best[i] = max(best.get(i, d), d)
    return sorted({(i, v, d) for i, v, d in data if i is not None and d is not None and d == best[i]}, key=repr)


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=rows, b=rows)
def test_latest_matches_brute_force_and_folds(spark, a, b):
    da, db = spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)
    want = brute_latest(a + b)
    assert collected(latest_versions(da.unionByName(db), COLS)) == want
    current = latest_versions(da, COLS)
    assert collected(merge_into_current(current, db, COLS)) == want
    assert collected(merge_into_current(current, db, COLS, max_broadcast_ids=0)) == want
    assert collected(latest_versions(latest_versions(da, COLS), COLS)) == brute_latest(a)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=rows, b=rows)
def test_new_rows_count_unmatched_copies(spark, a, b):
    da, db = spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)
    counts = side_counts(tag_two_loads(da, db, COLS), COLS)
    got = sum(r.n_new for r in counts.collect() if r.n_old == 0)
    assert got == sum(1 for r in a if r not in b)
