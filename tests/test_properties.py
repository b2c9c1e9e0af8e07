"""Generated inputs checked against plain-Python brute force."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.operators import profiling, quality
from orderlens.plans import incremental

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(stored=st.lists(st.tuples(KEYS, st.text("xyz", max_size=2)), max_size=8),
       batch=st.lists(st.tuples(KEYS, st.text("xyz", max_size=2)), max_size=8))
def test_merge_latest_matches_brute_force(spark, stored, batch):
    schema = "order_id string, v string, seq long"
    s_rows = [(k, v, i) for i, (k, v) in enumerate(stored)]
    b_rows = [(k, v, 100 + i) for i, (k, v) in enumerate(batch)]
    merged, rejected = incremental.merge_latest(spark.createDataFrame(s_rows, schema),
                                                spark.createDataFrame(b_rows, schema), "order_id", "seq")
    want = {}
    for k, v, _ in s_rows + b_rows:  # batch rows come later, and later rows win
        if k is not None:
            want[k] = v
    assert {r.order_id: r.v for r in merged.collect()} == want
    assert merged.count() == len(want)
    assert rejected.count() == sum(1 for k, _, _ in s_rows + b_rows if k is None)


@SETTINGS
@given(a=st.lists(KEYS, max_size=10), b=st.lists(KEYS, max_size=10))
def test_join_fanout_matches_brute_force(spark, a, b):
    left = spark.createDataFrame([(k,) for k in a], "k string")
    right = spark.createDataFrame([(k,) for k in b], "k string")
    got = profiling.profile_join_fanout(left, right, "k").first()
    ca, cb = Counter(k for k in a if k is not None), Counter(k for k in b if k is not None)
    shared = set(ca) & set(cb)
    assert (got.distinct_keys, got.total_rows_after_join) == (len(shared), sum(ca[k] * cb[k] for k in shared))


@SETTINGS
@given(rows=st.lists(st.tuples(KEYS, st.sampled_from([1, 2, None])), max_size=12))
def test_check_unique_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "a string, b int")
    got = {(r.a, r.b): r.n_records for r in quality.check_unique(df, ["a", "b"]).collect()}
    counts = Counter(r for r in rows if None not in r)
    assert got == {k: n for k, n in counts.items() if n > 1}
