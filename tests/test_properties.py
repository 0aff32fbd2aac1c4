"""Property tests on generated rows."""

import datetime as dt
import functools

from hypothesis import given, settings
from hypothesis import strategies as st

from dockyard.operators.dedup import latest_per_key
from dockyard.operators.incremental import merge_upsert

DAYS = [dt.date(2025, 1, d) for d in range(1, 8)]
OPEN = dt.date(9999, 1, 1)

rows_st = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(DAYS + [None]),
                             st.sampled_from(["x", "y", "Z", "", None])), min_size=1, max_size=25)


def _cmp(a, b):
    for x, y in zip(a, b):
        if x == y:
            continue
        if x is None:
            return -1
        if y is None:
            return 1
        return -1 if x > y else 1
    return 0


@settings(max_examples=12, deadline=None)
@given(rows_st, st.integers(1, 4))
def test_latest_per_key_is_the_brute_force_choice_for_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, d date, v string").repartition(parts)
    got = sorted(map(tuple, latest_per_key(df, ["k"], ["d"]).collect()), key=repr)
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    want = sorted((sorted(g, key=functools.cmp_to_key(lambda a, b: _cmp((a[1], *a), (b[1], *b))))[0]
                   for g in groups.values()), key=repr)
    assert got == want


@settings(max_examples=10, deadline=None)
@given(rows_st)
def test_merging_the_same_batch_twice_changes_nothing(spark, rows):
    target = spark.createDataFrame([("a", DAYS[0], "t"), ("q", DAYS[0], "t")], "k string, d date, v string")
    source = latest_per_key(spark.createDataFrame(rows, "k string, d date, v string"), ["k"], ["d"])
    once = merge_upsert(target, source, "k")
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = merge_upsert(once, source, "k")
    key_nulls = sum(1 for r in source.collect() if r.k is None)
    # Rows with a NULL key never match, so a second merge inserts them again.
    assert twice.count() == once.count() + key_nulls
    assert sorted(map(tuple, twice.where("k is not null").collect()), key=repr) == \
        sorted(map(tuple, once.where("k is not null").collect()), key=repr)
    assert once.where("k is not null").groupBy("k").count().where("count > 1").count() == 0


history_st = st.lists(st.tuples(st.sampled_from(["v1", "v2"]), st.sampled_from(DAYS),
                                st.sampled_from(["x", "y", None])), min_size=1, max_size=14)


def _one_per_key_day(history):
    seen = {}
    for nk, day, x in history:
        seen[(nk, day)] = x
    return [(f"{nk}@{day}", nk, x, day) for (nk, day), x in sorted(seen.items())]
