import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockyard.operators import quality
from dockyard.operators.dedup import latest_per_key
from dockyard.operators.incremental import DuplicateKeyError, apply_increment, merge_upsert
from dockyard.operators.sentiment import Lexicon, with_aspect_labels

D1, D2, D3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)
OPEN = dt.date(9999, 1, 1)

LEX = Lexicon(
    aspects={"address": ("address", "postcode"), "customer_at_home": ("customer", "recipient"),
             "traffic": ("traffic", "roadworks"), "weather": ("weather", "rain")},
    positive=("good", "great", "fine"), negative=("terrible", "bad"), negators=("not", "never"))


def test_latest_per_key_null_first_and_full_tiebreak(spark):
    df = spark.createDataFrame(
        [("k", D1, "a"), ("k", None, "b"), ("j", D2, "x"), ("j", D2, "y"), (None, D1, "n")],
        "k string, d date, v string")
    got = {r.k: (r.d, r.v) for r in latest_per_key(df, ["k"], ["d"]).collect()}
    assert got == {"k": (None, "b"), "j": (D2, "y"), None: (D1, "n")}
    # Order and partitioning do not change the choice.
    again = {r.k: (r.d, r.v) for r in latest_per_key(df.repartition(3).orderBy(F.rand(7)), ["k"], ["d"]).collect()}
    assert again == got


def test_latest_per_key_plans_a_partial_limit_before_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    plan = latest_per_key(df, ["k"], ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


TARGET = [("A", 1, D1), ("B", 2, D2)]
SCHEMA = "k string, v int, cdc_datetime date"


def _merge(spark, incoming, schema=SCHEMA):
    target = spark.createDataFrame(TARGET, SCHEMA)
    src = spark.createDataFrame(incoming, schema)
    new, _ = apply_increment(src, target, "k")
    return {r.k: r.asDict() for r in new.collect()}


def test_merge_takes_every_incoming_value(spark):
    got = _merge(spark, [("A", None, D3)])
    assert got["A"]["v"] is None and got["B"]["v"] == 2


def test_merge_inserts_and_ignores_old_rows(spark):
    assert _merge(spark, [("C", 3, D3)])["C"]["v"] == 3
    assert _merge(spark, [("B", 9, D2)])["B"]["v"] == 2
    assert "C" not in _merge(spark, [("C", 3, D1)])


def test_merge_appends_new_columns(spark):
    got = _merge(spark, [("A", 5, D3, "x")], SCHEMA + ", extra string")
    assert got["A"]["extra"] == "x" and got["B"]["extra"] is None


def test_merge_rejects_duplicate_keys_and_keeps_missing_columns(spark):
    with pytest.raises(DuplicateKeyError):
        _merge(spark, [("A", 5, D3), ("A", 6, D3)])
    target = spark.createDataFrame(TARGET, SCHEMA)
    src = spark.createDataFrame([("A", D3), ("Z", D3)], "k string, cdc_datetime date")
    got = {r.k: r.v for r in merge_upsert(target, src, "k").collect()}
    assert got == {"A": 1, "B": 2, "Z": None}


def test_merge_of_nothing_keeps_target(spark):
    got = _merge(spark, [], SCHEMA)
    assert set(got) == {"A", "B"}


SCD_SCHEMA = "vehicle_id string, nk string, x string, cdc_datetime date"


def _labels(spark, note):
    df = spark.createDataFrame([(note,)], "note string")
    return with_aspect_labels(df, "note", list(LEX.aspects), LEX).first().asDict()


def test_sentiment_examples(spark):
    r = _labels(spark, "Traffic was terrible, but the weather was good.")
    assert (r["traffic_sentiment"], r["weather_sentiment"], r["address_sentiment"]) == (
        "negative", "positive", "unknown")
    assert _labels(spark, "Weather was not good.")["weather_sentiment"] == "negative"
    assert _labels(spark, "Traffic was good; later traffic was terrible.")["traffic_sentiment"] == "mixed"
    assert _labels(spark, "Checked the address.")["address_sentiment"] == "neutral"
    assert _labels(spark, None)["address_sentiment"] is None
    # "butter" is not the word "but": one clause, positive.
    assert _labels(spark, "Butter-soft rain was great")["weather_sentiment"] == "positive"


def _violations(spark, check, values, dtype):
    from decimal import Decimal
    if dtype.startswith("decimal"):
        values = [None if v is None else Decimal(v) for v in values]
    df = spark.createDataFrame([(v,) for v in values], f"{check.column} {dtype}")
    return sorted((r[0] for r in df.where(check.failing()).collect()), key=str)


def test_quality_checks(spark):
    C = quality.Check
    assert _violations(spark, C("t", "c", "not_null"), ["a", None], "string") == [None]
    assert _violations(spark, C("t", "c", "accepted_values", values=("Open",)),
                       ["Open", "open", "Pending", None], "string") == ["Pending", "open"]
    assert [str(v) for v in _violations(spark, C("t", "c", "max_200", max_value=200),
                                        ["200", "200.01", "-1", None], "decimal(10,2)")] == ["200.01"]
    assert _violations(spark, C("t", "c", "regex", pattern="[0-9]+"), ["123", "AB1", "ABC", None],
                       "string") == ["ABC"]
    assert [str(v) for v in _violations(spark, C("t", "c", "non_negative"), ["0", "-0.01", None],
                                        "decimal(10,2)")] == ["-0.01"]
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "c string")
    rep = quality.run_checks({"t": df}, [C("t", "c", "unique")]).first()
    assert rep.violations == 1


def test_newest_rows_move_only_columns_that_can_decide(spark):
    """Ties end at the last column that is used; the long note behind it stays out of the plan."""
    rows = [("a", 1, "x", "p", "n1"), ("a", 2, "x", "q", "n2"), ("a", 2, "y", None, "n3"), ("a", 2, "y", "r", "n4"),
            ("b", None, "z", "s", "n5"), ("b", 9, "z", "t", "n6"), (None, 1, None, "u", "n7"), (None, 1, "w", "v", "n8")]
    df = spark.createDataFrame(rows, "k string, d int, v string, w string, note string")
    whole = latest_per_key(df, ["k"], ["d"]).select("k", "d", "w")
    narrow = latest_per_key(df, ["k"], ["d"], columns=["d", "w"])
    assert narrow.columns == ["k", "d", "w"]
    assert sorted(map(repr, narrow.collect())) == sorted(map(repr, whole.collect()))
    sorts = [line for line in narrow._jdf.queryExecution().executedPlan().toString().split("\n") if "Sort [" in line]
    assert sorts and not any("note" in line for line in sorts)
