import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dockyard.functions import add_hours, date_key, parse_decimal, parse_int, surrogate_key
from dockyard.functions.calendar import dim_date
from dockyard.functions.keys import row_change_hash


def test_surrogate_key_is_unsigned_low_64_bits_of_md5(spark):
    row = spark.sql("select 'abc' a, 'ab' b, 'c' c, 'a' d, 'bc' e, cast(null as string) n").select(
        surrogate_key("a").alias("k"), surrogate_key("b", "c").alias("k1"),
        surrogate_key("d", "e").alias("k2"), surrogate_key("d", "n").alias("kn")).first()
    assert row.k == Decimal("15462616177412505458")
    assert row.k1 == row.k2
    assert row.kn is None


def test_surrogate_key_renders_dates_iso(spark):
    row = spark.sql("select 'P1' p, date'2025-02-03' d").select(
        surrogate_key("p", "d").alias("k"), surrogate_key(F.lit("P12025-02-03")).alias("k2")).first()
    assert row.k == row.k2


def test_row_change_hash_tells_null_positions_apart(spark):
    df = spark.sql("select 'a' x, cast(null as string) y union all select null, 'a'")
    h = [r[0] for r in df.select(row_change_hash(["x", "y"])).collect()]
    assert h[0] != h[1]


def test_casts(spark):
    row = spark.sql("select '1.005' d, '12.5' i, date'2025-02-03' day").select(
        parse_decimal("d", 10, 2).alias("d"), parse_int("i").alias("i"), date_key("day").alias("k")).first()
    assert row.d == Decimal("1.01") and row.i == 13 and row.k == 20250203


def test_add_hours_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1), Decimal(h)) for h in ("23.49", "23.50", "-0.50")],
                               "d date, h decimal(10,2)")
    got = [r[0] for r in df.select(add_hours("d", "h")).collect()]
    assert got == [dt.datetime(2025, 1, 1, 23), dt.datetime(2025, 1, 2, 0), dt.datetime(2024, 12, 31, 23)]
    none = spark.createDataFrame([(dt.date(2025, 1, 1), None)], "d date, h decimal(10,2)")
    assert none.select(add_hours("d", "h")).first()[0] == dt.datetime(2025, 1, 1)


def test_calendar_known_days(spark):
    cal = dim_date(spark)
    assert cal.count() == 22279
    assert len(cal.columns) == 37
    rows = {r.date_day: r for r in cal.where(F.col("date_day").isin(
        dt.date(2021, 1, 3), dt.date(2024, 2, 29), dt.date(2024, 12, 30))).collect()}
    r = rows[dt.date(2021, 1, 3)]
    assert (r.day_of_week, r.day_of_week_iso, r.iso_week_of_year) == (1, 7, 53)
    assert r.week_start_date == dt.date(2021, 1, 3) and r.iso_week_start_date == dt.date(2020, 12, 28)
    assert r.quarter_end_date == dt.date(2021, 3, 31)
    r = rows[dt.date(2024, 2, 29)]
    assert (r.day_of_week, r.day_of_week_iso, r.iso_week_of_year) == (5, 4, 9)
    assert r.week_start_date == dt.date(2024, 2, 25) and r.prior_year_date_day == dt.date(2023, 2, 28)
    r = rows[dt.date(2024, 12, 30)]
    assert (r.day_of_week, r.day_of_week_iso, r.iso_week_of_year) == (2, 1, 1)
    assert r.iso_week_start_date == dt.date(2024, 12, 30) and r.quarter_end_date == dt.date(2024, 12, 31)
    last = cal.agg(F.max("date_day")).first()[0]
    assert last == dt.date(2050, 12, 30)
