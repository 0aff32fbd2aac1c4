"""The calendar dimension: one row per day with week, month, quarter and year
attributes, generated with ``spark.range``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.scalars import date_key
from dockyard.schemas import CALENDAR_END, CALENDAR_START


def calendar_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One ``date_day`` per day in [start, end)."""
    n = (end - start).days
    return spark.range(n).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def _week_start(d: Column) -> Column:
    # Weeks run Sunday to Saturday.
    return F.date_sub(d, F.dayofweek(d) - 1)


def _iso_week_start(d: Column) -> Column:
    return F.trunc(d, "week")


def calendar_columns(date_day: Column) -> list[Column]:
    """The 36 calendar attributes of a date, in output order."""
    d = date_day
    py = F.add_months(d, -12)
    yoy = F.date_sub(d, 364)
    q_start = F.trunc(d, "quarter")
    return [
        d.alias("date_day"),
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        py.alias("prior_year_date_day"),
        yoy.alias("prior_year_over_year_date_day"),
        F.dayofweek(d).alias("day_of_week"),
        (F.weekday(d) + 1).alias("day_of_week_iso"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        _week_start(d).alias("week_start_date"),
        F.date_add(_week_start(d), 6).alias("week_end_date"),
        _week_start(yoy).alias("prior_year_week_start_date"),
        F.date_add(_week_start(yoy), 6).alias("prior_year_week_end_date"),
        F.weekofyear(d).alias("week_of_year"),
        _iso_week_start(d).alias("iso_week_start_date"),
        F.date_add(_iso_week_start(d), 6).alias("iso_week_end_date"),
        _iso_week_start(yoy).alias("prior_year_iso_week_start_date"),
        F.date_add(_iso_week_start(yoy), 6).alias("prior_year_iso_week_end_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
        F.weekofyear(yoy).alias("prior_year_week_of_year"),
        F.weekofyear(yoy).alias("prior_year_iso_week_of_year"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(py, "month").alias("prior_year_month_start_date"),
        F.last_day(py).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        q_start.alias("quarter_start_date"),
        F.last_day(F.add_months(q_start, 2)).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("year_end_date"),
    ]


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar dimension keyed by ``date_id`` (yyyymmdd), sorted by day."""
    spine = calendar_spine(spark, start, end)
    return (spine.select(date_key("date_day").alias("date_id"), *calendar_columns(F.col("date_day")))
            .orderBy("date_day"))
