"""Audits of the landing area and of the incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockyard.operators.quality import RAW_CHECKS, exceptions
from dockyard.schemas import FEEDS, MIN_DATE
from dockyard.sources.landing import assign_runs, first_inserts, top_level

_FEED_FILE = r"^({feeds})_([0-9]{{8}})_[^/]+\.csv$"


def feed_lateness_report(changes: DataFrame, feeds=FEEDS, run_hour: int = 3,
                         old_days: int = 30) -> DataFrame:
    """Per feed: files, files landed at or after the run that should have
    taken them (run_hour on the day after the file's date), the worst delay
    in hours, and files whose file time is over ``old_days`` before landing."""
    pattern = _FEED_FILE.format(feeds="|".join(feeds))
    first = first_inserts(changes)
    p = F.col("relative_path")
    files = first.where(top_level(p) & p.rlike(pattern)).select(
        F.regexp_extract(p, pattern, 1).alias("feed"),
        F.try_to_timestamp(F.regexp_extract(p, pattern, 2), F.lit("yyyyMMdd")).alias("file_day"),
        "landed_at", "last_modified")
    due = (F.date_add(F.to_date("file_day"), 1).cast("timestamp_ntz")
           + F.make_dt_interval(F.lit(0), F.lit(run_hour)))
    files = files.where(F.col("file_day").isNotNull()).withColumn("due", due)
    # Difference of the stored (time-zone-less) times, whatever the session zone.
    delay_hours = F.timestamp_diff("MICROSECOND", F.col("due"), F.col("landed_at")) / 3.6e9
    old = F.col("last_modified") < F.col("landed_at") - F.make_dt_interval(F.lit(old_days))
    return files.groupBy("feed").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("landed_at") >= F.col("due")).alias("late_files"),
        F.max(delay_hours).alias("max_delay_hours"),
        F.count_if(old).alias("old_file_time"))


def run_files(changes: DataFrame, feeds=FEEDS) -> DataFrame:
    """Feed files with the run that loads them (see ``assign_runs``)."""
    return assign_runs(changes, feeds)


def high_water_mark_drops(changes: DataFrame, feed_rows: dict[str, DataFrame]) -> DataFrame:
    """Per run and feed: the feed's stored high-water date before the run
    (largest non-NULL report date of its earlier runs' files, 1900-01-01 if
    none), the run's rows and how many are at or below that mark.

    Each feed is read once and counted per run and report date; marks and
    late rows both come from those counts.
    """
    runs = run_files(changes).select("relative_path", "feed", "run_date")
    rows = None
    for feed, df in feed_rows.items():
        part = df.select(F.lit(feed).alias("feed"), F.col("source_file").alias("relative_path"),
                         "report_date")
        rows = part if rows is None else rows.unionByName(part)
    # A run without rows keeps its line through the outer side of the join.
    counts = (runs.join(rows.withColumn("n", F.lit(1)), ["feed", "relative_path"], "left")
              .groupBy("feed", "run_date", "report_date").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")))
    earlier = (Window.partitionBy("feed").orderBy(F.unix_date("run_date"))
               .rangeBetween(Window.unboundedPreceding, -1))
    marked = counts.withColumn("mark", F.coalesce(F.max("report_date").over(earlier), F.lit(MIN_DATE)))
    late = F.col("report_date").isNull() | (F.col("report_date") <= F.col("mark"))
    return marked.groupBy("run_date", "feed", "mark").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("bigint").alias("late_rows"))


def feed_quality_by_run(changes: DataFrame, feed_rows: dict[str, DataFrame], checks=RAW_CHECKS) -> DataFrame:
    """Result of every row check for every daily run that loads a file: the
    run's rows of the feed and how many fail. Feeds without rows in a run
    count zero.

    Rows are counted per file first, so only one row per file meets its run.
    """
    files = run_files(changes).select("relative_path", "feed", "run_date")
    runs = files.select("run_date").distinct()
    report = None
    for feed, df in feed_rows.items():
        own = [c for c in checks if c.table == feed]
        names = [f"c{i}" for i in range(len(own))]
        per_file = df.groupBy(F.col("source_file").alias("relative_path")).agg(
            F.count(F.lit(1)).alias("rows"), *[F.count_if(c.failing()).alias(n) for c, n in zip(own, names)])
        per_run = (files.where(F.col("feed") == feed).join(per_file, "relative_path")
                   .groupBy("run_date").agg(*[F.sum(n).alias(n) for n in ("rows", *names)]))
        results = F.array(*[F.struct(
            F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"), F.lit(c.name).alias("check_name"),
            F.lit(c.severity).alias("severity"), F.col("rows"), F.col(n).alias("violations")) for c, n in zip(own, names)])
        part = runs.join(per_run, "run_date", "left").na.fill(0).select("run_date", F.inline(results))
        report = part if report is None else report.unionByName(part)
    return report


def exceptions_by_run(changes: DataFrame, feed_rows: dict[str, DataFrame]) -> DataFrame:
    """Rows that fail a check, with the daily run that loads them."""
    runs = run_files(changes).select(F.col("relative_path").alias("source_file"), F.col("feed").alias("table_name"), "run_date")
    return exceptions(feed_rows, severity=None).join(runs, ["table_name", "source_file"]).select(
        "run_date", "table_name", "column_name", "check_name", "source_file", "value")
