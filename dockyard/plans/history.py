"""Lasting history of the feeds: the rows of every daily run.

Raw tables hold the current run alone. The histories keep all of them, each in
a partition named after its run date.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockyard.plans.audits import run_files
from dockyard.sources.run_table import RunTable

APPENDED_ROWS_SQL = """
with files as (
  select relative_path, cast(min_by(landed_at, change_id) - interval 3 hour as date) + 1 run_date,
         regexp_extract(relative_path, '^(daily_delivery_report|customer_service_report|vehicle_usage_report|warehouse_inventory_report)') feed
  from landed_files where action = 'INSERT' group by relative_path),
feed_rows as (
  select 'daily_delivery_report' feed, source_file from daily_delivery_report union all
  select 'customer_service_report', source_file from customer_service_report union all
  select 'vehicle_usage_report', source_file from vehicle_usage_report union all
  select 'warehouse_inventory_report', source_file from warehouse_inventory_report),
counts as (
  select f.run_date, f.feed, count(*) n from feed_rows r join files f on r.source_file = f.relative_path and r.feed = f.feed
  group by all)
select run_date, feed table_name, coalesce(n, 0) appended, coalesce(sum(n) over (partition by feed order by run_date), 0) stored
from (select distinct run_date from files where feed <> '') cross join (select distinct feed from files where feed <> '')
left join counts using (run_date, feed)
"""


def append_runs(root: str, changes: DataFrame, feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Appends the rows of ``feeds`` to the histories under ``root``, each under
    the date of the run that loads its file; returns the histories by feed.

    Rows of files that no run loads are left out. Runs that are not among the
    rows stay as they are, and runs that are stored already are replaced, so a
    stopped job is simply repeated.
    """
    files = run_files(changes)
    histories = {}
    for feed, rows in feeds.items():
        own = files.where(F.col("feed") == feed).select(F.col("relative_path").alias("source_file"), "run_date")
        dated = rows.join(own, "source_file").select(*rows.columns, "run_date")
        history = RunTable(rows.sparkSession, f"{root}/{feed}", "run_date")
        history.put(dated)
        histories[feed] = history.rows()
    return histories


def appended_rows(changes: DataFrame, histories: Mapping[str, DataFrame]) -> DataFrame:
    """run_date, table_name, appended, stored: for each run that loads a file, and feed, the rows that the history
    holds from it, and all rows up to it."""
    runs = run_files(changes).select("run_date").distinct()
    report = None
    for feed, rows in histories.items():
        counts = rows.groupBy("run_date").agg(F.count("*").alias("appended"))
        part = runs.join(counts, "run_date", "left").select(
            "run_date", F.lit(feed).alias("table_name"), F.coalesce("appended", F.lit(0)).cast("bigint").alias("appended"))
        report = part if report is None else report.unionByName(part)
    so_far = Window.partitionBy("table_name").orderBy("run_date")
    return report.withColumn("stored", F.sum("appended").over(so_far))
