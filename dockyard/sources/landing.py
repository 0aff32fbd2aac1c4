"""The landing area and its change feed.

The change feed has one row per file event: ``change_id`` (increasing with
landing time), ``relative_path``, ``action`` (INSERT or DELETE),
``is_update``, ``size_bytes``, ``md5``, ``last_modified`` and ``landed_at``.
From it we derive what the folder holds now, which files are new, and
which daily run loads each file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.schemas import FEEDS

CHANGE_FEED_DDL = ("change_id bigint, relative_path string, action string, is_update boolean, "
                   "size_bytes bigint, md5 string, last_modified timestamp_ntz, "
                   "landed_at timestamp_ntz")

# Daily runs start at this hour and take the files landed in the 24 hours before.
RUN_HOUR = 3


def feed_of(path: Column, feeds: Sequence[str] = FEEDS, other: str | None = None) -> Column:
    """The feed a path belongs to: the feed name it starts with
    (case-sensitive), else ``other``."""
    expr = F.lit(other).cast("string")
    for f in reversed(list(feeds)):
        expr = F.when(path.startswith(f), F.lit(f)).otherwise(expr)
    return expr


def latest_events(changes: DataFrame) -> DataFrame:
    """The latest event (highest ``change_id``) of each path.

    A grouped ``max_by`` is partially aggregated before the shuffle, so a
    path with many events costs one row per map task.
    """
    cols = [c for c in changes.columns if c != "relative_path"]
    latest = changes.groupBy("relative_path").agg(
        F.max_by(F.struct(*cols), F.col("change_id")).alias("e"))
    return latest.select("relative_path", *[F.col(f"e.{c}").alias(c) for c in cols])


def file_listing(changes: DataFrame) -> DataFrame:
    """Files in the landing folder now: paths whose latest event is an
    INSERT, with that event's size, checksum and file time."""
    return (latest_events(changes).where(F.col("action") == "INSERT")
            .select("relative_path", "size_bytes", "md5", "last_modified"))


def deleted_files(changes: DataFrame) -> DataFrame:
    """Paths that were in the landing folder and are gone: their latest event
    is a DELETE."""
    return latest_events(changes).where(F.col("action") == "DELETE").select("relative_path")


def top_level(path: Column) -> Column:
    return ~path.contains("/")


def run_date_of(landed_at: Column, run_hour: int = RUN_HOUR) -> Column:
    """The daily run that takes a file landed at ``landed_at``: the run of
    date R takes [R-1 run_hour:00, R run_hour:00)."""
    shifted = landed_at - F.make_dt_interval(F.lit(0), F.lit(run_hour))
    return F.date_add(F.to_date(shifted), 1)


def first_inserts(changes: DataFrame) -> DataFrame:
    """The first INSERT event of each path."""
    ins = changes.where(F.col("action") == "INSERT")
    cols = [c for c in changes.columns if c != "relative_path"]
    first = ins.groupBy("relative_path").agg(F.min_by(F.struct(*cols), F.col("change_id")).alias("e"))
    return first.select("relative_path", *[F.col(f"e.{c}").alias(c) for c in cols])


def assign_runs(changes: DataFrame, feeds: Sequence[str] = FEEDS,
                run_hour: int = RUN_HOUR) -> DataFrame:
    """Which run loads each feed file: a path loads once, at its first
    INSERT, in the run whose window holds its landing time. Paths that start
    with no feed name are never loaded."""
    first = first_inserts(changes)
    routed = first.withColumn("feed", feed_of(F.col("relative_path"), feeds))
    return (routed.where(F.col("feed").isNotNull())
            .select("relative_path", "feed", run_date_of(F.col("landed_at"), run_hour).alias("run_date"),
                    "change_id", "landed_at"))


def landed_before(changes: DataFrame, instant: dt.datetime) -> DataFrame:
    """Paths with an INSERT event that landed before ``instant``, deleted or not."""
    return (changes.where((F.col("action") == "INSERT") & (F.col("landed_at") < F.lit(instant)))
            .select("relative_path").distinct())


def files_to_load(local_names: DataFrame, changes: DataFrame, as_of: dt.datetime,
                  suffix: str = ".csv") -> DataFrame:
    """Local ``.csv`` names not yet in the landing area as of ``as_of``,
    compared as exact text."""
    landed = landed_before(changes, as_of).select(F.col("relative_path").alias("file_name"))
    local = local_names.select("file_name").where(F.col("file_name").endswith(suffix)).distinct()
    return local.join(landed, "file_name", "left_anti")


def list_folder(spark, folder: str, recursive: bool = False) -> DataFrame:
    """Files actually present in a folder, as a table: relative path, size
    and modification time. File contents are never read (the binary-file
    source is pruned to its metadata columns)."""
    base = folder.rstrip("/")
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(base).select("path", "length", "modificationTime")
    rel = F.regexp_replace(F.col("path"), r"^.*?" + base.replace(".", r"\.") + "/", "")
    return files.select(rel.alias("relative_path"), F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("last_modified"))
