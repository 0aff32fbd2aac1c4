"""Tables with one partition for each run that wrote to them."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockyard.operators.dedup import latest_per_key
from dockyard.sources import fs


class RunTable:
    """A table partitioned by the run that stored each row.

    Runs are added without touching the rows of others. Storing a run again,
    whether it had finished or stopped halfway, replaces its partition, so its
    rows are there once. Partitions appear when a write is complete.

    A table with a key is merged on read: its current row of a key is the one
    of the last run that wrote the key, so a small run writes few rows however
    large the table is. ``compact`` bounds what readers go through.
    """

    def __init__(self, spark: SparkSession, path: str, run: str = "run"):
        self.spark, self.path, self.run = spark, path.rstrip("/"), run

    @property
    def schema(self) -> T.StructType | None:
        """Columns in the order in which they were added, or None before the first write."""
        path = f"{self.path}/_schema.json"
        return T.StructType.fromJson(json.loads(fs.read_text(self.spark, path))) if fs.exists(self.spark, path) else None

    def _know(self, rows: DataFrame) -> None:
        known = self.schema or T.StructType()
        added = [field for field in rows.schema if field.name not in known.names]
        if added:
            fs.write_text(self.spark, f"{self.path}/_schema.json", T.StructType([*known.fields, *added]).json())

    def put_run(self, rows: DataFrame, run: int) -> None:
        """Stores the rows of one run, each task's as a file. No row is moved
        for it, so this suits a large run."""
        self._know(rows)
        rows.drop(self.run).write.mode("overwrite").parquet(f"{self.path}/{self.run}={run}")

    def put(self, rows: DataFrame, runs: list[int] | None = None, in_place: bool = False) -> None:
        """Stores the rows of one or several runs, each over as many files as
        its size calls for. With ``in_place`` every task stores its own rows,
        none of which is moved; this suits rows that come run by run. Runs listed in ``runs`` that now have no rows lose
        what a stopped attempt may have left of them. New columns are appended
        to the table and are NULL in older rows.
        """
        self._know(rows)
        for left in set(runs or ()) & set(self.runs()):
            self.spark.createDataFrame([], rows.drop(self.run).schema).write.mode("overwrite").parquet(
                f"{self.path}/{self.run}={left}")
        rows = rows if in_place else rows.hint("rebalance", self.run)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.run).parquet(self.path))

    def runs(self) -> list[int]:
        """Numbers of the stored runs."""
        return [int(n.split("=")[1]) for n in fs.list_names(self.spark, self.path, dirs_only=True)
                if n.startswith(f"{self.run}=") and n.split("=")[1].isdigit()]

    def rows(self, first: int | None = None, last: int | None = None) -> DataFrame | None:
        """The rows of all runs with their run, or None before the first
        write. With numbers given, only partitions of runs from ``first`` to
        ``last`` are looked at."""
        schema = self.schema
        if schema is None:
            return None
        reader = self.spark.read.schema(schema)
        if first is None and last is None:
            return reader.parquet(self.path)
        runs = [r for r in self.runs() if (first is None or r >= first) and (last is None or r <= last)]
        if not runs:
            return self.spark.createDataFrame([], schema)
        return reader.option("basePath", self.path).parquet(*[f"{self.path}/{self.run}={r}" for r in runs])

    def _compacted(self, before: int | None) -> int | None:
        names = fs.list_names(self.spark, f"{self.path}/_compacted")
        done = [int(n) for n in names if fs.exists(self.spark, f"{self.path}/_compacted/{n}/_SUCCESS")]
        return max((n for n in done if before is None or n < before), default=None)

    def current(self, key: str, before: int | None = None, only: DataFrame | None = None) -> DataFrame | None:
        """The current row of every key, and all rows without a key, with
        their run; with ``before``, as they stood before that run. With
        ``only``, a table of keys, other keys are left out before any shuffle."""
        start = self._compacted(before)
        removed = [n for n in map(int, fs.list_names(self.spark, f"{self.path}/_removed"))
                   if (start is None or n > start) and (before is None or n < before)]
        rows = self.rows(None if start is None else start + 1, None if before is None else before - 1)
        if rows is None:
            return None
        if start is not None:
            older = self.spark.read.schema(self.schema).parquet(f"{self.path}/_compacted/{start}")
            rows = rows.unionByName(older)
        rows = rows.withColumn("__removed", F.lit(False))
        if removed:
            gone = self.spark.read.schema(T.StructType([self.schema[key], self.schema[self.run]])).parquet(
                *[f"{self.path}/_removed/{n}" for n in removed])
            rows = rows.unionByName(gone.withColumn("__removed", F.lit(True)), allowMissingColumns=True)
        if only is not None:
            rows = rows.join(only.select(key), key, "left_semi")
        keyed = latest_per_key(rows.where(F.col(key).isNotNull()), [key], [self.run], tiebreak_all=False)
        return keyed.unionByName(rows.where(F.col(key).isNull())).where(~F.col("__removed")).drop("__removed")

    def remove(self, keys: DataFrame, key: str, run: int) -> None:
        """Takes keys out of the table as of ``run``, which must not store rows
        of them. A later run may bring them back."""
        (keys.where(F.col(key).isNotNull()).select(F.col(key), F.lit(run).cast(self.schema[self.run].dataType).alias(self.run))
         .write.mode("overwrite").parquet(f"{self.path}/_removed/{run}"))

    def compact(self, key: str, run: int) -> None:
        """Stores the table as it stands after ``run``; later reads start there.
        The partitions of the runs stay, for the history they hold."""
        self.current(key, run + 1).write.mode("overwrite").parquet(f"{self.path}/_compacted/{run}")

    def merge(self, rows: DataFrame, key: str) -> None:
        """Stores a run whose rows update the table by ``key``. Columns that
        the rows lack keep their values in matched rows."""
        kept = [c for c in (self.schema.names if self.schema else []) if c not in rows.columns]
        if kept:
            rows = rows.join(self.current(key).where(F.col(key).isNotNull()).select(key, *kept), key, "left")
        self.put(rows)
