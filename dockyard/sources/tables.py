"""Parquet table access by folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockyard.schemas import FEEDS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_feeds(spark: SparkSession, base_dir: str, feeds=FEEDS) -> dict[str, DataFrame]:
    """The typed feed tables of a folder, by feed name."""
    return {f: read_table(spark, base_dir, f) for f in feeds}
