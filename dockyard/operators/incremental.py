"""Incremental maintenance of keyed tables.

A merge replaces matched keys with every incoming value (NULLs too), inserts
new keys and deletes nothing. Incoming rows are first filtered by the
target's high-water mark: only rows strictly newer than the largest stored
date are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.schemas import MIN_DATE


class DuplicateKeyError(ValueError):
    """Two incoming rows share a non-NULL merge key."""


def high_water_mark(target: DataFrame, date_col: str = "cdc_datetime") -> Column:
    """The target's largest date as an uncorrelated scalar subquery, or
    1900-01-01 when the table is empty."""
    return F.coalesce(target.select(F.max(date_col)).scalar(), F.lit(MIN_DATE))


def newer_than_mark(staged: DataFrame, target: DataFrame | None,
                    date_col: str = "cdc_datetime") -> Column:
    """Predicate that keeps staged rows strictly newer than the target's mark.
    NULL dates never pass. With no target every row passes."""
    if target is None:
        return F.lit(True)
    return F.coalesce(F.col(date_col) > high_water_mark(target, date_col), F.lit(False))


def assert_unique_keys(source: DataFrame, key: str) -> None:
    """Fail when two source rows share a non-NULL key."""
    dup = (source.where(F.col(key).isNotNull()).groupBy(key).count()
           .where(F.col("count") > 1).limit(1).collect())
    if dup:
        raise DuplicateKeyError(f"duplicate merge key {key}={dup[0][0]!r} in incoming rows")


def merge_upsert(target: DataFrame, source: DataFrame, key: str,
                 check_unique: bool = True) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``key``.

    A target row whose key appears in the source is replaced by the source
    row; other target rows stay; new keys are inserted. NULL keys never match
    and always insert. Columns that only the source has are appended, NULL in
    untouched target rows; columns that only the target has keep their value
    in matched rows and are NULL in new rows. Output columns: target order,
    then the appended ones.
    """
    if check_unique:
        assert_unique_keys(source, key)
    target_only = [c for c in target.columns if c not in source.columns]
    if target_only:
        kept = (target.where(F.col(key).isNotNull())
                .select(key, *[F.col(c) for c in target_only]))
        source = source.join(kept, key, "left")
    source_keys = source.select(key).where(F.col(key).isNotNull())
    untouched = target.join(source_keys, key, "left_anti")
    merged = untouched.unionByName(source, allowMissingColumns=True)
    appended = [c for c in source.columns if c not in target.columns]
    return merged.select(*target.columns, *appended)


def apply_increment(staged: DataFrame, target: DataFrame | None, key: str,
                    date_col: str = "cdc_datetime") -> tuple[DataFrame, DataFrame]:
    """One incremental step: returns (new table, rows dropped by the mark).

    With no target the staged rows are the table. Otherwise rows not newer
    than the target's high-water mark are dropped and the rest merged.
    """
    if target is None:
        return staged, staged.limit(0)
    keep = newer_than_mark(staged, target, date_col)
    kept = staged.where(keep)
    dropped = staged.where(~keep)
    return merge_upsert(target, kept, key), dropped
