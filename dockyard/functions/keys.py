"""Surrogate keys and change hashes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_key_parts(*parts: ColumnLike, separator: str | None = None) -> Column:
    """Join key parts as text. Dates render as yyyy-MM-dd.

    With no separator the parts are simply concatenated, so ('ab', 'c') and
    ('a', 'bc') give the same text; a NULL part makes the whole key NULL.
    """
    cols = [_col(p).cast("string") for p in parts]
    if separator is None:
        return F.concat(*cols)
    joined = F.concat_ws(separator, *cols)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return F.when(~any_null, joined)


def surrogate_key(*parts: ColumnLike, separator: str | None = None) -> Column:
    """64-bit surrogate key: the last 16 hex digits of the MD5 of the joined
    parts, read as an unsigned number and typed decimal(20,0).

    The value can exceed the signed 64-bit range, hence the decimal type.
    """
    digest = F.md5(concat_key_parts(*parts, separator=separator))
    return F.conv(F.substring(digest, 17, 16), 16, 10).cast(T.DecimalType(20, 0))


def row_change_hash(columns: Iterable[ColumnLike]) -> Column:
    """64-bit hash of a row's tracked columns, used to find changed rows.

    Each value is preceded by its NULL flag, so a NULL differs from every
    value and moving a value between columns changes the hash.
    """
    args: list[Column] = []
    for c in columns:
        col = _col(c)
        args.extend([col.isNull(), col])
    return F.xxhash64(*args)


def tracked_columns(all_columns: Iterable[str], exclude: Iterable[str]) -> list[str]:
    """Columns in schema order minus an exclusion list matched without case."""
    drop = {e.lower() for e in exclude}
    return [c for c in all_columns if c.lower() not in drop]
