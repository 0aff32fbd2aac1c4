"""Parsing, cleaning and date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: ColumnLike, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date with an explicit format; malformed text fails the query."""
    return F.to_date(_col(c), fmt)


def parse_decimal(c: ColumnLike, precision: int, scale: int) -> Column:
    """Text to fixed point, rounding half up to the scale."""
    return _col(c).cast(T.DecimalType(precision, scale))


def parse_int(c: ColumnLike) -> Column:
    """Text to a 64-bit integer; fractional text rounds half up ('12.5' -> 13)."""
    return _col(c).cast(T.DecimalType(38, 0)).cast(T.LongType())


def parse_float(c: ColumnLike) -> Column:
    return _col(c).cast(T.DoubleType())


def strip_quotes(c: ColumnLike) -> Column:
    """Remove every double quote from free text."""
    return F.replace(_col(c), F.lit('"'), F.lit(""))


def date_key(c: ColumnLike) -> Column:
    """Date or timestamp as the integer yyyymmdd; NULL stays NULL."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.IntegerType())


def date_from_key(c: ColumnLike) -> Column:
    """Inverse of ``date_key``."""
    k = _col(c)
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"),
                       (k % 100).cast("int"))


def month_start(c: ColumnLike) -> Column:
    return F.trunc(_col(c), "month")


def add_hours(day: ColumnLike, hours: ColumnLike) -> Column:
    """Midnight of ``day`` plus ``hours`` rounded half away from zero to whole
    hours; NULL hours count as zero. Result is a timestamp without time zone."""
    h = F.round(F.coalesce(_col(hours), F.lit(0)).cast(T.DecimalType(20, 2))).cast("int")
    start = _col(day).cast(T.TimestampNTZType())
    return F.timestamp_add("HOUR", h, start)


def null_default(c: ColumnLike, default) -> Column:
    return F.coalesce(_col(c), F.lit(default))


def norm_text(c: ColumnLike) -> Column:
    """Trimmed lower-case text, for comparing labels such as statuses."""
    return F.lower(F.trim(_col(c)))
