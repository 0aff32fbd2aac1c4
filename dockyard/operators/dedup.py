"""Newest row per key.

The pattern is ``row_number() = 1`` over a window partitioned by the key.
Spark plans it with a partial group limit before the shuffle, so each map
task forwards at most one row per key; a key that holds a large share of the
rows is reduced where it is read rather than in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _desc_nulls_first(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.desc_nulls_first()


def latest_per_key(df: DataFrame, keys: Sequence[str | Column],
                   order: Sequence[str | Column] = (),
                   tiebreak_all: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` descending with
    NULLs first; remaining ties are broken by every column in schema order,
    descending, NULLs first. A NULL key is one group.

    Breaking ties on all columns makes the result independent of input order
    and partitioning: rows that still tie are identical.

    ``columns`` names the columns that are used afterwards, besides the keys;
    only these and the keys given by name are returned. Ties then end at the
    last of them in schema order, since rows equal up to there do not differ in
    any. So columns behind it, often long texts, are neither sorted nor shuffled.
    """
    ordering = [_desc_nulls_first(c) for c in order]
    if tiebreak_all:
        tied = df.columns
        if columns is not None:
            tied = tied[:1 + max(map(tied.index, columns))]
        decided = {c for c in [*keys, *order] if isinstance(c, str)}
        ordering += [_desc_nulls_first(c) for c in tied if c not in decided]
    ordering = ordering or [F.lit(1)]
    if columns is not None:
        named = dict.fromkeys([*(k for k in keys if isinstance(k, str)), *columns])
    w = Window.partitionBy(*keys).orderBy(*ordering)
    best = df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)
    return best if columns is None else best.select(*named)


def first_by_all_columns(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """One row per key: the first by all columns in schema order, descending,
    NULLs first."""
    return latest_per_key(df, keys, order=())


#: So many repeated keys are sent to every task at most.
MOST_REPEATED = 1 << 22


def latest_where_repeated(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], by: Sequence[str],
                          columns: Sequence[str]) -> DataFrame:
    """What ``latest_per_key`` returns, for keys that seldom have more than one row.

    A first pass over the keys alone finds those that repeat. Only their rows
    are shuffled and compared; all others stay where they are read. Rows that
    were moved lie together by ``by``. Where too many keys repeat, all rows are moved.
    """
    # Keys that share a digest count as repeated, so their rows are compared, by the keys themselves.
    digest = F.xxhash64(*keys)
    repeated = (df.select(digest.alias("__digest")).groupBy("__digest").count().where("count > 1")
                .select("__digest").persist())
    found = repeated.count()
    if found > MOST_REPEATED:
        repeated.unpersist()
        return latest_per_key(df, keys, order, columns=columns).hint("rebalance", *by)
    marked = df.withColumn("__digest", digest)
    several = marked.join(F.broadcast(repeated), "__digest", "left_semi").select(*df.columns)
    single = marked.join(F.broadcast(repeated), "__digest", "left_anti")
    best = latest_per_key(several, keys, order, columns=columns)
    return single.select(*best.columns).unionByName(best.hint("rebalance", *by))
