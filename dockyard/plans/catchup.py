"""Applying daily runs, one or many, in one pass.

Each run's update is its own set of rows in the warehouse tables. What it
holds depends on the state that earlier runs left. That state is derived
set-wise for all runs at once, with the same result as one run after another:

* Type-1 tables: the high-water mark before run r is the largest date of
  earlier runs (merges never lower a table's maximum), so a row is kept when
  its run is the table's first or its date beats that mark.
* Lookups into tables "as merged so far" (a ticket's customer from the
  delivery fact, an inventory row's product by name) are as-of lookups over
  the run number: a window per lookup key over the versions and the
  distinct (key, run) pairs asked for, then an equi-join back to the rows.
* Type-2 history depends on each vehicle's open version between runs, so each
  vehicle's rows are folded in order, inside the JVM; a vehicle contributes at
  most one row per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockyard.schemas import MAX_DATE, MIN_DATE

RUN = "run"


def flag_kept(staged: DataFrame, mark: dt.date | None, date_col: str = "cdc_datetime") -> DataFrame:
    """``staged`` with ``__keep``: whether the run applies the row.

    ``mark`` is the table's largest date before these runs; None tells that the
    table has no run yet. The table's first run stores all its rows; every other
    run keeps rows strictly newer than the largest date of the runs before it.
    """
    before = Window.orderBy(RUN).rowsBetween(Window.unboundedPreceding, -1)
    marks = staged.groupBy(RUN).agg(F.max(date_col).alias("__m")).select(
        RUN, F.greatest(F.max("__m").over(before), F.lit(mark or MIN_DATE)).alias("__mark"))
    newer = F.coalesce(F.col(date_col) > F.col("__mark"), F.lit(False))
    # One mark a run: sent to the rows, as a shuffle by run would put a large run into one task.
    return staged.join(F.broadcast(marks), RUN).withColumn("__keep", newer).drop("__mark")


def _asof_values(rows: DataFrame, versions: DataFrame, key: str, running) -> DataFrame:
    """(key, run, __found) for every distinct (key, run) of ``rows``:
    ``running`` of the versions' ``__v`` over runs up to and including that
    run. The window sees only distinct pairs and versions, so a key shared
    by very many rows is one pair per run here."""
    vtype = versions.schema["__v"].dataType
    wanted = rows.select(key, RUN).where(F.col(key).isNotNull()).distinct().select(
        key, RUN, F.lit(1).alias("__kind"), F.lit(None).cast(vtype).alias("__v"))
    found = versions.select(key, RUN, F.lit(0).alias("__kind"), "__v").unionByName(wanted)
    w = Window.partitionBy(key).orderBy(RUN, "__kind").rowsBetween(Window.unboundedPreceding, 0)
    return (found.withColumn("__found", running(F.col("__v")).over(w))
            .where(F.col("__kind") == 1).select(key, RUN, "__found"))


def asof_lookup(rows: DataFrame, versions: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``value`` to each row from the newest version with the same
    ``key`` whose run is at or before the row's run (NULL when none, or when
    the key is NULL). Versions of a run precede the rows of that run."""
    v = versions.select(key, RUN, F.struct(F.col(value).alias("v")).alias("__v"))
    found = _asof_values(rows, v, key, lambda c: F.last(c, ignorenulls=True))
    return (rows.join(found, [key, RUN], "left")
            .select(*rows.columns, F.col("__found.v").alias(value)))


def product_asof(rows: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Add ``product_id`` by exact product name as of each row's run: among
    product rows stored so far with that name, the latest ``cdc_datetime``
    (NULL first), ties by the higher ``product_id``."""
    rank = F.struct(F.col("cdc_datetime").isNull().alias("n"), F.col("cdc_datetime").alias("d"),
                    F.col("product_id").alias("p"))
    per_run = (product_versions.where(F.col("product_name").isNotNull())
               .groupBy("product_name", RUN).agg(F.max(rank).alias("__v")))
    found = _asof_values(rows, per_run, "product_name", F.max)
    return (rows.join(found, ["product_name", RUN], "left")
            .select(*rows.columns, F.col("__found.p").alias("product_id")))


# Type-2 history -------------------------------------------------------------

_STALE, _SAME, _NEW = 0, 1, 2


def fold_versions(staged: DataFrame, opened: DataFrame | None, natural_key: str, tracked: Sequence[str],
                  date_col: str) -> DataFrame:
    """``staged`` with ``__found``: whether the row starts a new version (2),
    repeats the open one (1) or is not newer than it (0).

    The rows of a key are taken by run and date, starting from its open
    version in ``opened``. A key has a row per day at most, so its list is short.
    """
    rest = [c for c in staged.columns if c not in (natural_key, RUN, date_col)]
    row = F.struct(RUN, date_col, *rest)
    grouped = staged.groupBy(natural_key).agg(F.sort_array(F.collect_list(row)).alias("__rows"))
    values = F.struct(*tracked).alias("values")
    kind = f"struct<date: date, values: {staged.select(values).schema['values'].dataType.simpleString()}, found: array<int>>"
    if opened is None:
        grouped = grouped.withColumn("__open", F.lit(None).cast(kind))
    else:
        start = F.struct(F.col(date_col).alias("date"), values, F.lit(None).alias("found")).cast(kind).alias("__open")
        grouped = grouped.join(opened.select(natural_key, start), natural_key, "left")

    def step(s, r):
        stale = r[date_col].isNull() | F.coalesce(r[date_col] <= s["date"], F.lit(False))
        now = F.struct(*[r[c].alias(c) for c in tracked])
        same = s["date"].isNotNull() & now.eqNullSafe(s["values"])
        new = ~stale & ~same
        return F.struct(F.when(new, r[date_col]).otherwise(s["date"]).alias("date"),
                        F.when(new, now).otherwise(s["values"]).alias("values"),
                        F.concat(s["found"], F.array(F.when(stale, _STALE).when(same, _SAME).otherwise(_NEW)))
                        .alias("found")).cast(kind)

    begin = F.struct(F.col("__open.date").alias("date"), F.col("__open.values").alias("values"),
                     F.array().cast("array<int>").alias("found")).cast(kind)
    found = F.aggregate("__rows", begin, step)["found"]
    pairs = F.explode(F.arrays_zip(F.col("__rows").alias("row"), found.alias("found")))
    return grouped.select(natural_key, pairs.alias("p")).select(
        natural_key, "p.row.*", F.col("p.found").alias("__found")).select(*staged.columns, "__found")


def version_updates(found: DataFrame, opened: DataFrame | None, natural_key: str, date_col: str) -> DataFrame:
    """Rows that each run writes to a type-2 table: its new versions, and
    earlier ones that they end. ``found`` comes from ``fold_versions``."""
    new = found.where(F.col("__found") == _NEW).drop("__found").withColumn("__new", F.lit(True))
    if opened is not None:
        touched = new.select(natural_key).distinct()
        new = new.unionByName(opened.join(touched, natural_key, "left_semi").select(*found.drop("__found").columns)
                              .withColumn("__new", F.lit(False)))
    w = Window.partitionBy(natural_key).orderBy(date_col)
    ended = new.withColumn("__next", F.lead(F.struct(F.col(RUN).alias("run"), F.col(date_col).alias("date"))).over(w))
    same_run = F.coalesce(F.col("__next.run") == F.col(RUN), F.lit(False))
    own = F.when(F.col("__new"), F.struct(F.col(RUN).alias("at"), F.when(same_run, F.col("__next.date"))
                                          .otherwise(F.lit(MAX_DATE)).alias("valid_to")))
    later = F.when(F.col("__next").isNotNull() & ~(same_run & F.col("__new")),
                   F.struct(F.col("__next.run").alias("at"), F.col("__next.date").alias("valid_to")))
    columns = [c for c in found.columns if c not in (RUN, "__found")]
    return (ended.withColumn("__write", F.explode(F.filter(F.array(own, later), lambda x: x.isNotNull())))
            .select(*columns, F.col(date_col).alias("valid_from"), "__write.valid_to", F.col("__write.at").alias(RUN)))
