"""Continuously maintained views over the feeds, with Structured Streaming.

Each view keeps its per-key state in Spark's checkpointed state store
(a streaming aggregation) and writes its result table from
``foreachBatch``. A micro-batch stores only the rows that it changed, in a
partition of its own, and readers merge them by key. A micro-batch that is
replayed after a restart replaces its own partition, so the result never
counts a row twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions import norm_text, surrogate_key
from dockyard.plans.daily import Warehouse
from dockyard.sources.landing import feed_of

VIEW = "view"
ROW_KEY = "row_key"
#: Micro-batches after which a view stores all its current rows together.
COMPACT_EVERY = 50


def _deciding(df: DataFrame, *used: str) -> list[str]:
    """The columns up to the last of ``used``: rows equal in them do not differ
    in any that is used, so the stream's state can do without the rest."""
    return df.columns[:1 + max(map(df.columns.index, used))]


def latest_row_rank(columns: list[str], first: list[str]) -> Column:
    """A struct whose maximum is the row that sorts first by ``first`` and
    then all ``columns``, each descending with NULLs first (the staging
    tie rule)."""
    parts = []
    for c in [*first, *columns]:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*[p.alias(f"f{i}") for i, p in enumerate(parts)])


def _ranked(df: DataFrame, rank: str, column: str) -> Column:
    """A column's value in the column ``rank`` that holds a ``latest_row_rank`` by report date."""
    return F.col(rank)[f"f{2 * (1 + df.columns.index(column)) + 1}"]


def _run(stream: DataFrame, output_mode: str, checkpoint: str,
         sink: Callable[[DataFrame, int], None]) -> None:
    """Drains the stream. ``sink`` gets each micro-batch and its run number
    from 1. It should read the batch once, as each reading repeats its work."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(lambda batch, batch_id: sink(batch, batch_id + 1))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


class _View:
    """A stored view with one row per value of ``keys``, NULL being a value."""

    def __init__(self, wh: Warehouse, name: str, *keys: str):
        self.rows, self.keys = wh.by_run(VIEW, name), keys

    def keyed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(ROW_KEY, F.to_json(F.struct(*self.keys)))

    def put(self, changed: DataFrame, run: int) -> None:
        self.rows.put(self.keyed(changed).withColumn("run", F.lit(run)), [run])
        if run % COMPACT_EVERY == 0:
            self.rows.compact(ROW_KEY, run)

    def read(self, before: int | None = None, only: DataFrame | None = None) -> DataFrame | None:
        """The view, as it stood before run ``before``; with ``only``, just the rows of these keys."""
        rows = self.rows.current(ROW_KEY, before, None if only is None else self.keyed(only))
        return None if rows is None else rows.drop(ROW_KEY, "run")


# Deliveries by current status --------------------------------------------------

def delivery_status_counts(spark: SparkSession, deliveries: DataFrame, root: str) -> DataFrame:
    """Deliveries per current status (trimmed, lower case; NULL a value).

    State: per delivery the maximum of ``latest_row_rank``, so a late, older
    report never replaces a newer one. Each micro-batch gives the deliveries
    whose current row changed; their old statuses come from the stored
    statuses, and the counts of the statuses involved move by the difference.
    """
    wh = Warehouse(spark, f"{root}/tables")
    current, counts = _View(wh, "current_status", "delivery_id"), _View(wh, "status_counts", "status")
    rank = latest_row_rank(_deciding(deliveries, "status"), ["report_date"])
    best = deliveries.groupBy("delivery_id").agg(F.max(rank).alias("best"))
    current_rows = best.select("delivery_id", norm_text(_ranked(deliveries, "best", "status")).alias("status"))

    def sink(updated: DataFrame, run: int) -> None:
        current.put(updated, run)
        changed = current.rows.rows(run, run).select("delivery_id", "status")
        moves = changed.select("status", F.lit(1).alias("d"))
        old = current.read(run, changed)
        if old is not None:
            moves = moves.unionByName(old.select("status", F.lit(-1).alias("d")))
        moves = moves.groupBy("status").agg(F.sum("d").alias("d"))
        before = counts.read(run)
        if before is not None:
            moves = moves.unionByName(before.select("status", F.col("deliveries").alias("d")))
        counts.put(moves.groupBy("status").agg(F.sum("d").alias("deliveries")), run)

    _run(current_rows, "update", f"{root}/checkpoint", sink)
    return counts.read().where(F.col("deliveries") != 0)


# File landings per feed and hour -------------------------------------------------

def file_arrivals_by_feed(spark: SparkSession, changes: DataFrame, root: str, feeds) -> DataFrame:
    """INSERT events per feed (or 'other') and hour of landing.

    A streaming aggregation over one-hour windows of ``landed_at``. No
    watermark: a late event still counts in its own window. The state is one
    row per feed and hour.
    """
    view = _View(Warehouse(spark, f"{root}/tables"), "file_arrivals", "feed", "window_start")
    ins = changes.where(F.col("action") == "INSERT").select(
        feed_of(F.col("relative_path"), feeds, other="other").alias("feed"), "landed_at", "is_update")
    agg = ins.groupBy("feed", F.window("landed_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("is_update")).alias("updates"))
    rows = agg.select("feed", F.col("w.start").alias("window_start"), "files", "updates")
    _run(rows, "update", f"{root}/checkpoint", view.put)
    return view.read()


# Late delivery alerts ---------------------------------------------------------------

def late_delivery_alerts(spark: SparkSession, deliveries: DataFrame, root: str) -> DataFrame:
    """One alert per delivery whose final report shows it arrived after its
    expected date: the earliest such report (undated reports last) and the
    lateness in days on it (the largest if several share that date).

    State: per delivery the minimum of (undated, report date, -days late)
    over its late rows. The alerts table is merged by delivery, so a
    repeated row or a replayed micro-batch never raises a second alert.
    """
    view = _View(Warehouse(spark, f"{root}/tables"), "late_alerts", "delivery_id")
    late = deliveries.where(
        (norm_text("status") == "delivered")
        & F.coalesce(F.col("actual_delivery_date") > F.col("expected_delivery_date"), F.lit(False)))
    days = F.datediff("actual_delivery_date", "expected_delivery_date")
    key = F.struct(F.col("report_date").isNull().alias("u"), F.col("report_date").alias("d"),
                   (-days).alias("l"))
    best = late.groupBy("delivery_id").agg(F.min(key).alias("k"))
    alerts = best.select("delivery_id", F.col("k.d").alias("first_late_report"),
                         (-F.col("k.l")).cast("int").alias("late_days"))
    _run(alerts, "update", f"{root}/checkpoint", view.put)
    return view.read()


# Tickets with their deliveries ------------------------------------------------------

def ticket_delivery_links(spark: SparkSession, tickets: DataFrame, deliveries: DataFrame, root: str) -> DataFrame:
    """The delivery that each support ticket names, with that delivery's
    customer, carrier and route, kept up to date as both feeds arrive in any
    order.

    State: one aggregation over both feeds holds the newest report of each
    ticket and of each delivery, so an older report that arrives late changes
    nothing. A micro-batch rewrites the links of the tickets that changed and
    of those whose delivery changed. A ticket that names no delivery, or one
    not reported yet, has NULLs until the delivery arrives.
    """
    wh = Warehouse(spark, f"{root}/tables")
    reports, links = _View(wh, "newest_reports", "side", "id"), _View(wh, "ticket_links", "ticket_id")

    def ranked(df: DataFrame, key: str, side: str, *used: str) -> DataFrame:
        return df.select(F.lit(side).alias("side"), F.col(key).alias("id"),
                         latest_row_rank(_deciding(df, *used), ["report_date"]).alias(side))

    told = ("customer_name", "customer_address", "carrier_name", "route_code")
    newest = (ranked(tickets, "ticket_id", "ticket", "delivery_id")
              .unionByName(ranked(deliveries, "delivery_id", "delivery", *told), allowMissingColumns=True)
              .groupBy("side", "id").agg(F.max("ticket").alias("ticket"), F.max("delivery").alias("delivery")))
    of_delivery = [_ranked(deliveries, "delivery", c) for c in told]
    rows = newest.select("side", "id", _ranked(tickets, "ticket", "delivery_id").alias("delivery_id"),
                         surrogate_key(*of_delivery[:2]).alias("customer_id"),
                         of_delivery[2].alias("carrier_name"), of_delivery[3].alias("route_code"))

    def sink(updated: DataFrame, run: int) -> None:
        reports.put(updated, run)
        changed = reports.rows.rows(run, run)
        arrived = changed.where("side = 'delivery' and id is not null").select(F.col("id").alias("delivery_id"))
        # Tickets that named a changed delivery once may name another by now: look their current rows up.
        affected = reports.rows.rows(None, run).where("side = 'ticket'").join(arrived, "delivery_id", "left_semi")
        keys = affected.select("side", "id").unionByName(changed.where("side = 'ticket'").select("side", "id"))
        current = reports.read(run + 1, keys).select(F.col("id").alias("ticket_id"), "delivery_id")
        named = current.where("delivery_id is not null").select(F.lit("delivery").alias("side"), F.col("delivery_id").alias("id"))
        known = reports.read(run + 1, named).select(F.col("id").alias("delivery_id"), "customer_id", "carrier_name", "route_code")
        links.put(current.join(known, "delivery_id", "left")
                  .select("ticket_id", "delivery_id", "customer_id", "carrier_name", "route_code"), run)

    _run(rows, "update", f"{root}/checkpoint", sink)
    return links.read()
