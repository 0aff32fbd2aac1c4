"""Runnable jobs: each takes a SparkSession and the folder holding the
input tables (``<name>.parquet``) and returns a DataFrame.

Staging jobs show one batch's clean rows; report jobs answer operational
questions on the feeds (their definitions are in ``plans.reports``,
``plans.audits`` and ``plans.approx``); warehouse jobs run the daily load
and return what it wrote.

Jobs that maintain warehouse tables write them under the session's state
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.calendar import dim_date as calendar_table
from dockyard.operators import quality
from dockyard.operators.sentiment import load_lexicon
from dockyard.functions import strip_quotes
from dockyard.functions.json_paths import json_document, text_at
from dockyard.operators import learned_sentiment as learned
from dockyard.operators.sentiment import DRIVER_NOTE_ASPECTS, INVENTORY_NOTE_ASPECTS
from dockyard.plans import approx, audits, history, planning, reports, staging
from dockyard.plans.daily import (
    AUDIT, EXCEPTIONS, RAW, Warehouse, create_raw_tables as create_raw, daily_load as load_batch,
    table_counts,
)
from dockyard.plans.repair import withdraw_files as withdraw
from dockyard.schemas import (
    CUSTOMER_SERVICE, DAILY_DELIVERY, FEEDS, VEHICLE_USAGE, WAREHOUSE_INVENTORY, feed_columns,
)
from dockyard.session import new_work_dir, state_root
from dockyard.sources import landing
from dockyard.sources.run_table import RunTable
from dockyard.sources.tables import read_feeds, read_table

# Split date of the merge examples: rows before it form the stored table,
# the rest arrive as the incoming batch.
MERGE_SPLIT = dt.date(2025, 4, 1)
# Demand is learned from the weeks starting here; deliveries shipped later than the second date test the risk model.
DEMAND_FROM, DEMAND_WEEKS, DEMAND_AHEAD = dt.date(2025, 1, 6), 21, 4
RISK_HELD_OUT_FROM = dt.date(2025, 5, 1)
# The instant at which the landing area is compared with the local folder.
UPLOAD_AS_OF = dt.datetime(2025, 4, 1, 0, 0)


def _delivery(spark, d):
    return read_table(spark, d, DAILY_DELIVERY)


def _tickets(spark, d):
    return read_table(spark, d, CUSTOMER_SERVICE)


def _vehicles(spark, d):
    return read_table(spark, d, VEHICLE_USAGE)


def _inventory(spark, d):
    return read_table(spark, d, WAREHOUSE_INVENTORY)


def _changes(spark, d):
    return read_table(spark, d, "landed_files")


def _lexicon(spark, d):
    return load_lexicon(read_table(spark, d, "sentiment_words"))


# Staging ------------------------------------------------------------------

def stg_customers(spark: SparkSession, d: str) -> DataFrame:
    return staging.stg_customers(_delivery(spark, d))


def stg_product(spark: SparkSession, d: str) -> DataFrame:
    return staging.stg_product(_delivery(spark, d))


def stg_route(spark: SparkSession, d: str) -> DataFrame:
    return staging.stg_route(_delivery(spark, d), _lexicon(spark, d))


def stg_delivery(spark: SparkSession, d: str) -> DataFrame:
    return staging.stg_delivery(_delivery(spark, d))


def stg_customer_service(spark: SparkSession, d: str) -> DataFrame:
    return staging.stg_customer_service(_tickets(spark, d))


def stg_vehicle(spark: SparkSession, d: str) -> DataFrame:
    return staging.stg_vehicle(_vehicles(spark, d), _delivery(spark, d))


def stg_warehouse_inventory(spark: SparkSession, d: str) -> DataFrame:
    return staging.stg_warehouse_inventory(_inventory(spark, d), _lexicon(spark, d))


def latest_per_key(spark: SparkSession, d: str) -> DataFrame:
    return staging.latest_tickets(_tickets(spark, d))


def latest_per_alternate_key(spark: SparkSession, d: str) -> DataFrame:
    return reports.latest_product_per_name(_delivery(spark, d))


def surrogate_key(spark: SparkSession, d: str) -> DataFrame:
    return reports.customer_keys(_delivery(spark, d))


def key_collisions(spark: SparkSession, d: str) -> DataFrame:
    return reports.key_collisions(_delivery(spark, d))


def row_change_hash(spark: SparkSession, d: str) -> DataFrame:
    return reports.row_change_hashes(_vehicles(spark, d))


def aspect_sentiment(spark: SparkSession, d: str) -> DataFrame:
    return reports.note_aspect_labels(_delivery(spark, d), _inventory(spark, d), _lexicon(spark, d))


def scd2_apply(spark: SparkSession, d: str) -> DataFrame:
    return reports.vehicle_versions(_vehicles(spark, d))


def dim_date(spark: SparkSession, d: str) -> DataFrame:
    return calendar_table(spark)


# Reports --------------------------------------------------------------------

def late_rate_by_carrier_month(spark: SparkSession, d: str) -> DataFrame:
    return reports.late_rate_by_carrier_month(_delivery(spark, d))


def cost_per_km_by_vehicle_type(spark: SparkSession, d: str) -> DataFrame:
    return reports.cost_per_km_by_vehicle_type(_delivery(spark, d))


def ticket_rate_by_route(spark: SparkSession, d: str) -> DataFrame:
    return reports.ticket_rate_by_route(_delivery(spark, d), _tickets(spark, d))


def ticket_resolution_by_agent(spark: SparkSession, d: str) -> DataFrame:
    return reports.ticket_resolution_by_agent(_tickets(spark, d))


def ticket_backlog_daily(spark: SparkSession, d: str) -> DataFrame:
    return reports.ticket_backlog_daily(_tickets(spark, d))


def vehicle_asof_delivery(spark: SparkSession, d: str) -> DataFrame:
    return reports.vehicle_asof_delivery(_delivery(spark, d), _vehicles(spark, d))


def fuel_efficiency_by_vehicle(spark: SparkSession, d: str) -> DataFrame:
    return reports.fuel_efficiency_by_vehicle(_vehicles(spark, d))


def maintenance_spend_by_month(spark: SparkSession, d: str) -> DataFrame:
    return reports.maintenance_spend_by_month(_vehicles(spark, d))


def inventory_net_flow(spark: SparkSession, d: str) -> DataFrame:
    return reports.inventory_net_flow(_inventory(spark, d))


def stockout_days(spark: SparkSession, d: str) -> DataFrame:
    return reports.stockout_days(_inventory(spark, d))


def customer_activity(spark: SparkSession, d: str) -> DataFrame:
    return reports.customer_activity(_delivery(spark, d))


def product_demand_by_month(spark: SparkSession, d: str) -> DataFrame:
    return reports.product_demand_by_month(_delivery(spark, d))


def route_sentiment_summary(spark: SparkSession, d: str) -> DataFrame:
    return reports.route_sentiment_summary(_delivery(spark, d), _lexicon(spark, d))


def customer_service_by_customer(spark: SparkSession, d: str) -> DataFrame:
    return reports.customer_service_by_customer(_delivery(spark, d), _tickets(spark, d))


def warehouse_throughput(spark: SparkSession, d: str) -> DataFrame:
    return reports.warehouse_throughput(_delivery(spark, d), _inventory(spark, d))


def driver_performance(spark: SparkSession, d: str) -> DataFrame:
    return reports.driver_performance(_delivery(spark, d))


def implausible_measures(spark: SparkSession, d: str) -> DataFrame:
    return reports.implausible_measures(_delivery(spark, d))


def vehicle_utilisation(spark: SparkSession, d: str) -> DataFrame:
    return reports.vehicle_utilisation(_delivery(spark, d), _vehicles(spark, d))


def order_fulfilment(spark: SparkSession, d: str) -> DataFrame:
    return planning.order_fulfilment(_delivery(spark, d))


def delivery_flow_calendar(spark: SparkSession, d: str) -> DataFrame:
    return planning.delivery_flow_calendar(_delivery(spark, d))


def daily_stock_snapshot(spark: SparkSession, d: str) -> DataFrame:
    return planning.daily_stock_snapshot(_inventory(spark, d))


def customer_master(spark: SparkSession, d: str) -> DataFrame:
    return planning.customer_master(_delivery(spark, d))


def product_demand_forecast(spark: SparkSession, d: str) -> DataFrame:
    return planning.product_demand_forecast(_delivery(spark, d), DEMAND_FROM, DEMAND_WEEKS, DEMAND_AHEAD)


def late_delivery_risk(spark: SparkSession, d: str) -> DataFrame:
    return planning.late_delivery_risk(_delivery(spark, d), RISK_HELD_OUT_FROM, new_work_dir(spark, "late-risk"))


def duplicate_rows_report(spark: SparkSession, d: str) -> DataFrame:
    return reports.duplicate_rows_report(read_feeds(spark, d))


def quality_exceptions(spark: SparkSession, d: str) -> DataFrame:
    """Every row that fails a warn-level check, stored in a table of its own."""
    wh = Warehouse(spark, new_work_dir(spark, "exceptions"))
    wh.write(AUDIT, EXCEPTIONS, quality.exceptions(read_feeds(spark, d)), 1)
    return wh.read(AUDIT, EXCEPTIONS)


LABEL_RESPONSE_VALUES_SQL = """
with r as (select *, case when json_valid(response) then response end j from sentiment_responses)
select response_id, note_kind, json_extract_string(j, '$.categories[0].sentiment') overall,
       json_extract_string(j, '$.categories[1].sentiment') aspect_1, json_extract_string(j, '$.categories[2].sentiment') aspect_2,
       json_extract_string(j, '$.categories[3].sentiment') aspect_3, json_extract_string(j, '$.categories[4].sentiment') aspect_4,
       json_extract_string(j, '$.error.code') error_code
from r
"""


def label_response_values(spark: SparkSession, d: str) -> DataFrame:
    """The labels and the error code of every stored answer of the labelling
    model, a column each. Answers that are cut off or lack a label have NULLs
    there, so they can be found and asked for again."""
    answers = read_table(spark, d, "sentiment_responses").withColumn("__json", json_document(F.col("response")))
    labels = ["overall", "aspect_1", "aspect_2", "aspect_3", "aspect_4"]
    return answers.select("response_id", "note_kind", *[
        text_at(F.col("__json"), f"$.categories[{i}].sentiment").alias(name) for i, name in enumerate(labels)],
        text_at(F.col("__json"), "$.error.code").alias("error_code"))


# Landing area -----------------------------------------------------------------

def append_feed_history(spark: SparkSession, d: str) -> DataFrame:
    """Appends every daily run's feed rows to lasting history tables and
    reports, by run and feed, the rows added and stored."""
    changes = _changes(spark, d)
    return history.appended_rows(changes, history.append_runs(new_work_dir(spark, "history"), changes, read_feeds(spark, d)))


def file_listing(spark: SparkSession, d: str) -> DataFrame:
    return landing.file_listing(_changes(spark, d))


def files_to_load(spark: SparkSession, d: str) -> DataFrame:
    local = None
    for df in read_feeds(spark, d).values():
        names = df.select(F.col("source_file").alias("file_name"))
        local = names if local is None else local.unionByName(names)
    return landing.files_to_load(local, _changes(spark, d), UPLOAD_AS_OF)


def feed_lateness_report(spark: SparkSession, d: str) -> DataFrame:
    return audits.feed_lateness_report(_changes(spark, d))


def high_water_mark_drops(spark: SparkSession, d: str) -> DataFrame:
    return audits.high_water_mark_drops(_changes(spark, d), read_feeds(spark, d))


def feed_quality_by_run(spark: SparkSession, d: str) -> DataFrame:
    """Check results of every daily run; they and the failing rows are stored
    in tables of their own. Stopping a run on an error is left to the load."""
    changes, feeds = _changes(spark, d), read_feeds(spark, d)
    wh = Warehouse(spark, new_work_dir(spark, "feed-quality"))
    wh.write(AUDIT, EXCEPTIONS, audits.exceptions_by_run(changes, feeds), 1)
    wh.write(AUDIT, "feed_quality", audits.feed_quality_by_run(changes, feeds), 1)
    return wh.read(AUDIT, "feed_quality")


# Warehouse loads ----------------------------------------------------------------

_FIRST_LOADS: dict[tuple[str, str], tuple[Warehouse, object]] = {}


def first_load(spark: SparkSession, d: str) -> tuple[Warehouse, object]:
    """The warehouse after a first run on empty tables with the whole of
    each feed as one batch. Built once per session and input folder.

    Returns the warehouse and the run result, or the check failure that
    stopped the run.
    """
    cache_key = (spark.sparkContext.applicationId, os.path.abspath(d))
    if cache_key not in _FIRST_LOADS:
        wh = Warehouse(spark, new_work_dir(spark, "first-load"))
        try:
            outcome = load_batch(wh, read_feeds(spark, d), _lexicon(spark, d))
        except quality.CheckFailed as failed:
            outcome = failed
        _FIRST_LOADS[cache_key] = (wh, outcome)
    return _FIRST_LOADS[cache_key]


def daily_load(spark: SparkSession, d: str) -> DataFrame:
    """Row count of every table written by a first run of the daily load."""
    wh, outcome = first_load(spark, d)
    if isinstance(outcome, Exception):
        raise outcome
    return table_counts(wh)


def delivery_kpis_by_country_month(spark: SparkSession, d: str) -> DataFrame:
    """The flagship report, read from the merged fact and customer tables as
    the first load leaves them. Both are written before the dimension
    checks, so they are readable even when those checks stop the load."""
    wh, outcome = first_load(spark, d)
    fact, customers = wh.table("fact_delivery"), wh.table("dim_customer")
    if fact is None or customers is None:
        raise outcome if isinstance(outcome, Exception) else RuntimeError("warehouse tables missing")
    return reports.delivery_kpis_by_country_month(fact, customers)


def raw_check_suite(spark: SparkSession, d: str) -> DataFrame:
    """The seventeen checks: raw feeds as given, dimensions as the first
    load leaves them."""
    wh, _ = first_load(spark, d)
    tables: dict[str, DataFrame] = dict(read_feeds(spark, d))
    for t in ("dim_customer", "dim_product"):
        df = wh.table(t)
        if df is not None:
            tables[t] = df
    return quality.run_checks(tables, quality.ALL_CHECKS)


def create_raw_tables(spark: SparkSession, d: str) -> DataFrame:
    """Create, load every feed, create again: the delivery, ticket and
    vehicle tables keep their rows; the inventory table is recreated empty."""
    wh = Warehouse(spark, new_work_dir(spark, "raw-tables"))
    create_raw(wh, with_source_file=False)
    for f, df in read_feeds(spark, d).items():
        run = wh.latest_version(RAW, f) + 1
        wh.write(RAW, f, df.select(*feed_columns(f)), run)
    create_raw(wh, with_source_file=False)
    rows = []
    for f in FEEDS:
        t = wh.read(RAW, f)
        rows.append((f, len(t.columns), t.count()))
    return spark.createDataFrame(rows, "table_name string, columns int, rows bigint")


def _merge_example(spark: SparkSession, d: str, drop_target=(), drop_source=()) -> DataFrame:
    # Each side keeps the latest state within its own rows, so a delivery
    # reported on both sides of the split is an update.
    delivery = _delivery(spark, d)
    before = F.coalesce(F.col("report_date") < F.lit(MERGE_SPLIT), F.lit(False))
    table = RunTable(spark, new_work_dir(spark, "merge"))
    for run, (rows, lacking) in enumerate([(delivery.where(before), drop_target), (delivery.where(~before), drop_source)]):
        table.merge(staging.stg_delivery(rows).drop(*lacking).withColumn("run", F.lit(run)), "delivery_id")
    return table.current("delivery_id").drop("run")


def merge_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Deliveries before the split date form the stored table; the rest are
    merged into it by ``delivery_id``."""
    return _merge_example(spark, d)


def merge_schema_evolution(spark: SparkSession, d: str) -> DataFrame:
    """As ``merge_upsert``, with a stored table lacking the late penalty and
    an incoming batch lacking the insurance cost."""
    return _merge_example(spark, d, drop_target=("late_delivery_penalty_usd",),
                          drop_source=("insurance_cost_usd",))


def carrier_cost_statement(spark: SparkSession, d: str) -> DataFrame:
    return reports.carrier_cost_statement(_delivery(spark, d))


def withdraw_files(spark: SparkSession, d: str) -> DataFrame:
    """Loads all files that ever landed as one batch, then withdraws those
    deleted since."""
    lex, changes = _lexicon(spark, d), _changes(spark, d)
    name = F.element_at(F.split("relative_path", "/"), -1).alias("source_file")
    loaded = landing.assign_runs(changes).select("feed", name)
    batch = {feed: rows.join(loaded.where(F.col("feed") == feed), "source_file", "left_semi").select(*rows.columns)
             for feed, rows in read_feeds(spark, d).items()}
    root = new_work_dir(spark, "withdrawal")
    wh = Warehouse(spark, f"{root}/warehouse")
    load_batch(wh, batch, lex, enforce_dimensions=False, enforce_feeds=False)
    return withdraw(wh, landing.deleted_files(changes).select(name), lex, f"{root}/rebuilt")


# Approximate aggregates -----------------------------------------------------------

def approx_distinct_customers_by_month(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(_delivery(spark, d))


def approx_resolution_percentiles(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_resolution_percentiles(_tickets(spark, d))


def approx_top_routes(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_top_routes(_delivery(spark, d))


# Trained aspect sentiment ---------------------------------------------------------

def _sentiment_model(spark: SparkSession, d: str):
    train_rows, held = learned.split_labels(read_table(spark, d, "note_labels"))
    return learned.train_or_load(spark, train_rows, f"{state_root(spark)}/models"), held


def learned_aspect_sentiment(spark: SparkSession, d: str) -> DataFrame:
    """Every distinct cleaned driver and inventory note labelled by the
    trained classifier for its kind's four aspects."""
    model, _ = _sentiment_model(spark, d)
    parts = []
    for kind, table, column, aspects in (
            ("driver", DAILY_DELIVERY, "driver_notes", DRIVER_NOTE_ASPECTS),
            ("inventory", WAREHOUSE_INVENTORY, "inventory_notes", INVENTORY_NOTE_ASPECTS)):
        notes = (read_table(spark, d, table).select(strip_quotes(column).alias("note"))
                 .where(F.col("note").isNotNull()).distinct())
        labelled = learned.label_notes(model, notes, aspects)
        parts.append(labelled.select(F.lit(kind).alias("note_kind"), "note", "aspect", "sentiment"))
    return parts[0].unionByName(parts[1])


def sentiment_model_eval(spark: SparkSession, d: str) -> DataFrame:
    """Held-out accuracy of the trained classifier and of the word-list rule, per aspect."""
    model, held = _sentiment_model(spark, d)
    return learned.evaluate(model, held, _lexicon(spark, d))
