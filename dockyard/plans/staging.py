"""Staging: one clean row per key from a batch of feed rows.

Every model keeps the newest report of a key (report date descending, NULL
first) with the remaining ties broken on all feed columns, renames
``report_date`` to ``cdc_datetime`` and adds surrogate keys. Text is kept as
stored: case, spaces and Unicode form are part of the identity.

Every model takes ``by``: extra grouping columns (such as a run number)
that are kept in the output, so many batches can be staged in one pass,
each on its own. In many small batches a delivery or customer seldom comes
twice; with ``few_repeats`` only rows of those that do are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.functions import add_hours, date_key, strip_quotes, surrogate_key
from dockyard.operators.dedup import first_by_all_columns, latest_per_key, latest_where_repeated
from dockyard.operators.sentiment import (
    DRIVER_NOTE_ASPECTS, INVENTORY_NOTE_ASPECTS, Lexicon, with_aspect_labels,
)

# Output names of the inventory aspect labels.
INVENTORY_LABEL_COLUMNS = ("sentiment_damage_items", "sentiment_discrepancy_items",
                           "sentiment_inventory_items", "sentiment_stock_items")

_K = "__key"


def latest_deliveries(delivery: DataFrame, by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """The newest report of each delivery, feed columns unchanged: all of them,
    or the key and those in ``columns``, which moves less."""
    return latest_per_key(delivery, [*by, "delivery_id"], ["report_date"], columns=columns)


def latest_tickets(tickets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The newest report of each support ticket, all feed columns unchanged."""
    return latest_per_key(tickets, [*by, "ticket_id"], ["report_date"])


def stg_customers(delivery: DataFrame, by: Sequence[str] = (), few_repeats: bool = False) -> DataFrame:
    """One current row per customer (name + address)."""
    keyed = delivery.withColumn(_K, surrogate_key("customer_name", "customer_address"))
    columns = ["customer_name", "customer_address", "customer_city", "customer_country", "postal_code"]
    key, order, kept = [*by, _K], ["report_date", "order_number"], [*columns, "report_date"]
    best = latest_where_repeated(keyed, key, order, by, kept) if few_repeats else latest_per_key(
        keyed, key, order, columns=kept)
    return best.select(
        *by, F.col(_K).alias("customer_id"), *columns, F.col("report_date").alias("cdc_datetime"))


def stg_product(delivery: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One current row per product (name + category)."""
    keyed = delivery.withColumn(_K, surrogate_key("product_name", "product_category"))
    columns = ["product_name", "product_category", "product_subcategory"]
    best = latest_per_key(keyed, [*by, _K], ["report_date", "order_number"], columns=[*columns, "report_date"])
    return best.select(
        *by, F.col(_K).alias("product_id"), *columns, F.col("report_date").alias("cdc_datetime"))


def stg_route(delivery: DataFrame, lex: Lexicon, by: Sequence[str] = ()) -> DataFrame:
    """One current row per route with the cleaned driver note and its four
    aspect labels. Labelling runs after deduplication, once per route."""
    best = latest_per_key(delivery, [*by, "route_code"], ["report_date", "order_number"], columns=[
        "origin_warehouse_name", "destination_city", "distance_km", "traffic_condition", "weather_condition",
        "driver_notes", "report_date"])
    cleaned = best.select(
        *by, "route_code", "origin_warehouse_name", "destination_city", "distance_km",
        "traffic_condition", "weather_condition",
        strip_quotes("driver_notes").alias("driver_notes"),
        F.col("report_date").alias("cdc_datetime"))
    labelled = with_aspect_labels(cleaned, "driver_notes", DRIVER_NOTE_ASPECTS, lex)
    return labelled.select(
        *by, "route_code", "origin_warehouse_name", "destination_city", "distance_km",
        "traffic_condition", "weather_condition", "driver_notes",
        *[f"{a}_sentiment" for a in DRIVER_NOTE_ASPECTS], "cdc_datetime")


def stg_delivery(delivery: DataFrame, by: Sequence[str] = (), few_repeats: bool = False) -> DataFrame:
    """The newest report of each delivery with its customer key and integer
    date keys."""
    kept = ["route_code", "quantity", "weight_kg", "volume_cubic_meters", "delivery_time_hours", "distance_km",
            "fuel_used_liters", "delivery_cost_usd", "insurance_cost_usd", "late_delivery_penalty_usd",
            "origin_warehouse_name", "status", "order_number", "report_date"]
    columns = [*kept, "customer_name", "customer_address", "shipment_date", "expected_delivery_date", "actual_delivery_date"]
    best = latest_where_repeated(delivery, [*by, "delivery_id"], ["report_date"], by, columns) if few_repeats else (
        latest_deliveries(delivery, by, columns))
    return best.select(
        *by, "delivery_id",
        surrogate_key("customer_name", "customer_address").alias("customer_id"),
        "route_code",
        date_key("shipment_date").alias("shipment_date_id"),
        date_key("expected_delivery_date").alias("expected_delivery_date_id"),
        date_key("actual_delivery_date").alias("actual_delivery_date_id"),
        *kept[1:-1], F.col("report_date").alias("cdc_datetime"))


def stg_customer_service(tickets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The newest report of each ticket with open and close date keys and
    the close time (midnight of the report date plus the rounded hours)."""
    best = latest_tickets(tickets, by)
    close = add_hours("report_date", "resolution_time_hours")
    return best.select(
        *by, "ticket_id", "delivery_id",
        date_key("report_date").alias("ticket_open_date_id"),
        date_key(close).alias("ticket_closed_date_id"),
        close.alias("ticket_closed_datetime"),
        "resolution_time_hours", "agent_name",
        strip_quotes("agent_notes").alias("agent_notes"),
        "status", F.col("report_date").alias("cdc_datetime"))


def stg_vehicle(vehicles: DataFrame, delivery: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per plate and day, with the driver and carrier of the plate's
    newest delivery in the same batch.

    Deliveries are first reduced to one per plate, so the join pairs each
    vehicle row with at most one delivery instead of every delivery of its
    plate.
    """
    plate_driver = latest_per_key(
        delivery.where(F.col("vehicle_license_plate").isNotNull()),
        [*by, "vehicle_license_plate"], ["report_date", "order_number"],
        columns=["driver_name", "driver_license", "carrier_name"],
    ).select(*by, F.col("vehicle_license_plate").alias("license_plate"),
             "driver_name", "driver_license", "carrier_name")
    on = [*by, "license_plate"]
    matched = vehicles.join(plate_driver.select(*on), on, "left_semi")
    keyed = matched.select(*vehicles.columns).withColumn(
        _K, surrogate_key("license_plate", "report_date"))
    one = first_by_all_columns(keyed.select(*vehicles.columns, _K), [*by, _K])
    return one.join(plate_driver, on, "inner").select(
        *by, F.col(_K).alias("vehicle_id"),
        surrogate_key("license_plate").alias("vehicle_natural_key"),
        "driver_name", "driver_license", "carrier_name", "license_plate", "vehicle_type",
        "maintenance_cost_usd", "fuel_type", F.col("report_date").alias("cdc_datetime"))


def stg_warehouse_inventory(inventory: DataFrame, lex: Lexicon, by: Sequence[str] = ()) -> DataFrame:
    """The newest count of each warehouse-product pair with manager, note and
    four inventory aspect labels (of the note with quotes removed; the stored
    note keeps them)."""
    keyed = inventory.withColumn(_K, surrogate_key("warehouse_name", "product_name"))
    best = latest_per_key(keyed, [*by, _K], ["report_date"])
    labelled = with_aspect_labels(best, strip_quotes("inventory_notes"), INVENTORY_NOTE_ASPECTS, lex,
                                  INVENTORY_LABEL_COLUMNS)
    return labelled.select(
        *by, F.col(_K).alias("warehouse_inventory_id"), "product_name", "stock_level",
        "inbound_shipments", "outbound_shipments", "warehouse_name", "inventory_manager",
        "inventory_notes", *INVENTORY_LABEL_COLUMNS, F.col("report_date").alias("cdc_datetime"))
