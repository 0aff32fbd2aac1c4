"""Raw feed schemas and warehouse constants.

Each feed is a CSV report whose fields bind by position to a fixed typed
schema. ``source_file`` is not part of the file; it is added on load from the
file name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Sentinels: the low date used when a table is empty, and the open end of a
# type-2 version.
MIN_DATE = dt.date(1900, 1, 1)
MAX_DATE = dt.date(9999, 1, 1)

# Calendar range of dim_date; the end date is excluded.
CALENDAR_START = dt.date(1990, 1, 1)
CALENDAR_END = dt.date(2050, 12, 31)

DAILY_DELIVERY = "daily_delivery_report"
CUSTOMER_SERVICE = "customer_service_report"
VEHICLE_USAGE = "vehicle_usage_report"
WAREHOUSE_INVENTORY = "warehouse_inventory_report"

FEED_DDL = {
    DAILY_DELIVERY: (
        "report_date date, delivery_id string, order_number bigint, shipment_date date, "
        "expected_delivery_date date, actual_delivery_date date, customer_name string, "
        "customer_address string, customer_city string, customer_country string, "
        "postal_code string, product_name string, product_category string, "
        "product_subcategory string, quantity bigint, weight_kg double, "
        "volume_cubic_meters double, vehicle_type string, vehicle_license_plate string, "
        "driver_name string, driver_license string, carrier_name string, "
        "origin_warehouse_name string, destination_city string, route_code string, "
        "status string, delivery_time_hours double, distance_km double, "
        "fuel_used_liters double, delivery_cost_usd double, insurance_cost_usd double, "
        "late_delivery_penalty_usd double, traffic_condition string, "
        "weather_condition string, driver_notes string, customer_feedback string"),
    CUSTOMER_SERVICE: (
        "report_date date, ticket_id string, delivery_id string, customer_name string, "
        "issue_type string, resolution_time_hours decimal(10,2), status string, "
        "agent_name string, agent_notes string"),
    VEHICLE_USAGE: (
        "report_date date, vehicle_id string, license_plate string, vehicle_type string, "
        "mileage_km decimal(12,2), fuel_type string, fuel_consumed_liters decimal(10,2), "
        "maintenance_cost_usd decimal(10,2), breakdowns_count bigint, "
        "maintenance_notes string"),
    WAREHOUSE_INVENTORY: (
        "report_date date, warehouse_name string, product_name string, stock_level bigint, "
        "inbound_shipments bigint, outbound_shipments bigint, inventory_manager string, "
        "inventory_notes string"),
}

FEEDS = tuple(FEED_DDL)


# Spark types of the type names used in the feed definitions.
_TYPES = {
    "date": T.DateType(),
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "decimal(10,2)": T.DecimalType(10, 2),
    "decimal(12,2)": T.DecimalType(12, 2),
}


def feed_fields(feed: str) -> list[tuple[str, str]]:
    """(column, type name) pairs of a feed, in file order."""
    return [tuple(part.strip().split(" ", 1)) for part in FEED_DDL[feed].split(", ")]


def feed_schema(feed: str, with_source_file: bool = False) -> T.StructType:
    """The typed schema of a raw feed, optionally with ``source_file`` last."""
    fields = [T.StructField(n, _TYPES[t]) for n, t in feed_fields(feed)]
    if with_source_file:
        fields.append(T.StructField("source_file", T.StringType()))
    return T.StructType(fields)


def feed_columns(feed: str) -> list[str]:
    return [n for n, _ in feed_fields(feed)]


# Warehouse table names, in the order a daily run writes them.
DIMENSIONS = ("dim_customer", "dim_product", "dim_route", "dim_vehicle",
              "dim_warehouse_inventory", "dim_date")
FACTS = ("fact_delivery", "fact_customer_service", "fact_warehouse_inventory")
WAREHOUSE_TABLES = DIMENSIONS + FACTS

# Merge key of every incrementally maintained table.
TABLE_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_route": "route_code",
    "dim_vehicle": "vehicle_id",
    "dim_warehouse_inventory": "warehouse_inventory_id",
    "dim_date": "date_id",
    "fact_delivery": "delivery_id",
    "fact_customer_service": "ticket_id",
    "fact_warehouse_inventory": "warehouse_inventory_id",
}
