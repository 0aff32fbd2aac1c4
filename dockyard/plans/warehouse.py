"""Warehouse models: the rows each dimension and fact takes from staging.

These are pure DataFrame functions; ``dockyard.plans.daily`` decides whether
they replace or merge into the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.operators.dedup import latest_per_key

DIM_WAREHOUSE_INVENTORY_COLUMNS = (
    "warehouse_inventory_id", "inventory_manager", "inventory_notes", "sentiment_damage_items",
    "sentiment_discrepancy_items", "sentiment_inventory_items", "sentiment_stock_items",
    "cdc_datetime")

FACT_WAREHOUSE_INVENTORY_COLUMNS = (
    "warehouse_inventory_id", "product_id", "stock_level", "inbound_shipments",
    "outbound_shipments", "warehouse_name", "cdc_datetime")


def dim_warehouse_inventory_rows(stg_inventory: DataFrame) -> DataFrame:
    """The descriptive half of staged inventory."""
    return stg_inventory.select(*DIM_WAREHOUSE_INVENTORY_COLUMNS)


def product_by_name(dim_product: DataFrame) -> DataFrame:
    """One product row per product name: the latest ``cdc_datetime`` (NULL
    first), ties by the higher ``product_id``."""
    ordered = latest_per_key(
        dim_product, ["product_name"],
        [F.col("cdc_datetime"), F.col("product_id").desc_nulls_last()], tiebreak_all=True)
    return ordered


def fact_warehouse_inventory_rows(stg_inventory: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Current stock per warehouse-product pair with the product key looked
    up by exact product name; unknown or NULL names give a NULL key."""
    names = product_by_name(dim_product).select("product_name", "product_id")
    return (stg_inventory.join(names, "product_name", "left")
            .select(*FACT_WAREHOUSE_INVENTORY_COLUMNS))


def fact_customer_service_rows(stg_tickets: DataFrame, fact_delivery: DataFrame) -> DataFrame:
    """Staged tickets with ``customer_id`` from the delivery fact.

    The fact is first cut down to the deliveries the batch names (a semi
    join whose small side Spark can broadcast once its size is known), so
    the large fact is never shuffled for a small batch of tickets.
    """
    wanted = stg_tickets.select("delivery_id").where(F.col("delivery_id").isNotNull()).distinct()
    lookup = (fact_delivery.select("delivery_id", "customer_id")
              .join(wanted, "delivery_id", "left_semi"))
    rest = [c for c in stg_tickets.columns if c != "ticket_id"]
    return (stg_tickets.join(lookup, "delivery_id", "left")
            .select("ticket_id", "customer_id", *rest))
