"""Jobs against the DuckDB statements of what they return."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from dockyard import jobs
from dockyard.plans import duckdb_sql as S
from dockyard.plans import history

TABLES = ("daily_delivery_report", "customer_service_report", "vehicle_usage_report",
          "warehouse_inventory_report", "landed_files", "sentiment_responses")

CASES = {
    "delivery_kpis_by_country_month": (jobs.delivery_kpis_by_country_month,
                                       S.DELIVERY_KPIS_BY_COUNTRY_MONTH_SQL),
    "late_rate_by_carrier_month": (jobs.late_rate_by_carrier_month, S.LATE_RATE_BY_CARRIER_MONTH_SQL),
    "cost_per_km_by_vehicle_type": (jobs.cost_per_km_by_vehicle_type, S.COST_PER_KM_BY_VEHICLE_TYPE_SQL),
    "customer_activity": (jobs.customer_activity, S.CUSTOMER_ACTIVITY_SQL),
    "product_demand_by_month": (jobs.product_demand_by_month, S.PRODUCT_DEMAND_BY_MONTH_SQL),
    "driver_performance": (jobs.driver_performance, S.DRIVER_PERFORMANCE_SQL),
    "ticket_rate_by_route": (jobs.ticket_rate_by_route, S.TICKET_RATE_BY_ROUTE_SQL),
    "customer_service_by_customer": (jobs.customer_service_by_customer, S.CUSTOMER_SERVICE_BY_CUSTOMER_SQL),
    "ticket_resolution_by_agent": (jobs.ticket_resolution_by_agent, S.TICKET_RESOLUTION_BY_AGENT_SQL),
    "fuel_efficiency_by_vehicle": (jobs.fuel_efficiency_by_vehicle, S.FUEL_EFFICIENCY_BY_VEHICLE_SQL),
    "maintenance_spend_by_month": (jobs.maintenance_spend_by_month, S.MAINTENANCE_SPEND_BY_MONTH_SQL),
    "inventory_net_flow": (jobs.inventory_net_flow, S.INVENTORY_NET_FLOW_SQL),
    "stockout_days": (jobs.stockout_days, S.STOCKOUT_DAYS_SQL),
    "warehouse_throughput": (jobs.warehouse_throughput, S.WAREHOUSE_THROUGHPUT_SQL),
    "vehicle_utilisation": (jobs.vehicle_utilisation, S.VEHICLE_UTILISATION_SQL),
    "surrogate_key": (jobs.surrogate_key, S.SURROGATE_KEY_SQL),
    "key_collisions": (jobs.key_collisions, S.KEY_COLLISIONS_SQL),
    "latest_per_key": (jobs.latest_per_key, S.LATEST_PER_KEY_SQL),
    "stg_delivery": (jobs.stg_delivery, S.STG_DELIVERY_SQL),
    "stg_customers": (jobs.stg_customers, S.STG_CUSTOMERS_SQL),
    "stg_product": (jobs.stg_product, S.STG_PRODUCT_SQL),
    "duplicate_rows_report": (jobs.duplicate_rows_report, S.DUPLICATE_ROWS_REPORT_SQL),
    "file_listing": (jobs.file_listing, S.FILE_LISTING_SQL),
    "files_to_load": (jobs.files_to_load, S.FILES_TO_LOAD_SQL),
    "feed_lateness_report": (jobs.feed_lateness_report, S.FEED_LATENESS_REPORT_SQL),
    "quality_exceptions": (jobs.quality_exceptions, S.QUALITY_EXCEPTIONS_SQL),
    "scd2_apply": (jobs.scd2_apply, S.SCD2_APPLY_SQL),
    "ticket_backlog_daily": (jobs.ticket_backlog_daily, S.TICKET_BACKLOG_DAILY_SQL),
    "stg_customer_service": (jobs.stg_customer_service, S.STG_CUSTOMER_SERVICE_SQL),
    "stg_vehicle": (jobs.stg_vehicle, S.STG_VEHICLE_SQL),
    "latest_per_alternate_key": (jobs.latest_per_alternate_key, S.LATEST_PER_ALTERNATE_KEY_SQL),
    "vehicle_asof_delivery": (jobs.vehicle_asof_delivery, S.VEHICLE_ASOF_DELIVERY_SQL),
    "high_water_mark_drops": (jobs.high_water_mark_drops, S.HIGH_WATER_MARK_DROPS_SQL),
    "merge_upsert": (jobs.merge_upsert, S.MERGE_UPSERT_SQL),
    "merge_schema_evolution": (jobs.merge_schema_evolution, S.MERGE_SCHEMA_EVOLUTION_SQL),
    "feed_quality_by_run": (jobs.feed_quality_by_run, S.FEED_QUALITY_BY_RUN_SQL),
    "implausible_measures": (jobs.implausible_measures, S.IMPLAUSIBLE_MEASURES_SQL),
    "append_feed_history": (jobs.append_feed_history, history.APPENDED_ROWS_SQL),
    "label_response_values": (jobs.label_response_values, jobs.LABEL_RESPONSE_VALUES_SQL),
    "order_fulfilment": (jobs.order_fulfilment, S.ORDER_FULFILMENT_SQL),
    "carrier_cost_statement": (jobs.carrier_cost_statement, S.CARRIER_COST_STATEMENT_SQL),
    "delivery_flow_calendar": (jobs.delivery_flow_calendar, S.DELIVERY_FLOW_CALENDAR_SQL),
    "daily_stock_snapshot": (jobs.daily_stock_snapshot, S.DAILY_STOCK_SNAPSHOT_SQL),
    "customer_master": (jobs.customer_master, S.CUSTOMER_MASTER_SQL),
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.12g}") if v != v.to_integral_value() else int(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    return str(v)


def _multiset(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, data_dir, name, size):
    d = os.path.join(data_dir, size)
    if not os.path.isdir(d):
        pytest.skip(f"no {size} tables")
    job, sql = CASES[name]
    df = job(spark, d)
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{d}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    got = df.collect()
    assert _multiset(got) == _multiset(expected)
