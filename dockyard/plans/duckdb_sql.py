"""DuckDB SQL stating what several jobs return, used to cross-check them.

Each constant is a query over views named after the input tables. They are
written from the definitions of the reports, independently of the Spark
code. The surrogate key is spelled out with DuckDB's md5 (its built-in
numeric md5 helpers read other bytes).
"""

from dockyard.operators.quality import RAW_CHECKS
from dockyard.schemas import (
    CUSTOMER_SERVICE, DAILY_DELIVERY, FEEDS, VEHICLE_USAGE, WAREHOUSE_INVENTORY, feed_columns,
)


def _order_all(feed: str) -> str:
    return ", ".join(f"{c} desc nulls first" for c in feed_columns(feed) + ["source_file"])


def _key(*parts: str) -> str:
    joined = " || ".join(f"cast({p} as varchar)" for p in parts)
    return f"cast(('0x' || substr(md5({joined}), 17, 16))::ubigint as decimal(20,0))"


LATEST_DELIVERIES_SQL = f"""
select * exclude (rn) from (
  select *, row_number() over (partition by delivery_id
    order by report_date desc nulls first, {_order_all(DAILY_DELIVERY)}) rn
  from daily_delivery_report) where rn = 1
"""

LATEST_TICKETS_SQL = f"""
select * exclude (rn) from (
  select *, row_number() over (partition by ticket_id
    order by report_date desc nulls first, {_order_all(CUSTOMER_SERVICE)}) rn
  from customer_service_report) where rn = 1
"""

VEHICLE_DAYS_SQL = f"""
select * exclude (rn) from (
  select *, row_number() over (partition by vehicle_id, report_date order by {_order_all(VEHICLE_USAGE)}) rn
  from vehicle_usage_report where report_date is not null) where rn = 1
"""

INVENTORY_DAYS_SQL = f"""
select * exclude (rn) from (
  select *, row_number() over (partition by warehouse_name, product_name, report_date
    order by {_order_all(WAREHOUSE_INVENTORY)}) rn
  from warehouse_inventory_report) where rn = 1
"""

LATE_RATE_BY_CARRIER_MONTH_SQL = f"""
select carrier_name, date_trunc('month', shipment_date)::date shipment_month,
       count(*) delivered,
       count(*) filter (where actual_delivery_date > expected_delivery_date) late,
       count(*) filter (where actual_delivery_date > expected_delivery_date) / count(*) late_rate
from ({LATEST_DELIVERIES_SQL}) d
where lower(trim(status)) = 'delivered'
group by all
"""

COST_PER_KM_BY_VEHICLE_TYPE_SQL = f"""
select vehicle_type, count(*) deliveries, sum(distance_km) km,
       sum(delivery_cost_usd) / sum(distance_km) cost_per_km,
       sum(fuel_used_liters) / sum(distance_km) fuel_per_km
from ({LATEST_DELIVERIES_SQL}) d
where distance_km > 0 and delivery_cost_usd is not null
group by all
"""

CUSTOMER_ACTIVITY_SQL = f"""
select {_key('customer_name', 'customer_address')} customer_id, count(*) deliveries,
       min(shipment_date) first_shipment, max(shipment_date) last_shipment,
       sum(delivery_cost_usd) cost,
       count(*) filter (where actual_delivery_date > expected_delivery_date) late
from ({LATEST_DELIVERIES_SQL}) d group by 1
"""

PRODUCT_DEMAND_BY_MONTH_SQL = f"""
select product_name, product_category, date_trunc('month', actual_delivery_date)::date "month",
       count(*) deliveries, sum(quantity) units, sum(weight_kg) weight_kg
from ({LATEST_DELIVERIES_SQL}) d
where lower(trim(status)) = 'delivered' and actual_delivery_date is not null
group by all
"""

DRIVER_PERFORMANCE_SQL = f"""
select driver_license, count(distinct driver_name) driver_names, count(*) deliveries,
       count(*) filter (where actual_delivery_date > expected_delivery_date) late,
       count(*) filter (where actual_delivery_date > expected_delivery_date) / count(*) late_share,
       sum(fuel_used_liters) filter (where fuel_used_liters is not null and distance_km > 0)
         / sum(distance_km) filter (where fuel_used_liters is not null and distance_km > 0) fuel_per_km
from ({LATEST_DELIVERIES_SQL}) d group by all
"""

TICKET_RATE_BY_ROUTE_SQL = f"""
with d as ({LATEST_DELIVERIES_SQL}), t as ({LATEST_TICKETS_SQL}),
per_route as (select route_code, count(*) deliveries from d group by all),
tickets as (select d.route_code, count(*) tickets from t join d on t.delivery_id = d.delivery_id group by all)
select p.route_code, p.deliveries, coalesce(k.tickets, 0) tickets,
       100.0 * coalesce(k.tickets, 0) / p.deliveries tickets_per_100
from per_route p left join tickets k on p.route_code is not distinct from k.route_code
"""

CUSTOMER_SERVICE_BY_CUSTOMER_SQL = f"""
with d as (select *, {_key('customer_name', 'customer_address')} customer_id from ({LATEST_DELIVERIES_SQL})),
t as ({LATEST_TICKETS_SQL}),
per_customer as (select customer_id, count(*) deliveries from d group by all),
tickets as (select d.customer_id, count(*) tickets,
                   count(*) filter (where lower(trim(t.status)) = 'escalated') escalated
            from t join d on t.delivery_id = d.delivery_id group by all)
select p.customer_id, p.deliveries, coalesce(k.tickets, 0) tickets, coalesce(k.escalated, 0) escalated,
       coalesce(k.tickets, 0) / p.deliveries tickets_per_delivery
from per_customer p left join tickets k on p.customer_id is not distinct from k.customer_id
"""

TICKET_RESOLUTION_BY_AGENT_SQL = f"""
select agent_name, count(*) tickets, count(*) filter (where lower(trim(status)) = 'resolved') resolved,
       avg(resolution_time_hours::double) avg_hours, max(resolution_time_hours) max_hours,
       count(*) filter (where resolution_time_hours > 200) over_200
from ({LATEST_TICKETS_SQL}) t group by all
"""

FUEL_EFFICIENCY_BY_VEHICLE_SQL = f"""
select vehicle_id, date_trunc('month', report_date)::date "month",
       (max(mileage_km) - min(mileage_km))::decimal(12,2) km,
       sum(fuel_consumed_liters)::decimal(20,2) liters,
       case when max(mileage_km) - min(mileage_km) <> 0
            then 100 * sum(fuel_consumed_liters)::double / (max(mileage_km) - min(mileage_km))::double end l_per_100km
from ({VEHICLE_DAYS_SQL}) v group by all
"""

MAINTENANCE_SPEND_BY_MONTH_SQL = f"""
select vehicle_type, date_trunc('month', report_date)::date "month", count(distinct vehicle_id) vehicles,
       sum(maintenance_cost_usd)::decimal(20,2) spend, sum(breakdowns_count)::bigint breakdowns,
       count(*) filter (where maintenance_cost_usd < 0) negative_entries
from ({VEHICLE_DAYS_SQL}) v group by all
"""

INVENTORY_NET_FLOW_SQL = f"""
select warehouse_name, report_date, sum(inbound_shipments) inbound, sum(outbound_shipments) outbound,
       sum(inbound_shipments) - sum(outbound_shipments) net, count(*) products
from ({INVENTORY_DAYS_SQL}) i group by all
"""

STOCKOUT_DAYS_SQL = f"""
select warehouse_name, product_name, count(*) stockout_days, min(report_date) first_day,
       max(report_date) last_day, min(stock_level) min_stock
from ({INVENTORY_DAYS_SQL}) i
where report_date is not null and stock_level <= 0
group by all
"""

WAREHOUSE_THROUGHPUT_SQL = f"""
with d as (select origin_warehouse_name warehouse_name, shipment_date "day", count(*) dispatched
           from ({LATEST_DELIVERIES_SQL}) x
           where origin_warehouse_name is not null and shipment_date is not null group by all),
o as (select warehouse_name, report_date "day", sum(outbound_shipments) outbound
      from ({INVENTORY_DAYS_SQL}) i where warehouse_name is not null and report_date is not null group by all)
select coalesce(d.warehouse_name, o.warehouse_name) warehouse_name, coalesce(d."day", o."day") "day",
       coalesce(d.dispatched, 0) dispatched, coalesce(o.outbound, 0) outbound
from d full outer join o on d.warehouse_name = o.warehouse_name and d."day" = o."day"
"""

VEHICLE_UTILISATION_SQL = """
with u as (select distinct license_plate plate, report_date d from vehicle_usage_report
           where license_plate is not null and report_date is not null),
dl as (select distinct vehicle_license_plate plate, report_date d from daily_delivery_report
       where vehicle_license_plate is not null and report_date is not null),
plates as (select plate from u union select plate from dl)
select p.plate,
  (select count(*) from u where u.plate = p.plate) usage_days,
  (select count(*) from dl where dl.plate = p.plate) delivery_days,
  (select count(*) from u join dl on u.plate = dl.plate and u.d = dl.d where u.plate = p.plate) both_days
from plates p
"""

SURROGATE_KEY_SQL = f"""
select customer_name, customer_address, {_key('customer_name', 'customer_address')} customer_id
from (select distinct customer_name, customer_address from daily_delivery_report)
"""

KEY_COLLISIONS_SQL = f"""
with p as (select customer_name, customer_address, count(*) n,
                  {_key('customer_name', 'customer_address')} customer_id
           from daily_delivery_report group by customer_name, customer_address)
select customer_id, count(*) pairs, sum(n)::bigint "rows" from p where customer_id is not null
group by customer_id having count(*) > 1
union all
select null, count(*), coalesce(sum(n), 0)::bigint from p where customer_id is null
"""

LATEST_PER_KEY_SQL = LATEST_TICKETS_SQL

STG_DELIVERY_SQL = f"""
select delivery_id, {_key('customer_name', 'customer_address')} customer_id, route_code,
  strftime(shipment_date, '%Y%m%d')::int shipment_date_id,
  strftime(expected_delivery_date, '%Y%m%d')::int expected_delivery_date_id,
  strftime(actual_delivery_date, '%Y%m%d')::int actual_delivery_date_id,
  quantity, weight_kg, volume_cubic_meters, delivery_time_hours, distance_km, fuel_used_liters,
  delivery_cost_usd, insurance_cost_usd, late_delivery_penalty_usd, origin_warehouse_name, status,
  order_number, report_date cdc_datetime
from ({LATEST_DELIVERIES_SQL}) d
"""

STG_CUSTOMERS_SQL = f"""
select customer_id, customer_name, customer_address, customer_city, customer_country, postal_code,
       report_date cdc_datetime from (
  select *, row_number() over (partition by customer_id order by report_date desc nulls first,
         order_number desc nulls first, {_order_all(DAILY_DELIVERY)}) rn
  from (select *, {_key('customer_name', 'customer_address')} customer_id from daily_delivery_report))
where rn = 1
"""

STG_PRODUCT_SQL = f"""
select product_id, product_name, product_category, product_subcategory, report_date cdc_datetime from (
  select *, row_number() over (partition by product_id order by report_date desc nulls first,
         order_number desc nulls first, {_order_all(DAILY_DELIVERY)}) rn
  from (select *, {_key('product_name', 'product_category')} product_id from daily_delivery_report))
where rn = 1
"""

DUPLICATE_ROWS_REPORT_SQL = "\nunion all\n".join(
    f"""select '{feed}' feed, (select count(*) from {feed}) "rows",
       (select count(*) from (select distinct * from {feed})) distinct_rows,
       (select count(*) from {feed}) - (select count(*) from (select distinct * from {feed})) repeated_rows,
       (select count(*) from (select {keys}, report_date from (select distinct * from {feed})
                              group by all having count(*) > 1)) conflicting_keys"""
    for feed, keys in ((DAILY_DELIVERY, "delivery_id"), (CUSTOMER_SERVICE, "ticket_id"),
                       (VEHICLE_USAGE, "vehicle_id"), (WAREHOUSE_INVENTORY, "warehouse_name, product_name")))

FILE_LISTING_SQL = """
select relative_path, size_bytes, md5, last_modified from (
  select *, row_number() over (partition by relative_path order by change_id desc) rn from landed_files)
where rn = 1 and action = 'INSERT'
"""

FILES_TO_LOAD_SQL = """
with local_files as (
  select source_file file_name from daily_delivery_report union
  select source_file from customer_service_report union
  select source_file from vehicle_usage_report union
  select source_file from warehouse_inventory_report)
select file_name from local_files
where file_name like '%.csv'
  and file_name not in (select relative_path from landed_files
                        where action = 'INSERT' and landed_at < timestamp '2025-04-01 00:00:00')
"""

FEED_LATENESS_REPORT_SQL = """
with firsts as (
  select * from (select *, row_number() over (partition by relative_path order by change_id) rn
                 from landed_files where action = 'INSERT') where rn = 1),
files as (
  select regexp_extract(relative_path,
           '^(daily_delivery_report|customer_service_report|vehicle_usage_report|warehouse_inventory_report)_([0-9]{8})_[^/]+\\.csv$', 1) feed,
         strptime(regexp_extract(relative_path, '_([0-9]{8})_', 1), '%Y%m%d') + interval 1 day + interval 3 hour due,
         landed_at, last_modified
  from firsts
  where regexp_matches(relative_path,
           '^(daily_delivery_report|customer_service_report|vehicle_usage_report|warehouse_inventory_report)_([0-9]{8})_[^/]+\\.csv$'))
select feed, count(*) files, count(*) filter (where landed_at >= due) late_files,
       max(epoch(landed_at) - epoch(due)) / 3600.0 max_delay_hours,
       count(*) filter (where last_modified < landed_at - interval 30 day) old_file_time
from files group by feed
"""

QUALITY_EXCEPTIONS_SQL = """
select 'customer_service_report' table_name, 'status' column_name, 'accepted_values' check_name, source_file,
       status "value" from customer_service_report
  where status is not null and status not in ('Open', 'Resolved', 'Escalated')
union all
select 'customer_service_report', 'resolution_time_hours', 'max_200', source_file, resolution_time_hours::varchar
  from customer_service_report where resolution_time_hours > 200
union all
select 'customer_service_report', 'resolution_time_hours', 'non_negative', source_file, resolution_time_hours::varchar
  from customer_service_report where coalesce(resolution_time_hours, 0) < 0
union all
select 'daily_delivery_report', 'postal_code', 'regex', source_file, postal_code
  from daily_delivery_report where postal_code is not null and not regexp_matches(postal_code, '[0-9]+')
union all
select 'vehicle_usage_report', 'fuel_consumed_liters', 'non_negative', source_file, fuel_consumed_liters::varchar
  from vehicle_usage_report where coalesce(fuel_consumed_liters, 0) < 0
union all
select 'vehicle_usage_report', 'maintenance_cost_usd', 'non_negative', source_file, maintenance_cost_usd::varchar
  from vehicle_usage_report where coalesce(maintenance_cost_usd, 0) < 0
union all
select 'warehouse_inventory_report', 'warehouse_name', 'not_null', source_file, null
  from warehouse_inventory_report where warehouse_name is null
union all
select 'warehouse_inventory_report', 'product_name', 'not_null', source_file, null
  from warehouse_inventory_report where product_name is null
"""

SCD2_APPLY_SQL = f"""
with days as ({VEHICLE_DAYS_SQL}),
marked as (
  select *, case when lag(report_date) over w is null then 1
                 when lag(license_plate) over w is not distinct from license_plate
                  and lag(vehicle_type) over w is not distinct from vehicle_type
                  and lag(fuel_type) over w is not distinct from fuel_type then 0 else 1 end is_new
  from days window w as (partition by vehicle_id order by report_date)),
starts as (select * from marked where is_new = 1)
select vehicle_id, license_plate, vehicle_type, fuel_type, report_date valid_from,
       coalesce(lead(report_date) over (partition by vehicle_id order by report_date), date '9999-01-01') valid_to
from starts
"""

TICKET_BACKLOG_DAILY_SQL = f"""
with t as (select * from customer_service_report where report_date is not null),
days as (select unnest(generate_series((select min(report_date) from t), (select max(report_date) from t),
                                       interval 1 day))::date "day"),
per_day as (
  select * exclude (rn) from (
    select *, row_number() over (partition by ticket_id, report_date
      order by {_order_all(CUSTOMER_SERVICE)}) rn from t) where rn = 1),
state as (
  select d."day", p.ticket_id, p.status,
         row_number() over (partition by d."day", p.ticket_id order by p.report_date desc) rn
  from days d join per_day p on p.report_date <= d."day")
select d."day", count(s.ticket_id) filter (where coalesce(lower(trim(s.status)) <> 'resolved', true)) open_tickets
from days d left join (select * from state where rn = 1) s on s."day" = d."day"
group by d."day"
"""

STG_CUSTOMER_SERVICE_SQL = f"""
select ticket_id, delivery_id, strftime(report_date, '%Y%m%d')::int ticket_open_date_id,
  strftime(report_date::timestamp + to_hours(round(coalesce(resolution_time_hours, 0))::bigint), '%Y%m%d')::int
    ticket_closed_date_id,
  report_date::timestamp + to_hours(round(coalesce(resolution_time_hours, 0))::bigint) ticket_closed_datetime,
  resolution_time_hours, agent_name, replace(agent_notes, '"', '') agent_notes, status, report_date cdc_datetime
from ({LATEST_TICKETS_SQL}) t
"""

STG_VEHICLE_SQL = f"""
with d as (
  select * exclude (rn) from (
    select *, row_number() over (partition by vehicle_license_plate order by report_date desc nulls first,
           order_number desc nulls first, {_order_all(DAILY_DELIVERY)}) rn
    from daily_delivery_report where vehicle_license_plate is not null) where rn = 1),
v as (select *, {_key('license_plate', 'report_date')} vid from vehicle_usage_report
      where license_plate in (select vehicle_license_plate from d)),
v1 as (select * exclude (rn) from (
         select *, row_number() over (partition by vid order by {_order_all(VEHICLE_USAGE)}) rn from v)
       where rn = 1)
select v1.vid vehicle_id, {_key('v1.license_plate')} vehicle_natural_key, d.driver_name, d.driver_license,
       d.carrier_name, v1.license_plate, v1.vehicle_type, v1.maintenance_cost_usd, v1.fuel_type,
       v1.report_date cdc_datetime
from v1 join d on v1.license_plate = d.vehicle_license_plate
"""

LATEST_PER_ALTERNATE_KEY_SQL = f"""
select product_name, product_id, product_category, cdc_datetime from (
  select *, row_number() over (partition by product_name
         order by cdc_datetime desc nulls first, product_id desc nulls last) rn
  from ({STG_PRODUCT_SQL})) where rn = 1
"""

VEHICLE_ASOF_DELIVERY_SQL = f"""
with d as ({LATEST_DELIVERIES_SQL}), v as ({SCD2_APPLY_SQL})
select d.delivery_id, min(v.vehicle_id) vehicle_id, arg_min(v.fuel_type, v.vehicle_id) fuel_type
from d left join v on v.license_plate = d.vehicle_license_plate
  and v.valid_from <= d.report_date and d.report_date < v.valid_to
group by d.delivery_id
"""

HIGH_WATER_MARK_DROPS_SQL = """
with firsts as (
  select * from (select *, row_number() over (partition by relative_path order by change_id) rn
                 from landed_files where action = 'INSERT') where rn = 1),
files as (
  select relative_path, cast(landed_at - interval 3 hour as date) + 1 run_date,
         case when starts_with(relative_path, 'daily_delivery_report') then 'daily_delivery_report'
              when starts_with(relative_path, 'customer_service_report') then 'customer_service_report'
              when starts_with(relative_path, 'vehicle_usage_report') then 'vehicle_usage_report'
              when starts_with(relative_path, 'warehouse_inventory_report') then 'warehouse_inventory_report'
         end feed
  from firsts),
feed_rows as (
  select 'daily_delivery_report' feed, source_file, report_date from daily_delivery_report union all
  select 'customer_service_report', source_file, report_date from customer_service_report union all
  select 'vehicle_usage_report', source_file, report_date from vehicle_usage_report union all
  select 'warehouse_inventory_report', source_file, report_date from warehouse_inventory_report),
located as (select f.run_date, f.feed, r.report_date
            from files f join feed_rows r on r.feed = f.feed and r.source_file = f.relative_path),
runs as (select distinct run_date, feed from files where feed is not null),
marks as (
  select r.run_date, r.feed,
         coalesce((select max(l.report_date) from located l where l.feed = r.feed and l.run_date < r.run_date),
                  date '1900-01-01') mark
  from runs r)
select m.run_date, m.feed, m.mark,
       (select count(*) from located l where l.feed = m.feed and l.run_date = m.run_date) "rows",
       (select count(*) from located l where l.feed = m.feed and l.run_date = m.run_date
          and (l.report_date is null or l.report_date <= m.mark)) late_rows
from marks m
"""

# The latest state of each delivery within the rows before the split date, and within the others.
_STORED_SQL, _INCOMING_SQL = (
    STG_DELIVERY_SQL.replace("from daily_delivery_report)", f"from daily_delivery_report where {side})")
    for side in ("report_date < date '2025-04-01'", "report_date is null or report_date >= date '2025-04-01'"))

MERGE_UPSERT_SQL = f"""
with target as ({_STORED_SQL}), source as ({_INCOMING_SQL})
select * from target where delivery_id not in (select delivery_id from source where delivery_id is not null)
union all select * from source
"""

MERGE_SCHEMA_EVOLUTION_SQL = f"""
with target as (select * exclude (late_delivery_penalty_usd) from ({_STORED_SQL})),
source as (select * exclude (insurance_cost_usd) from ({_INCOMING_SQL}))
select t.*, null::double late_delivery_penalty_usd from target t
  where delivery_id not in (select delivery_id from source where delivery_id is not null)
union all
select src.delivery_id, src.customer_id, src.route_code, src.shipment_date_id, src.expected_delivery_date_id,
       src.actual_delivery_date_id, src.quantity, src.weight_kg, src.volume_cubic_meters,
       src.delivery_time_hours, src.distance_km, src.fuel_used_liters, src.delivery_cost_usd,
       t.insurance_cost_usd, src.origin_warehouse_name, src.status, src.order_number, src.cdc_datetime,
       src.late_delivery_penalty_usd
from source src left join target t on t.delivery_id = src.delivery_id
"""

DELIVERY_KPIS_BY_COUNTRY_MONTH_SQL = f"""
with f as ({STG_DELIVERY_SQL}), c as ({STG_CUSTOMERS_SQL})
select c.customer_country,
       make_date(f.shipment_date_id // 10000, (f.shipment_date_id // 100) % 100, 1) shipment_month,
       count(*) deliveries,
       count(*) filter (where f.actual_delivery_date_id > f.expected_delivery_date_id) late_deliveries,
       sum(f.delivery_cost_usd) delivery_cost_usd
from f left join c on f.customer_id = c.customer_id
group by all
"""

ORDER_FULFILMENT_SQL = f"""
with d as (select *, coalesce(lower(trim(status)) = 'delivered', false) arrived from ({LATEST_DELIVERIES_SQL}))
select order_number, count(*) deliveries, count(*) filter (arrived) delivered, min(shipment_date) first_shipment,
       case when bool_and(arrived) then max(actual_delivery_date) end completed_on,
       bool_and(arrived and coalesce(actual_delivery_date <= expected_delivery_date, false)) on_time_in_full
from d where order_number is not null group by 1
"""

DELIVERY_FLOW_CALENDAR_SQL = f"""
with d as ({LATEST_DELIVERIES_SQL}),
dates as (select unnest([shipment_date, expected_delivery_date, actual_delivery_date]) d from d),
days as (select unnest(generate_series(min(d), max(d), interval 1 day))::date d from dates)
select cast(strftime(days.d, '%Y%m%d') as int) date_id, days.d date_day, date_trunc('week', days.d)::date iso_week_start_date,
       count(*) filter (shipment_date = days.d) shipped, count(*) filter (expected_delivery_date = days.d) due,
       count(*) filter (actual_delivery_date = days.d) arrived,
       count(*) filter (shipment_date <= days.d and (actual_delivery_date is null or actual_delivery_date > days.d)) under_way
from days cross join d group by days.d
"""

DAILY_STOCK_SNAPSHOT_SQL = f"""
with counts as (select * from ({INVENTORY_DAYS_SQL}) where report_date is not null and stock_level is not null),
days as (select unnest(generate_series((select min(report_date) from counts),
                                       (select max(report_date) from warehouse_inventory_report), interval 1 day))::date d)
select warehouse_name, product_name, d "day", arg_max(stock_level, report_date) stock_level,
       d - max(report_date) days_since_count
from days join counts on report_date <= d group by warehouse_name, product_name, d
"""

CUSTOMER_MASTER_SQL = f"""
with c as (select customer_id, cdc_datetime,
       [trim(regexp_replace(lower(nfc_normalize(x)), '\\s+', ' ', 'g')) for x in [customer_name, customer_address]] who
  from ({STG_CUSTOMERS_SQL}) where customer_id is not null)
select customer_id, first_value(customer_id) over (partition by who order by cdc_datetime desc nulls first, customer_id desc)
       master_id, count(*) over (partition by who) variants
from c
"""

FEED_QUALITY_BY_RUN_SQL = f"""
with files as (
  select relative_path, cast(min_by(landed_at, change_id) - interval 3 hour as date) + 1 run_date,
         regexp_extract(relative_path, '^({"|".join(FEEDS)})') feed
  from landed_files where action = 'INSERT' group by relative_path),
failures as (
  select table_name, column_name, check_name, source_file from ({QUALITY_EXCEPTIONS_SQL}) union all
  select 'customer_service_report', 'ticket_id', 'not_null', source_file from customer_service_report where ticket_id is null
  union all
  select 'daily_delivery_report', 'delivery_id', 'not_null', source_file from daily_delivery_report where delivery_id is null
  union all
  select 'vehicle_usage_report', 'vehicle_id', 'not_null', source_file from vehicle_usage_report where vehicle_id is null),
checks(t, c, n, severity) as (values {", ".join(str((c.table, c.column, c.name, c.severity)) for c in RAW_CHECKS)}),
feed_rows as ({" union all ".join(f"select '{f}' feed, source_file from {f}" for f in FEEDS)})
select run_date, t table_name, c column_name, n check_name, severity,
       (select count(*) from feed_rows r join files f on r.source_file = f.relative_path and r.feed = f.feed
        where f.run_date = runs.run_date and r.feed = t) "rows",
       (select count(*) from failures r join files f on r.source_file = f.relative_path and r.table_name = f.feed
        where f.run_date = runs.run_date and r.table_name = t and r.column_name = c and r.check_name = n) violations
from (select distinct run_date from files where feed <> '') runs cross join checks
"""

IMPLAUSIBLE_MEASURES_SQL = f"""
with v as (
  unpivot (select delivery_id, route_code, distance_km, fuel_used_liters, delivery_cost_usd
           from ({LATEST_DELIVERIES_SQL}) where route_code is not null)
  on distance_km, fuel_used_liters, delivery_cost_usd into name measure value value)
select delivery_id, measure, route_code, value, usual
from (select *, median(value) over (partition by route_code, measure) usual from v where value > 0)
where value > 10 * usual
"""

CARRIER_COST_STATEMENT_SQL = f"""
with closings as (
  select last_day(m::date) closing_date
  from (select unnest(generate_series(date_trunc('month', min(report_date)), max(report_date), interval 1 month)) m
        from daily_delivery_report)),
states as (
  select * from (
    select c.closing_date, f.*, row_number() over (partition by c.closing_date, delivery_id
      order by report_date desc, {_order_all(DAILY_DELIVERY)}) rn
    from closings c join daily_delivery_report f on f.report_date <= c.closing_date) where rn = 1),
totals as (
  select closing_date, carrier_name, date_trunc('month', actual_delivery_date)::date delivery_month,
    sum(coalesce(delivery_cost_usd::decimal(18,2), 0)) total
  from states where actual_delivery_date is not null group by all),
books as (
  select c.closing_date, k.carrier_name, k.delivery_month, coalesce(t.total, 0) total
  from closings c cross join (select distinct carrier_name, delivery_month from totals) k
  left join totals t on t.closing_date = c.closing_date and t.delivery_month = k.delivery_month
    and t.carrier_name is not distinct from k.carrier_name)
select * from (
  select closing_date, carrier_name, delivery_month, (total - coalesce(lag(total) over (
    partition by carrier_name, delivery_month order by closing_date), 0))::decimal(18,2) amount from books)
where amount <> 0
"""
