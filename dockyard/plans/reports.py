"""Analytical reports over the feeds.

Each report is a pure DataFrame function. Reports that speak of "the
deliveries" or "the tickets" use the newest report of each delivery or
ticket, chosen exactly as staging chooses it. Aggregations are partially
computed before their shuffle, so a customer, route or plate holding a large
share of the rows is reduced on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockyard.functions import month_start, norm_text, strip_quotes, surrogate_key
from dockyard.functions.keys import row_change_hash, tracked_columns
from dockyard.operators.dedup import first_by_all_columns, latest_per_key
from dockyard.operators.scd2 import scd2_versions
from dockyard.operators.sentiment import (
    DRIVER_NOTE_ASPECTS, INVENTORY_NOTE_ASPECTS, Lexicon, label_long,
)
from dockyard.plans.staging import latest_deliveries, latest_tickets, stg_product
from dockyard.plans.warehouse import product_by_name


def _late(actual: str = "actual_delivery_date", expected: str = "expected_delivery_date"):
    """True when both dates are known and the actual one is later."""
    return F.coalesce(F.col(actual) > F.col(expected), F.lit(False))


def _ratio(num, den):
    return (num.cast("double") / den.cast("double"))


# Deliveries -----------------------------------------------------------------

def carrier_cost_statement(delivery: DataFrame) -> DataFrame:
    """What each month's close books per carrier and month of delivery: the
    costs of deliveries that arrived, and corrections of what earlier closings
    booked. Closed months never change.

    A delivery is stated by its newest report up to the closing, so it can
    change the books only at closings of months in which it was reported: there
    its new cost is added and the one booked before is taken back.
    """
    closing = F.last_day("report_date").alias("closing_date")
    states = latest_per_key(delivery.where(F.col("report_date").isNotNull()), ["delivery_id", closing], ["report_date"],
                            columns=["carrier_name", "actual_delivery_date", "delivery_cost_usd", "report_date"])
    entry = F.when(F.col("actual_delivery_date").isNotNull(), F.struct(
        "carrier_name", month_start("actual_delivery_date").alias("delivery_month"),
        F.coalesce(F.col("delivery_cost_usd").cast("decimal(18,2)"), F.lit(0)).cast("decimal(18,2)").alias("cost")))
    booked = states.select("delivery_id", closing, entry.alias("now")).withColumn(
        "before", F.lag("now").over(Window.partitionBy("delivery_id").orderBy("closing_date")))
    sides = F.explode(F.array(F.struct(F.col("now").alias("entry"), F.lit(1).alias("sign")),
                              F.struct(F.col("before").alias("entry"), F.lit(-1).alias("sign")))).alias("side")
    return (booked.select("closing_date", sides).where("side.entry is not null")
            .groupBy("closing_date", F.col("side.entry.carrier_name").alias("carrier_name"),
                     F.col("side.entry.delivery_month").alias("delivery_month"))
            .agg(F.sum(F.col("side.entry.cost") * F.col("side.sign")).cast("decimal(18,2)").alias("amount"))
            .where(F.col("amount") != 0))


def late_rate_by_carrier_month(delivery: DataFrame) -> DataFrame:
    """On-time performance per carrier and shipment month: delivered
    deliveries (latest report says delivered, any case or padding), how many
    arrived after their expected date, and the share."""
    d = latest_deliveries(delivery, columns=[
        "status", "carrier_name", "shipment_date", "actual_delivery_date", "expected_delivery_date"]).where(norm_text("status") == "delivered")
    g = d.groupBy("carrier_name", month_start("shipment_date").alias("shipment_month")).agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(_late()).alias("late"))
    return g.withColumn("late_rate", _ratio(F.col("late"), F.col("delivered")))


def cost_per_km_by_vehicle_type(delivery: DataFrame) -> DataFrame:
    """Delivery cost and fuel per kilometre for each vehicle type, over
    deliveries with a positive distance and a known cost."""
    d = latest_deliveries(delivery, columns=[
        "vehicle_type", "distance_km", "delivery_cost_usd", "fuel_used_liters"]).where(
        (F.col("distance_km") > 0) & F.col("delivery_cost_usd").isNotNull())
    g = d.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("distance_km").alias("km"),
        F.sum("delivery_cost_usd").alias("cost"), F.sum("fuel_used_liters").alias("fuel"))
    return g.select("vehicle_type", "deliveries", "km",
                    (F.col("cost") / F.col("km")).alias("cost_per_km"),
                    (F.col("fuel") / F.col("km")).alias("fuel_per_km"))


def customer_activity(delivery: DataFrame) -> DataFrame:
    """Per customer key: deliveries, first and last shipment, total cost and
    late deliveries over the whole feed (one customer may hold a large share
    of the rows; the aggregation is partial before its shuffle)."""
    d = latest_deliveries(delivery, columns=[
        "customer_name", "customer_address", "shipment_date", "delivery_cost_usd", "actual_delivery_date", "expected_delivery_date"]).withColumn(
        "customer_id", surrogate_key("customer_name", "customer_address"))
    return d.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("shipment_date").alias("first_shipment"), F.max("shipment_date").alias("last_shipment"),
        F.sum("delivery_cost_usd").alias("cost"), F.count_if(_late()).alias("late"))


def product_demand_by_month(delivery: DataFrame) -> DataFrame:
    """Units and weight delivered per product and month of actual delivery,
    counting only deliveries whose latest report says delivered."""
    d = latest_deliveries(delivery, columns=[
        "status", "actual_delivery_date", "product_name", "product_category", "quantity", "weight_kg"]).where(
        (norm_text("status") == "delivered") & F.col("actual_delivery_date").isNotNull())
    return d.groupBy("product_name", "product_category",
                     month_start("actual_delivery_date").alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("quantity").alias("units"),
        F.sum("weight_kg").alias("weight_kg"))


def driver_performance(delivery: DataFrame) -> DataFrame:
    """Per driver licence: distinct driver names seen, deliveries, late
    share, and fuel per kilometre over deliveries with both figures."""
    d = latest_deliveries(delivery, columns=[
        "driver_license", "driver_name", "fuel_used_liters", "distance_km", "actual_delivery_date", "expected_delivery_date"])
    usable = (F.col("fuel_used_liters").isNotNull() & F.col("distance_km").isNotNull()
              & (F.col("distance_km") > 0))
    g = d.groupBy("driver_license").agg(
        F.count_distinct("driver_name").alias("driver_names"),
        F.count(F.lit(1)).alias("deliveries"), F.count_if(_late()).alias("late"),
        F.sum(F.when(usable, F.col("fuel_used_liters"))).alias("fuel"),
        F.sum(F.when(usable, F.col("distance_km"))).alias("km"))
    return g.select("driver_license", "driver_names", "deliveries", "late",
                    _ratio(F.col("late"), F.col("deliveries")).alias("late_share"),
                    (F.col("fuel") / F.col("km")).alias("fuel_per_km"))


def delivery_kpis_by_country_month(fact_delivery: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Delivery count, late count and cost per customer country and shipment
    month, from the merged fact and customer dimension.

    Facts are first reduced to one row per (customer, month) — partially on
    the map side — so the join with the dimension sees a bounded number of
    rows per customer however many deliveries one customer has.
    """
    late = F.coalesce(F.col("actual_delivery_date_id") > F.col("expected_delivery_date_id"), F.lit(False))
    sid = F.col("shipment_date_id")
    month = F.make_date((sid / 10000).cast("int"), ((sid / 100).cast("int") % 100), F.lit(1))
    per_customer = fact_delivery.groupBy("customer_id", month.alias("shipment_month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"),
        F.sum("delivery_cost_usd").alias("cost"))
    customers = dim_customer.select("customer_id", "customer_country")
    joined = per_customer.join(customers, "customer_id", "left")
    return joined.groupBy("customer_country", "shipment_month").agg(
        F.sum("n").cast("bigint").alias("deliveries"), F.sum("late").cast("bigint").alias("late_deliveries"),
        F.sum("cost").alias("delivery_cost_usd"))


# Tickets ----------------------------------------------------------------------

def _tickets_per_delivery(tickets: DataFrame) -> DataFrame:
    t = latest_tickets(tickets)
    return t.where(F.col("delivery_id").isNotNull()).groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(norm_text("status") == "escalated").alias("escalated"))


def ticket_rate_by_route(delivery: DataFrame, tickets: DataFrame) -> DataFrame:
    """Support tickets per hundred deliveries on each route; a ticket belongs
    to the route of the delivery it names, and routes without tickets show 0.
    Tickets are counted per delivery first, so the join is one-to-one."""
    d = latest_deliveries(delivery, columns=["route_code"]).select("delivery_id", "route_code")
    joined = d.join(_tickets_per_delivery(tickets), "delivery_id", "left")
    g = joined.groupBy("route_code").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.coalesce(F.sum("tickets"), F.lit(0)).cast("bigint").alias("tickets"))
    return g.withColumn("tickets_per_100", 100.0 * F.col("tickets") / F.col("deliveries"))


def customer_service_by_customer(delivery: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per customer: deliveries, tickets about them, escalated tickets and
    tickets per delivery, linking each ticket through its delivery."""
    d = latest_deliveries(delivery, columns=["customer_name", "customer_address"]).select(
        "delivery_id", surrogate_key("customer_name", "customer_address").alias("customer_id"))
    joined = d.join(_tickets_per_delivery(tickets), "delivery_id", "left")
    g = joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.coalesce(F.sum("tickets"), F.lit(0)).cast("bigint").alias("tickets"),
        F.coalesce(F.sum("escalated"), F.lit(0)).cast("bigint").alias("escalated"))
    return g.withColumn("tickets_per_delivery", _ratio(F.col("tickets"), F.col("deliveries")))


def ticket_resolution_by_agent(tickets: DataFrame) -> DataFrame:
    """Ticket load and resolution times per support agent, from each
    ticket's latest report."""
    t = latest_tickets(tickets)
    h = F.col("resolution_time_hours")
    return t.groupBy("agent_name").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(norm_text("status") == "resolved").alias("resolved"),
        F.avg(h.cast("double")).alias("avg_hours"), F.max(h).alias("max_hours"),
        F.count_if(h > 200).alias("over_200"))


def ticket_backlog_daily(tickets: DataFrame) -> DataFrame:
    """Unresolved tickets at the end of each day.

    A ticket's state on day D is its newest row dated on or before D. Each
    state holds from its report day until the ticket's next report day, so
    the backlog is a running sum of +1/-1 events per day: no ticket-by-day
    expansion, and the global running sum runs over one row per day.
    """
    t = tickets.where(F.col("report_date").isNotNull())
    per_day = latest_per_key(t, ["ticket_id", "report_date"], ["report_date"])
    w = Window.partitionBy("ticket_id").orderBy("report_date")
    states = per_day.select(
        "ticket_id", "report_date",
        F.coalesce(norm_text("status") != "resolved", F.lit(True)).cast("int").alias("is_open"),
        F.lead("report_date").over(w).alias("next_day"))
    opened = states.select(F.col("report_date").alias("day"), F.col("is_open").alias("delta"))
    closed = states.where(F.col("next_day").isNotNull()).select(
        F.col("next_day").alias("day"), (-F.col("is_open")).alias("delta"))
    deltas = opened.unionByName(closed).groupBy("day").agg(F.sum("delta").alias("delta"))
    bounds = t.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(deltas, "day", "left")
            .select("day", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint")
                    .alias("open_tickets")))


# Vehicles ---------------------------------------------------------------------

def vehicle_days(vehicles: DataFrame) -> DataFrame:
    """One usage row per vehicle and dated day: the first by all columns,
    descending, NULLs first."""
    return first_by_all_columns(vehicles.where(F.col("report_date").isNotNull()),
                                ["vehicle_id", "report_date"])


SCD2_TRACKED = ("license_plate", "vehicle_type", "fuel_type")


def vehicle_versions(vehicles: DataFrame) -> DataFrame:
    """Type-2 history of each fleet vehicle's plate, type and fuel."""
    days = vehicle_days(vehicles)
    v = scd2_versions(days, "vehicle_id", "report_date", SCD2_TRACKED)
    return v.select("vehicle_id", *SCD2_TRACKED, "valid_from", "valid_to")


def vehicle_asof_delivery(delivery: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each delivery with the fleet vehicle whose version covers the
    delivery's report date on its plate (smallest vehicle id if several)."""
    d = latest_deliveries(delivery, columns=[
        "vehicle_license_plate", "report_date"]).select("delivery_id", "vehicle_license_plate", "report_date")
    v = vehicle_versions(vehicles).select(
        F.col("license_plate").alias("__plate"), "vehicle_id", "fuel_type", "valid_from", "valid_to")
    cond = ((d["vehicle_license_plate"] == v["__plate"]) & (v["valid_from"] <= d["report_date"])
            & (d["report_date"] < v["valid_to"]))
    matched = d.join(v, cond, "left")
    best = matched.groupBy("delivery_id").agg(
        F.min_by(F.struct("vehicle_id", "fuel_type"), F.col("vehicle_id")).alias("m"))
    return best.select("delivery_id", F.col("m.vehicle_id").alias("vehicle_id"),
                       F.col("m.fuel_type").alias("fuel_type"))


def fuel_efficiency_by_vehicle(vehicles: DataFrame) -> DataFrame:
    """Monthly distance (odometer range), fuel used and litres per 100 km for
    each fleet vehicle."""
    days = vehicle_days(vehicles)
    g = days.groupBy("vehicle_id", month_start("report_date").alias("month")).agg(
        (F.max("mileage_km") - F.min("mileage_km")).cast(T.DecimalType(12, 2)).alias("km"),
        F.sum("fuel_consumed_liters").cast(T.DecimalType(20, 2)).alias("liters"))
    per100 = F.when(F.col("km") != 0, 100 * F.col("liters").cast("double") / F.col("km").cast("double"))
    return g.withColumn("l_per_100km", per100)


def maintenance_spend_by_month(vehicles: DataFrame) -> DataFrame:
    """Maintenance spend (refunds included), breakdowns, active vehicles and
    negative entries per vehicle type and month."""
    days = vehicle_days(vehicles)
    return days.groupBy("vehicle_type", month_start("report_date").alias("month")).agg(
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.sum("maintenance_cost_usd").cast(T.DecimalType(20, 2)).alias("spend"),
        F.sum("breakdowns_count").cast("bigint").alias("breakdowns"),
        F.count_if(F.col("maintenance_cost_usd") < 0).alias("negative_entries"))


def vehicle_utilisation(delivery: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Days each plate appears in the usage feed and in delivery reports.

    Both sides become (plate, day, flags) rows and are aggregated; there is
    no join, so a plate with a very large share of rows costs nothing extra.
    """
    u = (vehicles.where(F.col("license_plate").isNotNull() & F.col("report_date").isNotNull())
         .select(F.col("license_plate").alias("plate"), F.col("report_date").alias("day"),
                 F.lit(1).alias("u"), F.lit(0).alias("d")))
    dl = (delivery.where(F.col("vehicle_license_plate").isNotNull() & F.col("report_date").isNotNull())
          .select(F.col("vehicle_license_plate").alias("plate"), F.col("report_date").alias("day"),
                  F.lit(0).alias("u"), F.lit(1).alias("d")))
    per_day = u.unionByName(dl).groupBy("plate", "day").agg(F.max("u").alias("u"), F.max("d").alias("d"))
    return per_day.groupBy("plate").agg(
        F.sum("u").cast("bigint").alias("usage_days"), F.sum("d").cast("bigint").alias("delivery_days"),
        F.sum(F.col("u") * F.col("d")).cast("bigint").alias("both_days"))


def row_change_hashes(vehicles: DataFrame) -> DataFrame:
    """A 64-bit hash of each daily vehicle report's tracked columns (all but
    report_date, mileage_km and source_file)."""
    one = first_by_all_columns(vehicles, ["vehicle_id", "report_date"])
    cols = tracked_columns(vehicles.columns, ["REPORT_DATE", "mileage_km", "Source_File"])
    return one.select("vehicle_id", "report_date", row_change_hash(cols).alias("row_hash"))


# Inventory --------------------------------------------------------------------

def inventory_days(inventory: DataFrame) -> DataFrame:
    """One count per warehouse, product and day: the first by all columns."""
    return first_by_all_columns(inventory, ["warehouse_name", "product_name", "report_date"])


def inventory_net_flow(inventory: DataFrame) -> DataFrame:
    """Daily inbound, outbound and net shipments per warehouse name as
    stored, from one count per warehouse, product and day."""
    g = inventory_days(inventory).groupBy("warehouse_name", "report_date").agg(
        F.sum("inbound_shipments").alias("inbound"), F.sum("outbound_shipments").alias("outbound"),
        F.count(F.lit(1)).alias("products"))
    return g.select("warehouse_name", "report_date", "inbound", "outbound",
                    (F.col("inbound") - F.col("outbound")).alias("net"), "products")


def stockout_days(inventory: DataFrame) -> DataFrame:
    """Warehouse-product pairs that ran out of stock: how many days, the
    first and last of them, and the lowest stock level."""
    out = inventory_days(inventory).where(
        F.col("report_date").isNotNull() & (F.col("stock_level") <= 0))
    return out.groupBy("warehouse_name", "product_name").agg(
        F.count(F.lit(1)).alias("stockout_days"), F.min("report_date").alias("first_day"),
        F.max("report_date").alias("last_day"), F.min("stock_level").alias("min_stock"))


def warehouse_throughput(delivery: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each warehouse's dispatched deliveries per shipment day next to the
    outbound shipments its inventory counts report for that day (full outer
    match on name and day, 0 where a side is missing)."""
    d = latest_deliveries(delivery, columns=["origin_warehouse_name", "shipment_date"]).where(
        F.col("origin_warehouse_name").isNotNull() & F.col("shipment_date").isNotNull())
    dispatched = d.groupBy(F.col("origin_warehouse_name").alias("warehouse_name"),
                           F.col("shipment_date").alias("day")).agg(
        F.count(F.lit(1)).alias("dispatched"))
    inv = inventory_days(inventory).where(
        F.col("warehouse_name").isNotNull() & F.col("report_date").isNotNull())
    outbound = inv.groupBy("warehouse_name", F.col("report_date").alias("day")).agg(
        F.sum("outbound_shipments").alias("outbound"))
    j = dispatched.join(outbound, ["warehouse_name", "day"], "full_outer")
    return j.select("warehouse_name", "day",
                    F.coalesce("dispatched", F.lit(0)).cast("bigint").alias("dispatched"),
                    F.coalesce("outbound", F.lit(0)).cast("bigint").alias("outbound"))


# Keys, notes and feed audits -----------------------------------------------

def customer_keys(delivery: DataFrame) -> DataFrame:
    """Every distinct (name, address) pair with its surrogate key."""
    pairs = delivery.groupBy("customer_name", "customer_address").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.select("customer_name", "customer_address",
                        surrogate_key("customer_name", "customer_address").alias("customer_id"))


def key_collisions(delivery: DataFrame) -> DataFrame:
    """Customer keys shared by different pairs, plus the NULL-key row."""
    pairs = delivery.groupBy("customer_name", "customer_address").agg(F.count(F.lit(1)).alias("rows"))
    keyed = pairs.withColumn("customer_id", surrogate_key("customer_name", "customer_address"))
    shared = (keyed.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("pairs"), F.sum("rows").alias("rows"))
              .where(F.col("pairs") > 1))
    nulls = keyed.where(F.col("customer_id").isNull()).agg(
        F.count(F.lit(1)).alias("pairs"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
    nulls = nulls.select(F.lit(None).cast(T.DecimalType(20, 0)).alias("customer_id"), "pairs", "rows")
    return shared.select("customer_id", "pairs", F.col("rows").cast("bigint")).unionByName(
        nulls.select("customer_id", "pairs", F.col("rows").cast("bigint")))


def latest_product_per_name(delivery: DataFrame) -> DataFrame:
    return product_by_name(stg_product(delivery)).select(
        "product_name", "product_id", "product_category", "cdc_datetime")


def note_aspect_labels(delivery: DataFrame, inventory: DataFrame, lex: Lexicon) -> DataFrame:
    """Labels of every distinct cleaned driver and inventory note for its
    kind's four aspects. Notes are deduplicated before labelling."""
    driver = (delivery.select(strip_quotes("driver_notes").alias("note"))
              .where(F.col("note").isNotNull()).distinct())
    inv = (inventory.select(strip_quotes("inventory_notes").alias("note"))
           .where(F.col("note").isNotNull()).distinct())
    a = label_long(driver, "note", DRIVER_NOTE_ASPECTS, lex).select(
        F.lit("driver").alias("note_kind"), "note", "aspect", "sentiment")
    b = label_long(inv, "note", INVENTORY_NOTE_ASPECTS, lex).select(
        F.lit("inventory").alias("note_kind"), "note", "aspect", "sentiment")
    return a.unionByName(b)


def route_sentiment_summary(delivery: DataFrame, lex: Lexicon) -> DataFrame:
    """Label counts per route and aspect over every delivery report.

    Rows are first counted per (route, note), so each distinct note of a
    route is labelled once and weighted by its count.
    """
    rows = (delivery.where(F.col("driver_notes").isNotNull())
            .groupBy("route_code", strip_quotes("driver_notes").alias("note"))
            .agg(F.count(F.lit(1)).alias("n")))
    long = label_long(rows, "note", DRIVER_NOTE_ASPECTS, lex)
    counts = [F.sum(F.when(F.col("sentiment") == lab, F.col("n")).otherwise(0)).cast("bigint").alias(lab)
              for lab in ("positive", "negative", "mixed", "neutral", "unknown")]
    return long.groupBy("route_code", "aspect").agg(*counts, F.sum("n").cast("bigint").alias("notes"))


FEED_KEYS = {
    "daily_delivery_report": ("delivery_id",),
    "customer_service_report": ("ticket_id",),
    "vehicle_usage_report": ("vehicle_id",),
    "warehouse_inventory_report": ("warehouse_name", "product_name"),
}


def duplicate_rows(feed: str, df: DataFrame) -> DataFrame:
    """Exact repeats and same-day key conflicts of one feed, in one chain of
    aggregations (distinct rows, then per key and day). SHA-256 digests stand
    for the rows, whose long texts would fill the shuffle."""
    # Adding zero makes -0.0 and 0.0 one value, as grouping does.
    values = [(F.col(c) + F.lit(0.0)).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]
    digest = F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256).alias("row")
    distinct = df.groupBy(*FEED_KEYS[feed], "report_date", digest).agg(F.count(F.lit(1)).alias("n"))
    per_key_day = distinct.groupBy(*FEED_KEYS[feed], "report_date").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"))
    s = per_key_day.agg(F.sum("rows").alias("rows"), F.sum("versions").alias("distinct_rows"),
                        F.count_if(F.col("versions") > 1).alias("conflicting_keys"))
    return s.select(F.lit(feed).alias("feed"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
                    (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0)))
                    .cast("bigint").alias("repeated_rows"),
                    F.col("conflicting_keys").cast("bigint"))


def duplicate_rows_report(feeds: dict[str, DataFrame]) -> DataFrame:
    parts = [duplicate_rows(f, df) for f, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MEASURES = ("distance_km", "fuel_used_liters", "delivery_cost_usd")
IMPLAUSIBLE_FACTOR = 10


def implausible_measures(delivery: DataFrame, factor: int = IMPLAUSIBLE_FACTOR) -> DataFrame:
    """Measures of deliveries that are over ``factor`` times what their route
    usually takes, such as slips of unit: delivery_id, measure, route_code,
    value, and usual, the median of the route's values above zero.

    The exact median counts equal values before its shuffle.
    """
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])
    values = (latest_deliveries(delivery, columns=["route_code", *MEASURES]).where(F.col("route_code").isNotNull())
              .select("delivery_id", "route_code", F.inline(measures)).where(F.col("value") > 0))
    usual = values.groupBy("route_code", "measure").agg(F.median("value").alias("usual"))
    return (values.join(usual, ["route_code", "measure"]).where(F.col("value") > factor * F.col("usual"))
            .select("delivery_id", "measure", "route_code", "value", "usual"))
