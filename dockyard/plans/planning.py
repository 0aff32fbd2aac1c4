"""Planning aids for dispatchers and warehouses: orders, daily flow and
stock, master customers, demand and the risk of late arrival.

All of them work on the newest report of each delivery (or count), chosen
exactly as staging chooses it.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockyard.functions import date_key, norm_text
from dockyard.operators.dedup import first_by_all_columns
from dockyard.plans.staging import latest_deliveries, stg_customers

#: What is known of a delivery when it ships, with few distinct values each.
RISK_FACTORS = ("lead_days", "weekday", "vehicle_type", "carrier_name", "origin_warehouse_name",
                "customer_country", "product_category")
#: Strength of the penalty that sets the weight of uninformative factors to zero.
RISK_PENALTY = 0.004


def order_fulfilment(delivery: DataFrame) -> DataFrame:
    """Per customer order: its deliveries, how many were delivered, when the
    whole order had arrived, and whether all of it came on time."""
    delivered = F.coalesce(norm_text("status") == "delivered", F.lit(False))
    on_time = delivered & F.coalesce(F.col("actual_delivery_date") <= F.col("expected_delivery_date"), F.lit(False))
    orders = latest_deliveries(delivery, columns=[
        "order_number", "status", "shipment_date", "actual_delivery_date", "expected_delivery_date"]).where("order_number is not null").groupBy("order_number").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(delivered).alias("delivered"),
        F.min("shipment_date").alias("first_shipment"), F.max("actual_delivery_date").alias("last_arrival"),
        F.every(on_time).alias("on_time_in_full"))
    return orders.select("order_number", "deliveries", "delivered", "first_shipment",
                         F.when(F.col("delivered") == F.col("deliveries"), F.col("last_arrival")).alias("completed_on"),
                         "on_time_in_full")


def delivery_flow_calendar(delivery: DataFrame) -> DataFrame:
    """Per calendar day: deliveries shipped, due and arrived, and those under way at its end.

    Every delivery adds one event per date, and one at which it stops being
    under way; the running sum sees one row per day.
    """
    shipped, due, arrived = (F.col(c) for c in ("shipment_date", "expected_delivery_date", "actual_delivery_date"))
    ended = F.when(shipped.isNotNull() & arrived.isNotNull(), F.greatest(shipped, arrived))
    events = latest_deliveries(delivery, columns=[
        "shipment_date", "actual_delivery_date", "expected_delivery_date"]).select(F.explode(F.array(*[
        F.struct(day.alias("day"), F.lit(kind).alias("kind"))
        for day, kind in ((shipped, "shipped"), (due, "due"), (arrived, "arrived"), (ended, "ended"))])).alias("e"))
    daily = events.select("e.*").where("day is not null").groupBy("day").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in ("shipped", "due", "arrived", "ended")])
    days = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = days.join(daily, "day", "left").na.fill(0)
    return filled.select(
        date_key("day").alias("date_id"), F.col("day").alias("date_day"),
        F.trunc("day", "week").alias("iso_week_start_date"), "shipped", "due", "arrived",
        F.sum(F.col("shipped") - F.col("ended")).over(so_far).alias("under_way"))


def daily_stock_snapshot(inventory: DataFrame) -> DataFrame:
    """Stock of every counted warehouse-product pair on every day since its
    first count, with the age of the count it rests on."""
    pair = ["warehouse_name", "product_name"]
    counts = first_by_all_columns(inventory, [*pair, "report_date"]).where(
        "report_date is not null and stock_level is not null")
    last_day = inventory.agg(F.max("report_date")).scalar()
    following = F.lead("report_date").over(Window.partitionBy(*pair).orderBy("report_date"))
    held = counts.select(*pair, "report_date", "stock_level",
                         F.coalesce(F.date_sub(following, 1), last_day).alias("until"))
    return (held.withColumn("day", F.explode(F.sequence("report_date", "until")))
            .select(*pair, "day", "stock_level", F.datediff("day", "report_date").alias("days_since_count")))


@F.pandas_udf(T.StringType())
def _as_written_once(text: pd.Series) -> pd.Series:
    """Text without differences in case, Unicode form and white space."""
    return text.map(lambda t: " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", t).casefold()).split()),
                    na_action="ignore")


def customer_master(delivery: DataFrame) -> DataFrame:
    """Points every customer key to the most recently reported key of the same
    name and address, however they were written."""
    customers = stg_customers(delivery).where("customer_id is not null").select(
        "customer_id", "cdc_datetime", _as_written_once("customer_name").alias("name"),
        _as_written_once("customer_address").alias("address"))
    same = Window.partitionBy("name", "address")
    newest = F.max(F.struct(F.col("cdc_datetime").isNull(), "cdc_datetime", "customer_id")).over(same)
    return customers.select("customer_id", newest["customer_id"].alias("master_id"),
                            F.count(F.lit(1)).over(same).alias("variants"))


def product_demand_forecast(delivery: DataFrame, first_week: dt.date, training_weeks: int,
                            forecast_weeks: int) -> DataFrame:
    """Units of each product in the weeks after training, forecast and actual.

    Demand per product is too thin for a trend or season of its own, so the
    forecast is its weekly mean, half of it taken from the later half of the
    training weeks.
    """
    start = first_week + dt.timedelta(weeks=training_weeks)
    recent_weeks = training_weeks // 2
    recent = start - dt.timedelta(weeks=recent_weeks)
    shipped, units = F.col("shipment_date"), F.coalesce("quantity", F.lit(0))
    within = lambda a, b: F.sum(F.when((shipped >= a) & (shipped < b), units).otherwise(0))
    weeks = [start + dt.timedelta(weeks=i) for i in range(forecast_weeks)]
    sold = (latest_deliveries(delivery, columns=[
        "product_name", "shipment_date", "quantity"]).where("product_name is not null").groupBy("product_name").agg(
        F.count_if(shipped < start).alias("earlier"),
        within(F.lit(first_week), F.lit(start)).alias("all"), within(F.lit(recent), F.lit(start)).alias("recent"),
        F.array(*[F.struct(F.lit(w).alias("week_start"), within(F.lit(w), F.lit(w + dt.timedelta(weeks=1))).alias("units"))
                  for w in weeks]).alias("weeks")).where("earlier > 0"))
    mean = (F.col("all") / training_weeks + F.col("recent") / recent_weeks) / 2
    return (sold.select("product_name", F.greatest(mean, F.lit(0.0)).alias("forecast_units"), F.explode("weeks").alias("w"))
            .select("product_name", "w.week_start", "forecast_units", F.col("w.units").alias("actual_units")))


def late_delivery_risk(delivery: DataFrame, held_out_from: dt.date, model_dir: str) -> DataFrame:
    """Probability of late arrival for deliveries in transit, and for finished
    ones shipped on or after ``held_out_from``, which the model has not seen.

    A logistic regression over what is known at shipment. Its penalty drops
    factors that tell nothing. Without both outcomes to learn from, every
    delivery gets the share of late ones seen so far (none seen: a half). The
    model and the rows it works on are saved in ``model_dir``, a new folder.
    """
    shipped, due, arrived = (F.col(c) for c in ("shipment_date", "expected_delivery_date", "actual_delivery_date"))
    status = norm_text("status")
    finished = (status == "delivered") & shipped.isNotNull() & due.isNotNull() & arrived.isNotNull()
    known = (latest_deliveries(delivery, columns=[
        "status", "shipment_date", "expected_delivery_date", "actual_delivery_date",
        *(c for c in RISK_FACTORS if c in delivery.columns)])
             .withColumn("lead_days", F.when(shipped.isNotNull() & due.isNotNull(),
                                             F.greatest(F.least(F.datediff(due, shipped), F.lit(30)), F.lit(-1))))
             .withColumn("weekday", F.dayofweek(shipped))
             .select("delivery_id", finished.alias("finished"), (status == "in transit").alias("open"),
                     (shipped < held_out_from).alias("early"), (arrived > due).cast("double").alias("late"),
                     *[F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit("unknown")).alias(c) for c in RISK_FACTORS]))
    # Training passes over its rows many times; they start from the stored ones.
    known.write.parquet(f"{model_dir}/deliveries")
    known = delivery.sparkSession.read.parquet(f"{model_dir}/deliveries")
    training = known.where("finished and early")
    asked = known.where("open or (finished and not early)")
    seen, share = training.agg(F.count_distinct("late"), F.avg("late")).first()
    if seen < 2:
        return asked.select("delivery_id", F.lit(0.5 if share is None else share).alias("late_probability"))
    numbers, flags = ([f"{c}_{kind}" for c in RISK_FACTORS] for kind in ("number", "flags"))
    model = Pipeline(stages=[
        StringIndexer(inputCols=list(RISK_FACTORS), outputCols=numbers, handleInvalid="keep"),
        OneHotEncoder(inputCols=numbers, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=flags, outputCol="features"),
        LogisticRegression(labelCol="late", regParam=RISK_PENALTY, elasticNetParam=1.0, standardization=False),
    ]).fit(training)
    # A model fresh from training holds on to its session and cannot be sent to tasks; a saved one can.
    model.save(f"{model_dir}/model")
    model = PipelineModel.load(f"{model_dir}/model")
    # Sums over partitions may differ in their last digits from one run to the next.
    chance = F.round(vector_to_array("probability")[1], 6)
    return model.transform(asked).select("delivery_id", chance.alias("late_probability"))
