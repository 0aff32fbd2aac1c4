"""Forecast and risk model against what simple guesses reach."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dockyard import jobs
from dockyard.plans import planning
from dockyard.plans.staging import latest_deliveries
from dockyard.sources.tables import read_table


def test_demand_forecast_is_close_to_the_best_constant(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    rows = jobs.product_demand_forecast(spark, d).collect()
    end = jobs.DEMAND_FROM.toordinal() + 7 * jobs.DEMAND_WEEKS
    shipped = latest_deliveries(read_table(spark, d, "daily_delivery_report")).where(
        "product_name is not null and shipment_date is not null").select("product_name", "shipment_date", "quantity").collect()
    trained, units, products = defaultdict(int), defaultdict(int), set()
    for name, day, quantity in shipped:
        units[name, day.toordinal() - day.weekday()] += quantity or 0
        if day.toordinal() < end:
            products.add(name)
            trained[name] += (quantity or 0) * (day >= jobs.DEMAND_FROM)
    assert {(r.product_name, r.week_start.toordinal()) for r in rows} == {
        (p, end + 7 * i) for p in products for i in range(jobs.DEMAND_AHEAD)}
    assert all(r.actual_units == units[r.product_name, r.week_start.toordinal()] for r in rows)
    rmse = lambda guess: math.sqrt(sum((guess(r) - r.actual_units) ** 2 for r in rows) / len(rows))
    assert rmse(lambda r: r.forecast_units) <= 1.05 * rmse(lambda r: trained[r.product_name] / jobs.DEMAND_WEEKS)


def test_risk_model_beats_the_overall_share_on_unseen_deliveries(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    latest = latest_deliveries(read_table(spark, d, "daily_delivery_report")).where(
        "lower(trim(status)) = 'delivered' and shipment_date is not null and expected_delivery_date is not null "
        "and actual_delivery_date is not null")
    late = (F.col("actual_delivery_date") > F.col("expected_delivery_date")).cast("int").alias("late")
    early = F.col("shipment_date") < jobs.RISK_HELD_OUT_FROM
    share = latest.where(early).agg(F.avg(late)).first()[0]
    risk = jobs.late_delivery_risk(spark, d)
    assert risk.where("late_probability is null or late_probability not between 0 and 1").isEmpty()
    assert 0 < latest.join(risk, "delivery_id").agg(F.avg("late_probability")).first()[0] < 1
    unseen = latest.where(~early).select("delivery_id", late).join(risk, "delivery_id", "left").collect()

    def loss(guess):
        chances = [min(max(guess(r), 0.001), 0.999) for r in unseen]
        return -sum(math.log(p if r.late else 1 - p) for p, r in zip(chances, unseen)) / len(unseen)
    assert loss(lambda r: r.late_probability) <= 0.96 * loss(lambda r: share)


@pytest.mark.parametrize("job", [jobs.product_demand_forecast, jobs.late_delivery_risk])
def test_odd_and_empty_tables(spark, data_dir, tmp_path, job):
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        assert all(None not in r[1:] for r in job(spark, odd).collect())
    feed = read_table(spark, os.path.join(data_dir, "sf0.001"), "daily_delivery_report")
    feed.where("false").write.parquet(str(tmp_path / "daily_delivery_report.parquet"))
    assert job(spark, str(tmp_path)).collect() == []


def test_spellings_of_a_customer_share_one_master(spark):
    rows = [("\u00c9LAN Ltd ", "1  Quay", "2025-01-01"), ("E\u0301lan ltd", "1 quay", "2025-01-03"),
            ("Elan Ltd", "1 Quay", "2025-01-02")]  # made up for the test
    feed = spark.createDataFrame(rows, "customer_name string, customer_address string, day string").selectExpr(
        "customer_name", "customer_address", "'' customer_city", "'' customer_country", "'' postal_code",
        "cast(day as date) report_date", "1L order_number")
    groups = sorted(r.variants for r in planning.customer_master(feed).collect())
    assert groups == [1, 2, 2]
    assert planning.customer_master(feed).select("master_id").distinct().count() == 2
