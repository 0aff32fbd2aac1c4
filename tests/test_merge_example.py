"""A delivery on both sides of the merge example's split date."""

import datetime as dt
import os

from pyspark.sql import functions as F

from dockyard import jobs


def test_matched_delivery_keeps_its_stored_insurance(spark, data_dir, tmp_path):
    # One real row, reported twice with values made up for the test.
    row = spark.read.parquet(os.path.join(data_dir, "sf0.001", "daily_delivery_report.parquet")).limit(1)
    day = lambda m: F.lit(dt.date(2025, m, 1))
    old = row.withColumn("report_date", day(3)).withColumn("insurance_cost_usd", F.lit(5.0)).withColumn("status", F.lit("In Transit"))
    new = row.withColumn("report_date", day(5)).withColumn("insurance_cost_usd", F.lit(9.0)).withColumn("status", F.lit("Delivered"))
    old.union(new).write.parquet(f"{tmp_path}/daily_delivery_report.parquet")
    evolved, = jobs.merge_schema_evolution(spark, str(tmp_path)).collect()
    assert (evolved.insurance_cost_usd, evolved.status) == (5.0, "Delivered")
    merged, = jobs.merge_upsert(spark, str(tmp_path)).collect()
    assert (merged.insurance_cost_usd, merged.status) == (9.0, "Delivered")
