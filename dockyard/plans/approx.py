"""Approximate aggregates with stated error bounds.

* Distinct customers per month: HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation.
* Resolution-time percentiles: Greenwald-Khanna (``percentile_approx``)
  with accuracy 10,000, a rank error of at most n/10,000.
* Busiest routes: a grouped count (partially aggregated before the shuffle,
  so its cost is one row per route and task) and a top-k limit; the counts
  are exact, which satisfies any looser bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.functions import month_start
from dockyard.plans.staging import latest_tickets

DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(delivery: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    rows = delivery.where(F.col("shipment_date").isNotNull() & F.col("customer_name").isNotNull()
                          & F.col("customer_address").isNotNull())
    return rows.groupBy(month_start("shipment_date").alias("month")).agg(
        F.approx_count_distinct(F.struct("customer_name", "customer_address"), rsd).alias("customers"))


def approx_resolution_percentiles(tickets: DataFrame,
                                  accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    t = latest_tickets(tickets).where(F.col("resolution_time_hours").isNotNull())
    h = F.col("resolution_time_hours").cast("double")
    q = F.percentile_approx(h, [0.5, 0.9, 0.99], accuracy)
    g = t.groupBy("issue_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("issue_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_top_routes(delivery: DataFrame, k: int = 20) -> DataFrame:
    counts = (delivery.where(F.col("route_code").isNotNull()).groupBy("route_code")
              .agg(F.count(F.lit(1)).alias("rows_estimate")))
    return counts.orderBy(F.col("rows_estimate").desc(), F.col("route_code")).limit(k)
