"""Plan shapes: column pruning and filter pushdown reach the parquet scan,
top-1 per key is limited before its shuffle, and the default paths run no
Python in tasks."""

import os

from dockyard import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    plan = _plan(jobs.vehicle_utilisation(spark, d))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    assert all("customer_name" not in s and "maintenance_notes" not in s for s in schemas)


def test_routes_leave_columns_behind_the_note_unread(spark, data_dir):
    plan = jobs.stg_route(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().sparkPlan()
    read = set(plan.collectLeaves().apply(0).requiredSchema().fieldNames())
    assert "driver_notes" in read and not read & {"customer_feedback", "source_file"}


def test_filters_reach_the_scan(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    plan = _plan(jobs.ticket_backlog_daily(spark, d))
    assert "PushedFilters: [IsNotNull(report_date)]" in plan


def test_latest_rows_are_limited_before_the_shuffle(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    plan = _plan(jobs.stg_delivery(spark, d))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_default_paths_have_no_python_in_tasks(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    for job in (jobs.stg_route, jobs.stg_warehouse_inventory, jobs.aspect_sentiment,
                jobs.route_sentiment_summary, jobs.customer_activity, jobs.vehicle_asof_delivery,
                jobs.ticket_rate_by_route, jobs.scd2_apply, jobs.learned_aspect_sentiment):
        plan = _plan(job(spark, d))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert marker not in plan, (job.__name__, marker)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__
