"""Applying several runs in one pass equals applying them one by one."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from dockyard.plans import catchup as C
from dockyard.sources.tables import read_table


def _runs(df):
    """Run 1: January; run 2: February plus undated rows; run 3: March plus
    rows dated the 15th of January (late arrivals)."""
    m = F.month("report_date")
    late = (m == 1) & (F.dayofmonth("report_date") == 15)
    run = (F.when(F.col("report_date").isNull(), 2).when(late, 3)
           .when(m == 1, 1).when(m == 2, 2).when(m == 3, 3))
    return df.withColumn(C.RUN, run.cast("int")).where(F.col(C.RUN).isNotNull())


def _rows(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


def test_marks_go_to_the_rows_of_a_run(spark):
    """A run can hold all rows, so they are not shuffled by run."""
    rows = spark.createDataFrame([(1, dt.date(2025, 1, 2)), (2, dt.date(2025, 1, 2)), (2, dt.date(2025, 1, 3)), (2, None)],
                                 "run int, cdc_datetime date")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flagged = C.flag_kept(rows, None)
        assert "SortMergeJoin" not in flagged._jdf.queryExecution().executedPlan().toString()
        assert {(r.run, str(r.cdc_datetime), r["__keep"]) for r in flagged.collect()} == {
            (1, "2025-01-02", True), (2, "2025-01-02", False), (2, "2025-01-03", True), (2, "None", False)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
