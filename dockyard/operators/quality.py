"""Data-quality checks.

A check's violations are the rows that fail it; it passes when there are
none. The suite computes every count of a table in one aggregation pass,
adds the uniqueness checks (one grouped count each) and returns one report
row per check. ``error`` violations stop a load; ``warn`` ones are reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    name: str
    severity: str = ERROR
    values: tuple = ()
    max_value: float | None = None
    pattern: str | None = None

    def failing(self) -> Column:
        """Predicate true on a violating row (not defined for ``unique``)."""
        c = F.col(self.column)
        if self.name == "not_null":
            return c.isNull()
        if self.name == "accepted_values":
            return c.isNotNull() & ~c.isin(list(self.values))
        if self.name.startswith("max_"):
            return F.coalesce(c > F.lit(self.max_value), F.lit(False))
        if self.name == "non_negative":
            return F.coalesce(c, F.lit(0)) < 0
        if self.name == "regex":
            return c.isNotNull() & ~c.rlike(self.pattern)
        raise ValueError(f"no row predicate for check {self.name}")


RAW_CHECKS = (
    Check("customer_service_report", "ticket_id", "not_null"),
    Check("customer_service_report", "status", "accepted_values", WARN,
          values=("Open", "Resolved", "Escalated")),
    Check("customer_service_report", "resolution_time_hours", "max_200", WARN, max_value=200),
    Check("customer_service_report", "resolution_time_hours", "non_negative", WARN),
    Check("daily_delivery_report", "delivery_id", "not_null"),
    Check("daily_delivery_report", "postal_code", "regex", WARN, pattern="[0-9]+"),
    Check("vehicle_usage_report", "vehicle_id", "not_null"),
    Check("vehicle_usage_report", "fuel_consumed_liters", "non_negative", WARN),
    Check("vehicle_usage_report", "maintenance_cost_usd", "non_negative", WARN),
    Check("warehouse_inventory_report", "warehouse_name", "not_null", WARN),
    Check("warehouse_inventory_report", "product_name", "not_null", WARN),
)

DIMENSION_CHECKS = (
    Check("dim_customer", "customer_id", "not_null"),
    Check("dim_customer", "customer_id", "unique"),
    Check("dim_customer", "cdc_datetime", "not_null"),
    Check("dim_product", "product_id", "not_null"),
    Check("dim_product", "product_id", "unique"),
    Check("dim_product", "cdc_datetime", "not_null"),
)

ALL_CHECKS = RAW_CHECKS + DIMENSION_CHECKS

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("violations", T.LongType()),
])


class CheckFailed(RuntimeError):
    """An error-level check found violations."""

    def __init__(self, failures: list[tuple[str, str, str, int]]):
        self.failures = failures
        desc = ", ".join(f"{t}.{c} {n}: {v}" for t, c, n, v in failures)
        super().__init__(f"error-level data checks failed: {desc}")


def _table_report(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Report rows for one table: row checks in one pass, unique checks as
    grouped counts."""
    spark = df.sparkSession
    parts = []
    row_checks = [c for c in checks if c.name != "unique"]
    if row_checks:
        counts = df.agg(*[F.count_if(c.failing()).alias(f"c{i}") for i, c in enumerate(row_checks)])
        meta = F.array(*[F.struct(F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                                  F.lit(c.name).alias("check_name"), F.lit(c.severity).alias("severity"),
                                  F.col(f"c{i}").cast("bigint").alias("violations"))
                         for i, c in enumerate(row_checks)])
        parts.append(counts.select(F.inline(meta)))
    for c in checks:
        if c.name != "unique":
            continue
        dup = (df.where(F.col(c.column).isNotNull()).groupBy(c.column).count()
               .where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("violations")))
        parts.append(dup.select(F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                                F.lit(c.name).alias("check_name"), F.lit(c.severity).alias("severity"),
                                F.col("violations").cast("bigint")))
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_checks(tables: dict[str, DataFrame], checks=ALL_CHECKS) -> DataFrame:
    """Report of the checks whose table is present in ``tables``."""
    reports = []
    for name, df in tables.items():
        mine = [c for c in checks if c.table == name]
        if mine:
            reports.append(_table_report(df, mine))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def checks_by_run(tables: dict[str, DataFrame], checks, runs: DataFrame, run: str = "run") -> DataFrame:
    """Report of the row checks for every run of ``runs``: the columns of a
    report and the run. Runs without rows have no violations."""
    report = None
    for name, df in tables.items():
        own = [c for c in checks if c.table == name]
        counts = df.groupBy(run).agg(*[F.count_if(c.failing()).alias(f"c{i}") for i, c in enumerate(own)])
        results = F.array(*[F.struct(
            F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"), F.lit(c.name).alias("check_name"),
            F.lit(c.severity).alias("severity"), F.coalesce(f"c{i}", F.lit(0)).cast("bigint").alias("violations"))
            for i, c in enumerate(own)])
        part = runs.join(counts, run, "left").select(F.inline(results), run)
        report = part if report is None else report.unionByName(part)
    return report


def merged_checks_by_run(name: str, rows: DataFrame, key: str, checks, runs: DataFrame, run: str = "run") -> DataFrame:
    """Report of the checks of a merged table as it stood after each run of
    ``runs``. ``rows`` has the rows that every run wrote to it.

    A row counts from its run until another run replaces its key. Keys are
    unique unless a run wrote one twice.
    """
    own = [c for c in checks if c.table == name]
    order = Window.partitionBy(key).orderBy(run)
    until = F.when(F.col(key).isNotNull(), F.min(run).over(order.rangeBetween(1, Window.unboundedFollowing)))
    twice = F.col(key).isNotNull() & (F.count("*").over(Window.partitionBy(key, run)) > 1) & (
        F.row_number().over(Window.partitionBy(key, run).orderBy(key)) == 1)
    flags = [(twice if c.name == "unique" else c.failing()).cast("int").alias(f"c{i}") for i, c in enumerate(own)]
    spans = rows.select(F.col(run).alias("at"), until.alias("until"), *flags)
    names = [f"c{i}" for i in range(len(own))]
    changes = spans.select("at", *names).unionByName(
        spans.where("until is not null").select(F.col("until").alias("at"), *[(-F.col(n)).alias(n) for n in names]))
    changes = changes.unionByName(runs.select(F.col(run).alias("at"), *[F.lit(0).alias(n) for n in names]))
    per_run = changes.groupBy("at").agg(*[F.sum(n).alias(n) for n in names])
    so_far = Window.orderBy("at")
    results = F.array(*[F.struct(
        F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"), F.lit(c.name).alias("check_name"),
        F.lit(c.severity).alias("severity"), F.col(n).cast("bigint").alias("violations")) for c, n in zip(own, names)])
    return (per_run.select(F.col("at").alias(run), *[F.sum(n).over(so_far).alias(n) for n in names])
            .join(runs, run, "left_semi").select(F.inline(results), run))


def enforce(report_rows) -> None:
    """Raise ``CheckFailed`` when an error-level check has violations."""
    bad = [(r["table_name"], r["column_name"], r["check_name"], r["violations"])
           for r in report_rows if r["severity"] == ERROR and r["violations"] > 0]
    if bad:
        raise CheckFailed(bad)


def exceptions(tables: dict[str, DataFrame], checks=RAW_CHECKS, severity: str | None = WARN,
               also: tuple[str, ...] = ()) -> DataFrame:
    """Every row failing a row-level check of the given severity, or of any:
    table, column, check, the row's source file, the failing value as text
    (NULL for not_null), and the columns named in ``also``."""
    parts = []
    for c in checks:
        if severity not in (None, c.severity) or c.name == "unique" or c.table not in tables:
            continue
        df = tables[c.table]
        value = F.lit(None).cast("string") if c.name == "not_null" else F.col(c.column).cast("string")
        parts.append(df.where(c.failing()).select(
            F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
            F.lit(c.name).alias("check_name"), F.col("source_file"), value.alias("value"), *also))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out