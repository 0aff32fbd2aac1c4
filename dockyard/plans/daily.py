"""The daily load: one batch of feed rows through raw tables, checks,
staging, five dimensions, the calendar and three facts.

Storage
    Feeds and warehouse tables have one partition per run
    (``sources.run_table``). A run appends the rows it changes, and the current
    table is the newest row of every key, so a small run writes little however
    large the table is. A run is committed by its entry in ``<root>/_runs``
    after all its tables and checks succeeded. Readers pass over runs that are
    not committed, and a retried run replaces its own partitions. Tables that
    are replaced as a whole, such as the calendar, have a version per run.

Order within a run
    raw tables, raw checks, staging, dimensions and ``fact_delivery``,
    dimension checks, then ``fact_customer_service`` and
    ``fact_warehouse_inventory``, which read the merged tables. Independent
    tables of a phase are written concurrently.

Several pending runs go through these steps together (``plans.catchup``). Each
still has its own partition in every table, its own check report and its own
entry, as if it had run on its day.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.calendar import dim_date
from dockyard.operators import quality
from dockyard.operators.sentiment import Lexicon
from dockyard.plans import catchup as C
from dockyard.plans import staging, warehouse
from dockyard.schemas import FEEDS, MAX_DATE, MIN_DATE, TABLE_KEYS, WAREHOUSE_TABLES, feed_columns, feed_schema
from dockyard.sources import fs
from dockyard.sources.run_table import RunTable

FEED = "feeds"
RAW = "raw"
MART = "mart"
AUDIT = "audit"

# Tables of the audit namespace, one partition per run.
RAW_CHECK_REPORT = "raw_check_report"
DIMENSION_CHECK_REPORT = "dimension_check_report"
EXCEPTIONS = "exceptions"
CALENDAR = "dim_date"

# Stops used to exercise recovery: the run raises after the named step.
STOP_AFTER_RAW = "raw"
STOP_AFTER_FIRST_TABLE = "first_table"
STOP_BEFORE_COMMIT = "before_commit"


class RunStopped(RuntimeError):
    """Raised when a run is stopped on purpose at a named step."""


def _vname(run: int) -> str:
    return f"run={run:08d}"


class Warehouse:
    """Tables under one root folder, by run or by version, and the run ledger."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, namespace: str, table: str) -> str:
        return f"{self.root}/{namespace}/{table}"

    def version_path(self, namespace: str, table: str, run: int) -> str:
        return f"{self.table_dir(namespace, table)}/{_vname(run)}"

    def latest_version(self, namespace: str, table: str, before: int | None = None) -> int | None:
        """Newest complete version (below ``before`` when given)."""
        names = fs.list_names(self.spark, self.table_dir(namespace, table), dirs_only=True)
        runs = sorted((int(n.split("=", 1)[1]) for n in names if n.startswith("run=")), reverse=True)
        for r in runs:
            if before is not None and r >= before:
                continue
            if fs.exists(self.spark, f"{self.version_path(namespace, table, r)}/_SUCCESS"):
                return r
        return None

    def read(self, namespace: str, table: str, before: int | None = None) -> DataFrame | None:
        r = self.latest_version(namespace, table, before)
        if r is None:
            return None
        return self.spark.read.parquet(self.version_path(namespace, table, r))

    def write(self, namespace: str, table: str, df: DataFrame, run: int) -> int:
        """Write ``df`` as version ``run`` (replacing a partial earlier
        attempt of the same run) and return its row count, observed during
        the write instead of by a second pass."""
        obs = Observation(f"rows_{namespace}_{table}_{run}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("overwrite").parquet(self.version_path(namespace, table, run))
        return int(obs.get["rows"])

    # Tables by run ----------------------------------------------------
    def by_run(self, namespace: str, table: str) -> RunTable:
        return RunTable(self.spark, self.table_dir(namespace, table))

    def table(self, name: str, before: int | None = None) -> DataFrame | None:
        """A warehouse table as the last run left it, or as it stood before run ``before``."""
        if name == CALENDAR:
            return self.read(MART, name, before)
        rows = self.by_run(MART, name).current(TABLE_KEYS[name], before)
        return None if rows is None else rows.drop(C.RUN)

    def raw_table(self, feed: str, run: int) -> DataFrame:
        """The feed's rows of one run."""
        return self.by_run(FEED, feed).rows().where(F.col(C.RUN) == run).drop(C.RUN)

    def compact(self) -> None:
        """Bounds what readers of the merged tables go through, by storing
        their current rows. Worth doing every few dozen runs."""
        last = self.committed_runs()[-1]
        for name, key in TABLE_KEYS.items():
            if name != CALENDAR:
                self.by_run(MART, name).compact(key, last)

    # Run ledger -------------------------------------------------------
    # One file per commit, holding the runs it committed:
    # ``_runs/commit=<last run>.json``.
    def ledger_dir(self) -> str:
        return f"{self.root}/_runs"

    def _ledger(self) -> dict[int, dict]:
        entries: dict[int, dict] = {}
        for n in fs.list_names(self.spark, self.ledger_dir()):
            if n.startswith("commit=") and n.endswith(".json"):
                for info in json.loads(fs.read_text(self.spark, f"{self.ledger_dir()}/{n}")):
                    entries[int(info["run"])] = info
        return entries

    def committed_runs(self) -> list[int]:
        return sorted(self._ledger())

    def commit_many(self, infos: list[Mapping]) -> None:
        """Record several runs atomically (one file, written then renamed)."""
        last = max(int(i["run"]) for i in infos)
        fs.write_text(self.spark, f"{self.ledger_dir()}/commit={last:08d}.json",
                      json.dumps(list(infos), default=str))

    def run_info(self, run: int) -> dict:
        return self._ledger()[run]

    # Files loaded by each commit: a parquet table with one folder per commit.
    def files_dir(self, commit: int) -> str:
        return f"{self.root}/_files/commit={commit:08d}"

    def loaded_files(self) -> DataFrame | None:
        """Files recorded by committed runs (relative_path, feed, run,
        run_date, rows); a folder left by an uncommitted attempt is ignored."""
        commits = {int(n[len("commit="):-len(".json")]) for n in fs.list_names(self.spark, self.ledger_dir())
                   if n.startswith("commit=") and n.endswith(".json")}
        paths = [self.files_dir(c) for c in sorted(commits)
                 if fs.exists(self.spark, f"{self.files_dir(c)}/_SUCCESS")]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def run_infos(self) -> list[dict]:
        ledger = self._ledger()
        return [ledger[r] for r in sorted(ledger)]


@dataclass
class RunResult:
    """What a batch of runs did. ``runs`` are those that may be committed;
    ``failed`` tells why the next one may not."""
    runs: list[int]
    dropped: dict[int, dict[str, int]] = field(default_factory=dict)
    marks: dict[str, dt.date] = field(default_factory=dict)
    failed: quality.CheckFailed | None = None

    def entries(self) -> list[dict]:
        """Ledger entries of the runs: the staged rows that each table's
        high-water mark dropped, and the tables' marks after the last run."""
        return [{"run": run, "dropped": self.dropped[run], **({"marks": self.marks} if run == self.runs[-1] else {})}
                for run in self.runs]


def create_raw_tables(wh: Warehouse, replace: tuple[str, ...] = ("warehouse_inventory_report",),
                      feeds=FEEDS, with_source_file: bool = True) -> None:
    """Create empty typed raw tables: missing ones only, except those in
    ``replace``, which are always recreated empty. An existing table keeps
    its schema."""
    spark = wh.spark
    for f in feeds:
        exists = wh.latest_version(RAW, f) is not None
        if exists and f not in replace:
            continue
        schema = wh.read(RAW, f).schema if exists else feed_schema(f, with_source_file)
        empty = spark.createDataFrame([], schema)
        run = (wh.latest_version(RAW, f) or 0) + (1 if exists else 0)
        wh.write(RAW, f, empty, run)


def _map_parallel(fns: dict[str, Callable[[], object]], parallel: bool) -> dict[str, object]:
    if not parallel or len(fns) == 1:
        return {k: fn() for k, fn in fns.items()}
    with ThreadPoolExecutor(max_workers=len(fns)) as pool:
        futures = {k: pool.submit(fn) for k, fn in fns.items()}
        return {k: f.result() for k, f in futures.items()}


def _stop_at_failure(result: RunResult, report: DataFrame) -> None:
    """Keeps only the runs before the first with an error-level violation."""
    bad = report.where((F.col("severity") == quality.ERROR) & (F.col("violations") > 0))
    failures = [r for r in bad.orderBy(C.RUN).collect() if r[C.RUN] in result.runs]
    if failures:
        first = failures[0][C.RUN]
        result.runs = [r for r in result.runs if r < first]
        result.failed = quality.CheckFailed(
            [(r["table_name"], r["column_name"], r["check_name"], r["violations"]) for r in failures if r[C.RUN] == first])


def check_history(wh: Warehouse) -> DataFrame:
    """Check reports of every run, stopped ones included: the columns of a check report and run."""
    found = [wh.by_run(AUDIT, name).rows() for name in (RAW_CHECK_REPORT, DIMENSION_CHECK_REPORT)]
    reports = [r for r in found if r is not None]
    if not reports:
        return wh.spark.createDataFrame([], quality.REPORT_SCHEMA).withColumn(C.RUN, F.lit(0))
    return reports[0] if len(reports) == 1 else reports[0].unionByName(reports[1])


def apply_runs(wh: Warehouse, runs: list[int], batch: Mapping[str, DataFrame], lex: Lexicon, parallel: bool = True,
               stop_after: str | None = None, enforce_dimensions: bool = True, enforce_feeds: bool = True) -> RunResult:
    """Applies the runs numbered ``runs`` in this order; ``batch`` rows carry
    their run. The caller commits the runs of the result.

    An error-level violation stops its run and all after it: of the raw
    checks before staging, of the dimension checks before the last two facts.
    """
    spark, first = wh.spark, runs[0]
    result = RunResult(list(runs))
    numbers = spark.createDataFrame([(r,) for r in runs], f"{C.RUN} int")
    committed = wh.run_infos()
    opening = None if committed else first  # the run that finds empty tables
    marks = {} if opening else {t: dt.date.fromisoformat(m) for t, m in
                                next(i["marks"] for i in reversed(committed) if "marks" in i).items()}

    def of_runs(namespace: str, table: str) -> DataFrame:
        """Stored rows of the runs still going on."""
        return wh.by_run(namespace, table).rows(first, result.runs[-1])

    # The rest of a run starts from the stored rows, not from the source plan.
    def write_feed(f):
        rows = batch[f].select(*feed_columns(f), "source_file", F.col(C.RUN).cast("int").alias(C.RUN))
        if len(runs) == 1:
            wh.by_run(FEED, f).put_run(rows, first)
        else:
            wh.by_run(FEED, f).put(rows, runs)
    _map_parallel({f: (lambda f=f: write_feed(f)) for f in FEEDS}, parallel)
    if stop_after == STOP_AFTER_RAW:
        raise RunStopped("stopped after raw tables")

    raw = {f: of_runs(FEED, f) for f in FEEDS}
    report = wh.by_run(AUDIT, RAW_CHECK_REPORT)
    _map_parallel({
        "exceptions": lambda: wh.by_run(AUDIT, EXCEPTIONS).put(quality.exceptions(raw, severity=None, also=(C.RUN,)), runs),
        "report": lambda: report.put(quality.checks_by_run(raw, quality.RAW_CHECKS, numbers), runs)}, parallel)
    if enforce_feeds:
        _stop_at_failure(result, report.rows(first))
    if not result.runs:
        return result

    if result.failed:
        raw = {f: of_runs(FEED, f) for f in FEEDS}
    by = [C.RUN]
    delivery = raw["daily_delivery_report"]
    inventory_stg = staging.stg_warehouse_inventory(raw["warehouse_inventory_report"], lex, by)
    counts: dict[str, list] = {}

    def type1_run(table: str, staged: DataFrame):
        # The mark before a single run is known, so its rows are staged, counted and stored in one pass.
        keep = F.lit(True) if opening else F.coalesce(
            F.col("cdc_datetime") > F.lit(marks.get(table, MIN_DATE)), F.lit(False))
        seen = Observation()
        rows = staged.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(~keep).alias("dropped"),
                              F.max(F.unix_date("cdc_datetime")).alias("mark"))
        wh.by_run(MART, table).put_run(rows.where(keep), first)
        found = seen.get
        mark = None if found["mark"] is None else dt.date(1970, 1, 1) + dt.timedelta(found["mark"])
        counts[table] = [{C.RUN: first, "dropped": found["dropped"], "mark": mark}] if found["rows"] else []

    def type1(table: str, staged: DataFrame | Callable[[], DataFrame]):
        """``staged`` as a function is made where the table is written; its rows lie by run."""
        if len(runs) == 1:
            return lambda: type1_run(table, staged() if callable(staged) else staged)

        def go():
            rows = (staged() if callable(staged) else staged).persist()
            try:
                flagged = C.flag_kept(rows, marks.get(table)).withColumn(
                    "__keep", F.col("__keep") | (F.col(C.RUN) == F.lit(opening or 0)))
                wh.by_run(MART, table).put(flagged.where("__keep").drop("__keep"), runs, in_place=callable(staged))
                counts[table] = flagged.groupBy(C.RUN).agg(
                    F.count_if(~F.col("__keep")).alias("dropped"), F.max("cdc_datetime").alias("mark")).collect()
            finally:
                rows.unpersist()
        return go

    def vehicle():
        staged = staging.stg_vehicle(raw["vehicle_usage_report"], delivery, by)
        tracked = [c for c in staged.columns if c not in (C.RUN, "vehicle_id", "vehicle_natural_key", "cdc_datetime")]
        versions, opened = wh.by_run(MART, "dim_vehicle"), None
        if not opening and versions.schema:
            opened = versions.current("vehicle_id", first).where(F.col("valid_to") == F.lit(MAX_DATE))
        found = C.fold_versions(staged, opened, "vehicle_natural_key", tracked, "cdc_datetime").persist()
        try:
            # Counted first, as writing to the table that they start from takes the kept rows back.
            counts["dim_vehicle"] = found.groupBy(C.RUN).agg(
                F.count_if(F.col("__found") == 0).alias("dropped"), F.max("cdc_datetime").alias("mark")).collect()
            versions.put(C.version_updates(found, opened, "vehicle_natural_key", "cdc_datetime"), runs)
        finally:
            found.unpersist()

    phase1 = {
        "dim_customer": type1("dim_customer", lambda: staging.stg_customers(delivery, by, few_repeats=len(runs) > 1)),
        "dim_product": type1("dim_product", staging.stg_product(delivery, by)),
        "dim_route": type1("dim_route", staging.stg_route(delivery, lex, by)),
        "dim_warehouse_inventory": type1(
            "dim_warehouse_inventory",
            inventory_stg.select(C.RUN, *warehouse.DIM_WAREHOUSE_INVENTORY_COLUMNS)),
        "dim_vehicle": vehicle,
        "fact_delivery": type1("fact_delivery", lambda: staging.stg_delivery(delivery, by, few_repeats=len(runs) > 1)),
        CALENDAR: lambda: wh.write(MART, CALENDAR, dim_date(spark), runs[-1]),
    }
    if stop_after == STOP_AFTER_FIRST_TABLE:
        next(iter(phase1.values()))()
        raise RunStopped("stopped after the first warehouse table")
    _map_parallel(phase1, parallel)

    reports = [quality.merged_checks_by_run(t, wh.by_run(MART, t).rows(None, result.runs[-1]), TABLE_KEYS[t],
                                            quality.DIMENSION_CHECKS, numbers) for t in ("dim_customer", "dim_product")]
    report = wh.by_run(AUDIT, DIMENSION_CHECK_REPORT)
    report.put(reports[0].unionByName(reports[1]), runs)
    if enforce_dimensions:
        _stop_at_failure(result, report.rows(first))
    if not result.runs:
        return result

    # The two lookups see the tables as merged up to each row's run.
    if result.failed:
        raw = {f: of_runs(FEED, f) for f in FEEDS}
        inventory_stg = staging.stg_warehouse_inventory(raw["warehouse_inventory_report"], lex, by)
    tickets = staging.stg_customer_service(raw["customer_service_report"], by)
    asked = tickets.select("delivery_id").where("delivery_id is not null").distinct()
    deliveries = wh.by_run(MART, "fact_delivery").rows(None, result.runs[-1]).select(C.RUN, "delivery_id", "customer_id")
    with_customer = C.asof_lookup(tickets, deliveries.join(asked, "delivery_id", "left_semi"), "delivery_id", "customer_id")
    rest = [c for c in tickets.columns if c not in (C.RUN, "ticket_id")]
    products = of_runs(MART, "dim_product")
    if not opening:
        products = wh.by_run(MART, "dim_product").current("product_id", first).unionByName(products)
    phase2 = {
        "fact_customer_service": type1(
            "fact_customer_service", with_customer.select(C.RUN, "ticket_id", "customer_id", *rest)),
        "fact_warehouse_inventory": type1(
            "fact_warehouse_inventory",
            C.product_asof(inventory_stg, products).select(C.RUN, *warehouse.FACT_WAREHOUSE_INVENTORY_COLUMNS)),
    }
    _map_parallel(phase2, parallel)
    if stop_after == STOP_BEFORE_COMMIT:
        raise RunStopped("stopped before commit")
    result.dropped = {r: {} for r in result.runs}
    result.marks = dict(marks)
    for table, found in counts.items():
        for r in found:
            if r[C.RUN] in result.dropped:
                result.dropped[r[C.RUN]][table] = r["dropped"]
                result.marks[table] = max(r["mark"] or MIN_DATE, result.marks.get(table, MIN_DATE))
    return result


def current_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """Every warehouse table as the last committed run left it."""
    runs = wh.committed_runs()
    return {t: wh.table(t, runs[-1] + 1) for t in WAREHOUSE_TABLES} if runs else {}


def daily_load(wh: Warehouse, batch: Mapping[str, DataFrame], lex: Lexicon, parallel: bool = True,
               enforce_dimensions: bool = True, enforce_feeds: bool = True) -> int:
    """Applies one batch as the next run, commits it and returns its number.
    Checks of the dimensions and of the feeds that are not enforced only report."""
    runs = wh.committed_runs()
    run = (runs[-1] + 1) if runs else 1
    numbered = {f: df.withColumn(C.RUN, F.lit(run)) for f, df in batch.items()}
    result = apply_runs(wh, [run], numbered, lex, parallel, enforce_dimensions=enforce_dimensions,
                        enforce_feeds=enforce_feeds)
    if result.failed:
        raise result.failed
    wh.commit_many(result.entries())
    return run


def table_counts(wh: Warehouse) -> DataFrame:
    """table_name and rows of every warehouse table."""
    counts = None
    for name, df in current_tables(wh).items():
        part = df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def load_raw_table(wh: Warehouse, feed: str, batch: DataFrame) -> DataFrame:
    """Create the feed's raw table if missing and replace its rows with
    ``batch``. A failing read or cast raises before the new version is
    complete, so the previous rows stay current."""
    create_raw_tables(wh, replace=(), feeds=(feed,))
    run = (wh.latest_version(RAW, feed) or 0) + 1
    wh.write(RAW, feed, batch, run)
    return wh.read(RAW, feed)


def replace_all(wh: Warehouse, batch: Mapping[str, DataFrame], lex: Lexicon,
                parallel: bool = True, enforce_dimensions: bool = True, enforce_feeds: bool = True) -> int:
    """Rebuild every warehouse table from one batch on an empty warehouse."""
    if wh.committed_runs():
        raise ValueError("replace_all needs an empty warehouse root")
    return daily_load(wh, batch, lex, parallel, enforce_dimensions, enforce_feeds)


def publish_views(wh: Warehouse, prefix: str = "") -> list[str]:
    """Register the current raw and warehouse tables as temporary views
    (``raw_<feed>``, ``<table>``) so they can be queried with SQL."""
    names = []
    for f in FEEDS if wh.committed_runs() else ():
        wh.raw_table(f, wh.committed_runs()[-1]).createOrReplaceTempView(f"{prefix}raw_{f}")
        names.append(f"{prefix}raw_{f}")
    for t, df in current_tables(wh).items():
        df.createOrReplaceTempView(f"{prefix}{t}")
        names.append(f"{prefix}{t}")
    return names
