"""Lasting feed histories, and values read from JSON by path."""

import json
import os

import pytest
from pyspark.sql import functions as F

from dockyard.functions.json_paths import json_document, text_at
from dockyard.plans.history import append_runs
from dockyard.schemas import VEHICLE_USAGE
from dockyard.sources.landing import assign_runs
from dockyard.sources.tables import read_table


def test_repeated_and_later_runs_leave_each_row_once(spark, data_dir, tmp_path):
    d = os.path.join(data_dir, "sf0.001")
    changes, rows = read_table(spark, d, "landed_files"), read_table(spark, d, VEHICLE_USAGE)
    loaded = assign_runs(changes).select(F.col("relative_path").alias("source_file"), "run_date")
    want = rows.join(loaded, "source_file").select(*rows.columns, "run_date")
    half = want.agg(F.percentile_approx("report_date", 0.5)).first()[0]
    early = changes.where(F.col("landed_at") < F.lit(half))
    stopped = rows.where(F.xxhash64("vehicle_id", "report_date") % 3 == 0)  # as if only some rows had been written

    append_runs(str(tmp_path), early, {VEHICLE_USAGE: stopped})
    append_runs(str(tmp_path), early, {VEHICLE_USAGE: rows})
    first = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    later = changes.join(early.select("relative_path"), "relative_path", "left_anti")
    for _ in range(2):
        got = append_runs(str(tmp_path), later, {VEHICLE_USAGE: rows})[VEHICLE_USAGE]
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()
        assert first and all(p.stat().st_mtime_ns == t for p, t in first.items())


DOCUMENTS = ['{"a": [{"b": "x"}, {"b": null}, {}]}', '{"a": [{"b": 4}]} ', '{"a": [{"b": "x"}]} y', '{"a": [{"b": "x"}]}]',
             '{"a": [{"b": "x"}]}, 1', '{"a": [{"b": "x"}', '{"c": {"a": [{"b": "x"}]}}', '{"A": [{"b": "x"}]}', "", "null", "[]", "{}",
             ' {"b": 1, "a" : [ {"c": "]", "b": "\\u00e9\\""} ] }', None]


@pytest.mark.parametrize("place", [0, 1, 2, 9])
def test_only_whole_documents_have_values(spark, place):
    def expected(text):
        try:
            value = json.loads(text)["a"][place]["b"]
            return None if value is None else str(value)
        except (ValueError, LookupError, TypeError):
            return None

    texts = spark.createDataFrame([(i, t) for i, t in enumerate(DOCUMENTS)], "id int, text string")
    got = texts.select("id", text_at(json_document(F.col("text")), f"$.a[{place}].b")).orderBy("id").collect()
    assert [r[1] for r in got] == [expected(t) for t in DOCUMENTS]
