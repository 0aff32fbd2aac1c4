import datetime as dt
import os
import tempfile

import pytest

from dockyard.sources import csv_feeds
from dockyard.sources.csv_feeds import csv_scan, load_feed, pattern_scan


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_null_and_quote_rules(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    p = _write(folder, "f.csv", 'a,b,c\n1,#N/A,\n2,"","#N/A"\n"x, ""y""",3,4\n')
    rows = [tuple(r[:3]) for r in csv_scan(spark, [p], ["a", "b", "c"]).collect()]
    assert rows == [("1", None, None), ("2", "", None), ('x, "y"', "3", "4")]


TICKET_HEADER = ("report_date,ticket_id,delivery_id,customer_name,issue_type,resolution_time_hours,"
                 "status,agent_name,agent_notes\n")


def test_load_feed_types_and_source_file(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # Made-up support tickets for the test.
    p = _write(folder, "customer_service_report_20250101_x.csv", TICKET_HEADER
               + '2025-01-01,"T1","D1","Ann","Late",1.005,"Open","Agent 1","Said ""hi"""\n'
               + '2025-01-02,"T2",#N/A,"Bo","Late",#N/A,"Resolved","Agent 2",""\n')
    rows = load_feed(spark, [p], "customer_service_report").collect()
    assert rows[0].report_date == dt.date(2025, 1, 1)
    assert str(rows[0].resolution_time_hours) == "1.01"
    assert rows[0].agent_notes == 'Said "hi"' and rows[1].agent_notes == ""
    assert rows[1].delivery_id is None
    assert rows[0].source_file == "customer_service_report_20250101_x.csv"


def test_load_feed_fails_on_bad_value_or_width(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    bad = _write(folder, "customer_service_report_bad.csv", TICKET_HEADER
                 + '2025-01-01,"T1","D1","Ann","Late",abc,"Open","A","n"\n')
    with pytest.raises(Exception):
        load_feed(spark, [bad], "customer_service_report").collect()
    wide = _write(folder, "customer_service_report_wide.csv", TICKET_HEADER
                  + '2025-01-01,"T1","D1","Ann","Late",1,"Open","A","n","extra"\n')
    with pytest.raises(Exception):
        load_feed(spark, [wide], "customer_service_report").collect()


def test_many_files_are_found_by_one_listing(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    for sub in ("archive", "year=2024"):
        os.makedirs(os.path.join(folder, sub))
        _write(os.path.join(folder, sub), "f000.csv", "a\nnested\n")
    names = [f"f{i:03}.csv" for i in range(csv_feeds.SINGLE_LOOKUPS + 20)] + ["it's 1%20.csv"]
    paths = [_write(folder, n, f"a\n{n}\n") for n in names]
    _write(folder, "other.csv", "a\nother\n")

    def found_without_tasks(scan):
        spark.sparkContext.setJobGroup(folder, "finding files")
        df = scan()
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup(folder)
        return sorted(r.a for r in df.collect())

    assert found_without_tasks(lambda: csv_scan(spark, paths, ["a"])) == names
    with pytest.raises(FileNotFoundError):
        csv_scan(spark, [*paths, f"{folder}/gone.csv"], ["a"])
    spark.sparkContext.setJobGroup("", "")


def test_pattern_scan_lists_the_folder_once(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    os.makedirs(os.path.join(folder, "year=2024"))
    _write(os.path.join(folder, "year=2024"), "f000.csv", "a\nnested\n")
    names = [f"f{i:03}.csv" for i in range(40)]
    for n in [*names, "other.csv", "f.txt"]:
        _write(folder, n, f"a\n{n}\n")
    spark.sparkContext.setJobGroup(folder, "finding files")
    df = pattern_scan(spark, folder, "f", ["a"])
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(folder)
    spark.sparkContext.setJobGroup("", "")
    assert sorted(r.a for r in df.collect()) == names


def test_list_folder_reads_metadata_only(spark):
    from dockyard.sources.landing import list_folder
    folder = tempfile.mkdtemp(prefix="landing-test-")
    _write(folder, "a.csv", "x\n1\n")
    _write(folder, "b.txt", "hello")
    rows = {r.relative_path: r.size_bytes for r in list_folder(spark, folder).collect()}
    assert rows == {"a.csv": 4, "b.txt": 5}
