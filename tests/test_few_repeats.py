"""Keys that seldom repeat are reduced to their newest rows without moving the rows of all others."""

from pyspark.sql import functions as F

from dockyard.operators import dedup
from dockyard.operators.dedup import latest_per_key, latest_where_repeated


def test_only_rows_of_repeated_keys_are_moved(spark, tmp_path, monkeypatch):
    rows = [(1, "a", 1, "x"), (1, "a", 2, "y"), (1, None, 1, "x"), (1, None, None, "z"), (2, "a", 1, "x"), (2, None, 5, "v")]
    rows += [(run, f"k{i}", i, None) for run in (1, 2) for i in range(500)]
    spark.createDataFrame(rows, "run int, key string, day int, text string").write.parquet(str(tmp_path / "rows"))
    df, args = spark.read.parquet(str(tmp_path / "rows")), (["run", "key"], ["day"])
    right = sorted(map(str, latest_per_key(df, *args, columns=["day", "text"]).collect()))
    assert len(right) == 1004

    found = latest_where_repeated(df, *args, by=["run"], columns=["day", "text"])
    assert sorted(map(str, found.collect())) == right
    single = found.where(F.spark_partition_id() < df.rdd.getNumPartitions())
    assert single.count() >= 1002  # in the tasks that read them

    monkeypatch.setattr(dedup, "MOST_REPEATED", 1)
    assert sorted(map(str, latest_where_repeated(df, *args, by=["run"], columns=["day", "text"]).collect())) == right
