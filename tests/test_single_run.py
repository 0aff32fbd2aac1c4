"""A run that is applied alone is stored in one pass, with no shuffle by run."""

from pyspark.sql import functions as F
from dockyard.plans.daily import daily_load
from dockyard.sources.run_table import RunTable


def test_a_run_is_stored_by_the_tasks_that_have_its_rows(spark, tmp_path):
    table = RunTable(spark, str(tmp_path / "table"))
    rows = spark.range(90).repartition(3).withColumn("run", F.lit(1))
    table.put_run(rows, 1)
    table.put_run(rows, 1)
    assert len(list((tmp_path / "table" / "run=1").glob("part-*"))) == 3
    table.put(spark.range(5).withColumn("run", F.lit(2)), [2])
    assert table.rows().groupBy("run").count().orderBy("run").collect() == [(1, 90), (2, 5)]
    assert table.current("id").count() == 90
