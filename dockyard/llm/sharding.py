"""Contiguous shards of nearly equal size in bytes.

Rows keep the order of their ids. Blocks of the id range are totalled on
their own, the totals give each block its place in the whole, and a running
sum within the block places every row. The total is cut at equal targets.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.llm.common import table

SHARDS = 16
#: Blocks per shuffle partition: several, so that chance meetings of blocks stay even.
BLOCKS_PER_PARTITION = 4


def text_bytes(text: Column) -> Column:
    """UTF-8 length of a text (null: 0) plus 1 for a separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def into_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``size`` (bytes), ``shard`` (0 to shards - 1) and ``slot``
    (place in the shard, without gaps). Columns of these names are replaced.

    Shards are runs in the order of doc_id, a number; null ids come first,
    and equal ids are ordered by size. A row belongs to the shard in which its middle
    byte falls, so a shard's size differs from the target by at most the
    largest text. Shards may be empty when rows are few.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    blocks = BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = docs.select(*columns, text_bytes(F.col("text")).alias("size"),
                        F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("_at"))
    cuts = place.where("_at > double('-inf')").approxQuantile("_at", [i / blocks for i in range(1, blocks)], 0.2 / blocks)
    splits = [float("-inf"), *sorted({0.0, *cuts}), float("inf")]
    sized = Bucketizer(inputCol="_at", outputCol="_block", splits=splits).transform(place)
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = sized.groupBy("_block").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select(F.col("_block"), F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_bytes_before"),
                            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows_before"))
    total = totals.agg(F.coalesce(F.sum("bytes"), F.lit(1))).first()[0]
    inside = Window.partitionBy("_block").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (sized.withColumn("_end", F.sum("size").over(inside)).withColumn("_row", F.count(F.lit(1)).over(inside))
              .join(F.broadcast(offsets), "_block"))
    middle = F.col("_bytes_before") + F.col("_end") - F.col("size") / 2
    placed = (placed.withColumn("shard", F.floor(middle * shards / total).cast("int"))
              .withColumn("_place", F.col("_rows_before") + F.col("_row") - 1))
    starts = placed.groupBy("shard").agg(F.min("_place").alias("_start"))
    return (placed.join(F.broadcast(starts), "shard")
            .select(*columns, "size", "shard", (F.col("_place") - F.col("_start")).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of sixteen, balanced by bytes."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return into_shards(docs).select(
        "doc_id", "size", F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
