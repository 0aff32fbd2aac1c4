"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a table in the shared state folder and read back, so
    that later jobs neither repeat its work nor depend on its executors."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def binary_matrix(column: pa.Array, dtype) -> np.ndarray:
    """A binary column whose values all have one length, as a row per value."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data.view(dtype).reshape(len(column), -1)


def map_groups(df: DataFrame, key: str, func: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """``func`` over the rows of each value of the long column ``key``.

    Groups are cut from sorted partitions as they stream past, which costs far
    less per group than a grouped map. One group must fit a task's memory:
    callers split large ones first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for lo, hi in zip(cuts, cuts[1:]):
                if held and keys[lo] != last:
                    yield func(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(lo, hi - lo))
                last = keys[lo]
        if held:
            yield func(pa.Table.from_batches(held))

    return df.repartition(F.col(key)).sortWithinPartitions(key).mapInArrow(run, schema)


def block_pairs(df: DataFrame, group: str, member: str, blocks: str, out: str) -> DataFrame:
    """Splits each group into ``blocks`` blocks by a hash of ``member`` and
    gives ``out``, a key for every pair of blocks: two members of a group meet
    under at least one key, and no key holds more than two blocks."""
    mine = F.pmod(F.xxhash64(F.col(member), F.lit(7)), F.col(blocks))
    return (df.withColumn("_mine", mine)
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
            .withColumn(out, F.xxhash64(F.col(group), F.least("_mine", "_other"), F.greatest("_mine", "_other")))
            .drop("_mine", "_other"))


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that connect whatever ``near`` connects among items 0 to n-1.

    ``near(i, rest)`` tells which of ``rest`` are near item i. An item that is
    reached once is never compared again as a target, so a group of mutual
    copies costs one pass, and at most n-1 links come out of it.
    """
    rest = np.arange(n)
    left: list[int] = []
    right: list[int] = []
    queue: list[int] = []
    while rest.size:
        if queue:
            i = queue.pop()
        else:
            i, rest = int(rest[0]), rest[1:]
            if not rest.size:
                break
        hit = near(i, rest)
        if hit.any():
            found = rest[hit].tolist()
            left += [i] * len(found)
            right += found
            queue += found
            rest = rest[~hit]
    return left, right


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a long, b long): (id, component),
    the component being its smallest id. Ids without links are absent.

    Each round points every node to one neighbour, the least under an order
    that changes by round, and merges the two; chains and stars alike shrink
    by a constant factor, so rounds grow with the logarithm of the size.
    """
    edges = stored(links.where("a <> b").distinct(), "links")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("label", F.col("id"))
    rng = np.random.default_rng(11)
    while not edges.isEmpty():
        salt = F.lit(int(rng.integers(0, 2 ** 62)))
        both = edges.union(edges.select("b", "a"))
        target = (both.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(salt)).alias("m"))
                  .select(F.col("a").alias("node"), F.least(F.col("a").bitwiseXOR(salt), "m").bitwiseXOR(salt).alias("to")))
        target = stored(target, "targets")
        nodes = stored(nodes.join(target, nodes["label"] == target["node"], "left")
                       .select("id", F.coalesce("to", "label").alias("label")), "labels")
        ends = edges.join(target, edges["a"] == target["node"]).select(F.col("to").alias("a"), "b")
        ends = ends.join(target, ends["b"] == target["node"]).select("a", F.col("to").alias("b"))
        edges = stored(ends.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct(), "links")
    least = nodes.groupBy("label").agg(F.min("id").alias("component"))
    return nodes.join(least, "label").select("id", "component")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
