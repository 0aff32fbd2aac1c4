"""Exact nearest neighbours by inner product, with a three-phase uniform threshold.

Vectors are split by dimension into slices, each of which scores on its own.
1. Every slice sends its best partial scores per query. The full scores of
   these few vectors bound the k-th best total from below.
2. That bound, shared evenly among the slices, is a safe cutoff: a vector that
   stays below it everywhere cannot reach the bound. Nor can one whose partial
   score falls short by more than the best of the other slices. Slices send
   all entries that pass.
3. The entries' full scores are computed, and the best are exact.

Equal vectors count once and are expanded at the end, so large groups of
copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.llm.common import stored, table

TOP = 5
SCALE = 256
SLICES = 2
BLOCK_ROWS = 8192
BLOCK_QUERIES = 8192
#: Queries of a block that are scored at a time, which bounds a task's memory.
STEP_QUERIES = 512


def _usable(embedding: Column) -> Column:
    return embedding.isNotNull() & F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _sliced(vectors: DataFrame, width: int, slices: int) -> DataFrame:
    """A row per vector and slice, short vectors filled up with zeros."""
    step = -(-width // slices)
    full = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(step * slices) - F.size("v")))
    return (vectors.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
            .withColumn("v", F.slice(full, F.col("slice") * step + 1, step)))


def nearest(vectors: DataFrame, queries: Column, k: int = TOP, scale: int = SCALE, slices: int = SLICES) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` vectors with the highest inner
    product for every row of ``vectors`` (vec_id, embedding) where ``queries``
    holds, the row itself left out.

    Components become floor(scale * x). Ties go to the smaller vec_id; if
    fewer vectors exist, all are returned. Vectors that are null or hold a
    null or non-finite component take no part, shorter ones end in zeros, and
    rows that repeat an id count once each. Scores are exact below 2^53.
    """
    whole = stored(vectors.where(_usable(F.col("embedding"))).select(
        "vec_id", queries.alias("asks"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")), "vectors")
    width, n = whole.agg(F.max(F.size("v")), F.count("*")).first()
    if not n:
        return whole.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                            F.lit(0).cast("long").alias("score"))
    # Of equal vectors, the k + 1 smallest ids can ever be answers.
    number = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    copies = whole.withColumn("number", number).where(F.col("number") <= k + 1)
    distinct = stored(copies.groupBy("v").agg(F.min("vec_id").alias("rep"), F.sort_array(
        F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    asked = stored(whole.where("asks").join(distinct.select("v", "rep"), "v").select("vec_id", "rep"), "queries")
    query = stored(asked.select("rep").distinct().join(distinct.select("rep", "v"), "rep"), "query-vectors")

    row_blocks = -(-n // BLOCK_ROWS)
    query_blocks = -(-asked.count() // BLOCK_QUERIES)
    block = lambda blocks: F.pmod(F.xxhash64("rep"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1)))
    key = F.xxhash64(*[F.col(c).cast("long") for c in ("slice", "row_block", "query_block")])
    rows = (_sliced(distinct.select("rep", "v"), width, slices).withColumn("row_block", block(row_blocks))
            .withColumn("query_block", every(query_blocks)).withColumn("key", key))
    best = k + 1

    def partial_scores(asking: pa.Table, there: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        vectors = _matrix(there["v"]).T
        for lo in range(0, len(asking), STEP_QUERIES):
            yield lo, _matrix(asking["v"].slice(lo, STEP_QUERIES)) @ vectors

    def local_lists(asking: pa.Table, there: pa.Table) -> pa.Table:
        """Best partial scores of a block per query."""
        found = [pa.table({c: pa.array([], pa.int64()) for c in ("query", "rep", "slice", "part")})]
        if asking.num_rows and there.num_rows:
            asks, reps, m = asking["rep"].to_numpy(), there["rep"].to_numpy(), min(best, there.num_rows)
            for lo, part in partial_scores(asking, there):
                top = np.argpartition(-part, m - 1, 1)[:, :m]
                found.append(pa.table({
                    "query": np.repeat(asks[lo:lo + len(part)], m), "rep": reps[top.ravel()],
                    "slice": np.full(top.size, asking["slice"][0].as_py()),
                    "part": np.take_along_axis(part, top, 1).ravel().astype(np.int64)}))
        return pa.concat_tables(found)

    def sufficient(asking: pa.Table, there: pa.Table) -> pa.Table:
        """All entries of a block at or above each query's cutoff."""
        found = [pa.table({"query": pa.array([], pa.int64()), "rep": pa.array([], pa.int64())})]
        if asking.num_rows and there.num_rows:
            asks, reps, cutoff = asking["rep"].to_numpy(), there["rep"].to_numpy(), asking["cutoff"].to_numpy()
            for lo, part in partial_scores(asking, there):
                q, r = np.nonzero(part >= cutoff[lo:lo + len(part), None])
                found.append(pa.table({"query": asks[lo + q], "rep": reps[r]}))
        return pa.concat_tables(found)

    def met(asking: DataFrame, func, schema: str) -> DataFrame:
        asking = (asking.withColumn("query_block", block(max(query_blocks, 1))).withColumn("row_block", every(row_blocks))
                  .withColumn("key", key))
        return asking.groupBy("key").cogroup(rows.groupBy("key")).applyInArrow(func, schema)

    score = F.aggregate(F.zip_with("q", "v", lambda a, b: F.coalesce(a * b, F.lit(0).cast("long"))),
                        F.lit(0).cast("long"), lambda total, x: total + x)

    def finalists(pairs: DataFrame) -> DataFrame:
        """The best of ``pairs`` (query, rep) by full score, in order."""
        full = (pairs.join(distinct, "rep")
                .join(query.select(F.col("rep").alias("query"), F.col("v").alias("q")), "query")
                .select("query", "rep", "ids", score.alias("score")))
        order = Window.partitionBy("query").orderBy(F.desc("score"), "rep")
        return full.withColumn("place", F.row_number().over(order)).where(F.col("place") <= best)

    asking = _sliced(query, width, slices)
    lists = met(asking, local_lists, "query long, rep long, slice long, part long")
    leading = Window.partitionBy("query", "slice").orderBy(F.desc("part"), "rep")
    heads = stored(lists.withColumn("place", F.row_number().over(leading)).where(F.col("place") <= best), "score-lists")
    # Without ``best`` vectors to compare with, every entry is sufficient.
    bound = finalists(heads.select("query", "rep").distinct()).groupBy("query").agg(
        F.max(F.when(F.col("place") == best, F.col("score"))).alias("bound"))
    tops = heads.where("place = 1").select("query", "slice", F.col("part").alias("top"))
    others = F.sum("top").over(Window.partitionBy("query")) - F.col("top")
    cutoffs = tops.withColumn("others", others).join(bound, "query").select(
        F.col("query").alias("rep"), "slice", F.coalesce(
            F.greatest(F.floor(F.col("bound") / slices), F.col("bound") - F.col("others")),
            F.lit(-(1 << 62))).alias("cutoff"))
    entries = met(asking.join(cutoffs, ["rep", "slice"]), sufficient, "query long, rep long").distinct()
    found = finalists(entries)
    answers = (asked.select(F.col("vec_id").alias("query_id"), F.col("rep").alias("query")).join(found, "query")
               .select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id"))
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (answers.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, searched among all."""
    return nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
