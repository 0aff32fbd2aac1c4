"""Near-duplicate documents by SetSketch registers.

A register holds the least of exponentially distributed hashes of a
document's shingles, truncated to exponentially spaced steps, so registers of
parts merge by maximum and equal registers signal similar sets. Bands of
registers bring candidates together, the joint likelihood of two sketches
discards implausible ones, and full shingle sets confirm every link.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.common import table
from dockyard.llm.similar import Method, similar_units

#: Similarity 0.8 shares at least one of 24 bands of 5 registers in over 99.99 % of cases.
BANDS, ROWS = 24, 5
#: Ratio between neighbouring register steps, and the highest step.
STEP_BASE, TOP_STEP = 1.001, 65535
#: Sketches that look less similar than this, four standard errors below 0.8, are not compared in full.
LEAST_PLAUSIBLE = 0.65

_MULTIPLIERS = np.random.default_rng(20).integers(0, 2 ** 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_hashes(hashes: np.ndarray, starts: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Least value of each hash function over each run of ``hashes``."""
    out = np.empty((len(starts), len(multipliers)), np.uint64)
    for i, m in enumerate(multipliers):
        out[:, i] = np.minimum.reduceat(hashes * m, starts)
    return out


def registers(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SetSketch registers of each run of ``hashes``."""
    least = (least_hashes(hashes, starts, _MULTIPLIERS).astype(np.float64) + 0.5) / 2.0 ** 64
    steps = np.floor(1 - np.log(-np.log1p(-np.minimum(least, 1 - 2.0 ** -53))) / np.log(STEP_BASE))
    return np.clip(steps, 0, TOP_STEP).astype(np.uint16)


def plausible(own: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the likeliest Jaccard similarity is LEAST_PLAUSIBLE or more.

    With known set sizes a register of the first sketch is above, below or
    equal to the second's with probabilities u - v*J, v - u*J and J (u and v:
    shares of the sizes). The log-likelihood is concave in J, so the sign of
    its slope at a value tells on which side the maximum lies.
    """
    above = (own > others).sum(1)
    below = (own < others).sum(1)
    equal = len(own) - above - below
    u = size / (size + sizes)
    v = 1 - u
    j = LEAST_PLAUSIBLE
    a, b = u - v * j, v - u * j
    possible = (a > 0) & (b > 0)
    slope = equal / j - v * above / np.where(possible, a, 1) - u * below / np.where(possible, b, 1)
    return possible & (slope >= 0)


METHOD = Method(sketch=registers, plausible=plausible, bands=BANDS, rows=ROWS, shingle_words=5)


def near_duplicates(docs: DataFrame, method: Method = METHOD) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest
    doc_id it reaches over links), kept (true for that document alone).

    Texts without words, or null, have no shingles and no links; a text
    shorter than a shingle has one, its whole word sequence. Rows that repeat
    an id are judged together. Other columns are ignored.
    """
    units, classes = similar_units(docs, method)
    firsts = units.where("size > 0").groupBy("key").agg(F.min("doc_id").alias("first"))
    labelled = firsts.join(classes, "key", "left").withColumn("class", F.coalesce("class", "key"))
    heads = labelled.join(labelled.groupBy("class").agg(F.min("first").alias("head")), "class").select("key", "head")
    result = units.join(heads, "key", "left")
    component = F.when(F.col("size") > 0, F.col("head")).otherwise(F.col("doc_id"))
    return result.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"),
                         component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, method: Method = METHOD) -> DataFrame:
    """``docs`` with one document of each group; rows without an id stay."""
    gone = near_duplicates(docs, method).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone.hint("merge"), docs["doc_id"] == gone["_gone"], "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: 4-word shingles, similarity 0.8 or more."""
    return near_duplicates(table(spark, tables_dir, "documents"), replace(METHOD, shingle_words=4))
