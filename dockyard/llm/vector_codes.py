"""Compresses vectors to a few bytes by product quantization, in exact integers.

Vectors are cut into parts, and each part becomes the number of the nearest
entry in the codebook of its position. Dot products run as float64 matrix
products over limbs of the integers, short enough that no sum reaches 2^53,
and are put together in 64-bit integers, so results do not depend on the
order of additions or on the machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.common import stored, table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096


class Codes(NamedTuple):
    """``books``: entries by part, entry and position within the part."""
    codes: DataFrame
    books: np.ndarray


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as the sum of limb i times 2^(bits * i); all but the last limb lie in [0, 2^bits)."""
    limbs = []
    while values.size and (values.min() < -(1 << bits) or values.max() >= 1 << bits):
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product of integers, exact if it fits 64 bits."""
    bits = (53 - int(a.shape[-1]).bit_length()) // 2
    total = np.zeros((), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            total = total + ((x @ y).astype(np.int64) << (bits * (i + j)))
    return total


def nearest_entries(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each part's nearest entry, the first of equals; ``parts`` by position, row, component."""
    distances = ((parts ** 2).sum(2)[:, :, None] - 2 * exact_product(parts, books.transpose(0, 2, 1))
                 + (books ** 2).sum(2)[:, None, :])
    codes = distances.argmin(2)
    return codes, np.take_along_axis(distances, codes[:, :, None], 2)[:, :, 0]


def _parts(batch: pa.RecordBatch, count: int) -> np.ndarray:
    values = batch.column("v").flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(batch.num_rows, count, -1).transpose(1, 0, 2))


def _next_books(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it. Tasks send sums only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((books.shape[0], books.shape[1], books.shape[2] + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                parts = _parts(batch, len(books))
                codes, _ = nearest_entries(parts, books)
                chosen = (codes[:, None, :] == np.arange(books.shape[1])[None, :, None]).astype(np.int64)
                sums[:, :, :-1] += exact_product(chosen, parts)
                sums[:, :, -1] += chosen.sum(2)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"cell": cells, "total": sums.ravel()[cells]})

    totals = vectors.select("v").mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum("total"))
    sums = np.zeros(books.shape[0] * books.shape[1] * (books.shape[2] + 1), np.int64)
    for cell, total in totals.collect():  # a number for each component of the codebooks
        sums[cell] = total
    sums = sums.reshape(books.shape[0], books.shape[1], -1)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: int = SCALE) -> Codes:
    """Codes (vec_id, label, code, error) of ``vectors`` (vec_id, embedding, label) and the codebooks.

    Components become floor(scale * x). The codebooks start as the parts of
    the vectors with the smallest ids and are fitted to all vectors. ``code``
    has two hex digits a part; ``error`` is the squared distance to the
    entries. Vectors that are null, empty, or hold a null or non-finite
    component are left out; shorter ones end in zeros. Further columns are
    left out. Components of some 2^29 / sqrt(width) or more after scaling
    raise a ValueError, since distances would not fit 64 bits.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & usable).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    id_type, label_type = (whole.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    schema = f"vec_id {id_type}, label {label_type}, code string, error long"
    width, low, high = whole.agg(F.max(F.size("v")), F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    if width is None:
        return Codes(whole.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64))
    if width * (2 * max(-low, high)) ** 2 >= 1 << 62:
        raise ValueError("components are too large for exact distances")
    step = -(-width // parts)
    whole = stored(whole.withColumn("v", F.concat("v", F.array_repeat(
        F.lit(0).cast("long"), F.lit(step * parts) - F.size("v")))), "vectors")
    first = np.array([r.v for r in whole.orderBy("vec_id", "v").limit(entries).collect()], np.int64)
    books = np.ascontiguousarray(first.reshape(len(first), parts, step).transpose(1, 0, 2))
    for _ in range(rounds):
        books = _next_books(whole, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, errors = nearest_entries(_parts(batch, parts), books)
                text = [row.tobytes().hex() for row in np.ascontiguousarray(codes.T.astype(np.uint8))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), pa.array(text, pa.string()), pa.array(errors.sum(0))],
                    ["vec_id", "label", "code", "error"])

    return Codes(whole.mapInArrow(run, schema), books)


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, also summed by label, and a digest of the codebooks."""
    codes, books = compress(table(spark, tables_dir, "embeddings"))
    codes = stored(codes, "codes")
    sums = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(sums, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
