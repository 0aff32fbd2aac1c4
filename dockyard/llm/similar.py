"""Classes of similar texts: units of text (whole documents or paragraphs)
linked when the Jaccard similarity of their word shingles reaches a threshold.

1. Every unit becomes a small signature; equal shingle sets collapse into one
   node first, so copies cost nothing later.
2. Bands of the signature are hashed; nodes that share a band meet, and those
   whose signatures make the threshold plausible are joined into clusters.
3. Within a cluster the full shingle sets are compared, and exact links alone
   decide the final classes.

Large groups are split into pairs of bounded blocks, and a group yields links
that connect it rather than all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.llm.common import binary_matrix, block_pairs, components, map_groups, spanning_links, stored
from dockyard.llm.words import CHUNK_TEXTS, SPACED, Words, chunks, find_words, mix, segment_sums, shingles

BLOCK_MEMBERS = 1024
BLOCK_SHINGLES = 1 << 20


@dataclass(frozen=True)
class Method:
    """How units are cut, sketched and compared."""
    #: Signature of many shingle sets: (hashes, first) -> array of two-byte values, a row each.
    sketch: Callable[[np.ndarray, np.ndarray], np.ndarray]
    #: (signature, size, signatures, sizes) -> which of the latter may reach the threshold.
    plausible: Callable[[np.ndarray, int, np.ndarray, np.ndarray], np.ndarray]
    bands: int
    rows: int
    shingle_words: int
    threshold_percent: int = 80
    #: Cut texts at line ends; units below ``min_words`` are left out.
    paragraphs: bool = False
    min_words: int = 1


def _units(data: np.ndarray, offsets: np.ndarray, method: Method) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words by unit, each unit's text and its number within the text."""
    if not method.paragraphs:
        n = len(offsets) - 1
        return find_words(data, offsets, SPACED), np.arange(n), np.zeros(n, np.int64)
    bounds = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    text = np.searchsorted(offsets, bounds[:-1], "right") - 1
    part = np.arange(len(text)) - np.searchsorted(text, text)
    return find_words(data, bounds, SPACED), text, part


def _signatures(method: Method) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in chunks(batch.column(1)):
                ids = batch.column(0).slice(lo, hi - lo)
                words, text, part = _units(data, offsets, method)
                for s in range(0, len(text), CHUNK_TEXTS):
                    e = min(s + CHUNK_TEXTS, len(text))
                    own = words.segments(s, e)
                    hashes, first = shingles(own, method.shingle_words)
                    size = np.diff(first)
                    # A text too short to be a unit still gets its row when units are whole texts.
                    keep = np.flatnonzero((np.diff(own.first) >= method.min_words) | (not method.paragraphs))
                    key = mix(segment_sums(mix(hashes), first)).view(np.int64)
                    signature = np.zeros((e - s, method.bands * method.rows), np.uint16)
                    full = np.flatnonzero(size)
                    if len(full):
                        signature[full] = method.sketch(hashes, first[:-1][full])
                    flat = np.ascontiguousarray(signature[keep])
                    width = flat.shape[1] * 2
                    yield pa.RecordBatch.from_arrays([
                        ids.take(pa.array(text[s:e][keep])),
                        pa.array(part[s:e][keep], pa.int32()),
                        pa.array(size[keep], pa.int64()),
                        pa.array(key[keep], pa.int64()),
                        pa.Array.from_buffers(pa.binary(), len(keep), [
                            None, pa.py_buffer((np.arange(len(keep) + 1) * width).astype(np.int32)), pa.py_buffer(flat)]),
                    ], ["doc_id", "part", "size", "key", "signature"])
    return run


def _chosen_sets(method: Method) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Full shingle sets of the units that each text's ``chosen`` list names."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(1)
            for lo, hi, data, offsets in chunks(batch.column(0)):
                words, text, part = _units(data, offsets, method)
                start = np.searchsorted(text, np.arange(hi - lo + 1))
                rows = []
                for t, chosen in enumerate(wanted.slice(lo, hi - lo).to_pylist()):
                    for c in chosen:
                        s = int(start[t]) + c["part"]
                        hashes, _ = shingles(words.segments(s, s + 1), method.shingle_words)
                        rows.append((c["key"], c["cluster"], c["blocks"], hashes.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                    if rows else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.binary())],
                    ["key", "cluster", "blocks", "hashes"])
    return run


def _links(keys: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> pa.RecordBatch:
    left, right = spanning_links(len(keys), near)
    return pa.RecordBatch.from_arrays([pa.array(keys[left], pa.int64()), pa.array(keys[right], pa.int64())], ["a", "b"])


def _plausible_links(method: Method) -> Callable[[pa.Table], pa.RecordBatch]:
    def run(group: pa.Table) -> pa.RecordBatch:
        keys, size = group["key"].to_numpy(), group["size"].to_numpy()
        values = binary_matrix(group["signature"].combine_chunks(), np.uint16)
        return _links(keys, lambda i, rest: method.plausible(values[i], size[i], values[rest], size[rest]))
    return run


def exact_links(group: pa.Table, threshold_percent: int) -> pa.RecordBatch:
    """Links between sets whose Jaccard similarity reaches the threshold."""
    keys = group["key"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["hashes"]]
    size = np.array([len(x) for x in sets])
    first = np.concatenate([[0], np.cumsum(size)])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(codes.max(initial=0) + 1, np.int64)

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        own = codes[first[i]:first[i + 1]]
        marked[own] = 1
        fits = 100 * np.minimum(size[rest], size[i]) >= threshold_percent * np.maximum(size[rest], size[i])
        shared = np.zeros(len(rest), np.int64)
        if 4 * fits.sum() > len(rest):
            shared = segment_sums(marked[codes], first)[rest]
        else:
            for j in np.flatnonzero(fits).tolist():
                shared[j] = marked[codes[first[rest[j]]:first[rest[j] + 1]]].sum()
        marked[own] = 0
        return 100 * shared >= threshold_percent * (size[rest] + size[i] - shared)
    return _links(keys, near)


def similar_units(docs: DataFrame, method: Method) -> tuple[DataFrame, DataFrame]:
    """(units, classes) of ``docs`` (doc_id, text).

    units: doc_id, part, size (distinct shingles), key (equal for equal
    shingle sets); classes: key, class, for keys linked with other keys, the
    class being one of its keys. Texts without an id link nothing.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    units = stored(docs.mapInArrow(
        _signatures(method), f"doc_id {id_type}, part int, size long, key long, signature binary"), "signatures")
    nodes = stored(units.where("size > 0 and doc_id is not null").groupBy("key").agg(
        F.first("size").alias("size"), F.first("signature").alias("signature"),
        F.min(F.struct("doc_id", "part")).alias("at")), "nodes")
    width = 2 * method.rows
    band = F.transform(F.sequence(F.lit(0), F.lit(method.bands - 1)), lambda i: F.xxhash64(
        i, F.substring("signature", i * width + 1, F.lit(width))))
    banded = nodes.select("key", F.explode(band).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = banded.join(shared, "band").withColumn("blocks", F.ceil(F.col("n") / BLOCK_MEMBERS))
    met = block_pairs(met, "band", "key", "blocks", "bucket").select("bucket", "key")
    met = met.join(nodes.select("key", "size", "signature"), "key")
    clusters = components(map_groups(met, "bucket", _plausible_links(method), "a long, b long"))

    sized = stored(clusters.withColumnRenamed("id", "key").join(nodes.select("key", "size", "at"), "key"), "clusters")
    blocks = sized.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_MEMBERS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    chosen = (sized.join(blocks, "component")
              .groupBy(F.col("at.doc_id").alias("at_id"))
              .agg(F.collect_list(F.struct(F.col("at.part").alias("part"), "key", F.col("component").alias("cluster"),
                                           "blocks")).alias("chosen")))
    # Always a sorted merge: ``chosen`` grows with the corpus, so no size of it is right to broadcast.
    sets = (docs.join(chosen.hint("merge"), docs["doc_id"] == chosen["at_id"]).select("text", "chosen")
            .mapInArrow(_chosen_sets(method), "key long, cluster long, blocks long, hashes binary"))
    threshold = method.threshold_percent
    links = map_groups(block_pairs(sets, "cluster", "key", "blocks", "pair"), "pair",
                       lambda group: exact_links(group, threshold), "a long, b long")
    classes = components(links).select(F.col("id").alias("key"), F.col("component").alias("class"))
    return units.drop("signature"), classes
