"""Removal of passages that repeat across a corpus, word for word or nearly.

Paragraphs (lines) are sketched by MinHash; bands tuned for recall bring
similar paragraphs together, exact Jaccard similarity confirms them, and each
connected class keeps only its first paragraph. Passages that repeat word for
word are found wherever they stand, inside longer lines or across short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.common import table
from dockyard.llm.near_duplicates import least_hashes
from dockyard.llm.repeated_runs import repeated_runs
from dockyard.llm.similar import Method, similar_units
from dockyard.llm.words import find_words

#: Shorter paragraphs are headings, links and stock phrases; they stay.
MIN_WORDS = 20


def tuned_bands(threshold: float, recall: float, hashes: int) -> tuple[int, int]:
    """(bands, rows): the longest rows, hence fewest false meetings, whose
    bands within ``hashes`` find a pair at ``threshold`` with chance ``recall``."""
    for rows in range(hashes, 0, -1):
        miss = 1 - threshold ** rows
        bands = max(1, int(np.ceil(np.log(1 - recall) / np.log(miss))))
        if bands * rows <= hashes:
            return bands, rows
    return hashes, 1


def minhash_method(threshold_percent: int = 80, recall: float = 0.9995, hashes: int = 48,
                   shingle_words: int = 5, min_words: int = MIN_WORDS) -> Method:
    """MinHash over paragraphs. Values keep 16 bits each; two signatures are
    plausible down to four standard errors below the threshold."""
    bands, rows = tuned_bands(threshold_percent / 100, recall, hashes)
    n = bands * rows
    multipliers = np.random.default_rng(8).integers(0, 2 ** 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    t = threshold_percent / 100
    least_equal = n * (t - 4 * (t * (1 - t) / n) ** 0.5)

    def sketch(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (least_hashes(values, starts, multipliers) >> np.uint64(8)).astype(np.uint16)

    def plausible(own: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        fits = np.minimum(size, sizes) >= t * np.maximum(size, sizes)
        return fits & ((own == others).sum(1) >= least_equal)

    return Method(sketch=sketch, plausible=plausible, bands=bands, rows=rows, shingle_words=shingle_words,
                  threshold_percent=threshold_percent, paragraphs=True, min_words=min_words)


def drop_repeated_paragraphs(docs: DataFrame, method: Method | None = None) -> DataFrame:
    """doc_id, text without later copies of a passage, n_removed (passages
    taken out) and changed.

    Two kinds of copies go: lines similar to an earlier line, and every run of
    50 words or more that occurred before, however its lines break. The first
    is that of the smallest doc_id, then the one higher up. Null texts stay
    null, and documents without an id stay as they are. Columns other than
    doc_id and text are ignored.
    """
    docs = docs.select("doc_id", "text")
    units, classes = similar_units(docs, method or minhash_method())
    found = (units.where("size > 0").join(classes, "key", "left")
             .select("doc_id", "part", F.coalesce("class", "key").alias("class")))
    firsts = (found.groupBy("class").agg(F.min(F.struct("doc_id", "part")).alias("first"), F.count("*").alias("n"))
              .where("n > 1"))
    lines = (found.join(firsts, "class").where(F.struct("doc_id", "part") > F.col("first"))
             .select("doc_id", F.col("part").alias("at"), F.lit(0).alias("n")))
    later = (lines.union(repeated_runs(docs)).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.collect_list(F.struct("at", "n")).alias("gone")))
    joined = docs.join(later.hint("merge"), docs["doc_id"] == later["_id"], "left").select("doc_id", "text", "gone")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(_without_passages, f"doc_id {id_type}, text string, n_removed long, changed boolean")


def _without_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the places in ``gone`` out of each text: n words from word ``at``, or line ``at`` where n is 0."""
    for batch in batches:
        texts, gone = batch.column(1), batch.column(2)
        hit = np.flatnonzero(gone.is_valid().to_numpy(zero_copy_only=False) & texts.is_valid().to_numpy(zero_copy_only=False))
        removed = np.zeros(len(texts), np.int64)
        if len(hit):
            mask = np.zeros(len(texts), bool)
            mask[hit] = True
            cut = []
            for i in hit.tolist():
                places = gone[i].values
                text, removed[i] = cut_passages(texts[i].as_py(), places.field("at").to_numpy(), places.field("n").to_numpy())
                cut.append(text)
            texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(cut, texts.type))
        yield pa.RecordBatch.from_arrays([batch.column(0), texts, pa.array(removed), pa.array(removed > 0)],
                                         ["doc_id", "text", "n_removed", "changed"])


def cut_passages(text: str, at: np.ndarray, n: np.ndarray) -> tuple[str, int]:
    """``text`` without the given places, and how many separate passages they form.

    Lines that lose all their words go whole; what is left of others keeps its
    line breaks and single gaps between words.
    """
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8)
    words = find_words(data, np.array([0, len(data)]))
    count = len(words.starts)
    breaks = np.flatnonzero(data == 10)
    first_of_line = np.searchsorted(words.starts, np.concatenate([[0], breaks + 1, [len(data)]]))
    whole = n == 0
    line = np.minimum(at, len(first_of_line) - 2)
    start = np.where(whole, first_of_line[line], np.minimum(at, count))
    end = np.where(whole, first_of_line[line + 1], np.minimum(at + n, count))
    depth = np.cumsum(np.bincount(start, minlength=count + 1) - np.bincount(end, minlength=count + 1))
    edges = np.flatnonzero(np.diff(np.concatenate([[0], depth > 0, [0]])))
    left, done = [], 0
    for a, b in edges.reshape(-1, 2).tolist():
        before = int(words.ends[a - 1]) if a else 0
        after = int(words.starts[b]) if b < count else len(raw)
        line_start = raw.rfind(b"\n", before, words.starts[a]) + 1
        line_end = raw.find(b"\n", words.ends[b - 1], after)
        opens, closes = a == 0 or line_start > 0, b == count or line_end >= 0
        if opens and closes:
            # The last line takes the break before it along.
            lo, hi = (line_start, line_end + 1) if line_end >= 0 else (max(line_start - 1, 0), len(raw))
        elif closes:
            lo, hi = before, line_end if line_end >= 0 else len(raw)
        elif opens:
            lo, hi = int(words.starts[a]), after
        else:
            lo, hi = before, after
        left.append(raw[done:lo])
        if not opens and not closes:
            left.append(b"\n" if b"\n" in raw[lo:hi] else b" ")
        done = hi
    left.append(raw[done:])
    return b"".join(left).decode(), len(edges) // 2


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document or line already has."""
    return drop_repeated_paragraphs(table(spark, tables_dir, "documents"))
