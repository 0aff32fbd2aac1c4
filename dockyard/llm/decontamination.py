"""Removal of benchmark passages from training texts.

Each shard of training text gets an FM-index over words: a suffix order, its
Burrows-Wheeler column in a wavelet matrix for rank queries, and a sample of
suffix positions. Every test phrase is searched backwards, its occurrences are
located from the sample, and overlapping ones merge into the spans to remove.

Words that no phrase contains cannot be part of a match, so a shard indexes
only the stretches between them that are long enough for a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockyard.llm.common import stored, table
from dockyard.llm.words import ALPHANUMERIC, Words, chunks, find_words

PHRASE_WORDS = 10
SAMPLE_EVERY = 8
SHARD_BYTES = 2 << 20
#: Benchmark text searched for in one pass over the documents; tasks hold its phrases in memory.
PASS_BYTES = 4 << 20


class Phrases(NamedTuple):
    """Distinct test phrases as numbers into a sorted vocabulary of word hashes."""
    vocabulary: np.ndarray
    codes: np.ndarray     # phrase, word; 0 fills up short phrases
    lengths: np.ndarray
    phrase: np.ndarray    # links of phrases to items
    item: np.ndarray
    items: pa.Array


def test_phrases(benchmark: DataFrame, phrase_words: int = PHRASE_WORDS) -> Phrases:
    """All runs of ``phrase_words`` words of every item of ``benchmark``
    (item_id, text); a shorter item, unless empty, is one phrase."""
    rows = benchmark.select("item_id", "text").where("text is not null").toArrow().combine_chunks()
    found: dict[tuple[int, ...], set[int]] = {}
    if rows.num_rows:
        for lo, hi, data, offsets in chunks(rows["text"].combine_chunks()):
            words = find_words(data, offsets, ALPHANUMERIC)
            for i in range(hi - lo):
                own = words.hashes[words.first[i]:words.first[i + 1]].tolist()
                for j in range(max(1, len(own) - phrase_words + 1) if own else 0):
                    found.setdefault(tuple(own[j:j + phrase_words]), set()).add(lo + i)
    phrases = list(found)
    vocabulary = np.unique(np.array([w for p in phrases for w in p], np.uint64))
    codes = np.zeros((len(phrases), phrase_words), np.int64)
    for i, p in enumerate(phrases):
        codes[i, :len(p)] = np.searchsorted(vocabulary, np.array(p, np.uint64)) + 1
    links = [(i, item) for i, p in enumerate(phrases) for item in found[p]]
    phrase, item = np.array(links, np.int64).reshape(-1, 2).T
    return Phrases(vocabulary, codes, (codes > 0).sum(1), phrase, item, rows["item_id"].combine_chunks()
                   if rows.num_rows else pa.array([], pa.int64()))


class WaveletMatrix:
    """Ranks of symbols in a sequence: for each bit, from the highest, the
    sequence is split stably into zeros and ones."""

    def __init__(self, symbols: np.ndarray, top: int):
        self.levels = []
        for bit in reversed(range(max(1, int(top).bit_length()))):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        start = np.zeros_like(at)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            at = np.where(one, zeros + before[at], at - before[at])
        return at - start


class FMIndex:
    """Index of runs of symbols (from 1 up) that end in 0 each."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        ends = text == 0
        # Ends differ from one another, so that every two suffixes do.
        order = np.where(ends, np.cumsum(ends) - 1, text + ends.sum())
        step = 1
        while True:
            later = np.zeros(n, np.int64)
            later[:-step] = order[step:] + 1
            keyed = order * (int(order.max()) + 2) + later
            values, order = np.unique(keyed, return_inverse=True)
            if len(values) == n:
                break
            step *= 2
        suffixes = np.empty(n, np.int64)
        suffixes[order] = np.arange(n)
        self.before = text[suffixes - 1]
        top = int(text.max())
        self.ranks = WaveletMatrix(self.before, top)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        starts = np.concatenate([[True], ends[:-1]])
        self.sampled = (starts | (np.arange(n) % SAMPLE_EVERY == 0))[suffixes]
        self.samples = np.where(self.sampled, suffixes, -1)
        self.size, self.top = n, top

    def search(self, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases that occur, with their ranges of suffixes."""
        phrase = np.flatnonzero((codes.max(1, initial=0) <= self.top) & (lengths > 0))
        lo, hi = np.zeros(len(phrase), np.int64), np.full(len(phrase), self.size)
        for back in range(codes.shape[1]):
            at = lengths[phrase] - 1 - back
            live = at >= 0
            symbol = codes[phrase[live], at[live]]
            lo[live] = self.smaller[symbol] + self.ranks.rank(symbol, lo[live])
            hi[live] = self.smaller[symbol] + self.ranks.rank(symbol, hi[live])
            found = lo < hi
            phrase, lo, hi = phrase[found], lo[found], hi[found]
        return phrase, lo, hi

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: steps back to the next sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.flatnonzero(~self.sampled[rows])
        while len(open_):
            symbol = self.before[rows[open_]]
            rows[open_] = self.smaller[symbol] + self.ranks.rank(symbol, rows[open_])
            steps[open_] += 1
            open_ = open_[~self.sampled[rows[open_]]]
        return self.samples[rows] + steps


def occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, number of its first word) for every occurrence in a shard's texts."""
    none = np.zeros(0, np.int64)
    if not len(phrases.codes) or not len(words.hashes):
        return none, none
    at = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    codes = np.where(phrases.vocabulary[at] == words.hashes, at + 1, 0)
    cut = np.ones(len(codes) + 1, bool)  # a run of known words ends before an unknown word or a new text
    cut[:-1] = codes == 0
    cut[words.first] = True
    bounds = np.flatnonzero(cut)
    starts = np.concatenate([[0], bounds])
    stops = np.concatenate([bounds, [len(codes)]])
    starts = starts + (codes[np.minimum(starts, len(codes) - 1)] == 0)
    long = stops - starts >= phrases.lengths.min()
    starts, sizes = starts[long], (stops - starts)[long]
    if not len(starts):
        return none, none
    first = np.cumsum(sizes + 1) - sizes - 1
    place = np.arange(int((sizes + 1).sum())) - np.repeat(first - starts, sizes + 1)
    text = np.append(codes, 0)[place]
    text[first + sizes] = 0
    index = FMIndex(text)
    phrase, lo, hi = index.search(phrases.codes, phrases.lengths)
    count = hi - lo
    rows = np.repeat(lo - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
    return np.repeat(phrase, count), place[index.locate(rows)]


class Hits(NamedTuple):
    lo: int
    hi: int
    offsets: np.ndarray
    words: Words
    hit: np.ndarray                           # whether each word is part of an occurrence
    items: list[tuple[int, int]]              # (text, item)
    spans: list[tuple[int, int, int]]         # (text, start, end) in bytes, merged


def _hits(column: pa.Array, earlier: pa.Array, phrases: Phrases) -> Iterator[Hits]:
    """Occurrences in shards of a column's texts, merged with the spans found ``earlier``."""
    for lo, hi, data, offsets in chunks(column, SHARD_BYTES):
        words = find_words(data, offsets, ALPHANUMERIC)
        phrase, start = occurrences(words, phrases)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + phrases.lengths[phrase], -1)
        before = earlier.slice(lo, hi - lo)
        known = before.flatten()
        base = np.repeat(offsets[:-1], pc.fill_null(pc.list_value_length(before), 0).to_numpy(zero_copy_only=False))
        np.add.at(change, np.searchsorted(words.starts, known.field("start").to_numpy() + base), 1)
        np.add.at(change, np.searchsorted(words.starts, known.field("end").to_numpy() + base), -1)
        hit = np.cumsum(change)[:-1] > 0
        text = np.searchsorted(words.first, start, "right") - 1
        pairs = np.unique(np.stack([text, phrase], 1), axis=0)
        order = np.argsort(phrases.phrase, kind="stable")
        left = np.searchsorted(phrases.phrase[order], pairs[:, 1], "left")
        right = np.searchsorted(phrases.phrase[order], pairs[:, 1], "right")
        items = sorted({(int(t), int(i)) for t, a, b in zip(pairs[:, 0], left, right)
                        for i in phrases.item[order[a:b]]})
        edge = np.zeros(len(hit) + 1, bool)
        edge[1:-1] = hit[1:] != hit[:-1]
        edge[[0, -1]] = True
        edge[words.first] = True
        cuts = np.flatnonzero(edge)
        spans = [(int(np.searchsorted(words.first, a, "right") - 1), int(words.starts[a]), int(words.ends[b - 1]))
                 for a, b in zip(cuts[:-1], cuts[1:]) if hit[a]]
        yield Hits(lo, hi, offsets, words, hit, items, spans)


def _by_text(pairs: list[tuple], texts: int) -> pa.Array:
    return pa.array(np.searchsorted(np.array([p[0] for p in pairs], np.int64), np.arange(texts + 1)), pa.int32())


def _searched(docs: DataFrame, phrases: Phrases, item_type: T.DataType) -> DataFrame:
    """``docs`` after one pass: ``_spans`` grows by the occurrences of
    ``phrases``; ``_new``, ``_words`` and ``_hit`` are items found in this pass,
    words, and words inside spans."""
    kept = [c for c in docs.columns if c != "_spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for h in _hits(batch.column("text"), batch.column("_spans"), phrases):
                n, first = h.hi - h.lo, h.words.first
                total = np.concatenate([[0], np.cumsum(h.hit)])
                items = pa.ListArray.from_arrays(_by_text(h.items, n), phrases.items.take(
                    pa.array([i for _, i in h.items], pa.int64())))
                spans = pa.ListArray.from_arrays(_by_text(h.spans, n), pa.StructArray.from_arrays(
                    [pa.array([s[k] - h.offsets[s[0]] for s in h.spans], pa.int64()) for k in (1, 2)], ["start", "end"]))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(h.lo, n) for c in kept), spans, items, pa.array(np.diff(first), pa.int64()),
                     pa.array(total[first[1:]] - total[first[:-1]], pa.int64())],
                    [*kept, "_spans", "_new", "_words", "_hit"])

    schema = docs.select(*kept, "_spans").schema
    for name, kind in (("_new", T.ArrayType(item_type)), ("_words", T.LongType()), ("_hit", T.LongType())):
        schema.add(name, kind)
    return docs.select(*kept, "_spans").mapInArrow(run, schema)


def _marked(docs: DataFrame, benchmark: DataFrame, phrase_words: int) -> DataFrame:
    """``docs`` with ``_spans``, ``_items``, ``_words`` and ``_hit`` over all of
    ``benchmark``, which is searched for in parts of about PASS_BYTES."""
    item_type = benchmark.schema["item_id"].dataType
    passes = 1 + (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    found = docs.withColumn("_spans", F.array().cast("array<struct<start: bigint, end: bigint>>")).withColumn(
        "_items", F.array().cast(T.ArrayType(item_type)))
    for i in range(passes):
        if i:
            found = stored(found.drop("_words", "_hit"), "benchmark-spans")
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        found = _searched(found, test_phrases(part, phrase_words), item_type)
        found = found.withColumn("_items", F.array_union("_items", "_new")).drop("_new")
    return found


def find_contamination(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """doc_id, n_words, n_hit (words inside occurrences of test phrases), items
    (ids with occurring phrases) and spans (start, end in UTF-8 bytes).

    Case of A-Z is ignored, as is everything but letters and digits between
    words. Null texts have no words. Columns other than doc_id and text are ignored.
    """
    return _marked(docs.select("doc_id", "text"), benchmark, phrase_words).select(
        "doc_id", F.col("_words").alias("n_words"), F.col("_hit").alias("n_hit"), F.col("_items").alias("items"),
        F.col("_spans").alias("spans"))


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` with every occurrence of a test phrase cut out of ``text``;
    all rows and columns stay."""
    raw = F.col("text").cast("binary")
    from_ = F.concat(F.array(F.lit(0).cast("long")), F.col("_spans")["end"])
    to = F.concat(F.col("_spans")["start"], F.array(F.octet_length("text").cast("long")))
    left = F.zip_with(from_, to, lambda a, b: F.substr(raw, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    text = F.when(F.col("_hit") > 0, F.array_join(left, "")).otherwise(F.col("text"))
    return _marked(docs, benchmark, phrase_words).withColumn("text", text).select(*docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that stand in runs of ten shared with a benchmark item."""
    found = find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
