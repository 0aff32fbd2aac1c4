"""Language of texts, word by word, for texts that may mix languages.

Each word's script narrows the languages it may belong to, its letter
trigrams score the rest, and a Viterbi pass with a penalty for every change of
language labels whole spans. A text's language is the one with most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.common import table
from dockyard.llm.words import Words, byte_table, chunks, find_words, segment_sums

UNDETERMINED = "und"
#: Buckets of hashed trigrams; the model has one score per bucket and language.
BUCKETS = 1 << 15
#: Log-likelihood that a change of language must gain.
SWITCH_PENALTY = 16.0
#: A language may use a script in which at least this share of its words is written.
SCRIPT_SHARE = 0.001
_RULED_OUT = -100.0

#: Words are runs of ASCII letters and of characters beyond ASCII.
_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))

#: Scripts by ranges of the first byte of a character in UTF-8.
_SCRIPT_RANGES = [
    (0x41, 0x5A, 1), (0x61, 0x7A, 1), (0xC3, 0xCB, 1),  # Latin
    (0xCD, 0xCF, 2),                                    # Greek
    (0xD0, 0xD4, 3),                                    # Cyrillic
    (0xD5, 0xD7, 4),                                    # Armenian, Hebrew
    (0xD8, 0xDF, 5),                                    # Arabic and its neighbours
    (0xE0, 0xE0, 6),                                    # scripts of India, Thai, Lao
    (0xE1, 0xE1, 7),                                    # Georgian, Khmer and others
    (0xE3, 0xE9, 8),                                    # kana and Han
    (0xEA, 0xED, 9),                                    # Hangul
]
_SCRIPTS = 10
_SCRIPT = np.zeros(256, np.uint8)
for _lo, _hi, _script in _SCRIPT_RANGES:
    _SCRIPT[_lo:_hi + 1] = _script


def held_out(doc_id) -> F.Column:
    """Documents that take no part in training: a quarter, by a hash of the id."""
    return F.crc32(F.encode(doc_id.cast("string"), "utf-8")) % 4 == 2


class Features(NamedTuple):
    words: Words
    letters: np.ndarray   # trigram bucket of every byte, with the two before it in its word
    endings: np.ndarray   # bucket of every word's last two bytes
    scripts: np.ndarray   # of every word
    inside: np.ndarray    # whether a byte belongs to a word


def _bucket(a: np.ndarray, b: np.ndarray, c: np.ndarray | int) -> np.ndarray:
    code = (a.astype(np.uint32) << np.uint32(16)) | (b.astype(np.uint32) << np.uint32(8)) | np.uint32(0) + c
    return ((code.astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64)


def _features(data: np.ndarray, offsets: np.ndarray) -> Features:
    words = find_words(data, offsets, _LETTERS)
    folded = _LETTERS[data]
    inside = folded != 0
    if len(data) > 1:  # accented Latin capitals
        folded[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)] += 0x20
    back = np.zeros(len(data) + 2, np.uint8)
    back[2:] = folded
    one, two = back[1:-1].copy(), back[:-2].copy()
    one[words.starts] = 0
    two[words.starts] = 0
    long = words.starts[words.ends - words.starts > 1]
    two[long + 1] = 0
    last = words.ends - 1
    return Features(words, _bucket(two, one, folded), _bucket(one[last], folded[last], 0),
                    np.maximum.reduceat(_SCRIPT[data], words.starts) if len(last) else np.zeros(0, np.uint8), inside)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray    # bucket, language
    allowed: np.ndarray   # script, language


def train(docs: DataFrame) -> LanguageModel:
    """Counts trigrams and scripts per language over all labelled ``docs``
    (text, lang); only sums per bucket reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for lo, hi, data, offsets in chunks(batch.column(0)):
                f = _features(data, offsets)
                of_byte = np.repeat(np.arange(hi - lo), np.diff(offsets))
                of_word = np.repeat(np.arange(hi - lo), np.diff(f.words.first))
                for lang in set(langs[lo:hi]):
                    own = langs[lo:hi] == lang
                    total = counts.setdefault(lang, np.zeros(BUCKETS + _SCRIPTS, np.int64))
                    total[:BUCKETS] += np.bincount(f.letters[f.inside & own[of_byte]], minlength=BUCKETS)
                    total[:BUCKETS] += np.bincount(f.endings[own[of_word]], minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(f.scripts[own[of_word]], minlength=_SCRIPTS)
        for lang, total in counts.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])],
                ["lang", "feature", "n"])

    rows = (docs.where("lang is not null and text is not null").select("text", "lang")
            .mapInArrow(run, "lang string, feature int, n long")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + _SCRIPTS, len(languages)))
    counts[rows["feature"], rows["lang"].map({x: i for i, x in enumerate(languages)})] = rows["n"]
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    share = scripts / np.maximum(scripts.sum(0), 1)
    allowed = share >= SCRIPT_SHARE
    allowed[~allowed.any(1)] = True
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), allowed)


def _paths(total: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Best language of every word. ``total`` has running sums of word scores.

    A text in which no stretch gains half a penalty in another language stays
    whole in its best one; the others go through Viterbi side by side.
    """
    path = np.zeros(len(total) - 1, np.int64)
    mixed = []
    for t in range(len(first) - 1):
        a, b = first[t], first[t + 1]
        if a == b:
            continue
        best = int((total[b] - total[a]).argmax())
        path[a:b] = best
        gain = total[a:b + 1] - total[a:b + 1, best:best + 1]
        if (gain - np.minimum.accumulate(gain, 0)).max() > SWITCH_PENALTY / 2:
            mixed.append(t)
    if not mixed:
        return path
    texts = np.array(mixed)
    texts = texts[np.argsort(first[texts] - first[texts + 1], kind="stable")]
    start, length = first[texts], first[texts + 1] - first[texts]
    score = total[start + 1] - total[start]
    came_from = np.zeros((len(total) - 1, total.shape[1]), np.int8)
    for step in range(1, int(length[0])):
        n = int(np.searchsorted(-length, -step, "left"))
        at = start[:n] + step
        s = score[:n]
        best = s.argmax(1)
        switched = s[np.arange(n), best][:, None] - SWITCH_PENALTY
        stays = s >= switched
        came_from[at] = np.where(stays, np.arange(s.shape[1]), best[:, None])
        score[:n] = np.where(stays, s, switched) + total[at + 1] - total[at]
    now = score.argmax(1)
    for step in range(int(length[0]) - 1, -1, -1):
        n = int(np.searchsorted(-length, -step, "left"))
        path[start[:n] + step] = now[:n]
        now[:n] = came_from[start[:n] + step, now[:n]] if step else now[:n]
    return path


def _label(column: pa.Array, model: LanguageModel) -> Iterator[tuple[int, int, pa.Array, pa.Array, pa.Array]]:
    """(lo, hi, language, score, spans) for runs of a column's texts."""
    names = np.array([*model.languages, UNDETERMINED], object)
    columns = len(model.languages)
    for lo, hi, data, offsets in chunks(column):
        f = _features(data, offsets)
        words = f.words
        running = np.zeros((len(data) + 1, columns))
        np.cumsum(model.scores[f.letters], 0, out=running[1:], dtype=np.float64)
        scores = (running[words.ends] - running[words.starts] + model.scores[f.endings]
                  + np.where(model.allowed[f.scripts], 0, _RULED_OUT))
        total = np.zeros((len(scores) + 1, columns))
        np.cumsum(scores, 0, out=total[1:])
        path = _paths(total, words.first)
        letters = words.ends - words.starts
        share = np.stack([segment_sums(np.where(path == c, letters, 0), words.first)
                          for c in range(columns)], 1) if columns else np.zeros((hi - lo, 1))
        best, sums = share.argmax(1), share.sum(1)
        if columns:
            some = np.flatnonzero(sums)  # characters beyond ASCII may all be signs
            for t in some[data[words.starts[words.first[some]]] >= 128]:
                if not any(map(str.isalpha, bytes(data[offsets[t]:offsets[t + 1]]).decode())):
                    sums[t] = 0
        best[sums == 0] = columns
        owner = np.repeat(np.arange(hi - lo), np.diff(words.first))
        fresh = np.ones(len(path) + 1, bool)  # where a span starts
        fresh[1:-1] = (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])
        cuts = np.flatnonzero(fresh)
        known = sums[owner[cuts[:-1]]] > 0
        fresh, last = cuts[:-1][known], cuts[1:][known] - 1
        base = offsets[owner[fresh]]
        spans = pa.StructArray.from_arrays(
            [pa.array(words.starts[fresh] - base, pa.int64()), pa.array(words.ends[last] - base, pa.int64()),
             pa.array(names[path[fresh]], pa.string())], ["start", "end", "lang"])
        yield (lo, hi, pa.array(names[best], pa.string()),
               pa.array(np.where(sums > 0, share.max(1) / np.maximum(sums, 1), 0.0)),
               pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[fresh], np.arange(hi - lo + 1)), pa.int32()), spans))


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and spans (start, end in UTF-8 bytes, lang).

    ``score`` is the share of letters in spans of the predicted language.
    Null texts and texts without letters get ``und``, score 0 and no spans, as
    does every text under a model that has seen no language. Columns other
    than doc_id and text are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, lang, score, spans in _label(batch.column(1), model):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), lang, score, spans],
                                                 ["doc_id", "lang_pred", "score", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, lang_pred string, score double, "
             "spans array<struct<start: bigint, end: bigint, lang: string>>")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows of ``docs`` whose text has a language; null texts and texts without letters go."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, lang, _, _ in _label(batch.column(at), model):
                yield batch.slice(lo, hi - lo).filter(pc.not_equal(lang, UNDETERMINED))

    return docs.mapInArrow(run, docs.schema)


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen the held-out quarter."""
    docs = table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return label_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                               "lang_pred", "score", "spans")
