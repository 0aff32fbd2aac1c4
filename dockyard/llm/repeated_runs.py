"""Runs of words that occurred before, wherever lines break.

A word is repeated when it lies in a window of 50 words that an earlier
document, or the same one higher up, already has.

1. Every window is filed under its anchor, the least hash among its 10-word
   sequences, so equal windows share an anchor. Neighbouring windows with one
   anchor form a stretch, about one for every 21 words.
2. Anchors that occur once are dropped. A stretch equal to an earlier one is
   repeated as a whole.
3. Where stretches differ under one anchor, a repeated passage begins or ends
   inside them, and their windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.llm.common import stored
from dockyard.llm.words import chunks, find_words, run_hashes

#: Words in a window, and in the sequences that anchors are chosen from.
WINDOW_WORDS, ANCHOR_WORDS = 50, 10


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of each text: number of the first window, windows, anchor, hash of all words."""
    for batch in batches:
        for lo, hi, data, offsets in chunks(batch.column(1)):
            words = find_words(data, offsets)
            n = len(words.hashes)
            if n < WINDOW_WORDS:
                continue
            at = np.arange(n - ANCHOR_WORDS + 1)
            sequences = run_hashes(words.hashes, at, at + ANCHOR_WORDS)
            anchor = _least(sequences, WINDOW_WORDS - ANCHOR_WORDS + 1)
            text = np.repeat(np.arange(hi - lo), np.diff(words.first))[:len(anchor)]
            inside = np.arange(len(anchor)) + WINDOW_WORDS <= words.first[text + 1]
            # A stretch ends where its anchor leaves the window or a lesser one enters.
            ends = np.ones(len(anchor), bool)
            ends[:-1] = (sequences[:len(anchor) - 1] == anchor[:-1]) | (anchor[1:] != anchor[:-1]) | ~inside[1:]
            last = np.flatnonzero(ends & inside)
            fresh = np.concatenate([[True], ends[:-1] | ~inside[:-1]])
            first = np.flatnonzero(fresh & inside)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(lo, hi - lo).take(pa.array(text[first])),
                pa.array(first - words.first[text[first]], pa.int32()),
                pa.array(last + 1 - first, pa.int32()),
                pa.array(anchor[first].view(np.int64)),
                pa.array(run_hashes(words.hashes, first, last + WINDOW_WORDS).view(np.int64)),
            ], ["doc_id", "at", "windows", "anchor", "stretch"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and number of each window of the stretches that a text's ``chosen`` list names."""
    for batch in batches:
        for lo, hi, data, offsets in chunks(batch.column(1)):
            words = find_words(data, offsets)
            chosen = batch.column(2).slice(lo, hi - lo)
            text = np.repeat(np.arange(hi - lo), chosen.value_lengths().to_numpy())
            flat = chosen.flatten()
            at, count = flat.field("at").to_numpy(), flat.field("windows").to_numpy()
            text = np.repeat(text, count)
            place = np.repeat(at - (np.cumsum(count) - count), count) + np.arange(count.sum())
            start = words.first[text] + place
            # Another text with the same id may be shorter.
            fits = start + WINDOW_WORDS <= words.first[text + 1]
            text, place, start = text[fits], place[fits], start[fits]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(lo, hi - lo).take(pa.array(text)), pa.array(place, pa.int32()),
                pa.array(run_hashes(words.hashes, start, start + WINDOW_WORDS).view(np.int64)),
            ], ["doc_id", "at", "window"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Places of ``docs`` (doc_id, text) whose words occurred before: doc_id,
    at (number of the first word) and n (words). Places may overlap."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    place = F.struct("doc_id", "at")
    stretches = stored(docs.mapInArrow(
        _stretches, f"doc_id {id_type}, at int, windows int, anchor long, stretch long"), "stretches")
    anchors = (stretches.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("stretch") < F.max("stretch")).alias("mixed"))
               .where("n > 1").drop("n"))
    shared = stored(stretches.join(anchors, "anchor").drop("anchor"), "shared-stretches")
    firsts = stored(shared.groupBy("stretch").agg(F.min(F.struct("doc_id", "at", "windows")).alias("first"),
                                                  F.first("mixed").alias("mixed"), F.count("*").alias("n")), "first-stretches")
    whole = (shared.join(firsts.where("n > 1").select("stretch", "first"), "stretch")
             .where(place > F.struct("first.doc_id", "first.at"))
             .select("doc_id", "at", (F.col("windows") + WINDOW_WORDS - 1).alias("n")))

    chosen = (firsts.where("mixed").groupBy(F.col("first.doc_id").alias("_id"))
              .agg(F.collect_list(F.struct("first.at", "first.windows")).alias("chosen")))
    windows = stored(docs.join(chosen.hint("merge"), docs["doc_id"] == chosen["_id"]).select("doc_id", "text", "chosen")
                     .mapInArrow(_windows, f"doc_id {id_type}, at int, window long"), "windows")
    known = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    single = windows.join(known, "window").where(place > F.col("first")).select("doc_id", "at", F.lit(WINDOW_WORDS).alias("n"))
    return whole.union(single)
