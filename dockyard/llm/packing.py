"""Packing of tokenized documents into training sequences of one length.

Documents longer than a sequence are cut; all pieces are then packed by best
fit, longest first. Spark sorts the pieces by length and ranks them within
each length. The sweep over sizes takes one length at a time: its pieces claim
the sequences with the least sufficient room, ranks settle which piece gets
which sequence, rooms shrink, and the sweep repeats until all are placed.
The sweep sees how many pieces have each length and how many sequences have
each room, so its state depends on the sequence length and not on the corpus.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence

from dockyard.llm.common import stored, table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Words, and as many stems, whose ids a task remembers: under 150 MB.
REMEMBERED_WORDS = 300_000
#: Stands between words that are encoded together; one token of its own.
_MARK = "\x01"


class _KnownWords(dict):
    """Ids by word. An unknown word gets an empty value, to be filled in, and is noted in ``new``."""

    def __init__(self) -> None:
        self.new: dict[str, bytearray] = {}

    def __missing__(self, word: str) -> bytearray:
        self[word] = self.new[word] = ids = bytearray()
        return ids


class WordEncoder:
    """Token ids of texts, for tokenizers that never join text across spaces
    and mark the last token of a run of letters.

    Words repeat, so each is encoded once and remembered; the ids of a text
    are those of its words in a row.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Lower-case words in composed form are what the normalizer would make of them.
        self.plain = Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True
        self.plain.normalizer = Sequence([])
        self.mark, = self._ids(self.tokenizer, _MARK)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words = _KnownWords()
        self.stems: dict[str, bytes] = {}

    @staticmethod
    def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode(self, tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
        """Ids of each word, as little-endian 32-bit values."""
        if any(_MARK in w for w in words):
            return [self._ids(tokenizer, w).tobytes() for w in words]
        ids = self._ids(tokenizer, f" {_MARK} ".join(words))
        cuts = (np.flatnonzero(ids == self.mark) * 4).tolist()
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *(c + 4 for c in cuts)], [*cuts, len(raw)])]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of lower-case words of letters alone, which need no marks between them."""
        ids = self._ids(self.plain, " ".join(words))
        cuts = ((np.flatnonzero(self.closes[ids]) + 1) * 4).tolist()
        if len(cuts) != len(words):  # the tokenizer knows fewer letters than Python
            return self._encode(self.plain, words)
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *cuts], cuts)]

    def _learn(self, words: dict[str, bytearray]) -> None:
        """Fills in the ids of new words. A word's closing punctuation is a token run of its
        own, so words that differ in it, or in case, share a stem."""
        if len(self.stems) > REMEMBERED_WORDS:
            self.stems.clear()
        halves, whole = [], []
        for word in words:
            stem = word.rstrip(punctuation)
            if stem and stem[-1].isalnum() and (stem.isascii() or "\u03a3" not in stem and is_normalized("NFC", stem)):
                halves.append((word, stem.lower(), word[len(stem):]))
            else:
                whole.append(word)
        new = {stem for _, stem, _ in halves}
        new.update({end for _, _, end in halves})
        new.difference_update(self.stems)
        letters = list(filter(str.isalpha, new))
        if letters:
            self.stems.update(zip(letters, self._encode_letters(letters)))
        others = list(new.difference(letters))
        if others:
            self.stems.update(zip(others, self._encode(self.plain, others)))
        for word, stem, end in halves:
            words[word] += self.stems[stem] + self.stems[end]
        for word, ids in zip(whole, self._encode(self.tokenizer, whole) if whole else ()):
            words[word] += ids

    def forget(self) -> None:
        """Frees the remembered words."""
        self.words = _KnownWords()
        self.stems = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        known = self.words
        parts = [list(map(known.__getitem__, t.replace("\n", " ").split(" "))) for t in texts]
        self._learn(known.new)
        out = list(map(b"".join, parts))
        if len(known) > REMEMBERED_WORDS:  # frequent words came early and stay
            for word in known.new:
                del known[word]
        else:
            known.update(zip(known.new, map(bytes, known.new.values())))
        known.new.clear()
        return out


#: Loaded tokenizers. Workers outlive their tasks, so a task leaves no words in them.
_encoders: dict[str, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length, ids of every document (null text: empty).

    A document is its token ids and an end mark; ``ids`` holds them as
    little-endian 32-bit values. Only documents above ``capacity`` are cut.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _encoders:
            _encoders[tokenizer_path] = WordEncoder(tokenizer_path)
        encoder = _encoders[tokenizer_path]
        end = np.uint32(END_OF_DOCUMENT).tobytes()
        try:
            for batch in batches:
                texts = pc.fill_null(batch.column(1), "")
                for lo in range(0, len(texts), 256):
                    owner, piece, ids = [], [], []
                    for i, raw in enumerate(encoder.encode(texts.slice(lo, 256).to_pylist())):
                        raw += end
                        for k in range(0, len(raw), 4 * capacity):
                            owner.append(lo + i)
                            piece.append(k // (4 * capacity))
                            ids.append(raw[k:k + 4 * capacity])
                    number = np.array(piece)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(owner)), pa.array(number, pa.int32()),
                        pa.array(number * capacity, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])
        finally:
            encoder.forget()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def best_fit(lengths: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places pieces given as (length, number of pieces).

    Returns runs (length, from_rank, to_rank, sequence, offset): pieces of
    that length with ranks from_rank to to_rank - 1 go to as many sequences in
    a row, starting at ``sequence``, each at ``offset``.
    """
    rooms: list[int] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}
    placed, sequences = [], 0

    def add(room: int, first: int, count: int) -> None:
        if room and room not in open_runs:
            insort(rooms, room)
        if room:
            open_runs.setdefault(room, []).append((first, count))

    for length, pieces in sorted(lengths, reverse=True):
        rank = 0
        while rank < pieces:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                count = max(1, (pieces - rank) // (capacity // length))
                add(capacity, sequences, count)
                sequences += count
                continue
            room = rooms[at]
            first, count = open_runs[room].pop()
            if not open_runs[room]:
                del open_runs[room], rooms[at]
            taken = min(count, pieces - rank)
            placed.append((length, rank, rank + taken, first, capacity - room))
            add(room - length, first, taken)
            if taken < count:
                add(room, first + taken, count - taken)
            rank += taken
    return placed


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed into few sequences.

    ``length`` must lie between 1 and ``capacity``; ``order`` names columns
    that tell pieces apart. Other columns pass through.
    """
    spark = pieces.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = stored(pieces.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks))), "pieces")
    counts = pieces.groupBy("length", "_block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_block").orderBy(*order)
    ranked = (pieces.withColumn("_row", F.row_number().over(inside)).join(before, ["length", "_block"])
              .withColumn("_rank", F.col("_before") + F.col("_row") - 1))
    lengths = [tuple(r) for r in counts.groupBy("length").agg(F.sum("n")).collect()]
    runs = spark.createDataFrame(best_fit(lengths, capacity),
                                 "_length long, _from long, _to long, _sequence long, offset long")
    return (ranked.join(F.broadcast(runs), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from"))
                        & (F.col("_rank") < F.col("_to")))
            .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_from"))
            .select(*[c for c in pieces.columns if c != "_block"], "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Packed pieces of all documents: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset. The tokenizer defaults to the file
    word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"))
