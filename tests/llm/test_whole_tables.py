"""Sharding and chat formatting of whole tables against plain Python."""

import hashlib
import os
import zlib

import pyarrow.parquet as pq
import pytest

from dockyard.llm.chat_format import formatted_conversations
from dockyard.llm.sharding import SHARDS, document_shards


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_shards_equal_a_running_sum(spark, data_dir, size):
    d = os.path.join(data_dir, size)
    rows = sorted((r["doc_id"], (r["text"] or "").encode()) for r in
                  pq.read_table(f"{d}/documents.parquet", columns=["doc_id", "text"]).to_pylist())
    total = sum(len(text) + 1 for _, text in rows)
    want, before, slots = [], 0, [0] * SHARDS
    for doc_id, text in rows:
        shard = (2 * before + len(text) + 1) * SHARDS // (2 * total)
        want.append((doc_id, len(text) + 1, zlib.crc32(text), "bytes", shard, slots[shard], None))
        slots[shard] += 1
        before += len(text) + 1
    assert sorted(map(tuple, document_shards(spark, d).collect())) == want


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_digests_of_formatted_conversations(spark, data_dir, size):
    path = os.path.join(data_dir, size, "conversations.parquet")
    talks = {}
    for r in pq.read_table(path).to_pylist():
        talks.setdefault(r["conv_id"], []).append((r["turn"] is not None, r["turn"], r["role"] or "", r["text"] or ""))

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = {}
    for conv_id, turns in talks.items():
        turns.sort(key=lambda t: (t[0], t[1] or 0, *t[2:]))
        learned = "".join(text for *_, role, text in turns if role == "assistant")
        want[conv_id] = (len(turns), digest("".join(f"{role}\n{text}\n" for *_, role, text in turns)),
                         len(learned), digest(learned))
    got = formatted_conversations(spark.read.parquet(path)).select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)
