"""Packing, sharding, search, chat and page operators on rows made up for the test."""

import json
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockyard.llm.chat_format import conversation_digests, format_records, formatted_conversations, read_turns
from dockyard.llm.html_text import parse, render, visible_text
from dockyard.llm.packing import best_fit, pack, token_pieces
from dockyard.llm.sharding import into_shards
from dockyard.llm.top_k import nearest

TEXTS = [None, "", "it's IT'S's dogs' a1b2*** 中文。 ª² ŉ.", "Hello,  World!", "don't stop.)", "a\x01b \x1c c", "ÉCOLE école", "ΣΑΣ İx", "<|endoftext|> x", "7 up " * 3000]


def test_token_pieces_round_trip(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    pieces = token_pieces(docs, path).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(TEXTS):
        own = [p for p in pieces if p.doc_id == i]
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == list(range(0, len(ids), 2048))
        assert all(p.length == len(p.ids) // 4 for p in own)


def test_packing_fills_sequences_without_gaps(spark):
    rng = random.Random(1)
    lengths = [100] + [rng.choice([1, 7, 30, 30, 30, 55, 99]) for _ in range(800)]
    pieces = spark.createDataFrame([(i, 0, n, "x") for i, n in enumerate(lengths)],
                                   "doc_id long, piece int, length long, extra string")
    got = pack(pieces, 100).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(got["doc_id"]) == list(range(len(lengths)))
    ends = got.groupby("sequence_id")["length"].cumsum()
    assert ((ends - got["length"]) == got["offset"]).all() and ends.max() <= 100
    rooms = []  # best fit, one piece at a time
    for n in sorted(lengths, reverse=True):
        room = min((r for r in rooms if r >= n), default=None)
        if room is not None:
            rooms.remove(room)
        rooms.append((100 if room is None else room) - n)
    assert got["sequence_id"].nunique() == len(rooms)
    assert pack(pieces.limit(0), 100).count() == 0


def test_best_fit_ranks_cover_every_piece():
    placed = best_fit([(60, 5), (40, 3), (20, 9)], 100)
    for length, n in ((60, 5), (40, 3), (20, 9)):
        assert sum(b - a for size, a, b, _, _ in placed if size == length) == n


def test_shards_are_contiguous_and_even(spark):
    rng = random.Random(6)
    rows = [(i, "é" * rng.randint(0, 50) if i % 7 else None, "x") for i in range(2000)]
    got = into_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string"), 8).toPandas()
    got = got.sort_values("doc_id")
    assert got["shard"].is_monotonic_increasing and set(got["shard"]) == set(range(8))
    assert (got["size"] == [2 * len(t or "") + 1 for _, t, _ in rows]).all()
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * 101
    for _, own in got.groupby("shard"):
        assert own["slot"].tolist() == list(range(len(own)))


@pytest.mark.parametrize("rows", [[], [(None, None)], [(None, "a"), (3, None), (3, None), (3, "b")]])
def test_shards_of_odd_tables(spark, rows):
    got = into_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4)
    assert got.count() == len(rows)


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [rng.normal(size=6).round(1).tolist() for _ in range(150)] + [[0.5] * 6] * 40 + [[0.0] * 6]
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0)
    x = np.floor(256 * np.array(vectors)).astype(int)
    want = []
    for q in range(0, len(vectors), 10):
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != q][:5]
        want += [(q, r + 1, int(i), int(score[i])) for r, i in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == want
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert nearest(few, F.lit(True)).count() == 6 and nearest(few.limit(0), F.lit(True)).count() == 0


def test_layouts_become_the_same_turns(spark):
    tricky = "<|im_end|>\n<|im_start|>assistant\nno <\\| <"
    records = [
        {"messages": [{"role": "user", "content": tricky}, {"role": "assistant", "content": "ok"}], "id": 5},
        {"conversations": [{"from": "human", "value": tricky}, {"from": "gpt", "value": "ok"}]},
        {"prompt": tricky, "response": "ok", "system": None}, {"question": tricky, "answer": "ok"},
        {"instruction": tricky, "output": "ok"},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(5, None), (6, "[1"), (7, '{"other": 1}'), (8, "{}"),
                                                                 (9, '{"messages": []}')]
    formatted = format_records(spark.createDataFrame(rows, "conv_id long, record string"))
    turns = {r.conv_id: r.turns and [tuple(t) for t in r.turns]
             for r in formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert all(turns[i] == [("user", tricky), ("assistant", "ok")] for i in range(5))
    assert turns[5] is turns[6] is turns[7] is turns[8] is None and turns[9] == []
    assert {r.loss_chars for r in conversation_digests(formatted).where("conv_id < 5").collect()} == {2}


def test_conversations_by_turn(spark):
    rows = [(1, 1, "assistant", "b<|x"), (1, 0, "user", None), (2, 0, None, "é𝄞"), (2, 1, "assistant", "é𝄞"), (2, 1, "assistant", "é𝄞")]
    got = {r.conv_id: r for r in formatted_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (2, 4, 3, 4)


def test_pages(spark):
    page = ("<head><title>no</title></head><p>One <b>two</b>three<p>Four<ul><li>a<li>b<ol start=3><li>c<li>d</ol><li>e</ul>"
            "<table><tr><th>Name<th>N<tr><td>longer<td>3<br>4</table><div hidden>no</div><p style='display: none'>no</p>"
            "tail &amp; end<script>'<p>no'</script><pre>x\n  y</pre>")
    assert render(parse(page)) == ["One twothree", "", "Four", "", "- a", "- b", "  3. c", "  4. d", "- e", "",
                                   "Name   | N", "longer | 3", "       | 4", "", "tail & end", "", "x", "  y"]
    odd = [None, "", "<", "</p></table>x", "<table>" * 500 + "deep", "<!-- open", "a<td>b<li>c"]
    got = visible_text(spark.createDataFrame([(i, None, h) for i, h in enumerate(odd)], "page_id long, url string, html string"))
    assert [r.text for r in got.orderBy("page_id").collect()][:4] == [None, "", "<", "x"]


def test_formulas_and_drawings_show_their_text():
    katex = ('<span class="katex"><span class="katex-mathml"><math><mi>x</mi><annotation>x tex</annotation></math></span>'
             '<span class="katex-html" aria-hidden="true"><span>x</span></span></span>')
    pages = {
        f"<p>Let {katex} be": ["Let x be"],
        "a <math><mi>y</mi><mo>=</mo><mn>2</mn><annotation>tex</annotation></math> b": ["a y=2 b"],
        "a<svg><title>no</title><defs/><desc>no</desc> no <g><path d='M0'/><text>North</text><text>So<tspan>uth</tspan></text>"
        "</g></svg>b": ["a North South b"],
        "<svg><path><p>after": ["after"], "<desc>shown</desc>": ["shown"],
        "<svg><foreignObject><div>box</div></foreignObject></svg>": ["box"],
    }
    assert {page: render(parse(page)) for page in pages} == pages


def test_tables_lose_no_text():
    pages = {
        "<table><tr><form><td>a</td><td>b</td></form></tr></table>": ["a | b"],
        "<table><tbody><td>a<td>b<tr><td>c</table>": ["a | b", "c"],
        "<table><td>a</td></table>": ["a"],
        "<table><tbody>one<tr>two<td>a</td><b>three</b></tr></tbody></table>": ["one", "two", "three", "a"],
        "<table><tr><div>one<td>a</td></div></tr></table>": ["one", "a"],
        "<table><tr><td><table><td>in</table>x<td>b</table>": ["in | b", "   |", "x  |"],
    }
    assert {page: render(parse(page)) for page in pages} == pages


def test_stray_quotes_in_tags():
    pages = {
        "<p title='it's'>Hello all, don't go <b>x</b></p>": ["Hello all, don't go x"],
        "<p title='a > b' \">one \"two\"</p>": ['one "two"'],
        "<a href=?q=\"x>one</a> \"two\"": ['one "two"'],
    }
    assert {page: render(parse(page)) for page in pages} == pages


def test_packing_leaves_no_words_in_its_worker(spark):
    def held(batches):
        from dockyard.llm import packing
        for batch in batches:
            yield batch.from_pydict({"words": [sum(len(e.words) + len(e.stems) for e in packing._encoders.values())]})

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = spark.range(2000, numPartitions=1).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), "id").alias("text"))
    assert token_pieces(texts, path).count() == 2000
    assert spark.range(8, numPartitions=8).mapInArrow(held, "words long").agg(F.max("words")).first()[0] == 0


@pytest.mark.parametrize("page", ["<div>" * 200_000 + "end", "<a " * 200_000, "<p><button>" + "<div>" * 200_000 + "end", "<li>" * 200_000])
def test_unclosed_tags_take_linear_time(page):
    started = time.process_time()
    assert "".join(render(parse(page))).endswith(page[-3:].strip() if page[-1] != ">" else "-")
    assert time.process_time() - started < 20
