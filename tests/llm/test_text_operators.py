"""Corpus operators against plain-Python versions, on texts made up for the test."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dockyard.llm import decontamination
from dockyard.llm.decontamination import find_contamination, remove_benchmark_passages
from dockyard.llm.language_id import keep_identified, label_languages, train
from dockyard.llm.line_dedup import drop_repeated_lines
from dockyard.llm.near_duplicates import drop_near_duplicates, near_duplicates
from dockyard.llm.paragraph_dedup import drop_repeated_paragraphs, tuned_bands
from dockyard.llm.repeated_runs import repeated_runs

SCHEMA = "doc_id long, text string, size int, class string, key string"
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def sentence(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def documents(spark, texts, first=0):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(first + i, t, 7, "c", None) for i, t in enumerate(texts)], SCHEMA)


def odd_texts():
    return [None, "", "   \n\t ", "one", "one", "!!! ???", "a\x00b c d e", "é" * 50, "x " * 30_000]


def edited(rng, text, changes):
    words = text.split(" ")
    for i in rng.sample(range(len(words)), changes):
        words[i] = "edited"
    return " ".join(words)


@pytest.fixture(scope="module")
def near_texts():
    rng = random.Random(5)
    texts = odd_texts()
    for _ in range(12):
        base = sentence(rng, rng.randint(30, 200))
        texts += [base, base, base.upper()] + [edited(rng, base, k) for k in (1, 1, 2, 3, 5)]
    return texts


def test_near_duplicates_equal_brute_force(spark, near_texts):
    sets = []
    for text in near_texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    head = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and head[i] != head[j]:
                old, new = max(head[i], head[j]), min(head[i], head[j])
                head = [new if h == old else h for h in head]
    got = {r.doc_id: r for r in near_duplicates(documents(spark, near_texts)).collect()}
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(sets))] == head
    assert all(r.kept == (r.component_id == r.doc_id) for r in got.values())


def test_one_document_of_each_group_stays(spark, near_texts):
    docs = documents(spark, near_texts).union(spark.createDataFrame([(None, near_texts[9], 1, "", "")], SCHEMA))
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    kept = {r.doc_id for r in near_duplicates(docs.where("doc_id is not null")).where("kept").collect()}
    assert {r.doc_id for r in left.collect()} == kept | {None}


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(3)
    pool = [sentence(rng, 4) for _ in range(12)] + ["", "  "]
    texts = odd_texts() + ["\n".join(rng.choices(pool, k=rng.randint(0, 30))) for _ in range(60)]
    seen, want = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" ")]
        gone = set()
        for j in range(len(filled) - 2):
            window = tuple(lines[i].strip(" ") for i in filled[j:j + 3])
            if window in seen:
                gone.update(filled[j:j + 3])
            seen.add(window)
        want.append((None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)))
    docs = documents(spark, texts)
    got = drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_removed"]
    assert [(r.text, r.n_removed) for r in got.orderBy("doc_id").collect()] == want


def test_repeated_passages_keep_their_first_copy(spark):
    rng = random.Random(8)
    passage = sentence(rng, 60)
    own = [sentence(rng, 40) for _ in range(6)]
    texts = [own[0], f"{own[1]}\n{passage}", f"{passage}\n\n{own[2]}", f"{own[3]}\n{edited(rng, passage, 1)}\nshort",
             f"{own[4]}\n{own[5]}\n{own[4]}", "short", *odd_texts()[:-1]]
    got = drop_repeated_paragraphs(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [own[0], texts[1], f"\n{own[2]}", f"{own[3]}\nshort", f"{own[4]}\n{own[5]}",
                                     *texts[5:]]
    assert [r.doc_id for r in got if r.changed] == [2, 3, 4]


def test_repeated_passages_do_not_depend_on_line_breaks(spark):
    rng = random.Random(9)
    passage = sentence(rng, 60)
    words = passage.split(" ")
    short = "\n".join(" ".join(words[i:i + 12]) for i in range(0, 60, 12))
    own = [sentence(rng, 45) for _ in range(8)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage} {own[3]}", f"{own[4]}\n{short}\n{own[5]}",
             f"{own[6]} {short}", f"{short} {own[7]}"]
    got = drop_repeated_paragraphs(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], f"{own[2]} {own[3]}", f"{own[4]}\n{own[5]}", own[6], own[7]]
    assert [(r.n_removed, r.changed) for r in got] == [(0, False)] + [(1, True)] * 4


def test_repeated_runs_equal_brute_force(spark):
    rng = random.Random(10)
    pool = [sentence(rng, n).split(" ") for n in (20, 49, 50, 51, 70, 200)] + [["a", "b", "c"] * 30]
    texts = odd_texts()
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 5)):
            part = rng.choice(pool)
            lo = rng.randrange(len(part))
            words += rng.choice([part, part[lo:], part[:lo]]) + sentence(rng, rng.randint(0, 3)).split(" ")
        texts.append("".join(w + rng.choice(" \n") for w in words))
    seen, want = set(), set()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        for j in range(len(words) - 49):
            window = tuple(words[j:j + 50])
            if window in seen:
                want.update((i, k) for k in range(j, j + 50))
            seen.add(window)
    got = {(r.doc_id, k) for r in repeated_runs(documents(spark, texts)).collect() for k in range(r["at"], r["at"] + r["n"])}
    assert got == want


def test_bands_reach_the_recall():
    bands, rows = tuned_bands(0.8, 0.999, 64)
    assert bands * rows <= 64 and 1 - (1 - 0.8 ** rows) ** bands >= 0.999


@pytest.mark.parametrize("pass_bytes", [decontamination.PASS_BYTES, 100])
def test_contamination_equals_brute_force(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    rng = random.Random(4)
    items = [sentence(rng, n, "abc") for n in (30, 12, 10, 4, 1)] + [None, "", "--"]
    items.append(items[0])
    texts = odd_texts()
    for _ in range(60):
        parts = [sentence(rng, rng.randint(0, 20), "abc") for _ in range(3)]
        words = items[rng.randrange(5)].split(" ")
        at = rng.randrange(len(words))
        parts.insert(1, ", ".join(words[at:]).upper())
        texts.append(" ".join(parts))
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = defaultdict(set)
    for i, item in enumerate(items):
        words = find((item or "").translate(ASCII_LOWER))
        for j in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[j:j + 10])].add(i)
    want = []
    for text in texts:
        words, hit, found = find((text or "").translate(ASCII_LOWER)), set(), set()
        for n in {len(w) for w in windows}:
            for j in range(len(words) - n + 1):
                if tuple(words[j:j + n]) in windows:
                    hit.update(range(j, j + n))
                    found |= windows[tuple(words[j:j + n])]
        want.append((len(words), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts)
    got = find_contamination(docs, benchmark).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, sorted(r["items"])) for r in got] == want
    clean = remove_benchmark_passages(docs, benchmark)
    assert clean.schema == docs.schema and clean.count() == len(texts)
    assert find_contamination(clean, benchmark.where("item_id < 3")).where("n_hit > 0").count() == 0
    assert find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_languages_and_mixed_text(spark):
    rng = random.Random(2)
    alphabets = {"aa": "abcdefg", "bb": "nopqrst", "ru": "бвгдежз"}
    rows = [(i, sentence(rng, 40, alphabets[lang]), lang) for i, lang in enumerate(list(alphabets) * 20)]
    model = train(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    mixed = sentence(rng, 30, "abcdefg") + " " + sentence(rng, 60, "nopqrst")
    texts = [sentence(rng, 20, a) for a in alphabets.values()] + [mixed, None, "", "12 34 !", "“”…", "Б"]
    got = label_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["aa", "bb", "ru", "bb", "und", "und", "und", "und", "ru"]
    assert [s.lang for s in got[3].spans] == ["aa", "bb"] and 0.5 < got[3].score < 0.8
    assert all(0 <= r.score <= 1 for r in got) and got[4].spans == []
    assert {r.doc_id for r in keep_identified(documents(spark, texts), model).collect()} == {0, 1, 2, 3, 8}


@pytest.mark.parametrize("operator", [near_duplicates, drop_repeated_lines, drop_repeated_paragraphs])
def test_empty_tables(spark, operator):
    assert operator(documents(spark, ["x"]).limit(0)).count() == 0


def test_held_out_accuracy(spark, data_dir):
    from dockyard.llm.language_id import language_of_documents
    found = language_of_documents(spark, f"{data_dir}/sf0.001").where("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "lang")
    right = found.join(labels, "doc_id").where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] >= 0.95




def test_signs_beyond_ascii_are_no_letters(spark):
    model = train(spark.createDataFrame([("abba abba", "aa"), ("zozo zozo", "zz")], "text string, lang string"))
    texts = ["3 × 4 = 12", "×÷", "6 ÷ 2", "× zozo", "ª"]
    found = label_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in found] == [True, True, True, False, False]
