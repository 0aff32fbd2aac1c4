"""The aspect labels of every distinct note against a plain-Python version
of the same rule."""

import os

import regex

from dockyard import jobs
from dockyard.operators.sentiment import DRIVER_NOTE_ASPECTS, INVENTORY_NOTE_ASPECTS, load_lexicon
from dockyard.sources.tables import read_table


def _label(note, aspect, lex):
    tokens = regex.findall(r"\p{L}+|[.;,!?]", note.lower())
    clauses, current = [], []
    for t in tokens:
        if t in {".", ";", ",", "!", "?", "but"}:
            clauses.append(current)
            current = []
        else:
            current.append(t)
    clauses.append(current)
    scores = []
    for words in clauses:
        if not any(w in lex.aspects.get(aspect, ()) for w in words):
            continue
        s = sum(w in lex.positive for w in words) - sum(w in lex.negative for w in words)
        scores.append(-s if any(w in lex.negators for w in words) else s)
    if not scores:
        return "unknown"
    if all(s == 0 for s in scores):
        return "neutral"
    if all(s >= 0 for s in scores):
        return "positive"
    if all(s <= 0 for s in scores):
        return "negative"
    return "mixed"


def test_labels_match_plain_python(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    lex = load_lexicon(read_table(spark, d, "sentiment_words"))
    got = {(r.note_kind, r.note, r.aspect): r.sentiment for r in jobs.aspect_sentiment(spark, d).collect()}
    aspects = {"driver": DRIVER_NOTE_ASPECTS, "inventory": INVENTORY_NOTE_ASPECTS}
    want = {}
    for kind, table, column in (("driver", "daily_delivery_report", "driver_notes"),
                                ("inventory", "warehouse_inventory_report", "inventory_notes")):
        notes = {r[0].replace('"', "") for r in read_table(spark, d, table).select(column).collect()
                 if r[0] is not None}
        for note in notes:
            for a in aspects[kind]:
                want[(kind, note, a)] = _label(note, a, lex)
    assert got == want
