"""Rule-based aspect sentiment on free text.

A note is lower-cased and split into clauses at ``. ; , ! ?`` and at the
word "but"; words are maximal runs of letters. A clause belongs to an aspect
when it holds one of the aspect's keywords. Its score is positive words
minus negative words, with the sign flipped when it holds a negator. Per
aspect the label is ``unknown`` (no clause), ``neutral`` (every clause
scores 0), ``positive`` or ``negative`` (the non-zero scores share that
sign) or ``mixed``. A NULL note gives NULL labels.

Everything runs as array expressions inside the JVM; the word list is a
small lookup table that becomes literal arrays in the plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Aspects labelled for each kind of note.
DRIVER_NOTE_ASPECTS = ("address", "customer_at_home", "traffic", "weather")
INVENTORY_NOTE_ASPECTS = ("damage_items", "discrepancy", "inventory", "stock")

LABELS = ("positive", "negative", "mixed", "neutral", "unknown")

# A word list is a lookup table of at most this many rows.
MAX_LEXICON_ROWS = 100_000

_BREAK = "|"


@dataclass(frozen=True)
class Lexicon:
    """Keywords per aspect plus positive, negative and negator words."""
    aspects: dict[str, tuple[str, ...]] = field(default_factory=dict)
    positive: tuple[str, ...] = ()
    negative: tuple[str, ...] = ()
    negators: tuple[str, ...] = ()


def load_lexicon(words: DataFrame) -> Lexicon:
    """Read a word list with columns (word, role, aspect).

    The table is a bounded lookup list; its size is checked before it is
    brought to the driver.
    """
    n = words.count()
    if n > MAX_LEXICON_ROWS:
        raise ValueError(f"word list has {n} rows, more than {MAX_LEXICON_ROWS}")
    aspects: dict[str, list[str]] = {}
    pos, neg, nots = [], [], []
    for r in words.select("word", "role", "aspect").collect():
        w = (r["word"] or "").lower()
        if not w:
            continue
        if r["role"] == "aspect" and r["aspect"]:
            aspects.setdefault(r["aspect"], []).append(w)
        elif r["role"] == "positive":
            pos.append(w)
        elif r["role"] == "negative":
            neg.append(w)
        elif r["role"] == "negator":
            nots.append(w)
    return Lexicon({a: tuple(sorted(ws)) for a, ws in aspects.items()},
                   tuple(sorted(pos)), tuple(sorted(neg)), tuple(sorted(nots)))


def _in(word: Column, words: Sequence[str]) -> Column:
    if not words:
        return F.lit(False)
    return word.isin(list(words))


def clauses(note: Column) -> Column:
    """array<array<string>>: the words of each clause of a note."""
    tokens = F.regexp_extract_all(F.lower(note), F.lit(r"(\p{L}+|[.;,!?])"), 1)
    marked = F.transform(
        tokens, lambda t: F.when(t.isin(".", ";", ",", "!", "?", "but"), F.lit(_BREAK)).otherwise(t))
    parts = F.split(F.array_join(marked, " "), r"\|")
    return F.transform(parts, lambda p: F.filter(F.split(F.trim(p), " "), lambda w: w != ""))


def clause_scores(note: Column, lex: Lexicon) -> Column:
    """array<struct<words, score>>: each clause with its signed score."""
    def score(c: Column) -> Column:
        raw = (F.size(F.filter(c, lambda w: _in(w, lex.positive)))
               - F.size(F.filter(c, lambda w: _in(w, lex.negative))))
        negated = F.exists(c, lambda w: _in(w, lex.negators))
        return F.when(negated, -raw).otherwise(raw)
    return F.transform(clauses(note), lambda c: F.struct(c.alias("words"), score(c).alias("score")))


def label_from_scores(scores: Column) -> Column:
    return (F.when(F.size(scores) == 0, F.lit("unknown"))
            .when(~F.exists(scores, lambda s: s != 0), F.lit("neutral"))
            .when(~F.exists(scores, lambda s: s < 0), F.lit("positive"))
            .when(~F.exists(scores, lambda s: s > 0), F.lit("negative"))
            .otherwise(F.lit("mixed")))


def aspect_scores(scored: Column, aspect: str, lex: Lexicon) -> Column:
    """array<int>: scores of the clauses that mention one of the aspect's
    keywords, from the output of ``clause_scores``."""
    keywords = lex.aspects.get(aspect, ())
    mine = F.filter(scored, lambda c: F.exists(c["words"], lambda w: _in(w, keywords)))
    return F.transform(mine, lambda c: c["score"])


def with_aspect_labels(df: DataFrame, note: Column | str, aspects: Sequence[str], lex: Lexicon,
                       names: Sequence[str] | None = None) -> DataFrame:
    """Append one label column per aspect for the text ``note``.

    The clause split and scores are computed once per row in their own
    projection; each aspect then filters that array, so the text is parsed a
    single time however many aspects are labelled. A NULL note gives NULL
    labels.
    """
    note = F.col(note) if isinstance(note, str) else note
    names = list(names or [f"{a}_sentiment" for a in aspects])
    cols = [F.col(c) for c in df.columns]
    scored = df.select(*cols, clause_scores(note, lex).alias("__scored"))
    per_aspect = scored.select(
        *cols, *[aspect_scores(F.col("__scored"), a, lex).alias(f"__s{i}") for i, a in enumerate(aspects)])
    return per_aspect.select(
        *cols, *[F.when(F.col(f"__s{i}").isNotNull(), label_from_scores(F.col(f"__s{i}"))).alias(n)
                 for i, n in enumerate(names)])


def label_long(df: DataFrame, note: Column | str, aspects: Sequence[str], lex: Lexicon) -> DataFrame:
    """One row per input row and aspect: the input columns, ``aspect`` and
    ``sentiment``."""
    names = [f"__label_{i}" for i in range(len(aspects))]
    wide = with_aspect_labels(df, note, aspects, lex, names)
    pairs = F.array(*[F.struct(F.lit(a).alias("aspect"), F.col(n).alias("sentiment"))
                      for a, n in zip(aspects, names)])
    return wide.select(*df.columns, F.inline(pairs))
