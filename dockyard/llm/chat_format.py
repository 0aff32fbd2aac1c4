"""One chat template for conversation records of different layouts.

A record's nested field paths, hashed, name its layout; a declarative mapping
per layout tells where the turns are. Turns become marked text in which
control strings are escaped, with the spans that a model should learn from.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns: single fields in order, or a list."""
    #: (field, role) of texts that stand in fields of their own; optional fields may be missing.
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()
    #: List of turns, with the names of its role and text fields.
    turns: tuple[str, str, str] | None = None
    #: Canonical names of roles; others stay as they are.
    roles: tuple[tuple[str, str], ...] = ()


LAYOUTS = [
    Layout(turns=("messages", "role", "content")),
    Layout(turns=("conversations", "from", "value"), roles=(("human", "user"), ("gpt", "assistant"))),
    Layout(fields=(("system", "system"), ("prompt", "user"), ("response", "assistant")), optional=("system",)),
    Layout(fields=(("system", "system"), ("prompt", "user"), ("completion", "assistant")), optional=("system",)),
    Layout(fields=(("instruction", "user"), ("input", "user"), ("output", "assistant")), optional=("input",)),
    Layout(fields=(("question", "user"), ("answer", "assistant"))),
]


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def field_paths(value: object, at: str = "") -> Iterator[str]:
    """Paths of the fields that hold a value; list items share one path."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{at}.{name}" if at else name)
    elif isinstance(value, list):
        if not value:
            yield f"{at}[]"
        for inner in value:
            yield from field_paths(inner, f"{at}[]")
    elif value is not None:
        yield at


def _by_fingerprint(layouts: list[Layout]) -> tuple[dict[str, Layout], set[str]]:
    """Layouts by the fingerprint of each form they take, and all their paths."""
    found: dict[str, Layout] = {}
    known: set[str] = set()
    for layout in layouts:
        if layout.turns:
            name, role, text = layout.turns
            forms = [{f"{name}[].{role}", f"{name}[].{text}"}, {f"{name}[]"}]
        else:
            needed = {f for f, _ in layout.fields} - set(layout.optional)
            forms = [needed | set(extra) for n in range(len(layout.optional) + 1)
                     for extra in combinations(layout.optional, n)]
        for form in forms:
            found[fingerprint(form)] = layout
            known |= form
    return found, known


def canonical_turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """(role, text) of each turn; a missing text is empty."""
    if layout.turns:
        name, role, text = layout.turns
        names = dict(layout.roles)
        return [(names.get(t.get(role), t.get(role) or ""), t.get(text) or "") for t in record[name]]
    return [(role, record.get(field) or "") for field, role in layout.fields
            if field not in layout.optional or record.get(field) is not None]


def escaped(text: str) -> str:
    """``text`` with a backslash more in every ``<|``, ``<\\|`` and so on, so that no marker is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def render(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation, and the code point spans of the texts to learn."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escaped(role)}\n", escaped(text)
        if role == LEARNED_ROLE:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        out += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(out), spans


def format_records(records: DataFrame, layouts: list[Layout] | None = None) -> DataFrame:
    """conv_id, layout, formatted and loss_spans of ``records`` (conv_id, record).

    ``record`` is a JSON object. Fields that no layout names are ignored. A
    record that is null, no JSON object or of an unknown layout keeps its row,
    with its fingerprint and null for the rest. Role names hold no line break.
    """
    by_print, known = _by_fingerprint(layouts or LAYOUTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                try:
                    record = json.loads(text or "null")
                except ValueError:
                    record = None
                if not isinstance(record, dict):
                    rows.append((None, None, None))
                    continue
                name = fingerprint(known.intersection(field_paths(record)))
                layout = by_print.get(name)
                rows.append((name, *(render(canonical_turns(record, layout)) if layout else (None, None))))
            names, formatted, spans = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(formatted, pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conv_id", "layout", "formatted", "loss_spans"])

    id_type = records.schema["conv_id"].dataType.simpleString()
    return records.select("conv_id", "record").mapInArrow(
        run, f"conv_id {id_type}, layout string, formatted string, loss_spans array<struct<start: bigint, end: bigint>>")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as array of (role, text)."""
    marked = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda t: t != "")
    return F.transform(marked, lambda t: F.struct(
        unescaped(F.substring_index(F.substr(t, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescaped(F.substr(t, F.instr(t, F.lit("\n")) + 1)).alias("text")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader of formatted conversations gets back: the number and hash
    of turns, and the length and hash of the text that is learned."""
    turns = read_turns(F.col("formatted"))
    whole = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescaped(
        F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
    return formatted.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "layout")


def conversation_records(turns: DataFrame) -> DataFrame:
    """Rows by turn (conv_id, turn, role, text) as one record per conversation.

    Turns are ordered by number, then role and text; null roles and texts are
    empty. A user's text and its answer alone become a prompt and response,
    anything else a list of messages.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    role = lambda i: F.get("rows", F.lit(i))["role"]
    text = lambda i: F.get("rows", F.lit(i))["content"]
    pair = (F.size("rows") == 2) & (role(0) == "user") & (role(1) == LEARNED_ROLE)
    messages = F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["content"].alias("content")))
    return grouped.select("conv_id", F.when(pair, F.to_json(F.struct(text(0).alias("prompt"), text(1).alias("response"))))
                          .otherwise(F.to_json(F.struct(messages.alias("messages")))).alias("record"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their formatted text."""
    return conversation_digests(format_records(conversation_records(turns)))
