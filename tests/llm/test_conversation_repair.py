"""Conversation repair on turns made up for the test, many of them damaged on purpose."""

import random
import re
from hashlib import sha256
from itertools import product

from dockyard.llm.conversation_repair import plan, repair_reports, repaired_turns

SPACE = " \t\n\x0b\x0c\r"


def examined(turns):
    """Each turn with its first fault, in order."""
    out, seen = [], set()
    for role, text in turns:
        ending = text.rstrip(SPACE)[-1:]
        out.append((role, text, "blank" if not ending else "duplicate" if (role, text) in seen
                    else "truncated" if ending not in ".!?" else ""))
        seen.add((role, text))
    return out


def cheapest(turns, inserted=3):
    """(cost, audit, repaired turns), by trying every list of edits with up to ``inserted`` new turns."""
    best = None
    ways = [([("D", 4, None)] if fault in ("blank", "duplicate") else
             [("D", 4, None), ("K", 3 * (fault == "truncated"), (role, text))]
             + [("R", 3 + 3 * (fault == "truncated"), (new, text)) for new in ("user", "assistant")])
            for role, text, fault in examined(turns)]
    new = [[], [("I", 3, ("user", ""))], [("I", 3, ("assistant", ""))],
           [("I", 3, ("user", "")), ("I", 3, ("assistant", ""))], [("I", 3, ("assistant", "")), ("I", 3, ("user", ""))]]
    for gaps in product(new, repeat=len(ways) + 1):
        if sum(map(len, gaps)) <= inserted:
            for chosen in product(*ways):
                edits = gaps[0] + [e for way, gap in zip(chosen, gaps[1:]) for e in (way, *gap)]
                kept = [turn for _, _, turn in edits if turn]
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in kept)):
                    found = (sum(c for _, c, _ in edits), "".join(e for e, _, _ in edits), kept)
                    best = found if best is None else min(best, found, key=lambda f: f[:2])
    return best


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    texts = ["One.", "Two!", "no end", " ", "", "One.\n", "so? "]
    talks = {i: [(rng.choice(["user", "assistant", "assistant", "system", "tool", ""]), rng.choice(texts))
                 for _ in range(rng.randint(1, 4))] for i in range(60)}
    rows = [(i, turn, role, text, "x") for i, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")
    reports = {r.conv_id: r for r in repair_reports(turns).collect()}
    kept = {}
    for r in repaired_turns(turns).orderBy("conv_id", "place").collect():
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    for i, talk in talks.items():
        cost, audit, repaired = cheapest(talk)
        got, faults = reports[i], [fault for _, _, fault in examined(talk)]
        assert (got.cost, got.audit, kept.get(i, [])) == (cost, audit, repaired)
        assert got.repaired_sha256 == sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert got.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))


def turn_by_turn(turns):
    """(cost, audit) of turns given as (role initial, fault), from the last turn to the first."""
    calls = {"": "u", "s": "u", "u": "a", "a": "u"}

    def with_insertions(best):
        for _ in range(3):
            best = {at: min(best[at], (best[calls[at]][0] + 3, "I" + best[calls[at]][1])) for at in best}
        return best

    never = (float("inf"), "")
    best = with_insertions({"": (0, ""), "s": never, "u": never, "a": (0, "")})
    for role, fault in reversed(turns):
        extra, now = 3 * (fault == 1), {}
        for at in best:
            ways = [(4, "D", at)]
            if fault < 2:
                ways.append((3 + extra, "R", calls[at]))
                if role == calls[at] or (role, at) == ("s", ""):
                    ways.append((extra, "K", role))
            now[at] = min((cost + best[to][0], edit + best[to][1]) for cost, edit, to in ways)
        best = with_insertions(now)
    return best[""]


def test_long_runs_are_repaired_like_their_turns():
    rng = random.Random(8)
    for lengths in ([1023], [1024], [2100], [1, 1500, 2], *([rng.randint(1, 9) for _ in range(12)] for _ in range(200))):
        turns = [turn for n in lengths for turn in [(rng.choice("suax"), rng.choice([0, 0, 0, 1, 2, 3]))] * n]
        found = plan(bytes(4 * "suax".index(role) + fault for role, fault in turns))
        assert (found.cost, found.audit) == turn_by_turn(turns)


def test_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, None), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (1, 7, "assistant", "x" * 3_000_000 + "."),
            (2, None, "user", "é?"), (3, 5, "system", "Alone.")]
    got = {r.conv_id: r for r in repair_reports(spark.createDataFrame(rows, schema)).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].audit) == (3, 1, 1, "DKDK")
    assert (got[2].gaps, got[2].audit, got[3].gaps, got[3].audit) == (0, "KI", 0, "D")
    assert repair_reports(spark.createDataFrame([], schema)).count() == 0
