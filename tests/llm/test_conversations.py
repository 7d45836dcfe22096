"""Conversation repair against a search over all possible edits.

All turns are made up for the test.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from wavelake.llm.conversations import conversation_reports, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, fault string, step long"
COST = {"K": 0, "R": 1, "D": 2, "I": 5}
TEXTS = ["Hello.", "So it goes!", "and then", "", " \n", "Why?\n\n"]


def conversations() -> dict[int, list[tuple]]:
    pick = random.Random(3)
    role = lambda: pick.choice(["user", "user", "assistant", "assistant", "system", "tool", None, ""])
    out = {i: [(t // pick.choice([1, 1, 2]) + t // 3, role(), pick.choice(TEXTS) or None) for t in range(pick.randint(1, 4))]
           for i in range(120)}
    out[200] = [(None, "user", "Hello."), (None, "user", "Hello."), (5, "assistant", "Fine.")]
    return out


def expected(rows: list[tuple]) -> tuple:
    """Counts by their definition, and the best of all edit strings with up to three inserts."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        ends = re.findall(r"[^\x20\x09-\x0D]", text)
        seen = (role, text) in [r[1:] for r in rows[:i]]
        faults.append("blank" if not ends else "duplicate" if seen else "truncated" if ends[-1] not in ".!?" else None)
    best = None
    for n in range(4):
        for edits in itertools.product("KRD", repeat=len(rows)):
            for places in itertools.combinations_with_replacement(range(len(rows) + 1), n):
                steps = [e for i in range(len(rows) + 1) for e in
                         [("I", None)] * places.count(i) + ([(edits[i], i)] if i < len(rows) else [])]
                kept = [(e, i) for e, i in steps if e != "D"]
                if any(e in "KR" and faults[i] in ("blank", "duplicate") for e, i in kept):
                    continue
                cost = sum(COST[e] for e, _ in steps) + sum(5 for e, i in kept if i is not None and faults[i] == "truncated")
                for new in itertools.product(["user", "assistant"], repeat=sum(e in "RI" for e, _ in kept)):
                    roles = iter(new)
                    out = [(rows[i][1] if e == "K" else next(roles), "" if i is None else rows[i][2]) for e, i in kept]
                    if all(r for r, _ in out) and re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out)):
                        text = "\n".join(f"{r}:{x}" for r, x in out)
                        best = min(filter(None, [best, (cost, "".join(e for e, _ in steps), text)]))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, *best[:2],
            hashlib.sha256(best[2].encode()).hexdigest())


def frame(spark, given):
    return spark.createDataFrame([(i, *row, "x", 1) for i, rows in given.items() for row in rows], SCHEMA)


def test_repairs_are_the_cheapest(spark):
    given = conversations()
    got = {r[0]: tuple(r[1:]) for r in conversation_reports(frame(spark, given)).collect()}
    assert got == {i: expected(rows) for i, rows in given.items()}


def test_edits_give_the_reported_text(spark):
    given = {**conversations(), 300: [(t, "user" if t % 7 else "assistant", f"Turn {t}.") for t in range(3000)]}
    rows = frame(spark, given)
    reports = {r.conv_id: r for r in conversation_reports(rows).collect()}
    edits: dict[int, list] = {i: [] for i in given}
    for r in repair_conversations(rows).orderBy("conv_id", "step").collect():
        edits[r.conv_id].append(r)
    for i, steps in edits.items():
        text = "\n".join(f"{e.role}:{e.text}" for e in steps if e.edit != "D")
        assert hashlib.sha256(text.encode()).hexdigest() == reports[i].repaired_sha256
        assert "".join(e.edit for e in steps) == reports[i].audit


def test_no_rows_and_ids_of_text(spark):
    assert conversation_reports(spark.createDataFrame([], SCHEMA)).count() == 0
    named = spark.createDataFrame([("a", 0, "user", "Hi.")], "conv_id string, turn int, role string, text string")
    assert conversation_reports(named).first().audit == "D"
