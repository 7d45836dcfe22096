"""Periodic runs against their definition, checked for every period and place."""

from __future__ import annotations

import random
import re

from tests.llm.rows import texts
from wavelake.llm.periodic_runs import BLOCK_BYTES, periodic_runs


def expected(text: str | None) -> tuple[list[tuple], str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs: dict[tuple, int] = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(24, 3 * q):
                    runs.setdefault((start, i + q), q)
                start = i + 1
    dropped = {i for (a, b), q in runs.items() for i in range(a + q, b)}
    found = sorted(((a, b - a, q) for (a, b), q in runs.items()), key=lambda r: (r[0], r[2]))
    return found, " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive() -> list[str]:
    """Words of a small set, with repeated phrases that touch, nest and break off."""
    pick = random.Random(11)
    out = []
    for _ in range(150):
        words: list[str] = []
        for _ in range(pick.randint(1, 5)):
            phrase = [pick.choice("abcdef"[: pick.randint(1, 6)]) for _ in range(pick.randint(1, 14))]
            if pick.random() < 0.3:
                phrase = phrase * pick.randint(2, 9) + ["z"]
            words += (phrase * pick.randint(1, 30))[: pick.randint(5, 200)]
        out.append("".join(w + pick.choice([" ", " ", "\n", "\t ", "\x0b"]) for w in words))
    return out


def test_runs_match_their_definition(spark):
    given = [*texts(), *repetitive(), "x " * 5000, ("one two three\n" * 9), ("one two three  " * 12)]
    rows = [(i, text, 1, "x") for i, text in enumerate(given)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int, kept string").repartition(3)
    got = periodic_runs(docs).collect()
    assert {r.doc_id: ([tuple(x) for x in r.runs], r.kept) for r in got} == {
        i: expected(text) for i, text in enumerate(given)}


def test_very_long_repetition(spark):
    text = "la " * 400_000 + " ".join(map(str, range(1000))) + " so" * 30
    found = periodic_runs(spark.createDataFrame([("a", text)], "doc_id string, text string")).first()
    assert [tuple(r) for r in found.runs] == [(0, 400_000, 1), (401_000, 30, 1)]
    assert periodic_runs(spark.createDataFrame([], "doc_id string, text string")).count() == 0


def test_texts_searched_together_may_all_be_without_runs(spark):
    """The last text is the only one of its block, and its slice does not begin with the batch."""
    given = ["la " * (BLOCK_BYTES // 3), "no word occurs twice", None]
    docs = spark.createDataFrame(list(enumerate(given)), "doc_id int, text string").coalesce(1)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.kept) for r in periodic_runs(docs).collect()}
    assert got == {0: ([(0, BLOCK_BYTES // 3, 1)], "la"), 1: ([], given[1]), 2: ([], "")}
