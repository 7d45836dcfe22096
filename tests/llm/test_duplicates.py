"""Near-duplicate groups, repeated strings and version likeness against brute force."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.rows import documents, texts
from wavelake.llm import repeats
from wavelake.llm.jobs import BATCH_ROWS, TEXTS_AT_ONCE, repeated_text
from wavelake.llm.simhash import fingerprint_of, keep_one_of_each, near_duplicates
from wavelake.llm.versions import compare_with_edits


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_components_match_all_pairs(spark):
    prints = [plain_fingerprint(t) for t in texts()]
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: group.index(g) for g in group}
    found = {r["doc_id"]: (r["fp"] % 2**64, r["component_id"]) for r in near_duplicates(documents(spark)).collect()}
    assert found == {i: (prints[i], smallest[group[i]]) for i in range(len(prints))}


def test_one_of_each_group_stays_with_its_columns(spark):
    docs = documents(spark)
    kept = keep_one_of_each(docs.unionByName(docs))
    assert kept.columns == docs.columns
    wanted = {r["component_id"] for r in near_duplicates(docs).collect()}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(wanted)
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_one_of_each_group_stays_where_ids_repeat_or_are_missing(spark):
    one, other, third = texts()[-3:]
    rows = [(1, one), (1, other), (2, other), (None, third), (None, third), (None, one), (3, None), (None, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (1, other), (None, third), (3, None)], key=str)


@pytest.mark.parametrize("operator", [keep_one_of_each, repeats.remove_repeated_text])
def test_columns_named_like_working_columns_come_back(spark, operator):
    names = ["doc_id", "text", "row", "_row", "_doc", "_copy", "_cut", "fp", "kept", "removed", "label"]
    docs = spark.createDataFrame([(i, t, *range(9)) for i, t in enumerate(["one", "two words", None])], names)
    assert sorted(map(tuple, operator(docs).collect())) == sorted(map(tuple, docs.collect()))


def test_empty_text_has_fingerprint_zero():
    assert fingerprint_of(b" \n", 3) == 0


@pytest.mark.parametrize("most", [repeats.MOST, 1])
def test_repeated_strings_match_a_count_of_all_strings(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST", most)  # 1: every shared anchor is cut again
    data = [(t or "").encode() for t in texts()]
    count = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    wanted = {}
    for k, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 399):
            if count[d[i : i + 400]] > 1:
                gone[i : i + 400] = True
        wanted[k] = bytes(np.frombuffer(d, np.uint8)[~gone])
    docs = documents(spark)
    for operator in (repeats.remove_repeats, repeats.remove_repeats_and_passages):
        found = operator(docs)
        assert {r["row"]["doc_id"]: bytes(r["kept"]) for r in found.collect()} == wanted
        assert operator(docs.limit(0)).count() == 0


def test_repeated_text_passes_few_texts_at_once(spark, scratch):
    documents(spark).write.parquet(f"{scratch}/documents.parquet")
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, "10000")
    try:
        assert repeated_text(spark, scratch).count() == len(texts())
        assert int(spark.conf.get(BATCH_ROWS)) == TEXTS_AT_ONCE
    finally:
        spark.conf.set(BATCH_ROWS, before)


def test_repeated_text_leaves_out_passages_shorter_than_the_strings(spark, scratch):
    """All words are made up."""
    words = lambda c, n: " ".join(f"{c}{i:04}" for i in range(n))
    short, long, own = words("s", 55), words("l", 90), [words(c, 70) for c in "abcde"]
    given = [f"{own[0]}|{short}", f"{own[1]}-{short}", f"{own[2]}|{long}", f"{own[3]}-{long}", own[4], None, short, short]
    rows = [(min(i, 6), t) for i, t in enumerate(given)]  # the last two rows are equal
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = sorted(repeated_text(spark, scratch).collect(), key=lambda r: r.doc_id)
    assert 200 < len(short) < repeats.LENGTH < len(long)
    assert [r.text for r in found] == [f"{own[0]}|", f"{own[1]}-", f"{own[2]}|", f"{own[3]}-", own[4], None, "", ""]
    assert [r.n_removed for r in found] == [0, 0, len(long), len(long), 0, 0, 0, 0]
    kept = [*given[:2], f"{own[2]}|", f"{own[3]}-", own[4], "", short, short]
    assert [r.kept_text for r in found] == kept
    assert [r.kept_sha256 for r in found] == [hashlib.sha256(t.encode()).hexdigest() for t in kept]


def test_stretches_are_lined_up_in_little_more_than_their_own_memory():
    data, columns = [bytes([i % 251]) * (400 + i % 100) for i in range(2000)], np.arange(2000) % 100
    tracemalloc.start()
    symbols = repeats.lined_up(data, columns, 600)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * symbols.nbytes
    pad = bytes([repeats.PADDING])
    assert all(row.tobytes() == (pad * c + d).ljust(600, pad) for row, c, d in zip(symbols, columns, data))


def test_passages_count_by_words_or_bytes(spark):
    """51 short words are a passage, 20 long ones are none; all words are made up."""
    passage = " ".join(f"p{i:04}" for i in range(51))
    line = " ".join(f"line{i:08}" for i in range(20))
    own = [" ".join(f"{c}{i:05}" for i in range(60)) for c in "abcd"]
    given = [f"{own[0]}|{passage}|{own[1]}", f"{passage}|{own[2]}", f"{own[3]}|{line}", f"{line}|{own[0][::-1]}"]
    cut = repeats.remove_repeated_text(spark.createDataFrame(list(enumerate(given)), "doc_id long, text string"))
    kept = {r.doc_id: r.text for r in cut.collect()}
    assert len(passage) < repeats.LENGTH
    # The first text's passage has the bar after it in common with the second's.
    assert kept == {0: f"{own[0]}|{own[1]}", 1: own[2], 2: given[2], 3: given[3]}


def test_text_without_repeats_keeps_whole_characters(spark):
    # The two first letters share their last byte, so the repeated string begins within them.
    half = "é" * 150 + "abc" * 60
    rows = [(1, "é" + half + "q" * 10, 0), (2, "©" + half + "z" * 10, 0), (3, None, 0)]
    cut = repeats.remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string, n_chars long"))
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in cut.collect()}
    assert found == {1: ("q" * 10, 10), 2: ("z" * 10, 10), 3: (None, None)}


def sentence_parts(sentence: str) -> list[str]:
    parts = [[]]
    for i, word in enumerate(sentence.split(" ")):
        parts[-1].append(word)
        if i == 16 or i > 16 and (i % 64 == 0 or xxhash.xxh64_intdigest(word.encode(), 42) % 8 == 0):
            parts.append([])
    return [" ".join(p) for p in parts]


def test_an_edit_leaves_parts_of_a_single_sentence(spark):
    words = [f"word{i}" for i in range(400)]
    rows = [(1, " ".join(words[:200])), (2, " ".join(words[200:])), (3, "same " * 300), (4, "Eaea " * 36)]
    found = {r["doc_id"]: r for r in compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(r["near_edited"] > 0 for r in found.values())
    assert found[1]["near_next"] == 0


def test_versions_match_paragraph_sets(spark):
    parts = lambda t: {p for s in re.split(r"(?<=[.!?])\s+|\n", t, flags=re.A) for p in sentence_parts(s) if p}
    alike = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    given = [t or "" for t in texts()]
    found = {r["doc_id"]: r for r in compare_with_edits(documents(spark)).collect()}
    assert len(found) == len(given)
    for i, text in enumerate(given):
        following, half = given[(i + 1) % len(given)], len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[i]["n_chars"] == len(text)
        assert found[i]["near_edited"] == pytest.approx(alike(parts(text), parts(edited)))
        assert found[i]["near_next"] == pytest.approx(alike(parts(text), parts(following)))
    assert found[10]["fingerprint"] == found[11]["fingerprint"]  # equal texts


def test_versions_of_documents_without_an_id(spark):
    rows = [(7, "Seven. Shared."), (None, "None. Shared."), (None, "Also none."), (3, "Three.")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["n_chars"], round(r["near_next"], 3)) for r in compare_with_edits(frame).collect())
    # In order: "Also none.", "None. Shared.", 3, 7, and again the first.
    assert found == [(0, 10, 0.0), (0, 13, 0.0), (3, 6, 0.0), (7, 14, 0.0)]
    frame = frame.filter("doc_id IS NULL OR doc_id = 7").filter("text <> 'Also none.'")
    assert [round(r["near_next"], 3) for r in compare_with_edits(frame).collect()] == [0.333, 0.333]
    assert compare_with_edits(frame.filter("doc_id IS NULL")).count() == 1
