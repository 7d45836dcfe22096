"""Token ids against the tokenizers library, packing and token files as exact round trips."""

from __future__ import annotations

import os
import random
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, texts
from wavelake.llm.packing import pack_documents, plan_slots, sequences
from wavelake.llm.token_files import TokenFile, build_file, file_starts, read_token_files, write_token_files
from wavelake.llm.word_pieces import WordPieces, read_word_pieces, token_ids, token_text

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_ids_and_text_are_the_librarys(spark, library):
    odd = ["a<|endoftext|>B <|startoftext|>", "I'LL don't", "ΑΣ İ é é", "a" * 500 + "b", "\x1c\x85\xa0x"]
    docs = documents(spark).select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    )
    pieces = read_word_pieces(spark, PATH)
    ids = docs.select("doc_id", token_ids("text", pieces).alias("ids"))
    found = {r["doc_id"]: (r["ids"], r["text"]) for r in ids.withColumn("text", token_text("ids", pieces)).collect()}
    for i, text in [*enumerate(texts()), *((100 + i, t) for i, t in enumerate(odd))]:
        wanted = library.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (wanted, library.decode(wanted, skip_special_tokens=False)), repr(text)[:60]


def test_every_character_is_read_as_the_library_does(library):
    """Alone, after a letter and doubled; then marks in any order, and contractions next to signs."""
    pick = random.Random(1)
    every = [chr(c) for c in [*range(0xD800), *range(0xE000, 0x32400)]]
    marks = [c for c in every if unicodedata.category(c) in ("Mn", "Cn")]
    signs = ["'", "s", "t", "re", "ll", "ve", "d", "m", " ", "1", "!", "é", "\n", "<|endoftext|>", "\xa0", "R"]
    given = ["".join(f"x{c}y {c}{c} {c}'s " for c in every[i : i + 50]) for i in range(0, len(every), 50)]
    given += ["".join(pick.choice([*marks, "a", "é", " "]) for _ in range(60)) for _ in range(3000)]
    given += ["".join(pick.choice(signs) for _ in range(10)) for _ in range(3000)]
    with open(PATH, encoding="utf-8") as file:
        offsets, ids = WordPieces(file.read()).encode(pa.array(given))
    wanted = library.encode_batch(given, add_special_tokens=False)
    for i, text in enumerate(given):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == wanted[i].ids, ascii(text)


def test_plan_fills_sequences_without_overlap():
    histogram = {4096: 3, 4000: 10, 2048: 7, 96: 9, 1: 40}
    used: dict[int, list[tuple[int, int]]] = {}
    placed = dict.fromkeys(histogram, 0)
    for s in plan_slots(histogram, 4096):
        for rank in range(s.first_rank, s.last_rank + 1):
            k = rank - s.first_rank
            used.setdefault(s.first_sequence + k // s.each, []).append((s.first_offset + k % s.each * s.length, s.length))
            placed[s.length] += 1
    assert placed == histogram
    for parts in used.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(used) == 3 + 10 + 4


def test_packed_sequences_hold_every_token_once(spark, library):
    docs = documents(spark)
    packed = pack_documents(docs, read_word_pieces(spark, PATH), end_id=1, capacity=512, keep_ids=True).cache()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts())}
    content = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in sequences(packed).collect()}
    seen = {i: 0 for i in ids}
    for r in packed.collect():
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert content[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]].tolist() == part
        assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        seen[r["doc_id"]] += len(part)
    assert seen == {i: len(v) for i, v in ids.items()}
    assert sum(map(len, content.values())) == sum(seen.values())
    assert pack_documents(docs.limit(0), read_word_pieces(spark, PATH)).count() == 0


def test_any_token_of_a_file_is_addressed_directly():
    ids = np.random.default_rng(1).choice([0, 5, 255, 256, 49407, 70000, 2**31], 5000).astype(np.uint32)
    file = TokenFile(build_file(np.array([4, 9]), np.array([1000, 5000]), ids))
    assert [file[i] for i in range(0, 5000, 7)] == ids[::7].tolist()
    assert file.read(513, 4099).tolist() == ids[513:4099].tolist()
    assert file.ends.tolist() == [1000, 5000]
    with pytest.raises(IndexError):
        file[5000]


def test_token_files_read_back_in_order(spark, library, scratch):
    path = f"{scratch}/files"
    write_token_files(documents(spark), path, read_word_pieces(spark, PATH), end_id=2)
    starts = {(r["part"], r["number"]): r["first"] for r in file_starts(spark, path).collect()}
    found = {r["doc_id"]: r for r in read_token_files(spark, path).collect()}
    at = 0
    for i, text in enumerate(texts()):
        wanted = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        row = found[i]
        assert np.frombuffer(row["ids"], "<u4").tolist() == wanted
        assert starts[row["part"], row["number"]] + row["start"] == at
        at += len(wanted)
