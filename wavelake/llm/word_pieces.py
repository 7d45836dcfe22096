"""Byte-pair encoding with word ends, and back, for whole texts.

Texts are normalised (NFC, lower case) and cut into words a few MB at a
time, by one NumPy operation after another over all their characters. Each
distinct word is encoded once and then known, by its *rank array*: the
word's parts and the merge rank of each adjacent pair lie in contiguous
arrays; the smallest rank is found by a scan, the boundary between its two
parts is deleted, and only the ranks of the two neighbouring pairs are
looked up again. Words of equal length share one two-dimensional array, so a
scan or a deletion is one NumPy operation for thousands of words.

Which characters are letters or numbers comes from the tokenizers library,
as do normal forms of the few that Python's Unicode tables treat otherwise.

The tokenizer file (a ``tokenizers`` JSON file whose model is BPE with an
end-of-word suffix) is read where the job is defined and broadcast; its
size does not depend on the corpus.

A null text encodes to no ids, as an empty one does. Texts may be of any
length: long ones are taken in slices of a batch, and a word longer than
``LONG_WORD`` bytes is merged by rank over all its places at once, which
gives the same parts in time that doesn't grow with the square of its length.
"""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

NO_MERGE = np.int32(2**31 - 1)
LONG_WORD = 64
SLICE_BYTES = 2_000_000
KNOWN_WORDS = 300_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


# Classes of characters: a word is a run of letters, one number, a run of others, or a special token.
SPACE, LETTER, NUMBER, OTHER, SPECIAL = range(5)
CONTRACTIONS = ["'s", "'t", "'m", "'d", "'re", "'ve", "'ll"]
# Planes above are private or unassigned; half a surrogate pair is in no valid text and stands for a special token.
ASSIGNED, FIRST_SURROGATE = 0x40000, 0xD800


def normal(text: str) -> str:
    """NFC in lower case, letter by letter, so a final sigma has no form of its own."""
    return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def normal_by_library(text: str) -> str:
    """The same by the tokenizers library, whose Unicode tables are of another version."""
    return normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str(text)


def character_classes() -> np.ndarray:
    """The class of every character, from the library's own properties."""
    every = "".join(map(chr, [*range(FIRST_SURROGATE), *range(0xE000, ASSIGNED)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for name, code in ((r"\s", SPACE), (r"\p{L}", LETTER), (r"\p{N}", NUMBER)):
        others = pre_tokenizers.Split(Regex(name), "removed").pre_tokenize_str(every)
        inside = np.ones(len(every), bool)
        for _, (start, end) in others:
            inside[start:end] = False
        points = np.flatnonzero(inside)
        classes[np.where(points < FIRST_SURROGATE, points, points + 0x800)] = code
    classes[FIRST_SURROGATE:0xE000] = SPECIAL
    return classes


def differing_characters() -> list[str]:
    """Characters that Python and the library lower or compose differently, alone or before another mark."""
    every = [chr(c) for c in [*range(1, FIRST_SURROGATE), *range(0xE000, ASSIGNED)] if not chr(c).isspace()]
    found = {"\uffff"}  # a noncharacter, so that the list is never empty
    for before, after in (("", ""), ("\u0315", "\u0334")):
        text = "\n".join(f"a{before}{c}{after}" for c in every)
        pairs = zip(every, normal(text).split("\n"), normal_by_library(text).split("\n"), strict=True)
        found |= {c for c, here, there in pairs if here != there}
    return sorted(found)


def slices(sizes: np.ndarray) -> list[tuple[int, int]]:
    """Row ranges that cover a batch, each of about SLICE_BYTES or one row."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    return [(int(i), int(j)) for i, j in zip([0, *cuts], [*cuts, len(sizes)]) if i < j]


class WordPieces:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, content: str):
        file = json.loads(content)
        vocab, suffix = file["model"]["vocab"], file["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.classes, differing = character_classes(), differing_characters()
        self.differing = re.compile("[" + "".join(map(re.escape, differing)) + "]")
        self.differs = np.zeros(len(self.classes), bool)
        self.differs[[ord(c) for c in differing]] = True
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int32)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in file["model"]["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            tokens[i] = token
        self.tokens = tokens
        self.known: dict[bytes, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, or NO_MERGE."""
        wanted = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_MERGE)

    def merge_equal(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of one common length, as little-endian 32-bit integers."""
        raw = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
        parts = self.inner[raw]
        parts[:, -1] = self.last[raw[:, -1]]
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        row, out = np.arange(len(words)), [b""] * len(words)
        while len(row):
            n = parts.shape[1]
            best = ranks.argmin(1) if n > 1 else np.zeros(len(row), np.int64)
            done = ranks[np.arange(len(row)), best] == NO_MERGE if n > 1 else np.ones(len(row), bool)
            if done.any():
                flat = parts[done].astype("<i4").tobytes()
                for k, i in enumerate(row[done]):
                    out[i] = flat[4 * n * k : 4 * n * (k + 1)]
                row, parts, ranks, best = row[~done], parts[~done], ranks[~done], best[~done]
                if not len(row):
                    break
            every = np.arange(len(row))
            parts[every, best] = self.merged[ranks[every, best]]
            keep = np.ones(parts.shape, bool)
            keep[every, best + 1] = False
            parts = parts[keep].reshape(len(row), n - 1)
            keep = np.ones(ranks.shape, bool)
            keep[every, best] = False
            ranks = ranks[keep].reshape(len(row), n - 2)
            left, right = np.flatnonzero(best > 0), np.flatnonzero(best < n - 2)
            ranks[left, best[left] - 1] = self.rank(parts[left, best[left] - 1], parts[left, best[left]])
            ranks[right, best[right]] = self.rank(parts[right, best[right]], parts[right, best[right] + 1])
        return out

    def merge_long(self, word: bytes) -> bytes:
        """Ids of one long word: the smallest rank is merged at all its places in one pass."""
        raw = np.frombuffer(word, np.uint8)
        parts = self.inner[raw]
        parts[-1] = self.last[raw[-1]]
        while len(parts) > 1:
            ranks = self.rank(parts[:-1], parts[1:])
            least = ranks.min()
            if least == NO_MERGE:
                break
            at = np.flatnonzero(ranks == least)
            # Of overlapping pairs (a run of one part), every second counts, from the left.
            starts = np.concatenate([[True], np.diff(at) > 1])
            run = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            parts[at] = self.merged[least]
            parts = np.delete(parts, at + 1)
        return parts.astype("<i4").tobytes()

    def normal(self, text: str, plain: bool) -> str:
        """A text as the words are cut from it; a special token becomes one surrogate.

        ``plain`` says that Python and the library treat all its characters alike.
        """
        if self.special_pattern and "<" in text and self.special_pattern.search(text):
            order = list(self.special)
            pieces = self.special_pattern.split(text)
            return "".join(chr(FIRST_SURROGATE + order.index(p)) if p in self.special else self.normal(p, plain) for p in pieces)
        return normal(text) if plain or not self.differing.search(text) else normal_by_library(text)

    def words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts as UTF-8, and how many come before the end of each text."""
        lengths = np.array([len(t) for t in texts]) + 1
        points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
        kind = self.classes[points]
        first = np.ones(len(points), bool)
        first[1:] = kind[1:] != kind[:-1]
        first |= (kind == NUMBER) | (kind == SPECIAL)
        # An apostrophe that doesn't follow another sign may begin a contraction.
        quotes = np.flatnonzero(points == ord("'"))
        quotes = quotes[(quotes == 0) | (kind[quotes - 1] != OTHER)]
        for ending in CONTRACTIONS:
            at = quotes[quotes + len(ending) < len(points)]
            for i, letter in enumerate(ending[1:], 1):
                at = at[points[at + i] == ord(letter)]
            first[at + 1], first[at + len(ending)] = False, True
        seen = kind != SPACE
        visible, first = points[seen], first & seen
        sizes = 1 + (visible >= 0x80).astype(np.int32) + (visible >= 0x800) + (visible >= 0x10000)
        offsets = np.concatenate([[0], np.cumsum(sizes)])[np.append(np.flatnonzero(first[seen]), len(visible))]
        data = visible.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
        words = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
        )
        return words, np.cumsum(first)[np.cumsum(lengths) - 1]

    def learn(self, words: list[bytes]) -> None:
        """Adds the words' ids to the known ones."""
        by_length: dict[int, list[bytes]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        for length, equal in by_length.items():
            found = self.merge_equal(equal) if length <= LONG_WORD else map(self.merge_long, equal)
            self.known.update(zip(equal, found, strict=True))

    def encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
        """Byte offsets of each text's ids, and all ids, of a few MB of texts."""
        given = texts.to_pylist()
        points = np.frombuffer("".join(given).encode("utf-32-le"), "<u4")
        plain = not self.differs[points].any()
        words, ends = self.words([self.normal(t, plain) for t in given])
        words = words.dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) + len(distinct) > KNOWN_WORDS:
            self.known = {w: self.known[w] for w in distinct if w in self.known}
        for i, token in enumerate(self.special.values()):
            self.known[chr(FIRST_SURROGATE + i).encode("utf-8", "surrogatepass")] = token.to_bytes(4, "little")
        self.learn([w for w in distinct if w not in self.known])
        values = pa.array([self.known[w] for w in distinct], pa.large_binary()).take(words.indices)
        places = np.frombuffer(values.buffers()[1], np.int64)[: len(values) + 1]
        return places[np.concatenate([[0], ends])], values.buffers()[2] or pa.py_buffer(b"")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Offsets of each text's ids, and all ids; nulls count as empty texts."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets, ids, total = [np.zeros(1, np.int64)], [], 0
        for i, j in slices(pc.binary_length(texts).to_numpy()):
            ends, data = self.encode_slice(texts.slice(i, j - i))
            found = np.frombuffer(data, "<u4", count=int(ends[-1]) // 4)
            offsets.append(ends[1:] // 4 + total)
            ids.append(found)
            total += len(found)
        # Arrow would keep the slices' memory for itself.
        pa.default_memory_pool().release_unused()
        return np.concatenate(offsets), np.concatenate([np.zeros(0, "<u4"), *ids])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The token texts of each list of ids, joined by single spaces."""
        tokens, out = pa.array(self.tokens), [pa.array([], pa.string())]
        for i, j in slices(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()):
            part = ids.slice(i, j - i)
            lengths = pc.fill_null(pc.list_value_length(part), 0).to_numpy()
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            out.append(pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(part.flatten())), " "))
        return pa.concat_arrays(out)


def read_word_pieces(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file at ``path`` on the machine that defines the job, broadcast."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(WordPieces(file.read()))


def token_ids(text: Column | str, pieces: Broadcast) -> Column:
    """The ids of a text as ``array<int>``."""

    def ids_of(texts: pa.Array) -> pa.Array:
        offsets, ids = pieces.value.encode(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    return F.arrow_udf(ids_of, "array<int>")(text)


def token_ids_and_text(text: Column | str, pieces: Broadcast) -> Column:
    """A struct of a text's ``ids`` and the text that they decode to, made in one pass."""

    def both_of(texts: pa.Array) -> pa.Array:
        offsets, ids = pieces.value.encode(texts)
        lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))
        return pa.StructArray.from_arrays([lists, pieces.value.decode(lists)], names=["ids", "decoded"])

    return F.arrow_udf(both_of, "ids array<int>, decoded string")(text)


def packed_token_ids(text: Column | str, pieces: Broadcast) -> Column:
    """The ids of a text as ``binary``: little-endian unsigned 32-bit integers."""

    def ids_of(texts: pa.Array) -> pa.Array:
        offsets, ids = pieces.value.encode(texts)
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids)]
        )

    return F.arrow_udf(ids_of, "binary")(text)


def token_text(ids: Column | str, pieces: Broadcast) -> Column:
    """The text that ids (``array<int>``) decode to, special tokens included."""

    def text_of(lists: pa.Array) -> pa.Array:
        return pieces.value.decode(lists).cast(pa.string())

    return F.arrow_udf(text_of, "string")(ids)
