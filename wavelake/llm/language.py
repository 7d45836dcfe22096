"""Language identification by word, with spans in mixed-language texts.

A word's letters fall in a script's code-point range, which narrows the
languages it can belong to. Its score for each of these is the sum of
log-likelihoods of its letter triples, boundaries included. A Viterbi
pass over the words, with a penalty for every switch of language, labels
spans; a text's language is the one whose spans hold the most letters.

The model is one table of hashed letter triples, counted with Spark over
a sample of labelled documents. Its size depends on TRIPLES and the number
of languages alone.
"""

from __future__ import annotations

import bisect
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRIPLES = 1 << 16
SWITCH = 15.0
UNLIKELY = -1000.0
UNKNOWN = "und"
SLICE_ROWS = 500
FIT_ROWS = 200  # texts counted together when a model is learned

# First code points of stretches of scripts; letters before the first are Latin.
SCRIPTS = [
    (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B00, "oriya"),
    (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"), (0x0D80, "sinhala"),
    (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "burmese"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1380, "other"), (0x1780, "khmer"), (0x1800, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3130, "hangul"),
    (0x31F0, "kana"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x32000, "other"),
]
SCRIPT_NAMES = sorted({"latin", *(name for _, name in SCRIPTS)})
SCRIPT_STARTS = np.array([0, *(start for start, _ in SCRIPTS)])
SCRIPT_IDS = np.array([SCRIPT_NAMES.index("latin"), *(SCRIPT_NAMES.index(name) for _, name in SCRIPTS)])


def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def letters_and_triples(words: pa.Array, is_letter: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts of the words in one array of code points, with each code point's
    letter flag, hashed triple of letters that ends there (or -1), and script."""
    padded = pc.binary_join_element_wise(pc.utf8_lower(words), "", " ")
    starts = np.concatenate([[0], np.cumsum(pc.utf8_length(padded).to_numpy())]).astype(np.int64)
    points = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), np.uint32)
    letter = is_letter[points]
    points = np.where(letter, points, 32).astype(np.int64)
    before = np.concatenate([[32], points[:-1]])
    twice = np.concatenate([[32, 32], points[:-2]])[: len(points)]
    hashed = (twice * 1_000_003 + before * 8_191 + points) * 0x9E3779B1 >> 13 & (TRIPLES - 1)
    triples = np.where(before != 32, hashed, -1)
    script = SCRIPT_IDS[np.searchsorted(SCRIPT_STARTS, points, side="right") - 1]
    return starts, letter, triples, script


class LanguageModel:
    """Scores of letter triples by language, and the scripts each language is written in."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: np.ndarray):
        """``counts``: triples by language; ``scripts``: letters by script and language."""
        self.languages = languages
        smooth = counts + 0.5
        self.scores = np.log(smooth / smooth.sum(0)).astype(np.float32)
        share = scripts / np.maximum(scripts.sum(0), 1)
        allowed = share >= 0.001
        # A script that no language uses rules none out.
        self.barred = np.where(allowed | ~allowed.any(1, keepdims=True), 0, UNLIKELY).astype(np.float32)
        self.is_letter = letter_table()

    def score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each word by language, and its number of letters."""
        starts, letter, triples, script = letters_and_triples(words, self.is_letter)
        each = np.where((triples >= 0)[:, None], self.scores[triples], 0)
        scores = np.add.reduceat(each, starts[:-1], axis=0)
        letters = np.add.reduceat(letter.astype(np.int64), starts[:-1])
        # The script of a word's first letter narrows its languages.
        first = np.minimum.reduceat(np.where(letter, np.arange(len(letter)), len(letter)), starts[:-1])
        has = letters > 0
        scores[has] += self.barred[script[first[has]]]
        scores[~has] = 0
        return scores, letters

    def label(self, scores: np.ndarray) -> np.ndarray:
        """The best path's language for each word."""
        best = int(scores.sum(0).argmax())
        gains = np.cumsum(scores - scores[:, best : best + 1], axis=0, dtype=np.float64)
        low = np.minimum.accumulate(np.vstack([np.zeros((1, gains.shape[1])), gains[:-1]]), axis=0)
        if (gains - low).max() <= SWITCH / 2:
            # No stretch gains enough in another language to pay for its switches.
            return np.full(len(scores), best)
        value, back = scores[0].tolist(), []
        for row in scores[1:].tolist():
            top = max(value)
            source, change = value.index(top), top - SWITCH
            back.append([source if change > v else k for k, v in enumerate(value)])
            value = [s + (change if change > v else v) for s, v in zip(row, value)]
        path = [value.index(max(value))]
        for step in reversed(back):
            path.append(step[path[-1]])
        return np.array(path[::-1])

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """Stretches of one language in a text: start and end in characters, and the language."""
        words = text.split(" ")
        scores, letters = self.score_words(pa.array(words, pa.string()))
        if not self.languages or not letters.any():
            return []
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        path = self.label(scores)
        cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(words)]
        return [
            (int(ends[i - 1]) + 1 if i else 0, int(ends[j - 1]), self.languages[path[i]])
            for i, j in zip(cuts, cuts[1:])
        ]

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """Language of each text, and the share of its letters in spans of it."""
        words = pc.split_pattern(pc.fill_null(texts, ""), " ")
        flat = words.flatten().dictionary_encode()
        names, shares = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if not self.languages or not len(flat.dictionary):
            return names, shares
        scores, letters = self.score_words(flat.dictionary)
        at, offsets = flat.indices.to_numpy(), words.offsets.to_numpy()
        for i in range(len(texts)):
            own = at[offsets[i] : offsets[i + 1]]
            own = own[letters[own] > 0]
            if len(own):
                held = np.bincount(self.label(scores[own]), letters[own], len(self.languages))
                names[i], shares[i] = self.languages[int(held.argmax())], float(held.max() / held.sum())
        return names, shares


def fit_languages(labelled: DataFrame, max_documents: int = 20_000) -> Broadcast:
    """A model of the languages in ``lang``, learned from ``text``.

    Uses about ``max_documents`` of the labelled rows, picked by a hash of
    the text, or all if there are fewer; copies of a text count once or not
    at all. Rows with a null text or language are left out. Without any
    labelled row the model knows no language.
    """
    spark = labelled.sparkSession
    rows = labelled.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    total = rows.count()
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(max(total, 1))) < max_documents)
    languages = [r[0] for r in rows.select("lang").distinct().orderBy("lang").collect()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_letter = letter_table()
        for batch in (b.slice(i, FIT_ROWS) for b in batches for i in range(0, len(b), FIT_ROWS)):
            owner = np.array([bisect.bisect_left(languages, x) for x in batch.column(1).to_pylist()], np.int64)
            starts, letter, triples, script = letters_and_triples(batch.column(0), is_letter)
            lang = np.repeat(owner, np.diff(starts))
            for kind, cell in (("triple", triples[triples >= 0] * len(languages) + lang[triples >= 0]),
                               ("script", script[letter] * len(languages) + lang[letter])):
                found, n = np.unique(cell, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([kind] * len(found)), pa.array(found), pa.array(n)], names=["kind", "cell", "n"]
                )

    counted = sample.mapInArrow(count, "kind string, cell long, n long") if languages else None
    counts, scripts = np.zeros(TRIPLES * len(languages)), np.zeros(len(SCRIPT_NAMES) * len(languages))
    if counted is not None:
        # One row for each triple and language at most.
        for kind, cell, n in counted.groupBy("kind", "cell").agg(F.sum("n")).collect():
            (counts if kind == "triple" else scripts)[cell] = n
    model = LanguageModel(languages, counts.reshape(TRIPLES, -1) if languages else np.zeros((TRIPLES, 0)),
                          scripts.reshape(len(SCRIPT_NAMES), -1) if languages else np.zeros((len(SCRIPT_NAMES), 0)))
    return spark.sparkContext.broadcast(model)


def language(text: Column | str, model: Broadcast) -> Column:
    """A struct of ``lang`` and ``share``, the part of the text's letters that is in it.

    A text that is null or has no letter has the language ``und`` and share 0.
    """

    def predict(texts: pa.Array) -> pa.Array:
        names, shares = [], []
        for i in range(0, len(texts), SLICE_ROWS):
            some_names, some_shares = model.value.predict(texts.slice(i, SLICE_ROWS))
            names += some_names
            shares += some_shares
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(shares, pa.float64())],
                                          names=["lang", "share"])

    return F.arrow_udf(predict, "lang string, share double")(text)


def keep_identified(docs: DataFrame, model: Broadcast) -> DataFrame:
    """The rows of ``docs`` whose text has letters, all columns kept; none if the model knows no language."""
    return docs.filter(language("text", model)["lang"] != UNKNOWN)
