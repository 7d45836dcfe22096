"""Stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period q (words q
apart are the same) that covers at least three periods and 24 words, and
that no neighbouring word extends. Words are separated by white space.

Every word of a run occurs three times or more within it. So a text is first
split at words that occur less often, and each part again at the words that
are rare within the part, until nothing changes. Ordinary prose falls apart
this way, and only parts that may hold a run are scanned, lag by lag.

For lag q the scan compares only neighbouring blocks of q words, at multiples
of q, by hashes from prefix sums. A run covers two such blocks wherever it
lies, so none is missed, and each hit is extended and checked word by word.
A part of n words takes about n log n comparisons, whatever it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

LEAST_WORDS, LEAST_PERIODS = 24, 3
BLOCK_BYTES = 4_000_000  # of text, searched together
PRIME, BASE = 2**31 - 1, 1_000_003
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, kept string"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and where each text's words begin and end in them."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    texts = texts if texts.offset == 0 else pa.concat_arrays([texts, texts.slice(0, 0)])
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    spaced = np.where((raw >= 9) & (raw <= 13), np.uint8(32), raw)
    texts = pa.StringArray.from_buffers(len(texts), texts.buffers()[1], pa.py_buffer(spaced))
    lists = pc.split_pattern(texts, " ")
    words = lists.flatten()
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(filled)])
    return words.filter(pa.array(filled)), before[lists.offsets.to_numpy() - lists.offsets[0].as_py()]


def parts_to_scan(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Parts (start, end) in which every word occurs often enough for a run."""
    part = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.arange(len(words))
    while True:
        sizes = np.bincount(part, minlength=1)
        often = sizes[part] >= LEAST_WORDS
        part, place = part[often], place[often]
        _, which, counts = np.unique(part * (len(words) + 1) + words[place], return_inverse=True, return_counts=True)
        often = counts[which] >= LEAST_PERIODS
        part, kept = part[often], place[often]
        new = np.ones(len(kept), bool)
        new[1:] = (np.diff(kept) > 1) | (np.diff(part) > 0)
        if len(kept) == len(place):
            return list(zip(kept[new].tolist(), (kept[np.roll(new, -1)] + 1).tolist()))
        part, place = np.cumsum(new) - 1, kept


def same_from(left: np.ndarray, right: np.ndarray) -> int:
    """How many items two arrays of one length share from their beginning."""
    done, step = 0, 32
    while done < len(left):
        differ = np.flatnonzero(left[done : done + step] != right[done : done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 2
    return len(left)


def prefix_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and the hash sum of the words before each place."""
    powers = np.ones(1, np.int64)
    while len(powers) <= len(words):
        powers = np.concatenate([powers, powers * (int(powers[-1]) * BASE % PRIME) % PRIME])
    return powers, np.concatenate([[0], np.cumsum((words + 1) * powers[: len(words)] % PRIME)]) % PRIME


def repeated_blocks(powers: np.ndarray, sums: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Lags from ``least`` to ``most`` and places, multiples of the lag, where a block seems to repeat the one before."""
    lags = np.arange(least, most + 1)
    blocks = (len(sums) - 1) // lags - 1
    lag = np.repeat(lags, blocks)
    place = lag * (np.arange(len(lag)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    first = (sums[place + lag] - sums[place]) % PRIME * powers[lag] % PRIME
    same = first == (sums[place + 2 * lag] - sums[place + lag]) % PRIME
    return lag[same], place[same]


def scan(words: np.ndarray) -> list[tuple[int, int, int]]:
    """The runs (start, length, period) of a part, shorter periods first."""
    n, runs = len(words), []
    reach = np.zeros(n, np.int64)  # the farthest end of a run known to begin at a place or before
    powers, sums = prefix_hashes(words)
    least = 1
    while least * LEAST_PERIODS <= n:
        most = min(2 * least - 1, n // LEAST_PERIODS)
        lags, places = repeated_blocks(powers, sums, least, most)
        for lag in np.unique(lags).tolist():
            at = places[np.searchsorted(lags, lag) : np.searchsorted(lags, lag, "right")]
            at = at[reach[at] < at + 2 * lag]  # within a known run, this lag is a multiple of its period
            done = 0
            for place in at.tolist():
                if place < done:
                    continue
                end = place + same_from(words[place : n - lag], words[place + lag :])
                start = place - same_from(words[:place][::-1], words[lag : place + lag][::-1])
                done, length = end, end + lag - start
                if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                    runs.append((start, length, lag))
                    reach[start : start + length] = np.maximum(reach[start : start + length], start + length)
        least *= 2
    return runs


def runs_and_rest(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and what is left of it."""
    words, bounds = split_words(texts)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = []
    for start, end in parts_to_scan(codes, bounds):
        runs += [(start + s, length, period) for s, length, period in scan(codes[start:end])]
    keep = np.ones(len(codes), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    found = np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)
    text = np.searchsorted(bounds, found[:, 0], "right") - 1
    fields = [pa.array(found[:, 0] - bounds[text]), pa.array(found[:, 1]), pa.array(found[:, 2])]
    per_text = np.searchsorted(text, np.arange(len(bounds))).astype(np.int32)
    kept_bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
    kept = pa.ListArray.from_arrays(pa.array(kept_bounds.astype(np.int32)), words.filter(pa.array(keep)))
    runs_of_each = pa.ListArray.from_arrays(pa.array(per_text), pa.StructArray.from_arrays(fields, fields=list(RUN)))
    return runs_of_each, pc.binary_join(kept, " ")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The ``runs`` of each text and ``kept``, the text without their repeats, next to its ``doc_id``.

    Each run has ``start`` (its first word's number, from 0), ``length`` and
    ``period`` in words; they come by start, then period. ``kept`` leaves out
    a word if any run holds it after that run's first period, and joins the
    others by one space. A null, empty or blank text has no runs and keeps
    nothing. Other columns of ``docs`` are ignored, and no rows give none.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64) // BLOCK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                runs, kept = runs_and_rest(part["text"])
                yield pa.RecordBatch.from_arrays([part["doc_id"], runs, kept], names=["doc_id", "runs", "kept"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(found, f"doc_id {doc_id}, {RESULT}")
