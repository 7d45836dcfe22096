"""Removal of long byte strings that occur more than once in a collection.

Every byte covered by a string of ``LENGTH`` bytes that also starts
anywhere else is removed. Equal strings are found by sorting: columns of
symbols are inserted one at a time, one symbol of every document each
round, which keeps the documents in the order of their suffixes from that
column on, with the lengths of the prefixes that neighbours share. A
string is repeated where a neighbour shares LENGTH symbols or more.

A round over the whole collection would be one pass over all its data for
every byte of its longest document. So documents are first cut into short
stretches that can be sorted apart. Each string of LENGTH bytes has an
anchor, its substring of GRAM bytes with the smallest hash; equal strings
have equal anchors at the same place. Stretches that share an anchor are
lined up by it and sorted together.

* Anchors that occur once end there; most do.
* Stretches that are equal as a whole are repeated as a whole; one of them
  stands for all in the sort.
* An anchor with more than MOST different stretches isn't sorted in one
  task: its stretches are cut again by longer anchors, the last as long as
  the strings themselves, where equal anchors are the answer.

All tables between steps lie in the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelake.plans.workspace import fresh_folder

LENGTH = 400
GRAMS = (200, 360, LENGTH)
PASSAGE_GRAMS, PASSAGE_WORDS = (64, 160, 200), 50
MOST = 8192
PADDING = 255  # no byte of UTF-8
BASE = 0x9E3779B97F4A7C15
U = np.uint64


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64, and a value for each byte."""
    inverse = pow(BASE, -1, 2**64)
    up, down = np.full(size, BASE, U), np.full(size, inverse, U)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down), mixed(np.arange(1, 257, dtype=U) * U(0xD6E8FEB86659FD93))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads a hash's bits."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(29))


def stretches(data: bytes, gram: int, length: int = LENGTH) -> np.ndarray:
    """Columns (gram hash, stretch hash, first, last, anchor) of a text's stretches.

    A stretch is a run of strings, starting from ``first`` to ``last``, that
    share one anchor. Texts shorter than ``length`` have none.
    """
    n, window = len(data), length - gram + 1
    if n < length:
        return np.zeros((5, 0), np.int64)
    up, down, values = powers(1 << max(16, n.bit_length()))
    sums = np.zeros(n + 1, U)
    np.cumsum(values[np.frombuffer(data, np.uint8)] * up[:n], out=sums[1:])
    hashes = mixed((sums[gram:] - sums[:-gram]) * down[: n - gram + 1])
    least, width = hashes, 1
    while width * 2 <= window:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    strings = n - length + 1
    least = np.minimum(least[:strings], least[window - width :][:strings])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.concatenate([first[1:], [strings]]) - 1
    anchor = first + np.lib.stride_tricks.sliding_window_view(hashes, window)[first].argmin(1)
    more = np.flatnonzero(last > anchor)
    if len(more):  # the anchor occurs again before the run ends: later strings have a later one
        extra = []
        for i in more:
            places = np.flatnonzero(hashes[anchor[i] : last[i] + window] == hashes[anchor[i]]) + anchor[i]
            places = places[: np.searchsorted(places, last[i]) + 1]
            starts = np.concatenate([[first[i]], places[:-1] + 1])
            extra.append(np.stack([starts, np.minimum(places, last[i]), places]))
        keep = np.ones(len(first), bool)
        keep[more] = False
        first, last, anchor = np.hstack([np.stack([first, last, anchor])[:, keep], *extra])
        order = np.argsort(first)
        first, last, anchor = first[order], last[order], anchor[order]
    whole = mixed((sums[last + length] - sums[first]) * down[first] + (last - first).astype(U) * U(0xC2B2AE3D27D4EB4F))
    return np.stack([hashes[anchor].view(np.int64), (whole ^ mixed((anchor - first).astype(U))).view(np.int64), first, last, anchor])


def merged(owner: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping or touching intervals of each owner as one; owners are small integers."""
    if not len(owner):
        return owner, start, stop
    shift = owner * (stop.max() + 2)
    order = np.argsort(start + shift, kind="stable")
    owner, low, high = owner[order], (start + shift)[order], np.maximum.accumulate((stop + shift)[order])
    new = np.flatnonzero(np.concatenate([[True], low[1:] > high[:-1]]))
    ends = np.concatenate([new[1:], [len(low)]]) - 1
    return owner[new], low[new] - shift[order][new], high[ends] - shift[order][new]


STRETCH = "doc long, copy long, base long, gram long, whole long, first int, last int, anchor int, n int"


def cut(source: DataFrame, gram: int, length: int = LENGTH) -> DataFrame:
    """The stretches of ``source`` (doc, copy, base, n, data), each kind once for every batch.

    Rows with a null ``gram`` are not stretches but strings found equal
    within a batch: all that start from ``first`` to ``last`` are repeated.
    """

    def stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(x.as_py() or b"", gram, length) for x in batch.column("data")]
            owner = np.repeat(np.arange(len(found)), [x.shape[1] for x in found])
            if not len(owner):
                continue
            rows = np.hstack(found)
            weight = batch.column("n").to_numpy()[owner]
            order = np.lexsort((rows[1], rows[0]))
            a, b = rows[0][order], rows[1][order]
            heads = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
            sizes = np.add.reduceat(weight[order], heads)
            one = order[heads]
            equal = order[np.repeat(sizes > 1, np.diff(np.concatenate([heads, [len(order)]])))]
            who, start, stop = merged(owner[equal], rows[2][equal], rows[3][equal] + 1)
            of = np.concatenate([owner[one], who])
            blank = np.zeros(len(who), np.int64)
            column = lambda k, rest: np.concatenate([rows[k][one], rest])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(pa.array(of)) for c in ("doc", "copy", "base")),
                    pa.array(column(0, blank), mask=np.arange(len(of)) >= len(one)),
                    pa.array(column(1, blank)),
                    pa.array(column(2, start).astype(np.int32)),
                    pa.array(column(3, stop - 1).astype(np.int32)),
                    pa.array(column(4, blank).astype(np.int32)),
                    pa.array(np.concatenate([np.minimum(sizes, 2), blank]).astype(np.int32)),
                ],
                names=["doc", "copy", "base", "gram", "whole", "first", "last", "anchor", "n"],
            )

    return source.select("doc", "copy", "base", "n", "data").mapInArrow(stretch_rows, STRETCH)


def repeated_starts(symbols: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For rows of symbols, whether the ``length`` symbols from each of the first columns on occur in another row.

    Columns are inserted from the last to the first. ``order`` lists the
    rows by their suffixes from the current column on, and ``shared`` the
    length of the prefix that each shares with the row before it.
    """
    rows, columns = symbols.shape
    out = np.zeros((rows, columns - length + 1), bool)
    order, shared = np.arange(rows), np.full(rows, 0)
    turned = np.ascontiguousarray(symbols.T)
    for column in range(columns - 1, -1, -1):
        inserted = turned[column][order]
        moved = np.argsort(inserted, kind="stable")
        inserted = inserted[moved]
        same = np.flatnonzero(inserted[1:] == inserted[:-1]) + 1
        now = np.zeros(rows, np.int64)
        if len(same):
            # Between two rows that now follow each other, the least of what their old neighbours shared.
            bounds = np.stack([moved[same - 1] + 1, moved[same] + 1], 1).ravel()
            now[same] = np.minimum.reduceat(np.append(shared, columns), bounds)[::2] + 1
        order, shared = order[moved], now
        if column < out.shape[1]:
            long = shared >= length
            out[order, column] = long | np.append(long[1:], False)
    return out


def lined_up(data: list[bytes], columns: np.ndarray, width: int) -> np.ndarray:
    """One row of ``width`` symbols for each of ``data``, which begins at its column; the rest is PADDING."""
    symbols = np.full((len(data), width), PADDING, np.uint8)
    for row, column, stretch in zip(symbols, columns.tolist(), data):
        row[column : column + len(stretch)] = np.frombuffer(stretch, np.uint8)
    return symbols


def compare(contexts: DataFrame, gram: int, length: int = LENGTH) -> DataFrame:
    """(doc, copy, start, stop): strings of ``contexts`` that occur in another context of the same gram."""
    before = length - gram
    width = before + length

    def sort_block(rows: pa.Table) -> pa.RecordBatch:
        first, last, anchor = (rows[c].to_numpy().astype(np.int64) for c in ("first", "last", "anchor"))
        symbols = lined_up(rows["data"].to_pylist(), before + first - anchor, width)
        row, start = np.nonzero(repeated_starts(symbols, length))
        start = start - before + anchor[row]
        own = (start >= first[row]) & (start <= last[row]) & (rows["n"].to_numpy()[row] == 1)
        row, start, stop = merged(row[own], start[own], start[own] + 1)
        base = rows["base"].to_numpy()[row]
        return pa.RecordBatch.from_arrays(
            [rows["doc"].combine_chunks().take(pa.array(row)), rows["copy"].combine_chunks().take(pa.array(row)),
             pa.array(base + start), pa.array(base + stop - 1 + length)],
            names=["doc", "copy", "start", "stop"],
        )

    def sort_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None
        for batch in batches:
            waiting = pa.concat_tables([waiting, pa.Table.from_batches([batch])] if waiting else [pa.Table.from_batches([batch])])
            if len(waiting) >= MOST:  # the last gram may go on in the next batch
                grams = waiting["gram"].to_numpy()
                whole = int(np.searchsorted(grams, grams[-1]))
                if whole:
                    yield sort_block(waiting.slice(0, whole))
                    waiting = waiting.slice(whole)
        if waiting:
            yield sort_block(waiting)

    together = contexts.repartition("gram").sortWithinPartitions("gram")
    return together.mapInArrow(sort_all, "doc long, copy long, start long, stop long")


def repeated_spans(docs: DataFrame, grams: tuple[int, ...] = GRAMS) -> DataFrame:
    """(doc, copy, start, stop): bytes of ``docs`` (doc, copy, base, data) covered by repeated strings.

    ``base`` is where the data begins in its document. The last of ``grams`` is
    the strings' length, the others are those of their anchors. Spans of a
    document may overlap.
    """
    spark, length = docs.sparkSession, grams[-1]
    source, spans = docs.withColumn("n", F.lit(1)), []
    for gram in grams:
        folder = fresh_folder(spark, "repeats")
        cut(source, gram, length).write.parquet(f"{folder}/stretches")
        rows = spark.read.parquet(f"{folder}/stretches")
        span = ["doc", "copy", (F.col("base") + F.col("first")).alias("start"),
                (F.col("base") + F.col("last") + length).alias("stop")]
        spans.append(rows.filter("gram IS NULL").select(span))
        cuts = rows.filter("gram IS NOT NULL")
        often = cuts.groupBy("gram").agg(F.sum("n").alias("_n")).filter("_n > 1").select("gram")
        cuts.join(often, "gram", "left_semi").write.parquet(f"{folder}/repeated")
        repeated = spark.read.parquet(f"{folder}/repeated")
        kinds = repeated.groupBy("gram", "whole").agg(
            F.sum("n").alias("total"), *[F.first(c).alias(c) for c in ("doc", "copy", "base", "first", "last", "anchor")]
        )
        kinds.write.parquet(f"{folder}/kinds")
        kinds = spark.read.parquet(f"{folder}/kinds")
        equal = kinds.filter("total > 1").select("gram", "whole")
        spans.append(repeated.filter("n = 1").join(equal, ["gram", "whole"]).select(span))
        if gram == length:
            break
        # Of an anchor's stretches, those that stand alone may still share strings with the others.
        groups = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("_kinds"), F.min("total").alias("_least"))
        open_kinds = kinds.join(groups.filter("_kinds > 1 AND _least = 1").drop("_least"), "gram")
        places = open_kinds.groupBy("doc", "copy", "base").agg(F.collect_list(F.struct(
            "gram", "_kinds", F.least("total", F.lit(2)).cast("int").alias("n"), "first", "last", "anchor"
        )).alias("places"))
        contexts = source.select("doc", "copy", "base", "data").join(
            places.hint("shuffle_hash"), ["doc", "copy", "base"]
        ).select("doc", "copy", "base", "data", F.inline("places")).withColumn(
            "data", F.expr(f"substring(data, first + 1, last - first + {length})")
        )
        contexts.write.parquet(f"{folder}/contexts")
        contexts = spark.read.parquet(f"{folder}/contexts")
        compare(contexts.filter(F.col("_kinds") <= MOST), gram, length).write.parquet(f"{folder}/compared")
        spans.append(spark.read.parquet(f"{folder}/compared"))
        crowded = contexts.filter(F.col("_kinds") > MOST)
        if crowded.isEmpty():
            break
        source = crowded.select("doc", "copy", (F.col("base") + F.col("first")).alias("base"), "n", "data")
    out = spans[0]
    for more in spans[1:]:
        out = out.unionByName(more)
    return out


def without(data: Column | str, spans: Column | str, words: int = 0) -> Column:
    """A struct of ``kept``, the bytes of ``data`` outside ``spans``, and ``removed``, the merged spans.

    A merged span of fewer than ``words`` words and LENGTH bytes is kept.
    """

    def take_out(texts: pa.Array, lists: pa.Array) -> pa.Array:
        kept, removed = [], []
        for text, spans_of in zip(texts, lists):
            text, parts, gone, at = text.as_py() or b"", [], [], 0
            for span in sorted((s["start"], s["stop"]) for s in spans_of.as_py() or []):
                if gone and span[0] <= gone[-1]["stop"]:
                    gone[-1]["stop"] = max(gone[-1]["stop"], span[1])
                else:
                    gone.append({"start": span[0], "stop": span[1]})
            gone = [s for s in gone if s["stop"] - s["start"] >= LENGTH or len(text[s["start"] : s["stop"]].split()) >= words]
            for span in gone:
                parts.append(text[at : span["start"]])
                at = span["stop"]
            kept.append(b"".join([*parts, text[at:]]))
            removed.append(gone)
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, spans_type)],
                                          names=["kept", "removed"])

    kind = "kept binary, removed array<struct<start: bigint, stop: bigint>>"
    return F.arrow_udf(take_out, kind)(data, spans)


def own_keys() -> list[Column]:
    """What tells documents apart: doc_id and text. Rows equal in both repeat each other like any two documents."""
    return [F.coalesce("doc_id", F.lit(-(2**63))).alias("doc"), F.crc32(F.coalesce("text", F.lit(""))).alias("copy")]


def text_bytes(docs: DataFrame) -> DataFrame:
    """(doc, copy, base, data): every whole ``text`` as UTF-8 bytes, null as none."""
    data = F.coalesce("text", F.lit("")).cast("binary").alias("data")
    return docs.select(*own_keys(), F.lit(0).cast("long").alias("base"), data)


def with_spans(docs: DataFrame, **spans: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``row``, a struct of all columns, with a list of each kind of ``spans`` by its name."""
    found = None
    for name, rows in spans.items():
        rows = rows.select("doc", "copy", F.struct("start", "stop").alias(name))
        found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
    lists = found.groupBy("doc", "copy").agg(*[F.collect_set(name).alias(name) for name in spans])
    keyed = docs.select(F.struct(*docs.columns).alias("row"), *own_keys())
    return keyed.join(lists.hint("shuffle_hash"), ["doc", "copy"], "left")


def remove_repeats(docs: DataFrame, grams: tuple[int, ...] = GRAMS, words: int = 0) -> DataFrame:
    """The rows of ``docs`` as ``row``, a struct of all columns, with ``kept`` bytes and ``removed`` spans.

    Texts shorter than the strings, the last of ``grams``, stay whole.
    ``words`` is as for :func:`without`.
    """
    found = with_spans(docs, spans=repeated_spans(text_bytes(docs), grams))
    cut = found.select("row", without(F.col("row.text").cast("binary"), F.col("spans"), words).alias("cut"))
    return cut.select("row", "cut.kept", "cut.removed")


def remove_repeats_and_passages(docs: DataFrame) -> DataFrame:
    """As :func:`remove_repeats`, with ``text``, which has no repeated passages either.

    Passages are those of :func:`remove_repeated_text`. Every repeated string of
    LENGTH bytes lies in one, so only passages are searched for such strings.
    """
    spark, texts = docs.sparkSession, text_bytes(docs)
    found = with_spans(docs, spans=repeated_spans(texts, PASSAGE_GRAMS)).filter("spans IS NOT NULL")
    data = F.col("row.text").cast("binary")
    passages = found.select("doc", "copy", data.alias("data"), without(data, F.col("spans"), PASSAGE_WORDS).alias("cut"))
    size = "cast(stop - start AS int)"
    folder = fresh_folder(spark, "passages")
    passages.select("doc", "copy", "data", F.inline("cut.removed")).withColumn(
        "data", F.expr(f"CASE WHEN {size} >= {LENGTH} THEN substring(data, cast(start AS int) + 1, {size}) END")
    ).write.parquet(folder)
    passages = spark.read.parquet(folder)
    long = passages.filter("data IS NOT NULL").select("doc", "copy", F.col("start").alias("base"), "data")
    both = with_spans(docs, strings=repeated_spans(long), passages=passages)
    cut = both.select("row", without(data, F.col("strings")).alias("cut"), without(data, F.col("passages")).alias("rest"))
    return cut.select("row", "cut.kept", "cut.removed", text_outside(F.col("row.text"), F.col("rest")).alias("text"))


def text_outside(text: Column, cut: Column) -> Column:
    """What ``cut``, made by :func:`without`, leaves of ``text``; a character cut in part goes whole."""
    return F.when(F.size(cut["removed"]) > 0, whole_characters(cut["kept"])).otherwise(text)


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``; a character cut in part goes whole.

    A passage is a stretch in which every string of 200 bytes occurs more than
    once, if it has PASSAGE_WORDS words, or LENGTH bytes in any script.
    ``n_chars`` is counted anew where there is such a column. No row is left out.
    """
    found = remove_repeats(docs, PASSAGE_GRAMS, PASSAGE_WORDS)
    cut = found.select("row", text_outside(F.col("row.text"), F.struct("kept", "removed")).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return cut.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def whole_characters(data: Column) -> Column:
    """Bytes as text, without those that belong to no whole character."""

    def decode(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else v.decode("utf-8", "ignore") for v in values.to_pylist()], pa.string())

    return F.arrow_udf(decode, "string")(data)
