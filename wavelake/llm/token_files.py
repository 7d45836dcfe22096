"""Token ids in files that give any token without decoding a block.

A file holds the ids of successive documents as directly addressable
codes. Every id is split into 8-bit chunks, lowest first. Level 0 holds
the first chunk of each id; a bitmap marks the ids that go on, and their
next chunks lie in level 1, and so on. A rank directory counts the marks
before each block of bits, so a position in one level leads straight to
its position in the next.

Layout, all little-endian: ``DACF``, number of levels, number of ids and
of documents (each as uint64); document ids (int64); ends of the
documents' ids (uint64); then for each level its length (uint64), the
chunks, the bitmap and the rank directory (uint32, one for every
``BLOCK`` bits).

Files are written as rows of a Parquet table, so they lie in any store
that Spark reaches: ``part`` and ``number`` order them, ``content`` is
the file. A null text has no ids but its end id. Null document ids come first.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAGIC = b"DACF"
BLOCK = 512
FILE_IDS = 1 << 20
NO_DOC = -(2**63)


def build_file(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """One file of the documents whose ids end at ``ends`` within ``ids``."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.uint32) if len(more) else more
        ranks = np.concatenate([[0], np.cumsum(blocks)])[:-1].astype("<u4")
        levels += [struct.pack("<Q", len(rest)), rest.astype(np.uint8).tobytes(), bits.tobytes(), ranks.tobytes()]
        rest = rest[more] >> 8
    head = struct.pack("<4sQQQ", MAGIC, len(levels) // 4, len(ids), len(doc_ids))
    return b"".join([head, doc_ids.astype("<i8").tobytes(), ends.astype("<u8").tobytes(), *levels])


class TokenFile:
    """Random access to a file's ids."""

    def __init__(self, content: bytes):
        magic, levels, self.size, docs = struct.unpack_from("<4sQQQ", content)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = 28
        self.doc_ids = np.frombuffer(content, "<i8", docs, at)
        self.ends = np.frombuffer(content, "<u8", docs, at + 8 * docs).astype(np.int64)
        at += 16 * docs
        self.levels = []
        for _ in range(levels):
            (n,) = struct.unpack_from("<Q", content, at)
            chunks = np.frombuffer(content, np.uint8, n, at + 8)
            bits = np.frombuffer(content, np.uint8, -(-n // 8), at + 8 + n)
            ranks = np.frombuffer(content, "<u4", -(-n // BLOCK), at + 8 + n + len(bits))
            self.levels.append((chunks, bits, ranks))
            at += 8 + n + len(bits) + 4 * len(ranks)

    def rank(self, level: int, position: int) -> int:
        """How many ids before ``position`` of a level go on to the next."""
        _, bits, ranks = self.levels[level]
        if not len(ranks):
            return 0
        block = min(position // BLOCK, len(ranks) - 1)
        between = np.unpackbits(bits[block * BLOCK // 8 : -(-position // 8)], bitorder="little")
        return int(ranks[block]) + int(between[: position - block * BLOCK].sum())

    def __getitem__(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        value = 0
        for level, (chunks, bits, _) in enumerate(self.levels):
            value |= int(chunks[position]) << (8 * level)
            if not bits[position // 8] >> (position % 8) & 1:
                return value
            position = self.rank(level, position)
        return value

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``: one stretch of each level."""
        out = np.zeros(stop - start, "<u4")
        where = np.arange(stop - start)
        for level, (chunks, bits, _) in enumerate(self.levels):
            if not len(where):
                break
            out[where] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * level)
            first = start // 8
            more = np.unpackbits(bits[first : -(-stop // 8)], bitorder="little")[start - 8 * first :][: stop - start]
            where = where[more.astype(bool)]
            start = self.rank(level, start)
            stop = start + len(where)
        return out


def write_token_files(docs: DataFrame, path: str, tokenizer: Broadcast, end_id: int) -> None:
    """Encodes ``text`` of ``docs``, adds ``end_id`` to each, and writes files in ascending ``doc_id``.

    Every file holds whole documents, about FILE_IDS ids or one document.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, waiting, size = TaskContext.get().partitionId(), 0, [], 0

        def row() -> pa.RecordBatch:
            doc_ids, lengths, ids = (np.concatenate(x) for x in zip(*waiting))
            content = build_file(doc_ids, np.cumsum(lengths), ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([number]), pa.array([size]), pa.array([content], pa.binary())],
                names=["part", "number", "ids", "content"],
            )

        for batch in batches:
            offsets, ids = tokenizer.value.encode(batch.column(1))
            ids = np.insert(ids, offsets[1:], end_id)
            doc_ids = batch.column(0).fill_null(NO_DOC).to_numpy()
            offsets = offsets + np.arange(len(offsets))
            done = 0
            while done < len(doc_ids):
                # The document that fills the file is its last.
                stop = min(int(np.searchsorted(offsets, offsets[done] + FILE_IDS - size)), len(doc_ids))
                waiting.append((doc_ids[done:stop], np.diff(offsets[done : stop + 1]), ids[offsets[done] : offsets[stop]]))
                size += int(offsets[stop] - offsets[done])
                done = stop
                if size >= FILE_IDS:
                    yield row()
                    number, waiting, size = number + 1, [], 0
        if waiting:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(build, "part long, number long, ids long, content binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the files at ``path``: doc_id, part, number, start in the file, n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                file = TokenFile(batch.column(2)[i].as_py())
                starts = np.concatenate([[0], file.ends[:-1]]).astype(np.int64)
                ids = file.read(0, file.size)
                offsets = (np.concatenate([[0], file.ends]) * 4).astype(np.int32)
                n = len(starts)
                packed = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(file.doc_ids.astype(np.int64), mask=file.doc_ids == NO_DOC),
                        pa.array(np.full(n, batch.column(0)[i].as_py())),
                        pa.array(np.full(n, batch.column(1)[i].as_py())),
                        pa.array(starts),
                        pa.array(file.ends - starts),
                        packed,
                    ],
                    names=["doc_id", "part", "number", "start", "n_tokens", "ids"],
                )

    schema = "doc_id long, part long, number long, start long, n_tokens long, ids binary"
    return spark.read.parquet(path).select("part", "number", "content").mapInArrow(documents, schema)


def file_starts(spark: SparkSession, path: str) -> DataFrame:
    """(part, number, first): how many ids lie in the files before each one.

    Sums are taken within each part, then over the parts' totals, one row for each.
    """
    files = spark.read.parquet(path).select("part", "number", "ids")
    totals = files.groupBy("part").agg(F.sum("ids").alias("_total"))
    parts = totals.select("part", (F.sum("_total").over(Window.orderBy("part")) - F.col("_total")).alias("_before"))
    inside = F.sum("ids").over(Window.partitionBy("part").orderBy("number")) - F.col("ids")
    return files.withColumn("_inside", inside).join(parts, "part").select(
        "part", "number", (F.col("_before") + F.col("_inside")).alias("first")
    )
