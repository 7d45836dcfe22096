"""Best-fit packing of token pieces into fixed-size training sequences.

The plan is made on the histogram of piece lengths, which has at most
``capacity`` rows however large the corpus is: best-fit decreasing places
whole counts of equal pieces into groups of equally filled sequences.
Each piece is then ranked among the pieces of its length and takes the
planned slot of that rank through a join.

A length that many pieces share (cut parts of long documents, or empty
texts) is ranked in buckets, so it never lies in one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavelake.llm.word_pieces import packed_token_ids
from wavelake.plans.workspace import fresh_folder


class Slots(NamedTuple):
    """Equal pieces in equally filled sequences: ``each`` of them in every sequence,
    from ``sequence_id`` on, the first at ``offset``."""

    length: int
    first_rank: int
    last_rank: int
    each: int
    first_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Best-fit decreasing over counts: the slots of every length in ``histogram``."""
    slots: list[Slots] = []
    open_groups: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, sequences)
    used = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        fitting = [free for free in open_groups if free >= length]
        heapq.heapify(fitting)
        while left:
            while fitting and not open_groups.get(fitting[0]):
                heapq.heappop(fitting)
            free = fitting[0] if fitting else capacity
            each = free // length
            if fitting:
                first, sequences = open_groups[free].pop()
            else:
                first, sequences = used, -(-left // each)
                used += sequences
            full = min(sequences, left // each)
            if not full:  # the last few pieces share one sequence
                full, each = 1, left
            slots.append(Slots(length, rank, rank + full * each - 1, each, first, capacity - free))
            rank, left = rank + full * each, left - full * each
            if sequences > full:
                open_groups.setdefault(free, []).append((first + full, sequences - full))
            if free > each * length:
                open_groups.setdefault(free - each * length, []).append((first, full))
    return slots


def pack(pieces: DataFrame, order: Sequence[str], capacity: int) -> DataFrame:
    """``pieces`` with their place: ``sequence_id`` and ``offset``.

    ``pieces`` has a ``length`` of 1 to ``capacity`` and is read twice, so it
    should be a stored table. ``order`` names columns that tell its rows
    apart; equal rows take their slots in any order. No rows give no rows.
    """
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    counts = pieces.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(
        "length",
        "_bucket",
        (F.sum("_n").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("_n")).alias("_before"),
    )
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_slots(histogram, capacity),
        "length long, first_rank long, last_rank long, each long, first_sequence long, first_offset long",
    )
    within = Window.partitionBy("length", "_bucket").orderBy(*order)
    ranked = pieces.withColumn("_in_bucket", F.row_number().over(within) - 1).join(before, ["length", "_bucket"])
    ranked = ranked.withColumn("_rank", F.col("_before") + F.col("_in_bucket"))
    # The plan's size depends on the capacity alone.
    placed = ranked.alias("p").join(
        F.broadcast(plan.alias("s")),
        F.expr("p.length = s.length AND p._rank BETWEEN s.first_rank AND s.last_rank"),
    )
    kept = [F.col(f"p.`{c}`") for c in pieces.columns if c != "_bucket"]
    return placed.select(
        *kept,
        F.expr("s.first_sequence + (p._rank - s.first_rank) div s.each").alias("sequence_id"),
        F.expr("s.first_offset + (p._rank - s.first_rank) % s.each * p.length").alias("offset"),
    )


def token_pieces(docs: DataFrame, tokenizer: Broadcast, end_id: int, capacity: int) -> DataFrame:
    """The pieces of each document: its ids and ``end_id``, cut only where they exceed ``capacity``.

    Reads ``doc_id`` and ``text`` (null counts as empty) of ``docs``; other
    columns are ignored. Returns doc_id, piece, start, length, ``ids``
    (little-endian unsigned 32-bit integers) and ``ids_crc32``.
    """
    end = end_id.to_bytes(4, "little")
    ids = docs.select("doc_id", packed_token_ids("text", tokenizer).alias("_text_ids"))
    ids = ids.select("doc_id", F.concat("_text_ids", F.lit(end)).alias("_all"))
    ids = ids.withColumn("_n", F.expr("cast(octet_length(_all) div 4 as bigint)"))
    cut = ids.select("doc_id", "_all", "_n", F.expr(f"explode(sequence(0L, (_n - 1) div {capacity}))").alias("piece"))
    cut = cut.select(
        "doc_id",
        F.col("piece").cast("int").alias("piece"),
        (F.col("piece") * capacity).alias("start"),
        F.least(F.lit(capacity).cast("long"), F.col("_n") - F.col("piece") * capacity).alias("length"),
        F.expr(f"substring(_all, cast(piece * {4 * capacity} + 1 as int), {4 * capacity})").alias("ids"),
    )
    return cut.withColumn("ids_crc32", F.crc32("ids"))


def pack_documents(
    docs: DataFrame, tokenizer: Broadcast, end_id: int = 1, capacity: int = 4096, keep_ids: bool = False
) -> DataFrame:
    """Packs whole documents into as few sequences of ``capacity`` tokens as best-fit finds.

    Returns one row per piece: the columns of :func:`token_pieces` (``ids``
    only with ``keep_ids``), ``sequence_id`` and ``offset``. The texts are
    encoded once; the pieces are kept under the session's shared folder.
    Places are found without the ids, which are joined to them at the end.
    """
    pieces = token_pieces(docs, tokenizer, end_id, capacity).withColumn("_row", F.monotonically_increasing_id())
    folder = fresh_folder(docs.sparkSession, "token-pieces")
    (pieces if keep_ids else pieces.drop("ids")).write.parquet(folder)
    pieces = docs.sparkSession.read.parquet(folder)
    placed = pack(pieces.drop("ids"), ["doc_id", "piece", "_row"], capacity)
    if keep_ids:
        placed = placed.join(pieces.select("_row", "ids"), "_row")
    return placed.drop("_row")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, its ``doc_ids`` in order, and its ``ids``.

    ``packed`` comes from :func:`pack_documents` with ``keep_ids``; a
    sequence holds at most ``capacity`` tokens, so each group is small.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("_parts")).select(
        "sequence_id",
        F.expr("transform(_parts, p -> p.doc_id)").alias("doc_ids"),
        F.expr("aggregate(_parts, X'', (ids, p) -> concat(ids, p.ids))").alias("ids"),
    )
