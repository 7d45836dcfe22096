"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, each the majority vote of its word
shingles' hashes. Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and every document gets the smallest id it
can reach over links.

Links are found through an inverted index over the fingerprints' bytes:
with at most m differing bits, at least 8 - m bytes are equal at their
position. One byte would post a 256th of all fingerprints under each
entry, so the index posts combinations of positions, chosen so that every
such pair shares an entry. For a pair that meets in the index, the equal
positional bytes are tallied, pairs below the guaranteed count are
dropped, and the rest are verified bit by bit.

Only distinct fingerprints enter the index, so copies cost nothing more.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelake.operators.graph import connected_components
from wavelake.plans.workspace import fresh_folder

SEED = 42


def fingerprint_of(text: bytes, shingle: int) -> int:
    """SimHash of a text's lower-cased words as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        digests = xxhash.xxh64_digest(line, SEED)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[: len(words) - shingle].tolist()]
        digest = xxhash.xxh64_digest
        digests = b"".join([digest(line[i:j], SEED) for i, j in zip(starts, (ends[shingle - 1 :] - 1).tolist())])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    votes = bits.sum(0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(votes).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """The SimHash of a text as a ``long``: words are separated by ASCII white space,
    A-Z count as a-z, shingles are hashed with XXH64. Null counts as empty."""

    def fingerprints(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary())
        return pa.array([fingerprint_of(x.as_py() or b"", shingle) for x in raw], pa.int64())

    return F.arrow_udf(fingerprints, "long")(text)


def posted_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Byte positions posted together: of the two halves of a fingerprint, one
    keeps at least half of the equal bytes, whichever they are."""
    equal = -(-(8 - max_bits) // 2)
    return [c for half in (range(4), range(4, 8)) for c in combinations(half, equal)]


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has distinct values in ``fp``.
    """
    masks = [sum(0xFF << (8 * p) for p in positions) for positions in posted_positions(max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = F.array(*[F.struct(F.lit(i).alias("entry"), F.col("fp").bitwiseAND(m).alias("bytes"))
                        for i, m in enumerate(signed)])
    posted = fingerprints.select("fp", F.inline(entries))
    differing = F.col("x.fp").bitwiseXOR(F.col("y.fp"))
    tally = sum((differing.bitwiseAND(0xFF << (8 * p) if p < 7 else -(1 << 56)) == 0).cast("int") for p in range(8))
    met = (F.col("x.entry") == F.col("y.entry")) & (F.col("x.bytes") == F.col("y.bytes"))
    verified = (tally >= 8 - max_bits) & (F.bit_count(differing) <= max_bits)
    pairs = posted.alias("x").join(posted.alias("y"), met & (F.col("x.fp") < F.col("y.fp")) & verified)
    return pairs.select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b")).distinct()


def with_components(classes: DataFrame, max_bits: int) -> DataFrame:
    """``classes``, which has distinct fingerprints in ``fp``, with the ``label`` of each one's component."""
    links = fingerprint_links(classes.select("fp"), max_bits).checkpoint()
    # Each fingerprint is a vertex, and also a hub that joins it with its neighbours.
    ends = links.select(F.inline(F.array(
        F.struct(F.col("a").alias("vertex"), F.col("b").alias("hub")),
        F.struct(F.col("b").alias("vertex"), F.col("a").alias("hub")),
        F.struct(F.col("a").alias("vertex"), F.col("a").alias("hub")),
        F.struct(F.col("b").alias("vertex"), F.col("b").alias("hub")),
    ))).distinct()
    labels = connected_components(ends.select("vertex").distinct(), ends)
    return classes.join(labels, classes["fp"] == labels["vertex"], "left").select(
        *classes.columns, F.coalesce("label", "fp").alias("label")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its fingerprint ``fp`` and ``component_id``.

    ``component_id`` is the smallest doc_id among the documents reachable
    over links, the row's own included. Reads ``doc_id`` and ``text`` only.
    Documents without words (null, empty, white space) have fingerprint 0
    and are linked like any other. A null doc_id names no component. Needs
    the session's shared folder, where fingerprints are kept.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "fingerprints")
    docs.select("doc_id", fingerprint("text", shingle).alias("fp")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    grouped = with_components(rows.groupBy("fp").agg(F.min("doc_id").alias("_first")), max_bits)
    smallest = grouped.groupBy("label").agg(F.min("_first").alias("component_id"))
    components = grouped.join(smallest, "label").select("fp", "component_id")
    return rows.join(components, "fp").select("doc_id", "fp", "component_id")


def row_key() -> Column:
    """A string that tells rows apart by doc_id and text, either of which may be null."""
    return F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "),
                    F.coalesce(F.sha2("text", 256), F.lit("")))


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` reduced to one row of each near-duplicate component, all columns kept.

    The row with the smallest doc_id stays; among rows that share it, or
    where no row has one, a digest of the text decides. So ids may repeat
    or be missing. Needs the session's shared folder, as near_duplicates does.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "fingerprints")
    docs.select("doc_id", row_key().alias("_row"), fingerprint("text", shingle).alias("fp")).write.parquet(folder)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    classes = spark.read.parquet(folder).groupBy("fp").agg(F.min(place).alias("_first"))
    kept = with_components(classes, max_bits).groupBy("label").agg(F.min("_first").alias("_first"))
    keyed = docs.select(row_key().alias("_row"), F.struct(*docs.columns).alias("row"))
    # Rows with the same id and text are copies of each other.
    return keyed.join(kept.select("_first._row"), "_row", "left_semi").dropDuplicates(["_row"]).select("row.*")
