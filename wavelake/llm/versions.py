"""Document fingerprints that tell which paragraphs differ between two versions.

A text is a set of paragraph digests (lines, cut at sentence ends; long
sentences are cut further, after words picked by their hash, so that an edit
leaves the other parts as they are). An
invertible Bloom lookup sketch adds each digest to three of its cells: a
cell holds a count, the XOR of its digests and the XOR of their checks.
Subtracting two versions' cells cancels what they share. A cell left with
one digest gives it away; taking it out of its other cells frees more,
until the sketch is empty and every differing digest is known. A sketch
that doesn't empty is built again with twice the cells.

Cells are rows, grouped by document, so a long document costs in
proportion to its paragraphs. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelake.plans.workspace import fresh_folder

PARAGRAPH_END = r"(?<=[.!?])\\s+|\\n"
# A sentence is cut after word WHOLE_WORDS (from 0), then after one word in CUT_WORDS, and every MOST_WORDS words.
WHOLE_WORDS = 16
CUT_WORDS = 8
MOST_WORDS = 64
PARTS = 3
PRINT_CELLS = 4
PASSES = 4


def paragraph_digests(text: str) -> Column:
    """The distinct digests of a text column's paragraphs, as ``array<bigint>``; empty for null."""
    ends = (f"i = {WHOLE_WORDS} OR (i > {WHOLE_WORDS} AND "
            f"(i % {MOST_WORDS} = 0 OR pmod(xxhash64(w), {CUT_WORDS}) = 0))")
    marked = f"array_join(transform(split(s, ' '), (w, i) -> if({ends}, concat(w, '\\n'), w)), ' ')"
    sentences = f"split(coalesce({text}, ''), '{PARAGRAPH_END}')"
    parts = f"filter(flatten(transform({sentences}, s -> split({marked}, '\\n ?'))), p -> p <> '')"
    return F.expr(f"array_distinct(transform({parts}, p -> xxhash64(p)))")


def printed(digests: str) -> Column:
    """A small sketch as a string: the XOR in each of its cells, as hexadecimal digits."""
    cells = [
        f"lpad(hex(aggregate(filter({digests}, d -> (shiftright(d, {16 * part}) & {PRINT_CELLS - 1}) = {cell}), 0L, "
        "(x, d) -> x ^ d)), 16, '0')"
        for part in range(PARTS)
        for cell in range(PRINT_CELLS)
    ]
    return F.expr(f"lower(concat({', '.join(cells)}))")


def cell_of(digest: str, part: int) -> str:
    """SQL for a digest's cell in one part of a sketch of ``width`` cells a part."""
    return f"cast({part} + {PARTS} * pmod(xxhash64({digest}, {part}), width) as int)"


def peel(cells: DataFrame, part: int) -> DataFrame:
    """Takes the digests that stand alone in a cell of one part out of all their cells.

    A digest has one cell in each part, so none is taken out twice. What
    was found is added up in the row of cell -1.
    """
    alone = f"cell >= 0 AND cell % {PARTS} = {part} AND abs(n) = 1 AND checks = xxhash64(digests, -1)"
    same = "struct(cell, n, digests, checks, only_a, only_b)"
    found = "struct(-1 AS cell, 0L AS n, 0L AS digests, 0L AS checks, int(n = 1) + only_a AS only_a, int(n = -1) + only_b AS only_b)"
    taken = [
        f"struct({cell_of('digests', other)} AS cell, -n AS n, digests, checks, 0L AS only_a, 0L AS only_b)"
        for other in range(PARTS)
        if other != part
    ]
    rows = cells.select("pair", "width", F.expr(
        f"inline(CASE WHEN {alone} THEN array({found}, {', '.join(taken)}) ELSE array({same}) END)"
    ))
    return summed(rows)


def summed(rows: DataFrame) -> DataFrame:
    """One row for each pair and cell; cells that hold nothing are left out."""
    cells = rows.groupBy("pair", "width", "cell").agg(
        F.sum("n").alias("n"), F.bit_xor("digests").alias("digests"), F.bit_xor("checks").alias("checks"),
        F.sum("only_a").alias("only_a"), F.sum("only_b").alias("only_b"),
    )
    return cells.filter("cell = -1 OR n <> 0 OR digests <> 0 OR checks <> 0")


def count_differences(pairs: DataFrame, scale: float) -> DataFrame:
    """(pair, only_a, only_b, left): digests found on one side alone, and cells that didn't empty."""
    sized = pairs.repartition("pair").withColumn(
        "width", F.expr(f"cast(ceil({scale} * (size(a) + size(b))) as int) + 4")
    )
    signed = sized.select("pair", "width", F.expr(
        "inline(concat(array(struct(0L AS n, 0L AS digest)), transform(a, d -> struct(1L AS n, d AS digest)), "
        "transform(b, d -> struct(-1L AS n, d AS digest))))"
    ))
    adds = ", ".join(
        f"struct({cell_of('digest', part)} AS cell, n, digest AS digests, xxhash64(digest, -1) AS checks, "
        "0L AS only_a, 0L AS only_b)"
        for part in range(PARTS)
    )
    start = "struct(-1 AS cell, 0L AS n, 0L AS digests, 0L AS checks, 0L AS only_a, 0L AS only_b)"
    cells = summed(signed.select("pair", "width", F.expr(f"inline(CASE WHEN n = 0 THEN array({start}) ELSE array({adds}) END)")))
    for _ in range(PASSES):
        for part in range(PARTS):
            cells = peel(cells, part)
    return cells.groupBy("pair").agg(
        F.sum("only_a").alias("only_a"), F.sum("only_b").alias("only_b"), F.count_if(F.col("cell") >= 0).alias("left")
    )


def likeness(pairs: DataFrame) -> DataFrame:
    """Per ``pair``, the ``likeness`` of its digest sets ``a`` and ``b``: shared over all, 1 if both are empty.

    ``pair`` is unique and ``pairs`` a stored table. Sketches that can't be
    emptied are retried with twice the cells until all are.
    """
    spark, scale, done = pairs.sparkSession, 0.7, []
    waiting = pairs
    while True:
        folder = fresh_folder(spark, "differences")
        count_differences(waiting, scale).write.parquet(folder)
        counted = spark.read.parquet(folder)
        done.append(counted.filter("left = 0"))
        failed = counted.filter("left > 0").select("pair")
        if failed.isEmpty():
            break
        waiting, scale = pairs.join(failed, "pair", "left_semi"), scale * 2
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    sizes = pairs.select("pair", F.size("a").alias("_a"), F.size("b").alias("_b"))
    either = F.col("_a") + F.col("only_b")
    return found.join(sizes, "pair").select(
        "pair", F.when(either == 0, 1.0).otherwise((F.col("_a") - F.col("only_a")) / either).alias("likeness")
    )


def with_following(docs: DataFrame) -> DataFrame:
    """(doc_id, text, digests) of every document with ``next_text`` and ``next_digests`` of the next
    by ascending doc_id, rows without one first; the last one's next is the first.

    Documents are dealt out by ranges of doc_id. The first of each range is
    also sent to the range before it, so texts move once. Of rows with the
    same doc_id, the order is that of their texts.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    row = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 10_000)).first()
    firsts = sorted({row[0], *(row[1] or [])} - {None}) or [None]
    ranges = spark.createDataFrame(
        [(i, first, (firsts[i + 1] if i + 1 < len(firsts) else None), i - 1 if i else len(firsts) - 1)
         for i, first in enumerate(firsts)],
        "range int, first long, until long, earlier int",
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), paragraph_digests("text").alias("digests"))
    # One row for each range, as many as shuffle partitions.
    dealt = texts.join(F.broadcast(ranges), F.expr(
        "(doc_id IS NULL AND range = 0) OR (doc_id >= first AND (until IS NULL OR doc_id < until))"
    ))
    copies = "array(struct(range AS part, 0 AS turn), struct(earlier AS part, 1 AS turn))"
    dealt = dealt.select("doc_id", "text", "digests", F.expr(
        f"inline(CASE WHEN doc_id IS NULL OR doc_id = first THEN {copies} ELSE array(struct(range AS part, 0 AS turn)) END)"
    ))
    order = Window.partitionBy("part").orderBy("turn", "doc_id", "text")
    following = dealt.withColumn("next_text", F.lead("text").over(order)).withColumn(
        "next_digests", F.lead("digests").over(order)
    )
    return following.filter("turn = 0").drop("turn", "part")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version, with likenesses.

    The edit replaces the last half of a text by as much of the next
    document's beginning. Null texts count as empty; rows without a doc_id
    come first in the order. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next.
    """
    spark = docs.sparkSession
    following = with_following(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    edited = following.withColumn(
        "edited", F.expr("concat(left(text, int(n_chars - n_chars div 2)), left(next_text, int(n_chars div 2)))")
    ).withColumn("edited_digests", paragraph_digests("edited"))
    folder = fresh_folder(spark, "fingerprints")
    edited.select(
        F.expr("uuid()").alias("row"), "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        printed("digests").alias("fingerprint"), printed("edited_digests").alias("edited_fingerprint"),
        "digests", "edited_digests", "next_digests",
    ).write.parquet(folder)
    stored = spark.read.parquet(folder)
    pairs = stored.select(F.expr(
        "inline(array(struct(struct(row, 0 AS kind) AS pair, digests AS a, edited_digests AS b), "
        "struct(struct(row, 1 AS kind) AS pair, digests AS a, next_digests AS b)))"
    ))
    near = likeness(pairs).groupBy(F.col("pair.row").alias("row")).agg(
        F.max(F.when(F.col("pair.kind") == 0, F.col("likeness"))).alias("near_edited"),
        F.max(F.when(F.col("pair.kind") == 1, F.col("likeness"))).alias("near_next"),
    )
    return stored.drop("digests", "edited_digests", "next_digests").join(near, "row").drop("row")
