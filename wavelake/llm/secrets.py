"""Passwords, keys and tokens left in texts, found by rule and by chance.

Three rules find secrets by their form: values assigned to a name such as
``password``, access key ids, and long hexadecimal strings. Further secrets
have no such form but look random, so every string of 16 or more letters,
digits and ``+/_-`` is tested in the encoding that its characters suggest:

* *Alphabet uniformity*, a chi-squared test: random strings use all symbols
  of their encoding alike, words and identifiers don't.
* *Runs* of symbols from the same half of the alphabet.
* *Serial correlation* of neighbouring symbols.

A string is reported if the three tests together can't tell it from random
symbols, and if text of its length is hardly ever as uniform. The second
needs a threshold, as a corpus holds very many long words: per class of
lengths, the largest one that keeps the expected share of ordinary strings
among the reported ones below ``FALSE_SHARE`` (Benjamini and Hochberg). Short
strings prove little, so few are reported; the more so, the more text there is.

Everything runs as DataFrame and SQL functions. Texts are read once; only
the strings found are stored, ranked and counted.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelake.plans.workspace import fresh_folder

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds in the order in which spans of one start are listed, with their patterns.
PATTERNS = {
    "assign": ASSIGNED,
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
    "random": "[A-Za-z0-9+/_-]{16,}",
}
RULES = ["assign", "access", "hex"]
ASSIGNED_LENGTH = 12

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Encodings from the narrowest on: pattern, alphabet, and how often two symbols
# of ordinary text in these characters are equal.
ENCODINGS = [
    ("[0-9a-f]+", DIGITS + LOWER[:6], 0.20),
    ("[0-9A-F]+", DIGITS + UPPER[:6], 0.20),
    ("[A-Z2-7]+", UPPER + DIGITS[2:8], 0.066),
    (".+", UPPER + LOWER + DIGITS + "+/", 0.055),
]
FALSE_SHARE = 0.05
RANDOM_LIMIT = 16.27  # random strings exceed it once in a thousand (chi-squared, three tests)
STEPS = 4  # evidence is counted in steps of a quarter
LONGEST_CLASS = 12


def matches(text: Column, kind: str) -> Column:
    """The strings of one kind in a text, each with the length of the gap before it."""
    pattern = PATTERNS[kind]
    pairs = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.split(text, pattern, -1),
        lambda found, gap: F.struct(F.lit(kind).alias("kind"), found.alias("found"), F.length(gap).alias("gap")),
    )
    return F.filter(pairs, lambda p: p["found"].isNotNull())  # the gap after the last one


def located(docs: DataFrame) -> DataFrame:
    """One row per string found, with its place in code points, and one without ``kind`` per document."""
    text = F.coalesce("text", F.lit(""))
    none = F.expr("array(cast(null AS struct<kind: string, found: string, gap: int>))")
    every = F.concat(none, *[matches(text, kind) for kind in PATTERNS])
    docs = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    rows = docs.select("doc_id", "row", F.posexplode(every).alias("n", "m"))
    folder = fresh_folder(docs.sparkSession, "secret-strings")
    rows.select("doc_id", "row", "n", "m.*").write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    length = F.length("found").cast("long")
    so_far = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + length).over(so_far)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - length)


def by_encoding(value) -> Column:
    """``value(alphabet, coincidence)`` of the narrowest encoding that holds a string."""
    out = value(*ENCODINGS[-1][1:])
    for pattern, alphabet, coincidence in reversed(ENCODINGS[:-1]):
        out = F.when(F.col("found").rlike(f"^{pattern}$"), value(alphabet, coincidence)).otherwise(out)
    return out


def scored(strings: DataFrame) -> DataFrame:
    """Strings with ``evidence``, the steps of minus log probability that text is as uniform; 0 if not random."""
    rows = strings.select(
        "row", "start", "end",
        F.length("found").cast("double").alias("n"),
        by_encoding(lambda alphabet, _: F.lit(float(len(alphabet)))).alias("k"),
        by_encoding(lambda _, coincidence: F.lit(coincidence)).alias("alike"),
        by_encoding(lambda alphabet, _: F.transform(
            F.split("found", ""), lambda c: F.instr(F.lit(alphabet), c).cast("double"))).alias("symbols"),
        F.aggregate(F.array_distinct(F.split("found", "")), F.lit(0.0), lambda total, c: total + F.pow(
            F.length("found") - F.length(F.replace("found", c, F.lit(""))), F.lit(2.0))).alias("squares"),
    )
    rows = rows.withColumns({
        "mean": F.expr("aggregate(symbols, 0D, (s, v) -> s + v) / n"),
        "high": F.expr("cast(size(filter(symbols, v -> v > k / 2)) AS double)"),
        "changes": F.expr("size(filter(zip_with(symbols, slice(symbols, 2, size(symbols)), "
                          "(a, b) -> (a > k / 2) <> (b > k / 2)), c -> c))"),
    })
    rows = rows.withColumns({
        "spread": F.expr("aggregate(symbols, 0D, (s, v) -> s + (v - mean) * (v - mean))"),
        "follow": F.expr("aggregate(zip_with(symbols, slice(symbols, 2, size(symbols)), "
                         "(a, b) -> coalesce((a - mean) * (b - mean), 0D)), 0D, (s, v) -> s + v)"),
        "runs": F.expr("2 * high * (n - high) / n"),  # changes to expect
        "pairs": F.expr("n * (n - 1) / 2"),
    })
    rows = rows.withColumns({
        "uniform": F.expr("(k * squares / n - n - (k - 1)) / sqrt(2 * (k - 1) * (n - 1) / n)"),
        "run_test": F.expr("coalesce(try_divide(changes - runs, sqrt(runs * abs(runs - 1) / (n - 1))), 99D)"),
        "serial": F.expr("coalesce(try_divide(follow, spread), 1D) * sqrt(n)"),
        # Equal pairs against those of text, whose number varies with the words as well.
        "text": F.expr("((squares - n) / 2 - pairs * alike) / "
                       "sqrt(pairs * alike * (1 - alike) + pairs * (n - 2) * alike * alike / 2)"),
    })
    random = F.expr(f"pow(greatest(uniform, 0D), 2) + pow(run_test, 2) + pow(serial, 2) <= {RANDOM_LIMIT}")
    evidence = F.floor((F.log(F.lit(2.0)) + F.pow("text", F.lit(2.0)) / 2) * STEPS)
    return rows.select(
        "row", "start", "end",
        F.least(F.floor(F.log2("n") * 2) - 8, F.lit(LONGEST_CLASS)).cast("int").alias("class"),
        F.when(random & (F.col("text") < 0), evidence).otherwise(0).cast("long").alias("evidence"),
    )


def thresholds(scores: DataFrame) -> dict[int, int]:
    """Per class of lengths, the least evidence at which few enough of the reported strings are ordinary."""
    counts = scores.groupBy("class", "evidence").agg(F.count(F.lit(1)).alias("n"))
    best_first = Window.partitionBy("class").orderBy(F.col("evidence").desc())
    counts = counts.select("class", "evidence", F.sum("n").over(best_first).alias("reported"),
                           F.sum("n").over(Window.partitionBy("class")).alias("all"))
    ordinary = F.col("all") * F.exp(-F.col("evidence") / STEPS)
    enough = counts.filter((F.col("evidence") > 0) & (ordinary <= FALSE_SHARE * F.col("reported")))
    return {r["class"]: r["least"] for r in enough.groupBy("class").agg(F.min("evidence").alias("least")).collect()}


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every document's secrets as ``spans``, by start, then kind in the order of PATTERNS.

    A span has ``start``, ``end`` (exclusive, in code points) and ``kind``.
    Strings that a rule finds may be reported as random too. A null or empty
    text has no spans; rows may share a doc_id or lack one, and other columns
    are ignored.
    """
    rows = located(docs)
    kept = (F.col("kind") != "assign") | (F.length(F.regexp_extract("found", ASSIGNED, 2)) >= ASSIGNED_LENGTH)
    numbers = F.col("found").rlike("^[0-9]+$")  # a random number looks like any other
    folder = fresh_folder(docs.sparkSession, "secret-scores")
    scored(rows.filter((F.col("kind") == "random") & ~numbers)).write.parquet(folder)
    scores = docs.sparkSession.read.parquet(folder)
    passed = [(F.col("class") == c) & (F.col("evidence") >= least) for c, least in thresholds(scores).items()]
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind")).cast("int")
    by_rule = rows.filter(F.col("kind").isNull() | (F.col("kind").isin(RULES) & kept))
    random = scores.filter(reduce(or_, passed, F.lit(False))).withColumn("kind", F.lit("random"))
    spans = by_rule.unionByName(random.select("row", "start", "end", "kind"), allowMissingColumns=True)
    span = F.when(F.col("kind").isNotNull(), F.struct("start", order.alias("order"), "end", "kind"))
    found = spans.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.array_sort(F.collect_list(span)).alias("spans"))
    return found.select("doc_id", F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("spans"))
