"""Small documents that the tests build: nulls, empty and long texts, ties, repeated rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, _n int, label string, n int"


def texts() -> list[str | None]:
    """Invented prose with copies, near copies, shared passages and odd texts."""
    pick = random.Random(5)
    words = ["".join(pick.choice("aeioulnrst") for _ in range(pick.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(pick.choice(words) for _ in range(n))
    shared = prose(110)
    long = prose(6000)
    plain = [prose(pick.randint(20, 200)) + ". " + prose(30) + ".\n" + prose(20) for _ in range(12)]
    near = plain[0] + " end"
    return [None, "", " \n\t ", "...", "a", "Ünïcode Σ ß 日本語 ½ 'll", "x" * 3000, "ab" * 700, long, long[:-900],
            plain[0], plain[0], near, prose(30) + shared + prose(25), prose(9) + shared + prose(40), *plain]


def documents(spark: SparkSession) -> DataFrame:
    """The texts with ids, and columns whose names the operators also use."""
    rows = [(i, text, None if i % 5 == 0 else "aa", i, "x", 7) for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
