"""Small helpers for building inputs and comparing results in tests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from wavelake.sources.staging import null_sentinel


def staging_table(spark: SparkSession, columns: list[str], text: str) -> DataFrame:
    """A staging table from pipe-separated lines naming some of its columns.

    The first line names the given columns; unnamed columns are ``?``.
    ``?`` then reads as NULL, as for landed files.
    """
    lines = text.strip().splitlines()
    head = lines[0].split("|")
    rows = [tuple(dict(zip(head, line.split("|"))).get(c, "?") for c in columns) for line in lines[1:]]
    schema = ", ".join(f"`{c}` string" for c in columns)
    return null_sentinel(spark.createDataFrame(rows, schema))


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _order(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, for multiset comparison."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_order)


def rows_of(df: DataFrame) -> list[tuple]:
    return normalized(df.collect())
