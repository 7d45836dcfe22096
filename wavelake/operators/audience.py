"""Distinct subscribers over any range of days, from stored daily summaries.

A day's summary is one sketch of subscriber numbers per wilaya, of a few KB at
most. Sketches of different days merge without counting anyone twice, so a
period is answered from its days' sketches alone, and a day that is stored
again replaces its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers: a standard error of less than 1 %.
SKETCH_SIZE = 14
UNKNOWN_WILAYA = "UNKNOWN"
SUMMARY_SCHEMA = "wilaya string, sketch binary, date string"


def daily_summaries(kpi: DataFrame) -> DataFrame:
    """A sketch of the subscribers in KPI rows, per date and wilaya; rows without an IMSI don't count."""
    named = kpi.filter("servedimsi IS NOT NULL").select(
        "date", F.coalesce("wilaya", F.lit(UNKNOWN_WILAYA)).alias("wilaya"), "servedimsi")
    return named.groupBy("date", "wilaya").agg(F.hll_sketch_agg("servedimsi", F.lit(SKETCH_SIZE)).alias("sketch"))


def subscribers_by_period(summaries: DataFrame, periods: Sequence[tuple[str, str]]) -> DataFrame:
    """Estimated subscribers per period and wilaya, and with a NULL wilaya for all of them together.

    ``periods`` are pairs of first and last day, ``yyyy-MM-dd``, both included.
    """
    spark = summaries.sparkSession
    asked = spark.createDataFrame(list(periods), "first string, last string").distinct()
    dated = summaries.withColumn("day", F.col("date").try_cast("date"))
    held = dated.join(F.broadcast(asked), (F.col("date") >= F.col("first")) & (F.col("date") <= F.col("last")))
    keys = [F.col(c).cast("date").alias(n) for c, n in (("first", "first_day"), ("last", "last_day"))]
    held = held.filter("day IS NOT NULL").select(*keys, "wilaya", "sketch")
    merged = held.groupingSets([["first_day", "last_day", "wilaya"], ["first_day", "last_day"]],
                               "first_day", "last_day", "wilaya").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("first_day", "last_day", "wilaya", F.hll_sketch_estimate("sketch").cast("double").alias("subscribers"))
