"""Versions with overlapping validity, brought into one history per key.

A catalogue may hold several rows of one key that are valid on the same day.
:func:`unbroken_periods` sweeps over each key's periods in order of time, with
the valid rows in a heap, and gives the deciding row's values for every
stretch of time. :func:`valid_at` then finds the period that holds each of a
set of points, in one pass over both in order, without pairing them all.

Bounds may be numbers or text. ``lo`` is the first point of a period, ``hi``
the first one after it.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelake.functions import lenient_float, strip_quotes
from wavelake.operators.lookups import CELL_HEADER, OFFER_HEADER

GEOGRAPHY = ["region", "wilaya", "commune", "longitude", "latitude"]
PLAN = ["line_type", "main_tp", "tariff_profile"]


def unbroken_periods(rows: DataFrame, key: str, values: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per key, the longest periods (``lo``, ``hi``) in which the same ``values`` hold.

    Where several rows of a key are valid, the first by ``order`` decides.
    Equal rows count once, so a key has no more rows than its catalogue has
    different versions of it; they are swept together.
    """
    ranked = rows.distinct().withColumn("_place", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    ranked = ranked.select(key, "lo", "hi", *values, "_place")

    def sweep(versions: pa.Table) -> pa.Table:
        rows = sorted(versions.to_pylist(), key=lambda r: r["lo"])
        bounds = sorted({r[b] for r in rows for b in ("lo", "hi")})
        valid: list[tuple[int, int]] = []
        periods: list[dict] = []
        ahead = 0
        for at, until in pairwise(bounds):
            while ahead < len(rows) and rows[ahead]["lo"] == at:
                heappush(valid, (rows[ahead]["_place"], ahead))
                ahead += 1
            while valid and rows[valid[0][1]]["hi"] <= at:
                heappop(valid)
            if not valid:
                continue
            held = {c: rows[valid[0][1]][c] for c in (key, *values)}
            if periods and periods[-1]["hi"] == at and all(periods[-1][c] == held[c] for c in values):
                periods[-1]["hi"] = until
            else:
                periods.append({**held, "lo": at, "hi": until})
        return pa.Table.from_pylist(periods, versions.schema.remove(versions.schema.get_field_index("_place")))

    schema = ", ".join(f"`{c}` {t}" for c, t in ranked.drop("_place").dtypes)
    return ranked.groupBy(key).applyInArrow(sweep, schema)


def valid_at(points: DataFrame, periods: DataFrame, key: str, at: str, values: Sequence[str]) -> DataFrame:
    """For each different (``key``, ``at``) of ``points``, the ``values`` of the period that holds it; others are left out."""
    held = F.struct("hi", *values)
    starts = periods.select(key, F.col("lo").alias(at), F.lit(0).alias("_point"), held.alias("_period"))
    asked = points.select(key, at).distinct().withColumn("_point", F.lit(1))
    latest = F.last("_period", ignorenulls=True).over(Window.partitionBy(key).orderBy(at, "_point"))
    found = starts.unionByName(asked, allowMissingColumns=True).withColumn("_period", latest)
    return found.filter((F.col("_point") == 1) & (F.col("_period.hi") > F.col(at))).select(
        key, at, *[F.col(f"_period.{c}").alias(c) for c in values])


def _day(c: str) -> Column:
    """A real date written ``yyyy-MM-dd``, as a number of days; else NULL."""
    return F.unix_date(F.regexp_extract(c, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0).try_cast("date"))


def cell_periods(cell_site: DataFrame) -> DataFrame:
    """Periods of each cell's geography, in days.

    The row with the latest start decides, then the latest update, then the
    smallest geography, NULLs last.
    """
    rows = cell_site.filter((F.col("id") != CELL_HEADER) & F.col("id").isNotNull()).select(
        "id", _day("start_date").alias("lo"), (_day("end_date") + 1).alias("hi"), "update_dttm",
        "region", "wilaya", "commune", lenient_float("longitude").alias("longitude"),
        lenient_float("altitude").alias("latitude"),
    )
    order = [F.col("lo").desc(), F.col("update_dttm").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in GEOGRAPHY]]
    return unbroken_periods(rows.filter("lo < hi"), "id", GEOGRAPHY, order)


def cell_geography_history(cell_site: DataFrame) -> DataFrame:
    """One row per cell and unbroken run of days with the same geography; periods never overlap."""
    return cell_periods(cell_site).select(
        "id", F.date_from_unix_date("lo").alias("valid_from"), F.date_from_unix_date(F.col("hi") - 1).alias("valid_to"),
        *GEOGRAPHY,
    )


def offer_periods(ofr: DataFrame) -> DataFrame:
    """Periods of each offer's plan, between texts of dates, by the rule of ``offer_catalog_as_of``."""
    cols = ["ofr_id", *PLAN, "start_date", "end_date", "record_deleted_flag"]
    rows = ofr.select(*[strip_quotes(c).alias(c) for c in cols]).filter(
        (F.col("ofr_id") != "") & (F.col("ofr_id") != OFFER_HEADER) & (F.col("start_date") <= F.col("end_date"))
        & ~F.coalesce(F.col("record_deleted_flag") == "1", F.lit(False)))
    # The smallest text after the last day.
    rows = rows.select("ofr_id", F.col("start_date").alias("lo"), F.concat("end_date", F.lit("\0")).alias("hi"), *PLAN)
    order = [F.col("lo").desc(), *[F.col(c).asc_nulls_last() for c in ("tariff_profile", "main_tp", "line_type")]]
    return unbroken_periods(rows, "ofr_id", PLAN, order)
