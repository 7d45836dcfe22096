"""Offer and cell lookups, and size-checked broadcasting.

Both catalogues keep their size when more usage lands, so the KPI joins
broadcast them to every task. The size is still checked at run time:
:func:`bounded_broadcast` hints a broadcast only when the lookup holds at
most ``max_rows`` rows, and otherwise leaves the join to a shuffle, where
adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelake.functions import lenient_float, strip_quotes
from wavelake.operators.usage import drop_header_rows, require_values

# Largest lookup, in rows, that is shipped whole to every task. Lookup rows
# are a handful of short strings, so this bounds a broadcast at tens of MB.
BROADCAST_MAX_ROWS = 500_000

OFFER_HEADER = "OFR_ID"
CELL_HEADER = "ID"


def lookup_rows(df: DataFrame, cap: int = BROADCAST_MAX_ROWS) -> int:
    """Rows of ``df``, counting no further than ``cap + 1``."""
    return df.limit(cap + 1).count()


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    Counting stops after ``max_rows + 1`` rows, so the check costs at most
    one bounded scan of the lookup.
    """
    if lookup_rows(df, max_rows) <= max_rows:
        return F.broadcast(df)
    return df


def offer_lookup(ofr: DataFrame) -> DataFrame:
    """Offer id and its three plan attributes, quotes removed.

    One row per kept catalogue row: repeats and versions all stay, and
    validity and deletion columns are ignored. Header rows and NULL or
    empty ids are dropped.
    """
    cleaned = ofr.select(
        strip_quotes("ofr_id").alias("ofr_id"),
        strip_quotes("line_type").alias("line_type"),
        strip_quotes("main_tp").alias("main_tp"),
        strip_quotes("tariff_profile").alias("tariff_profile"),
    )
    return drop_header_rows(require_values(cleaned, not_null=["ofr_id"], not_empty=["ofr_id"]),
                            {"ofr_id": OFFER_HEADER})


def cell_lookup(cell_site: DataFrame) -> DataFrame:
    """Cell id with geography and coordinates; header and NULL ids dropped.

    Text is kept as given. ``altitude`` holds the latitude.
    """
    kept = drop_header_rows(require_values(cell_site, not_null=["id"]), {"id": CELL_HEADER})
    return kept.select(
        "id",
        "region",
        "wilaya",
        "commune",
        lenient_float("longitude").alias("longitude"),
        lenient_float("altitude").alias("latitude"),
    )


def _valid_on(as_of: str):
    return (F.col("start_date") <= F.lit(as_of)) & (F.col("end_date") >= F.lit(as_of))


def offer_catalog_as_of(ofr: DataFrame, as_of: str) -> DataFrame:
    """One current, undeleted version per offer id as valid on ``as_of``.

    Ties on the latest start date go to the smallest
    (tariff_profile, main_tp, line_type), NULLs last.
    """
    cols = ["ofr_id", "line_type", "main_tp", "tariff_profile", "start_date", "end_date", "record_deleted_flag"]
    cleaned = ofr.select(*[strip_quotes(c).alias(c) for c in cols])
    valid = cleaned.filter(
        F.col("ofr_id").isNotNull()
        & (F.col("ofr_id") != "")
        & (F.col("ofr_id") != OFFER_HEADER)
        & ~F.coalesce(F.col("record_deleted_flag") == "1", F.lit(False))
        & _valid_on(as_of)
    )
    order = Window.partitionBy("ofr_id").orderBy(
        F.col("start_date").desc(),
        F.col("tariff_profile").asc_nulls_last(),
        F.col("main_tp").asc_nulls_last(),
        F.col("line_type").asc_nulls_last(),
        F.col("end_date").asc_nulls_last(),
    )
    return (
        valid.withColumn("_rank", F.row_number().over(order))
        .filter("_rank = 1")
        .select("ofr_id", "line_type", "main_tp", "tariff_profile", "start_date", "end_date")
    )


def _valid_cells(cell_site: DataFrame, as_of: str) -> DataFrame:
    return cell_site.filter(F.col("id").isNotNull() & (F.col("id") != CELL_HEADER) & _valid_on(as_of))


def _newest_cell_first() -> list[Column]:
    return [F.col("start_date").desc(), F.col("update_dttm").desc_nulls_last(),
            *[F.col(c).asc_nulls_last() for c in ("region", "wilaya", "commune")]]


def newest_cell_rows(cell_site: DataFrame, as_of: str) -> DataFrame:
    """The catalogue rows that :func:`cell_catalog_as_of` chooses from, ties included."""
    rank = F.rank().over(Window.partitionBy("id").orderBy(*_newest_cell_first()))
    return _valid_cells(cell_site, as_of).withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def cell_catalog_as_of(cell_site: DataFrame, as_of: str) -> DataFrame:
    """One version per cell id as valid on ``as_of``, coordinates parsed.

    The latest start date wins, then the latest update time, then the
    smallest (region, wilaya, commune), NULLs last.
    """
    valid = _valid_cells(cell_site, as_of)
    order = Window.partitionBy("id").orderBy(
        *_newest_cell_first(),
        F.col("longitude").asc_nulls_last(),
        F.col("altitude").asc_nulls_last(),
    )
    return (
        valid.withColumn("_rank", F.row_number().over(order))
        .filter("_rank = 1")
        .select(
            "id",
            "region",
            "wilaya",
            "commune",
            lenient_float("longitude").alias("longitude"),
            lenient_float("altitude").alias("latitude"),
            "start_date",
        )
    )


__all__ = [
    "BROADCAST_MAX_ROWS",
    "bounded_broadcast",
    "lookup_rows",
    "cell_catalog_as_of",
    "cell_lookup",
    "newest_cell_rows",
    "offer_catalog_as_of",
    "offer_lookup",
]
