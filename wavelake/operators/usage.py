"""Cleaning and enrichment of the two usage feeds.

The 5G-side feed (``stg_egsn``) is counted entirely as 5G volume. The
legacy feed (``stg_egsn_5g``, despite its name) carries 50 repeating usage
slots and is the only source of 4G volume. Both are filtered, joined to
the offer lookup (an inner join: unknown offers are dropped, repeated offer
rows multiply usage) and to the cell lookup (a left join: unknown cells get
NULL geography).

Volumes are parsed, and the 100 legacy slot columns summed, in the first
projection after the scan, so no join or shuffle ever carries raw slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelake.functions import dot_volume, first_slot_day, sum_slots, usage_day
from wavelake.schemas import LEGACY_SLOTS

# Header titles that landed files leave in the data, matched exactly.
USAGE_TIME_HEADER = "timeOfFirstUsage"
OFFERING_HEADER = "OFFERING_ID"
ARRIVAL_HEADER = "File_Arriving_Date"

# Offer line types kept on the legacy side, before promotion to 5G.
LEGACY_LINE_TYPES = ("3G", "4G", "5G")

# The date of usage whose time can't be read.
UNKNOWN_DAY = "UNKNOWN"

# The records of each of the HEAVY_SIMS busiest SIMs are shared by SIM_PARTS tasks when they
# are looked up by IMSI. Any other SIM holds less than one record in HEAVY_SIMS.
HEAVY_SIMS, SIM_PARTS = 1_000, 16

ENRICHED_COLUMNS = [
    "date", "servedimsi", "offering_id", "line_type", "main_tp", "tariff_profile", "cell_id",
    "uplink_vol", "downlink_vol", "region", "wilaya", "commune", "longitude", "latitude",
]


def drop_header_rows(df: DataFrame, titles: dict[str, str]) -> DataFrame:
    """Drop rows where a column holds its header title (exact, case-sensitive).

    Like any comparison, this also drops rows where that column is NULL.
    """
    keep = F.lit(True)
    for column, title in titles.items():
        keep = keep & (F.col(column) != title)
    return df.filter(keep)


def require_values(df: DataFrame, not_null: Sequence[str] = (), not_empty: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose ``not_null`` columns are set and ``not_empty`` columns are not ''."""
    keep = F.lit(True)
    for column in not_null:
        keep = keep & F.col(column).isNotNull()
    for column in not_empty:
        keep = keep & (F.col(column) != "")
    return df.filter(keep)


def filter_line_types(df: DataFrame, allowed: Sequence[str] = LEGACY_LINE_TYPES) -> DataFrame:
    """Keep rows whose offer line type is exactly one of ``allowed``."""
    return df.filter(F.col("line_type").isin(*allowed))


def stamp_date(df: DataFrame, run_date: str) -> DataFrame:
    """Add the reporting day as the string column ``date``."""
    return df.withColumn("date", F.lit(run_date))


def has_usage_time(egsn: DataFrame) -> DataFrame:
    """5G-side rows with a usage time that are not the file's header row."""
    return drop_header_rows(require_values(egsn, not_null=["timeoffirstusage"]),
                            {"timeoffirstusage": USAGE_TIME_HEADER})


def legacy_records(egsn_5g: DataFrame) -> DataFrame:
    """Legacy rows with an offer id and an arrival date, header rows dropped."""
    kept = require_values(egsn_5g, not_null=["offering_id", "file_arriving_date"])
    return drop_header_rows(kept, {"offering_id": OFFERING_HEADER, "file_arriving_date": ARRIVAL_HEADER})


def subscribers_5g(egsn: DataFrame) -> DataFrame:
    """Distinct IMSIs seen on the 5G-side feed with a usage time.

    Offers and cells play no part, so a record that the offer join drops
    still counts. A NULL IMSI, if present, is one row.
    """
    return has_usage_time(egsn).select("servedimsi").distinct()


def usage_5g_volumes(egsn: DataFrame, by_day: bool = False) -> DataFrame:
    """Accepted 5G-side rows narrowed to the fields the KPI needs, volumes parsed.

    With ``by_day`` they also have their day of use as ``date``, or UNKNOWN.
    """
    day = [F.coalesce(usage_day("timeoffirstusage"), F.lit(UNKNOWN_DAY)).alias("date")] if by_day else []
    return has_usage_time(egsn).select(
        *day,
        "servedimsi",
        "offering_id",
        "cell_id",
        dot_volume("datavolumefbcuplink").alias("uplink_vol"),
        dot_volume("datavolumefbcdownlink").alias("downlink_vol"),
    )


def usage_legacy_volumes(egsn_5g: DataFrame, by_day: bool = False) -> DataFrame:
    """Accepted legacy rows with the 50 slots summed per direction.

    With ``by_day`` they also have the day of their first slot as ``date``, or UNKNOWN.
    """
    day = [F.coalesce(first_slot_day("ranstarttime", LEGACY_SLOTS), F.lit(UNKNOWN_DAY)).alias("date")] if by_day else []
    return legacy_records(egsn_5g).select(
        *day,
        "servedimsi",
        "offering_id",
        "cell_id",
        sum_slots("datavolumeuplink", LEGACY_SLOTS).alias("uplink_vol"),
        sum_slots("datavolumedownlink", LEGACY_SLOTS).alias("downlink_vol"),
    )


def join_offers(usage: DataFrame, offers: DataFrame) -> DataFrame:
    """Inner join on ``offering_id = ofr_id``; every matching offer row pairs."""
    return usage.join(offers, usage["offering_id"] == offers["ofr_id"], "inner").drop("ofr_id")


def join_cells(usage: DataFrame, cells: DataFrame) -> DataFrame:
    """Left join on ``cell_id = id``; unknown cells get NULL geography."""
    return usage.join(cells, usage["cell_id"] == cells["id"], "left").drop("id")


def heavy_sims(usage: DataFrame) -> DataFrame:
    """The HEAVY_SIMS SIMs with the most records, as ``_heavy``; counted in part before any shuffle."""
    counts = usage.filter("servedimsi IS NOT NULL").groupBy(F.col("servedimsi").alias("_heavy")).count()
    return counts.orderBy(F.col("count").desc(), "_heavy").limit(HEAVY_SIMS).select("_heavy")


def promote_5g(usage: DataFrame, subscribers: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """Set ``line_type`` to ``5G`` for IMSIs in ``subscribers``.

    A membership left join on ``servedimsi``; ``subscribers`` holds one row
    per IMSI, so no usage row is repeated, and a NULL IMSI never matches.
    One SIM can hold a large part of all records, so the records of ``heavy``
    SIMs (by default those of :func:`heavy_sims`) are dealt out over SIM_PARTS
    tasks, each of which gets the member; all others meet in one task.
    """
    heavy = F.broadcast(heavy_sims(usage) if heavy is None else heavy)
    last_part = F.when(F.col("_heavy").isNotNull(), SIM_PARTS - 1).otherwise(0)
    members = subscribers.filter("servedimsi IS NOT NULL").join(heavy, F.col("servedimsi") == F.col("_heavy"), "left")
    members = members.select(F.col("servedimsi").alias("_member"), F.lit(True).alias("_is_5g"),
                             F.explode(F.sequence(F.lit(0), last_part)).alias("_member_part"))
    dealt = usage.join(heavy, F.col("servedimsi") == F.col("_heavy"), "left").withColumn(
        "_part", F.pmod(F.xxhash64(*usage.columns), last_part + 1).cast("int")).drop("_heavy")
    same = (F.col("servedimsi") == F.col("_member")) & (F.col("_part") == F.col("_member_part"))
    return dealt.join(members, same, "left").withColumn(
        "line_type", F.when(F.col("_is_5g"), F.lit("5G")).otherwise(F.col("line_type"))
    ).drop("_member", "_is_5g", "_part", "_member_part")


def enrich_5g(egsn: DataFrame, offers: DataFrame, cells: DataFrame, run_date: str) -> DataFrame:
    """5G-side usage rows joined to offers and cells, dated ``run_date``."""
    usage = join_offers(usage_5g_volumes(egsn), offers)
    return stamp_date(join_cells(usage, cells), run_date).select(*ENRICHED_COLUMNS)


def enrich_legacy(egsn_5g: DataFrame, offers: DataFrame, cells: DataFrame, subscribers: DataFrame,
                  run_date: str) -> DataFrame:
    """Legacy usage rows joined to offers, promoted, joined to cells.

    Only 3G, 4G and 5G offers are kept, and the filter runs before
    promotion, so a 2G record is dropped even for a 5G subscriber.
    """
    usage = filter_line_types(join_offers(usage_legacy_volumes(egsn_5g), offers))
    usage = promote_5g(usage, subscribers, heavy_sims(egsn_5g))
    return stamp_date(join_cells(usage, cells), run_date).select(*ENRICHED_COLUMNS)
