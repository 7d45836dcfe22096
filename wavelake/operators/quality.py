"""Data-quality and reconciliation reports over the staging feeds.

They explain where usage goes: which records the KPI rules drop and why,
which lookup keys are unknown or repeated, which values cannot be read,
and how files arrive. Each counts every staging row once: lookups are
reduced to one row per key before they are joined, so nothing multiplies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelake.functions import (
    comma_volume,
    dot_volume,
    lenient_bigint,
    parse_compact_timestamp,
    parse_usage_hour,
    sum_slots,
    volume_add,
    volume_sum,
)
from wavelake.operators.lookups import BROADCAST_MAX_ROWS, CELL_HEADER, lookup_rows
from wavelake.operators.usage import (
    ARRIVAL_HEADER,
    LEGACY_LINE_TYPES,
    OFFERING_HEADER,
    USAGE_TIME_HEADER,
)
from wavelake.schemas import LEGACY_SLOTS
from wavelake.sources.staging import sql_text

FEED_5G = "5g"
FEED_LEGACY = "legacy"

_UP_SLOTS = [f"datavolumeuplink{i}" for i in range(LEGACY_SLOTS)]
_DOWN_SLOTS = [f"datavolumedownlink{i}" for i in range(LEGACY_SLOTS)]


def _checked_broadcast(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if lookup_rows(df) <= BROADCAST_MAX_ROWS else df


def offer_flags(offers: DataFrame) -> DataFrame:
    """One row per offer id: whether any of its rows has a 3G, 4G or 5G line type."""
    return offers.groupBy(F.col("ofr_id").alias("_ofr")).agg(
        F.max(F.coalesce(F.col("line_type").isin(*LEGACY_LINE_TYPES), F.lit(False))).alias("_line_ok")
    )


def _header_5g() -> Column:
    return F.coalesce(F.col("timeoffirstusage") == USAGE_TIME_HEADER, F.lit(False))


def _header_legacy() -> Column:
    return F.coalesce(F.col("offering_id") == OFFERING_HEADER, F.lit(False)) | F.coalesce(
        F.col("file_arriving_date") == ARRIVAL_HEADER, F.lit(False)
    )


def classified_usage(egsn: DataFrame, egsn_5g: DataFrame, offers: DataFrame, keep: Sequence[str] = (),
                     keep_5g: Mapping[str, Column] | None = None) -> DataFrame:
    """Every staging usage row with the first KPI rule that drops it, or ``accepted``.

    Columns: feed, reason, servedimsi, servedmsisdn, offering_id, cell_id,
    timeoffirstusage, uplink, downlink, volume (NULL volumes as 0); then the
    columns to ``keep`` of both feeds and those of the 5G side (``keep_5g``).
    """
    keep_5g = keep_5g or {}
    flags = _checked_broadcast(offer_flags(offers))
    e5 = egsn.select(
        F.lit(FEED_5G).alias("feed"),
        "servedimsi", "servedmsisdn", "offering_id", "cell_id", "timeoffirstusage",
        F.coalesce(dot_volume("datavolumefbcuplink"), F.lit(0).cast("bigint")).alias("uplink"),
        F.coalesce(dot_volume("datavolumefbcdownlink"), F.lit(0).cast("bigint")).alias("downlink"),
        _header_5g().alias("_header"),
        F.lit(False).alias("_no_offer"),
        F.lit(False).alias("_no_arrival"),
        *keep, *[c.alias(n) for n, c in keep_5g.items()],
    )
    el = egsn_5g.select(
        F.lit(FEED_LEGACY).alias("feed"),
        "servedimsi", "servedmsisdn", "offering_id", "cell_id", F.lit(None).cast("string").alias("timeoffirstusage"),
        sum_slots("datavolumeuplink", LEGACY_SLOTS).alias("uplink"),
        sum_slots("datavolumedownlink", LEGACY_SLOTS).alias("downlink"),
        _header_legacy().alias("_header"),
        F.col("offering_id").isNull().alias("_no_offer"),
        F.col("file_arriving_date").isNull().alias("_no_arrival"),
        *keep,
    )
    rows = e5.unionByName(el, allowMissingColumns=True).join(flags, F.col("offering_id") == F.col("_ofr"), "left")
    is_5g = F.col("feed") == FEED_5G
    reason = (
        F.when(F.col("_header"), "header")
        .when(is_5g & F.col("timeoffirstusage").isNull(), "no_usage_time")
        .when(F.col("_no_offer"), "no_offer")
        .when(F.col("_no_arrival"), "no_arrival_date")
        .when(F.col("_ofr").isNull(), "unknown_offer")
        .when(~is_5g & ~F.col("_line_ok"), "line_type")
        .otherwise("accepted")
    )
    return rows.select(
        "feed", reason.alias("reason"), "servedimsi", "servedmsisdn", "offering_id", "cell_id", "timeoffirstusage",
        "uplink", "downlink", volume_add(F.col("uplink"), F.col("downlink")).alias("volume"),
        *keep, *keep_5g,
    )


def usage_volume_reconciliation(classified: DataFrame) -> DataFrame:
    """Records and volume per (feed, reason)."""
    return classified.groupBy("feed", "reason").agg(
        F.count(F.lit(1)).alias("records"), volume_sum("volume").alias("volume")
    )


def unknown_offer_ids(classified: DataFrame) -> DataFrame:
    """Per feed, offer ids that the offer lookup does not know, with their usage."""
    return (
        classified.filter(F.col("reason") == "unknown_offer")
        .groupBy("feed", "offering_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("servedimsi").alias("subscribers"),
            volume_sum("volume").alias("volume"),
        )
    )


def unknown_cell_usage(enriched_5g: DataFrame, enriched_legacy: DataFrame, cells: DataFrame) -> DataFrame:
    """Accepted usage whose cell id is not in the cell lookup, per feed and cell id."""
    ids = _checked_broadcast(cells.select(F.col("id").alias("_cell")).distinct())
    rows = enriched_5g.select(F.lit(FEED_5G).alias("feed"), "cell_id", "uplink_vol", "downlink_vol").unionByName(
        enriched_legacy.select(F.lit(FEED_LEGACY).alias("feed"), "cell_id", "uplink_vol", "downlink_vol")
    )
    unknown = rows.join(ids, F.col("cell_id") == F.col("_cell"), "left_anti")
    zero = F.lit(0).cast("bigint")
    volume = volume_add(F.coalesce(F.col("uplink_vol"), zero), F.coalesce(F.col("downlink_vol"), zero))
    return unknown.groupBy("feed", "cell_id").agg(
        F.count(F.lit(1)).alias("records"), volume_sum(volume).alias("volume")
    )


def usage_duplicate_summary(egsn: DataFrame, egsn_5g: DataFrame) -> DataFrame:
    """Total, distinct and surplus rows per (feed, file_id), header rows included.

    Takes the feeds as stored, so a ``?`` differs from a NULL. Only a digest
    of each row is shuffled, not its columns.
    """

    def per_file(df: DataFrame, feed: str) -> DataFrame:
        # As JSON, no two different rows read the same.
        digest = F.sha2(F.to_json(F.array(*df.columns)), 256).alias("_row")
        copies = df.groupBy("file_id", digest).agg(F.count(F.lit(1)).alias("_copies"))
        return copies.groupBy("file_id").agg(
            F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        ).select(F.lit(feed).alias("feed"), "file_id", "rows", "distinct_rows")

    out = per_file(egsn, FEED_5G).unionByName(per_file(egsn_5g, FEED_LEGACY))
    return out.withColumn("surplus", F.col("rows") - F.col("distinct_rows"))


def duplicate_lookup_keys(offers: DataFrame, cells: DataFrame) -> DataFrame:
    """Offer and cell ids with more than one lookup row, and their distinct rows."""

    def repeated(df: DataFrame, key: str, lookup: str) -> DataFrame:
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_id = copies.groupBy(F.col(key).alias("id")).agg(
            F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        return per_id.filter(F.col("rows") > 1).select(F.lit(lookup).alias("lookup"), "id", "rows", "distinct_rows")

    return repeated(offers, "ofr_id", "offer").unionByName(repeated(cells, "id", "cell"))


def _legacy_number(c: Column) -> Column:
    """The legacy slot rule before NULL becomes 0."""
    return lenient_bigint(F.replace(c, F.lit(",00"), F.lit("")))


def _unreadable(raw: Column, parsed: Column) -> Column:
    return raw.isNotNull() & parsed.isNull()


def malformed_volume_values(egsn: DataFrame, egsn_5g: DataFrame) -> DataFrame:
    """Raw volume texts that the feed's volume rule cannot read, with counts.

    Each row's unreadable values are filtered inside the row before the
    explode, so only malformed cells leave the scan.
    """

    def bad(cols: list[str], rule) -> Column:
        values = F.array(*[F.col(c) for c in cols])
        return F.filter(values, lambda x: _unreadable(x, rule(x)))

    e5 = egsn.filter(~_header_5g()).select(
        F.lit(FEED_5G).alias("feed"),
        F.explode(bad(["datavolumefbcuplink", "datavolumefbcdownlink"], dot_volume)).alias("raw_value"),
    )
    el = egsn_5g.filter(~_header_legacy()).select(
        F.lit(FEED_LEGACY).alias("feed"), F.explode(bad(_UP_SLOTS + _DOWN_SLOTS, _legacy_number)).alias("raw_value")
    )
    return e5.unionByName(el).groupBy("feed", "raw_value").agg(F.count(F.lit(1)).alias("occurrences"))


def arrival_profile(egsn: DataFrame, egsn_5g: DataFrame) -> DataFrame:
    """Records and distinct subscribers per (feed, file arrival date)."""
    rows = egsn.select(F.lit(FEED_5G).alias("feed"), "file_arriving_date", "servedimsi").unionByName(
        egsn_5g.select(F.lit(FEED_LEGACY).alias("feed"), "file_arriving_date", "servedimsi")
    )
    kept = rows.filter(~F.coalesce(F.col("file_arriving_date") == ARRIVAL_HEADER, F.lit(False)))
    return kept.groupBy("feed", "file_arriving_date").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("servedimsi").alias("subscribers")
    )


# Columns profiled per aggregate. Wider aggregates generate code too large
# to compile well; each chunk reads only its own columns from Parquet.
PROFILE_CHUNK = 24


def staging_null_profile(tables: dict[str, DataFrame], null_token: str = "?") -> DataFrame:
    """Per table and column: rows, NULL (or ``null_token``) values and empty values.

    ``tables`` are the raw staging tables, before the NULL token is mapped.
    Columns are profiled in chunks, one single-row aggregate per chunk,
    written as SQL expressions so that building the plan stays cheap.
    """
    token = sql_text(null_token)
    parts = []
    for name, df in tables.items():
        for start in range(0, len(df.columns), PROFILE_CHUNK):
            chunk = df.columns[start:start + PROFILE_CHUNK]
            aggs = ["count(1) AS _total"]
            for i, c in enumerate(chunk):
                q = "`" + c.replace("`", "``") + "`"
                aggs.append(f"count_if({q} IS NULL OR {q} = {token}) AS _n{i}")
                aggs.append(f"count_if({q} = '') AS _e{i}")
            cells = ", ".join(f"{sql_text(c)}, _n{i}, _e{i}" for i, c in enumerate(chunk))
            parts.append(df.selectExpr(*aggs).selectExpr(
                f"{sql_text(name)} AS table_name",
                f"stack({len(chunk)}, {cells}) AS (column_name, nulls, empties)",
                "_total AS total",
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "total", "nulls", "empties")


def party_extract_quality(extract: DataFrame) -> DataFrame:
    """Customer ids that are NULL or repeated in the extract, and whether repeats agree."""
    cols = ["Id", "first_name", "last_name", "city", "province", "contact_phone", "segmentation_category"]
    copies = extract.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = copies.groupBy("Id").agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_id.filter(F.col("Id").isNull() | (F.col("rows") > 1)).withColumn(
        "conflicting", F.col("distinct_rows") > 1
    )


def offer_usage_summary(classified: DataFrame, offers: DataFrame) -> DataFrame:
    """Per offer id: accepted records per feed, distinct subscribers and volume.

    Offers without usage appear with zeros.
    """
    accepted = classified.filter(F.col("reason") == "accepted")
    usage = accepted.groupBy("offering_id").agg(
        F.count_if(F.col("feed") == FEED_5G).alias("records_5g"),
        F.count_if(F.col("feed") == FEED_LEGACY).alias("records_legacy"),
        F.countDistinct("servedimsi").alias("subscribers"),
        volume_sum("volume").alias("volume"),
    )
    ids = offers.select(F.col("ofr_id")).distinct()
    joined = ids.join(usage, ids["ofr_id"] == usage["offering_id"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "ofr_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("records_5g", "records_legacy", "subscribers", "volume")],
    )


def cell_traffic(classified: DataFrame, cells: DataFrame) -> DataFrame:
    """Per cell id over both feeds' non-header rows: records, subscribers, volume, known."""
    rows = classified.filter(F.col("reason") != "header")
    per_cell = rows.groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("servedimsi").alias("subscribers"),
        volume_sum("volume").alias("volume"),
    )
    ids = _checked_broadcast(cells.select(F.col("id").alias("_cell")).distinct())
    joined = per_cell.join(ids, F.col("cell_id") == F.col("_cell"), "left")
    return joined.select("cell_id", "records", "subscribers", "volume", F.col("_cell").isNotNull().alias("known"))


def hourly_5g_traffic(classified: DataFrame) -> DataFrame:
    """Accepted 5G-side records, subscribers and volume per hour of first usage."""
    rows = classified.filter((F.col("feed") == FEED_5G) & (F.col("reason") == "accepted"))
    hour = parse_usage_hour("timeoffirstusage").alias("hour")
    return rows.groupBy(hour).agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("servedimsi").alias("subscribers"),
        volume_sum("uplink").alias("uplink"),
        volume_sum("downlink").alias("downlink"),
    )


def imsi_msisdn_mapping(classified: DataFrame) -> DataFrame:
    """Per IMSI over both feeds: the sorted distinct phone numbers seen, and records."""
    rows = classified.filter((F.col("reason") != "header") & F.col("servedimsi").isNotNull())
    pairs = rows.groupBy("servedimsi", "servedmsisdn").agg(F.count(F.lit(1)).alias("_records"))
    return pairs.groupBy("servedimsi").agg(
        F.array_sort(F.collect_list("servedmsisdn")).alias("msisdns"),
        F.sum("_records").alias("records"),
    )


def unregistered_subscribers(classified: DataFrame, party: DataFrame) -> DataFrame:
    """Phone numbers active in usage that no current party row carries.

    Usage is counted per number first, so a busy number is one row in the join.
    """
    rows = classified.filter((F.col("reason") != "header") & F.col("servedmsisdn").isNotNull())
    numbers = rows.groupBy("servedmsisdn").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("servedimsi").alias("imsis")
    )
    known = party.select(F.col("msisdn")).filter(F.col("msisdn").isNotNull()).distinct()
    return numbers.join(known, numbers["servedmsisdn"] == known["msisdn"], "left_anti")


def segment_5g_volume(classified: DataFrame, party: DataFrame) -> DataFrame:
    """Accepted 5G-side usage per customer segment, linked by phone number.

    When several party rows share a number, the smallest id decides; an
    unmatched record is ``NO_PARTY`` and a NULL segment ``UNKNOWN``. Usage is
    totalled per number and SIM before the join.
    """
    owner = party.filter(F.col("msisdn").isNotNull()).groupBy("msisdn").agg(
        F.min(F.struct(F.col("Id").isNull().alias("n"), F.col("Id").alias("id"),
                       F.col("segmentation_category").alias("seg"))).alias("_owner")
    )
    accepted = classified.filter((F.col("feed") == FEED_5G) & (F.col("reason") == "accepted"))
    rows = accepted.groupBy("servedmsisdn", "servedimsi").agg(
        F.count(F.lit(1)).alias("_records"), volume_sum("volume").alias("volume")
    )
    joined = rows.join(owner, rows["servedmsisdn"] == owner["msisdn"], "left")
    segment = F.when(F.col("msisdn").isNull(), F.lit("NO_PARTY")).otherwise(
        F.coalesce(F.col("_owner.seg"), F.lit("UNKNOWN"))
    )
    return joined.groupBy(segment.alias("segment")).agg(
        F.sum("_records").alias("records"),
        F.countDistinct("servedimsi").alias("subscribers"),
        volume_sum("volume").alias("volume"),
    )


def home_wilaya_mismatch(classified: DataFrame, cell_site: DataFrame, party: DataFrame) -> DataFrame:
    """Customers whose registered wilaya differs from where their phone mostly uses data.

    A phone's usage wilaya is the cell ``code_wilaya`` with the most
    (record, cell row) pairs, ties to the smallest code.
    """
    sites = cell_site.filter(
        F.col("id").isNotNull() & (F.col("id") != CELL_HEADER) & F.col("code_wilaya").isNotNull()
    ).select(F.col("id").alias("_cell"), "code_wilaya")
    sites = _checked_broadcast(sites)
    usage = classified.filter(
        (F.col("feed") == FEED_5G) & (F.col("reason") == "accepted") & F.col("servedmsisdn").isNotNull()
    )
    pairs = usage.join(sites, usage["cell_id"] == sites["_cell"], "inner")
    counts = pairs.groupBy("servedmsisdn", "code_wilaya").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("servedmsisdn").agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("code_wilaya").alias("code"))).alias("_best")
    )
    matched = party.join(best, party["msisdn"] == best["servedmsisdn"], "inner")
    usage_wilaya = F.col("_best.code")
    return matched.filter(F.col("wilaya").isNull() | (F.col("wilaya") != usage_wilaya)).select(
        "Id",
        "msisdn",
        F.col("wilaya").alias("party_wilaya"),
        usage_wilaya.alias("usage_wilaya"),
        (-F.col("_best.neg")).alias("records"),
    )


def legacy_slot_usage(egsn_5g: DataFrame) -> DataFrame:
    """One row per used slot of the legacy feed, volumes and times parsed.

    A slot is used when any of its four fields is present. The slots are
    filtered inside each row before the explode.
    """
    rows = egsn_5g.filter(~_header_legacy())
    slots = F.array(*[
        F.struct(
            F.lit(i).alias("slot"),
            F.col(f"datavolumeuplink{i}").alias("up"),
            F.col(f"datavolumedownlink{i}").alias("down"),
            F.col(f"ranstarttime{i}").alias("start"),
            F.col(f"ranendtime{i}").alias("end"),
        )
        for i in range(LEGACY_SLOTS)
    ])
    used = F.filter(
        slots, lambda s: s["up"].isNotNull() | s["down"].isNotNull() | s["start"].isNotNull() | s["end"].isNotNull()
    )
    exploded = rows.select("file_id", "chargingid", "servedimsi", F.inline(used))
    return exploded.select(
        "file_id",
        "chargingid",
        "servedimsi",
        F.col("slot").cast("int").alias("slot"),
        comma_volume("up").alias("uplink"),
        comma_volume("down").alias("downlink"),
        parse_compact_timestamp("start").alias("start_time"),
        parse_compact_timestamp("end").alias("end_time"),
    )




def subscriber_mobility(classified: DataFrame, cells: DataFrame, run_date: str) -> DataFrame:
    """Per subscriber on the day: accepted 5G-side records, and how many cells,
    wilayas and regions they were served by.

    Records are counted once each, before any lookup join; distinct counts
    take every lookup row of a used cell, and records on a cell id that
    the lookup does not know are counted apart.
    """
    usage = classified.filter((F.col("feed") == FEED_5G) & (F.col("reason") == "accepted"))
    per_cell = usage.groupBy("servedimsi", "cell_id").agg(F.count(F.lit(1)).alias("_n"))
    ids = _checked_broadcast(cells.select(F.col("id").alias("_known")).distinct())
    flagged = per_cell.join(ids, per_cell["cell_id"] == ids["_known"], "left")
    counts = flagged.groupBy("servedimsi").agg(
        F.sum("_n").alias("records"),
        F.sum(F.when(F.col("_known").isNull(), F.col("_n")).otherwise(0)).alias("unknown_cell_records"),
        F.countDistinct("cell_id").alias("cells"),
    )
    geo = _checked_broadcast(cells.select(F.col("id").alias("_cell"), "wilaya", "region").distinct())
    places = per_cell.join(geo, per_cell["cell_id"] == geo["_cell"], "inner").groupBy("servedimsi").agg(
        F.countDistinct("wilaya").alias("wilayas"), F.countDistinct("region").alias("regions")
    )
    zero = F.lit(0).cast("bigint")
    return counts.join(places, counts["servedimsi"].eqNullSafe(places["servedimsi"]), "left").select(
        F.lit(run_date).alias("date"),
        counts["servedimsi"],
        "records",
        "cells",
        F.coalesce("wilayas", zero).alias("wilayas"),
        F.coalesce("regions", zero).alias("regions"),
        "unknown_cell_records",
    )


def offer_version_conflicts(classified: DataFrame, offers: DataFrame) -> DataFrame:
    """Offer ids whose lookup rows disagree on line type, plan or tariff profile.

    Counts distinct non-NULL values of each attribute over the id's rows,
    and the accepted usage records of each feed that carry the id, which
    the KPI multiplies by the id's row count.
    """
    versions = offers.groupBy("ofr_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("line_type").alias("line_types"),
        F.countDistinct("main_tp").alias("main_tps"),
        F.countDistinct("tariff_profile").alias("tariff_profiles"),
    ).filter((F.col("line_types") > 1) | (F.col("main_tps") > 1) | (F.col("tariff_profiles") > 1))
    usage = classified.filter(F.col("reason") == "accepted").groupBy("offering_id").agg(
        F.count_if(F.col("feed") == FEED_5G).alias("records_5g"),
        F.count_if(F.col("feed") == FEED_LEGACY).alias("records_legacy"),
    )
    joined = versions.join(usage, versions["ofr_id"] == usage["offering_id"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "ofr_id", "rows", "line_types", "main_tps", "tariff_profiles",
        F.coalesce("records_5g", zero).alias("records_5g"),
        F.coalesce("records_legacy", zero).alias("records_legacy"),
    )



def customer_data_activity(classified: DataFrame, party: DataFrame) -> DataFrame:
    """Per registered wilaya: current customers, those whose phone used data,
    and those with 5G-side usage, counted as distinct customer ids.

    Usage is reduced to one row per phone number before it meets the party
    rows, so a heavily used number costs one row in the join.
    """
    usage = classified.filter((F.col("reason") == "accepted") & F.col("servedmsisdn").isNotNull())
    phones = usage.groupBy("servedmsisdn").agg(F.max(F.col("feed") == FEED_5G).alias("_on_5g"))
    joined = party.join(phones, party["msisdn"] == phones["servedmsisdn"], "left")
    active = F.col("servedmsisdn").isNotNull()
    return joined.groupBy(F.coalesce(F.col("wilaya"), F.lit("UNKNOWN")).alias("wilaya")).agg(
        F.countDistinct("Id").alias("customers"),
        F.countDistinct(F.when(active, F.col("Id"))).alias("active_customers"),
        F.countDistinct(F.when(active & F.col("_on_5g"), F.col("Id"))).alias("customers_5g"),
    )

__all__ = [
    "arrival_profile",
    "cell_traffic",
    "classified_usage",
    "duplicate_lookup_keys",
    "home_wilaya_mismatch",
    "hourly_5g_traffic",
    "imsi_msisdn_mapping",
    "legacy_slot_usage",
    "malformed_volume_values",
    "offer_usage_summary",
    "party_extract_quality",
    "segment_5g_volume",
    "staging_null_profile",
    "unknown_cell_usage",
    "unknown_offer_ids",
    "unregistered_subscribers",
    "usage_duplicate_summary",
    "usage_volume_reconciliation",
    "subscriber_mobility",
    "offer_version_conflicts",
    "customer_data_activity",
]
