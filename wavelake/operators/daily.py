"""Daily per-subscriber aggregates and the KPI table.

The KPI has one row per (date, servedimsi): 5G and 4G volume, one
representative plan and the most frequent location, merged from the
5G-side and legacy feeds.

Plan choices, made for large feeds:

* Each feed is scanned once. A first aggregate groups by subscriber and
  location, with map-side partial aggregation, so a heavy subscriber (a
  gateway SIM can hold a tenth of all records) collapses to one row per
  location before anything is shuffled. A second aggregate per subscriber
  then yields totals, the representative plan and the dominant location
  together.
* Promotion of legacy usage to 5G depends only on the IMSI, so it is
  applied to the per-subscriber rows, not to every record.
* Plan and location tuples are replaced by integer ranks taken on the
  small lookups, so every aggregate buffer is a fixed-width number and
  runs as a hash aggregate; broadcast joins decode the ranks afterwards.
* Within one run the date is a constant, so the KPI groups and joins on
  ``servedimsi`` alone. Every join input then holds one row per IMSI and
  is already hash-partitioned on it, so the merge adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelake.functions import key_field, nulls_last_key, record_key, volume_add, volume_sum
from wavelake.operators.lookups import BROADCAST_MAX_ROWS, lookup_rows
from wavelake.operators.usage import (
    enrich_5g,
    filter_line_types,
    enrich_legacy,
    join_cells,
    join_offers,
    usage_5g_volumes,
    usage_legacy_volumes,
)
from wavelake.plans.workspace import shared_folder

GEO_COLUMNS = ["region", "wilaya", "commune", "longitude", "latitude"]
KEYS = ["date", "servedimsi"]
UNKNOWN = "UNKNOWN"


def _plan_key(*cols: str) -> Column:
    return nulls_last_key(*cols)


def _location_key(count: Column) -> Column:
    """Orders locations by count descending, then geography ascending, NULLs last."""
    return F.struct((-count).alias("neg_count"), nulls_last_key(*GEO_COLUMNS).alias("geo"))


def _location_fields(key: Column, count_name: str | None = None) -> list[Column]:
    geo = key.getField("geo")
    cols = [key_field(geo, i).alias(c) for i, c in enumerate(GEO_COLUMNS)]
    if count_name:
        cols.append((-key.getField("neg_count")).alias(count_name))
    return cols


def daily_usage_5g(enriched: DataFrame) -> DataFrame:
    """5G-side uplink and downlink totals per (date, servedimsi).

    A sum over only NULL volumes is NULL. The plan attributes come from one
    row: the smallest (main_tp, tariff_profile, line_type), NULLs last.
    """
    agg = enriched.groupBy(*KEYS).agg(
        volume_sum("uplink_vol").alias("uplink_5g"),
        volume_sum("downlink_vol").alias("downlink_5g"),
        F.min(_plan_key("main_tp", "tariff_profile", "line_type")).alias("_plan"),
    )
    return agg.select(
        *KEYS, "uplink_5g", "downlink_5g",
        key_field("_plan", 0).alias("main_tp"),
        key_field("_plan", 1).alias("tariff_profile"),
        key_field("_plan", 2).alias("line_type"),
    )


def usage_by_line_type(enriched: DataFrame) -> DataFrame:
    """Legacy uplink and downlink totals per (date, servedimsi, line_type)."""
    return enriched.groupBy(*KEYS, "line_type").agg(
        volume_sum("uplink_vol").alias("uplink_legacy"),
        volume_sum("downlink_vol").alias("downlink_legacy"),
    )


def split_by_generation(up: str = "uplink_vol", down: str = "downlink_vol") -> dict[str, Column]:
    """Legacy volumes routed to a 5G or a non-5G column, with 0 in the other."""
    is_5g = F.col("line_type") == "5G"
    zero = F.lit(0).cast("bigint")
    return {
        "uplink_5g_from_legacy": F.when(is_5g, F.col(up)).otherwise(zero),
        "downlink_5g_from_legacy": F.when(is_5g, F.col(down)).otherwise(zero),
        "uplink_4g": F.when(~is_5g, F.col(up)).otherwise(zero),
        "downlink_4g": F.when(~is_5g, F.col(down)).otherwise(zero),
    }


def _split_sums() -> list[Column]:
    return [volume_sum(v).alias(n) for n, v in split_by_generation().items()]


def daily_usage_legacy(enriched: DataFrame) -> DataFrame:
    """Legacy totals per (date, servedimsi), split into 5G and the rest.

    3G volume counts as 4G. One conditional aggregate replaces a roll-up
    by line type followed by a second roll-up per subscriber.
    """
    agg = enriched.groupBy(*KEYS).agg(
        *_split_sums(),
        F.min(_plan_key("main_tp", "tariff_profile", "line_type")).alias("_plan"),
    )
    return agg.select(
        *KEYS, "uplink_5g_from_legacy", "downlink_5g_from_legacy", "uplink_4g", "downlink_4g",
        key_field("_plan", 0).alias("main_tp"),
        key_field("_plan", 1).alias("tariff_profile"),
        key_field("_plan", 2).alias("line_type"),
    )


def location_counts(enriched_5g: DataFrame, enriched_legacy: DataFrame) -> DataFrame:
    """Records per side, subscriber, day and five-column location.

    Rows with a NULL region are left out; NULLs group together, and rows
    multiplied by repeated lookups count each time.
    """
    sides = enriched_5g.select(F.lit("5g").alias("side"), *KEYS, *GEO_COLUMNS).unionByName(
        enriched_legacy.select(F.lit("legacy").alias("side"), *KEYS, *GEO_COLUMNS)
    )
    return (
        sides.filter(F.col("region").isNotNull())
        .groupBy("side", *KEYS, *GEO_COLUMNS)
        .agg(F.count(F.lit(1)).alias("records"))
    )


def dominant_location(counts: DataFrame) -> DataFrame:
    """The location with the most records per (side, date, servedimsi).

    Ties go to the smallest (region, wilaya, commune, longitude, latitude),
    NULLs last. A per-group ``min`` of an ordering struct picks it without
    a window, and aggregates partially before the shuffle.
    """
    best = counts.groupBy("side", *KEYS).agg(F.min(_location_key(F.col("records"))).alias("_best"))
    return best.select("side", *KEYS, *_location_fields(F.col("_best"), "records"))


# Ranks of locations are packed below record counts in one decimal key, so
# that a plain ``max`` picks the most frequent location and, on ties, the
# first in geography order.
_RANKS = 2**31


def _ranked(lookup: DataFrame, cols: Sequence[str], name: str, small: bool) -> DataFrame:
    """``lookup`` with the dense rank ``name`` of its tuples of ``cols``, ascending with NULLs last.

    A lookup checked ``small`` is ranked in one task. Otherwise its distinct
    tuples are dealt out by ranges and ranked within each, on top of the
    tuples in the ranges before.
    """
    order = [F.col(c).asc_nulls_last() for c in cols]
    if small:
        return lookup.withColumn(name, F.dense_rank().over(Window.orderBy(*order)))
    shared_folder(lookup.sparkSession)
    tuples = lookup.select(*cols).distinct().repartitionByRange(*order)
    tuples = tuples.withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = tuples.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))  # one row for each task
    before = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    ranks = tuples.withColumn("_within", within).join(before, "_part").select(
        *[F.col(c).alias(f"_of_{c}") for c in cols], (F.col("_before") + F.col("_within")).cast("int").alias(name)
    )
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in cols])
    return lookup.join(ranks, same).drop(*[f"_of_{c}" for c in cols])


def rank_offers(offers: DataFrame, small: bool = True) -> DataFrame:
    """Offer lookup with ``_plan_rank``, the rank of its plan tuple.

    Ranks order (main_tp, tariff_profile, line_type) ascending, NULLs last,
    so the smallest rank of a group also carries the group's smallest
    (main_tp, tariff_profile).
    """
    return _ranked(offers, ["main_tp", "tariff_profile", "line_type"], "_plan_rank", small)


def rank_cells(cells: DataFrame, small: bool = True) -> DataFrame:
    """Cell lookup with ``_loc_rank``, the rank of its location in geography order.

    Cells with a NULL region get no rank, as they never count as a location.
    """
    ranked = _ranked(cells, GEO_COLUMNS, "_loc_rank", small)
    return ranked.withColumn("_loc_rank", F.when(F.col("region").isNotNull(), F.col("_loc_rank")))


def _with_day(df: DataFrame, *keys: str) -> list[str]:
    """``keys``, after the ``date`` if the rows are told apart by day."""
    return [*(["date"] if "date" in df.columns else []), *keys]


def _by_location(rows: DataFrame, values: dict[str, Column], ranks: list[str]) -> DataFrame:
    """Per (IMSI, location rank), and day if there is one: record count, sums of ``values`` and smallest ``ranks``.

    All buffers are fixed-width numbers, so this runs as a hash aggregate
    with map-side partial aggregation. The results add up across inputs:
    partials of two sets of rows merge into the partials of their union.
    """
    return rows.groupBy(*_with_day(rows, "servedimsi", "_loc_rank")).agg(
        F.count(F.lit(1)).alias("_n"),
        *[volume_sum(v).alias(n) for n, v in values.items()],
        *[F.min(r).alias(r) for r in ranks],
    )


def _per_subscriber(by_location: DataFrame, values: list[str], ranks: list[str]) -> DataFrame:
    """Per IMSI: total sums, smallest ranks and the packed best location."""
    count = F.col("_n").cast("decimal(20,0)") * F.lit(_RANKS).cast("decimal(10,0)")
    packed = (count + (F.lit(_RANKS - 1) - F.col("_loc_rank"))).cast("decimal(38,0)")
    return by_location.groupBy(*_with_day(by_location, "servedimsi")).agg(
        *[volume_sum(n).alias(n) for n in values],
        *[F.min(r).alias(r) for r in ranks],
        F.max(packed).alias("_loc_key"),
    )


def _unpack_location(key: str) -> Column:
    return (F.lit(_RANKS - 1) - (F.col(key) % F.lit(_RANKS))).cast("int")


SIDE_5G_VALUES = ["uplink_5g", "downlink_5g"]
SIDE_LEGACY_VALUES = ["uplink_5g_from_legacy", "downlink_5g_from_legacy", "uplink_4g", "downlink_4g"]


def partials_5g(side_5g: DataFrame) -> DataFrame:
    """Per (IMSI, location) partial totals of ranked, enriched 5G-side rows."""
    values = {"uplink_5g": F.col("uplink_vol"), "downlink_5g": F.col("downlink_vol")}
    return _by_location(side_5g, values, ["_plan_rank"])


def partials_legacy(side_legacy: DataFrame) -> DataFrame:
    """Per (IMSI, location) partial totals of ranked, enriched legacy rows, before promotion."""
    return _by_location(side_legacy, split_by_generation(), ["_plan_rank"])


def kpi_from_sides(side_5g: DataFrame, side_legacy: DataFrame, members: DataFrame,
                   offers: DataFrame, cells: DataFrame, run_date: str, broadcast_dims: bool = True) -> DataFrame:
    """Merge the ranked, enriched rows of both feeds into KPI rows.

    ``side_5g`` and ``side_legacy`` carry ``_plan_rank`` and ``_loc_rank``
    from :func:`rank_offers` and :func:`rank_cells`; ``side_legacy`` is the
    legacy feed before promotion, and ``members`` the 5G-side IMSIs.
    """
    return kpi_from_partials(partials_5g(side_5g), partials_legacy(side_legacy), members,
                             offers, cells, run_date, broadcast_dims)


def kpi_from_partials(part_5g: DataFrame, part_legacy: DataFrame, members: DataFrame,
                      offers: DataFrame, cells: DataFrame, run_date: str | None, broadcast_dims: bool = True) -> DataFrame:
    """KPI rows from per-(IMSI, location) partials of both feeds.

    Without a ``run_date`` the partials have a ``date`` each, and so do the rows.

    ``offers`` and ``cells`` are the ranked lookups that decode the ranks.
    ``broadcast_dims`` says whether the decoding tables, which are no larger
    than the lookups, were checked small enough to broadcast.
    """
    hint = F.broadcast if broadcast_dims else (lambda d: d)
    a = _per_subscriber(part_5g, SIDE_5G_VALUES, ["_plan_rank"])
    b = _per_subscriber(part_legacy, SIDE_LEGACY_VALUES, ["_plan_rank"])
    promoted = members.filter(F.col("servedimsi").isNotNull()).select("servedimsi", F.lit(True).alias("_promoted"))
    b = b.join(promoted, "servedimsi", "left")
    is_promoted = F.coalesce(F.col("_promoted"), F.lit(False))
    zero = F.lit(0).cast("bigint")
    keys = _with_day(a, "servedimsi")
    b = b.select(
        *keys,
        F.when(is_promoted, volume_add(F.col("uplink_5g_from_legacy"), F.col("uplink_4g")))
        .otherwise(F.col("uplink_5g_from_legacy")).alias("up5_l"),
        F.when(is_promoted, volume_add(F.col("downlink_5g_from_legacy"), F.col("downlink_4g")))
        .otherwise(F.col("downlink_5g_from_legacy")).alias("dn5_l"),
        F.when(is_promoted, zero).otherwise(F.col("uplink_4g")).alias("up4_l"),
        F.when(is_promoted, zero).otherwise(F.col("downlink_4g")).alias("dn4_l"),
        is_promoted.alias("_promoted"),
        "_plan_rank",
        "_loc_key",
    )

    # A rank stands for exactly one tuple, so distinct rows are one per rank.
    plans = offers.select("_plan_rank", "main_tp", "tariff_profile", "line_type").distinct()
    places = cells.filter(F.col("_loc_rank").isNotNull()).select("_loc_rank", *GEO_COLUMNS).distinct()

    def decode(df: DataFrame, suffix: str) -> DataFrame:
        df = df.withColumn("_loc_rank", _unpack_location("_loc_key"))
        df = df.join(hint(plans.select(
            "_plan_rank", *[F.col(c).alias(c + suffix) for c in ("main_tp", "tariff_profile", "line_type")])),
            "_plan_rank", "left")
        return df.join(hint(places.select(
            "_loc_rank", *[F.col(c).alias(c + suffix) for c in GEO_COLUMNS])), "_loc_rank", "left")

    a = decode(a, "_5").drop("_plan_rank", "_loc_rank", "_loc_key")
    b = decode(b, "_l").drop("_plan_rank", "_loc_rank", "_loc_key")
    b = b.withColumn("line_type_l", F.when(F.col("_promoted"), F.lit("5G")).otherwise(F.col("line_type_l")))
    merged = join_feeds(a, b, keys)
    date = F.col("date") if run_date is None else F.lit(run_date)
    return merged.select(
        date.alias("date"),
        "servedimsi",
        *prefer_5g_attributes(["line_type"], default=None),
        *total_volumes(["up4_l", "dn4_l"], ["uplink_5g", "downlink_5g", "up5_l", "dn5_l"]),
        record_key(date, F.col("servedimsi")).alias("record_key"),
        *prefer_5g_attributes(["main_tp", "tariff_profile"], default=UNKNOWN),
        *location_per_column(GEO_COLUMNS),
    )


def join_feeds(side_5g: DataFrame, side_legacy: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join of the two feeds' per-subscriber rows on ``keys``.

    Key columns are merged; a NULL key never matches, so each side's
    NULL-IMSI row stays a row of its own.
    """
    return side_5g.join(side_legacy, keys, "full")


def total_volumes(volumes_4g: list[str], volumes_5g: list[str]) -> list[Column]:
    """``vol_4g`` and ``vol_5g`` as sums of the given columns, NULL counting 0."""
    zero = F.lit(0).cast("bigint")

    def total(cols: list[str]) -> Column:
        out = F.coalesce(F.col(cols[0]), zero)
        for c in cols[1:]:
            out = volume_add(out, F.coalesce(F.col(c), zero))
        return out

    return [total(volumes_4g).alias("vol_4g"), total(volumes_5g).alias("vol_5g")]


def prefer_5g_attributes(columns: list[str], default: str | None) -> list[Column]:
    """Per column, the 5G side's value (``<c>_5``), else the legacy side's
    (``<c>_l``), else ``default``."""
    fallback = [] if default is None else [F.lit(default)]
    return [F.coalesce(F.col(c + "_5"), F.col(c + "_l"), *fallback).alias(c) for c in columns]


def location_per_column(columns: list[str]) -> list[Column]:
    """Location columns taken from the 5G side, else the legacy side, column by
    column; rows without an IMSI get none."""
    has_imsi = F.col("servedimsi").isNotNull()
    return [F.when(has_imsi, F.coalesce(F.col(c + "_5"), F.col(c + "_l"))).alias(c) for c in columns]


def attach_location(totals: DataFrame, locations: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per-subscriber totals with their dominant location (left join on ``keys``)."""
    keys = keys or KEYS
    return totals.join(locations.select(*keys, *GEO_COLUMNS), keys, "left")


def representative_offer(enriched: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One plan per group: the smallest (main_tp, tariff_profile, line_type), NULLs last."""
    keys = keys or KEYS
    picked = enriched.groupBy(*keys).agg(F.min(_plan_key("main_tp", "tariff_profile", "line_type")).alias("_plan"))
    return picked.select(
        *keys,
        key_field("_plan", 0).alias("main_tp"),
        key_field("_plan", 1).alias("tariff_profile"),
        key_field("_plan", 2).alias("line_type"),
    )


def rank_locations(counts: DataFrame) -> DataFrame:
    """``location_counts`` rows ranked within (side, date, servedimsi): most
    records first, then geography ascending with NULLs last."""
    order = Window.partitionBy("side", *KEYS).orderBy(
        F.col("records").desc(), *[F.col(c).asc_nulls_last() for c in GEO_COLUMNS]
    )
    return counts.withColumn("rank", F.row_number().over(order))


def ranked_lookups(offers: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame, bool]:
    """Ranked offer and cell lookups, broadcast when their size is checked small.

    Returns the two lookups and whether both are broadcast.
    """
    small_offers = lookup_rows(offers) <= BROADCAST_MAX_ROWS
    offers = rank_offers(offers, small_offers)
    small_cells = lookup_rows(cells) <= BROADCAST_MAX_ROWS
    cells = rank_cells(cells, small_cells)
    if small_offers:
        offers = F.broadcast(offers)
    if small_cells:
        cells = F.broadcast(cells)
    return offers, cells, small_offers and small_cells


def usage_partials(usage_5g: DataFrame, usage_legacy: DataFrame, offers: DataFrame,
                   cells: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Partials of both feeds and the 5G-side IMSIs, from narrowed usage rows.

    ``offers`` and ``cells`` come from :func:`ranked_lookups`.
    """
    side_5g = join_cells(join_offers(usage_5g, offers), cells)
    side_legacy = join_cells(filter_line_types(join_offers(usage_legacy, offers)), cells)
    members = usage_5g.select("servedimsi").distinct()
    return partials_5g(side_5g), partials_legacy(side_legacy), members


def kpi_from_usage(usage_5g: DataFrame, usage_legacy: DataFrame, offers: DataFrame, cells: DataFrame,
                   run_date: str | None) -> DataFrame:
    """KPI rows from accepted usage narrowed to (servedimsi, offering_id, cell_id,
    uplink_vol, downlink_vol), per feed, and the cleaned lookups.

    ``usage_5g`` is every 5G-side row with a usage time, which also defines
    the IMSIs promoted to 5G on the legacy side. Without a ``run_date``, usage
    has a ``date`` and counts for that day alone.
    """
    offers, cells, small = ranked_lookups(offers, cells)
    part_5g, part_legacy, members = usage_partials(usage_5g, usage_legacy, offers, cells)
    return kpi_from_partials(part_5g, part_legacy, members, offers, cells, run_date, small)


def kpi_daily_subscriber(egsn: DataFrame, egsn_5g: DataFrame, offers: DataFrame, cells: DataFrame,
                         run_date: str) -> DataFrame:
    """KPI rows for ``run_date`` from the two feeds and the cleaned lookups.

    ``offers`` and ``cells`` are the outputs of ``offer_lookup`` and
    ``cell_lookup``.
    """
    return kpi_from_usage(usage_5g_volumes(egsn), usage_legacy_volumes(egsn_5g), offers, cells, run_date)


def kpi_by_usage_day(egsn: DataFrame, egsn_5g: DataFrame, offers: DataFrame, cells: DataFrame) -> DataFrame:
    """KPI rows per subscriber and day of use, with plan and location found for each day.

    Usage without a readable time has the date UNKNOWN. Legacy usage is
    promoted to 5G for subscribers seen on the 5G side on any day.
    """
    return kpi_from_usage(usage_5g_volumes(egsn, by_day=True), usage_legacy_volumes(egsn_5g, by_day=True),
                          offers, cells, None)


__all__ = [
    "GEO_COLUMNS",
    "kpi_by_usage_day",
    "daily_usage_5g",
    "daily_usage_legacy",
    "dominant_location",
    "enrich_5g",
    "enrich_legacy",
    "kpi_daily_subscriber",
    "kpi_from_partials",
    "kpi_from_sides",
    "ranked_lookups",
    "usage_partials",
    "kpi_from_usage",
    "location_counts",
    "usage_by_line_type",
]
