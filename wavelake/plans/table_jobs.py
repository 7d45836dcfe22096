"""Jobs that read the lakehouse's tables from one folder and return a DataFrame.

``folder`` holds the landed tables as Parquet: ``stg_egsn``,
``stg_egsn_5g``, ``stg_ofr``, ``stg_cell_site`` (string columns with ``?``
for NULL), ``party_extract`` (the customer extract as read from its CSV)
and ``subscription_events`` (the topic's messages). Each function runs
one job or report over the whole tables; jobs that write tables keep
them in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.operators import (
    audience,
    daily,
    geo,
    graph,
    lookups,
    party,
    periods,
    quality,
    reports,
    rollout,
    segments,
    subscriptions,
    topic,
)
from wavelake.operators.keyed import bulk_load, precombine, register_table
from wavelake.operators.usage import USAGE_TIME_HEADER, enrich_5g, enrich_legacy
from wavelake.operators.usage import subscribers_5g as distinct_5g
from wavelake.plans.kpi_job import (
    KPI_PRECOMBINE,
    Staging,
    backfill_kpi,
    kpi_rows,
    run_daily_kpi,
    run_kpi_by_usage_day,
    run_usage_details,
    store_daily_subscribers,
)
from wavelake.plans.party_table import bootstrap_party, fold_party, party_rows, write_change_batch
from wavelake.plans.silver import REGION_OVERVIEW_SQL, publish_silver, query_silver
from wavelake.plans.workspace import fresh_folder, shared_folder
from wavelake.schemas import DEFAULT_RUN_DATE
from wavelake.sources.events import read_events

BACKFILL_DATES = ["2026-05-31", "2026-06-01", "2026-06-02"]


REPORTED_PERIODS = [("2026-05-30", "2026-05-31"), ("2026-05-31", "2026-06-01"), ("2026-05-30", "2026-06-01")]


def staging(spark: SparkSession, folder: str) -> Staging:
    return Staging.from_parquet(spark, folder)


def _extract(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/party_extract.parquet")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_events(spark, f"{folder}/subscription_events.parquet")


def _lookups(st: Staging) -> tuple[DataFrame, DataFrame]:
    return lookups.offer_lookup(st.ofr), lookups.cell_lookup(st.cell_site)


def _enriched(spark: SparkSession, folder: str, run_date: str) -> tuple[DataFrame, DataFrame]:
    st = staging(spark, folder)
    offers, cells = _lookups(st)
    offers, cells = lookups.bounded_broadcast(offers), lookups.bounded_broadcast(cells)
    e5 = enrich_5g(st.egsn, offers, cells, run_date)
    el = enrich_legacy(st.egsn_5g, offers, cells, distinct_5g(st.egsn), run_date)
    return e5, el


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    st = staging(spark, folder)
    return quality.classified_usage(st.egsn, st.egsn_5g, lookups.offer_lookup(st.ofr))


def kpi_job_rows(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The rows the daily KPI job leaves for ``run_date`` in an empty table.

    The same rows as writing and reading back the table: one per
    ``record_key``, the greatest (vol_5g, vol_4g) among equal keys.
    """
    return precombine(kpi_rows(staging(spark, folder), run_date), ["record_key"], KPI_PRECOMBINE)


# Daily KPI ----------------------------------------------------------------

def kpi_daily_subscriber(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """KPI rows per subscriber and day, merged from both feeds."""
    return kpi_rows(staging(spark, folder), run_date)


def daily_kpi_job(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Run the KPI job into a new table and return the table's content."""
    table = fresh_folder(spark, "kpi_daily_subscriber")
    return run_daily_kpi(spark, staging(spark, folder), table, run_date, "kpi_daily_subscriber")


def kpi_backfill_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Run the KPI job for three dates, then the middle one again, into one table."""
    table = fresh_folder(spark, "kpi_backfill")
    return backfill_kpi(spark, staging(spark, folder), table, BACKFILL_DATES + ["2026-06-01"], "kpi_backfill")


def kpi_by_usage_day(spark: SparkSession, folder: str) -> DataFrame:
    """Run the KPI for every day of use into a new table and return its content."""
    return run_kpi_by_usage_day(spark, staging(spark, folder), fresh_folder(spark, "kpi_by_day"))


def subscribers_by_period(spark: SparkSession, folder: str,
                          periods: Sequence[tuple[str, str]] = REPORTED_PERIODS) -> DataFrame:
    """Store a summary of each day's subscribers, then answer ``periods`` from the summaries."""
    summaries = fresh_folder(spark, "daily_subscribers")
    store_daily_subscribers(kpi_by_usage_day(spark, folder), summaries)
    return audience.subscribers_by_period(spark.read.schema(audience.SUMMARY_SCHEMA).parquet(summaries), periods)


def usage_detail_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store all usage records with the plan and geography of their day; returns the accepted ones."""
    return run_usage_details(spark, staging(spark, folder), fresh_folder(spark, "usage_details"))


def offer_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.offer_lookup(staging(spark, folder).ofr)


def cell_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.cell_lookup(staging(spark, folder).cell_site)


def subscribers_5g(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_5g(staging(spark, folder).egsn)


def usage_5g_enriched(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return _enriched(spark, folder, run_date)[0]


def usage_legacy_enriched(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return _enriched(spark, folder, run_date)[1]


def daily_usage_5g(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return daily.daily_usage_5g(_enriched(spark, folder, run_date)[0])


def usage_by_line_type(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return daily.usage_by_line_type(_enriched(spark, folder, run_date)[1])


def daily_usage_legacy(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return daily.daily_usage_legacy(_enriched(spark, folder, run_date)[1])


def location_counts(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return daily.location_counts(*_enriched(spark, folder, run_date))


def dominant_location(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return daily.dominant_location(daily.location_counts(*_enriched(spark, folder, run_date)))


# Reports over the KPI table --------------------------------------------------

def regional_5g_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.regional_5g_volume(kpi_job_rows(spark, folder))


def kpi_totals_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_totals_by_date(kpi_job_rows(spark, folder))


def wilaya_5g_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.wilaya_5g_volume(kpi_job_rows(spark, folder))


def geography_volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.geography_volume_rollup(kpi_job_rows(spark, folder))


def top_subscribers_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_subscribers_by_volume(kpi_job_rows(spark, folder))


def line_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.line_type_mix(kpi_job_rows(spark, folder))


def tariff_profile_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tariff_profile_volume(kpi_job_rows(spark, folder))


def fiveg_adoption_by_wilaya(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fiveg_adoption_by_wilaya(kpi_job_rows(spark, folder))


def upgrade_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.upgrade_candidates(kpi_job_rows(spark, folder))


def approx_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_volume_quantiles(kpi_job_rows(spark, folder))


def approx_distinct_subscribers_by_wilaya(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_subscribers_by_wilaya(_enriched(spark, folder, DEFAULT_RUN_DATE)[0])


def usage_segments(spark: SparkSession, folder: str) -> DataFrame:
    shared_folder(spark)
    return segments.usage_segments(kpi_job_rows(spark, folder))


def approx_heavy_hitter_imsis(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """IMSIs holding at least ``share`` of the 5G-side records (exact counts)."""
    egsn = staging(spark, folder).egsn
    rows = egsn.filter(
        ~F.coalesce(F.col("timeoffirstusage") == USAGE_TIME_HEADER, F.lit(False)) & F.col("servedimsi").isNotNull()
    )
    total = rows.select(F.count(F.lit(1)).alias("n")).scalar()
    counts = rows.groupBy("servedimsi").agg(F.count(F.lit(1)).alias("records"))
    heavy = counts.filter(F.col("records") >= F.lit(share) * total)
    return heavy.select(
        "servedimsi",
        F.col("records").cast("double").alias("records"),
        (F.col("records") / total).cast("double").alias("share"),
    )


# Catalogues ------------------------------------------------------------------

def offer_catalog_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return lookups.offer_catalog_as_of(staging(spark, folder).ofr, as_of)


def cell_catalog_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return lookups.cell_catalog_as_of(staging(spark, folder).cell_site, as_of)


def cell_geography_history(spark: SparkSession, folder: str) -> DataFrame:
    return periods.cell_geography_history(staging(spark, folder).cell_site)


def cell_region_imputation(spark: SparkSession, folder: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    shared_folder(spark)
    return geo.nearest_known_region(lookups.cell_catalog_as_of(staging(spark, folder).cell_site, as_of))


# Data quality ------------------------------------------------------------------

def usage_volume_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.usage_volume_reconciliation(_classified(spark, folder))


def unknown_offer_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_offer_ids(_classified(spark, folder))


def unknown_cell_usage(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    e5, el = _enriched(spark, folder, run_date)
    return quality.unknown_cell_usage(e5, el, lookups.cell_lookup(staging(spark, folder).cell_site))


def usage_duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    feeds = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("stg_egsn", "stg_egsn_5g")]
    return quality.usage_duplicate_summary(*feeds)


def duplicate_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_lookup_keys(*_lookups(staging(spark, folder)))


def malformed_volume_values(spark: SparkSession, folder: str) -> DataFrame:
    st = staging(spark, folder)
    return quality.malformed_volume_values(st.egsn, st.egsn_5g)


def arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    st = staging(spark, folder)
    return quality.arrival_profile(st.egsn, st.egsn_5g)


def staging_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    names = ["stg_egsn", "stg_egsn_5g", "stg_ofr", "stg_cell_site"]
    return quality.staging_null_profile({n: spark.read.parquet(f"{folder}/{n}.parquet") for n in names})


def legacy_slot_usage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.legacy_slot_usage(staging(spark, folder).egsn_5g)


def offer_usage_summary(spark: SparkSession, folder: str) -> DataFrame:
    st = staging(spark, folder)
    offers = lookups.offer_lookup(st.ofr)
    return quality.offer_usage_summary(quality.classified_usage(st.egsn, st.egsn_5g, offers), offers)


def cell_traffic(spark: SparkSession, folder: str) -> DataFrame:
    st = staging(spark, folder)
    return quality.cell_traffic(_classified(spark, folder), lookups.cell_lookup(st.cell_site))


def hourly_5g_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hourly_5g_traffic(_classified(spark, folder))


def imsi_msisdn_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return quality.imsi_msisdn_mapping(_classified(spark, folder))


def subscriber_mobility(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    st = staging(spark, folder)
    return quality.subscriber_mobility(_classified(spark, folder), lookups.cell_lookup(st.cell_site), run_date)


def offer_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    st = staging(spark, folder)
    offers = lookups.offer_lookup(st.ofr)
    return quality.offer_version_conflicts(quality.classified_usage(st.egsn, st.egsn_5g, offers), offers)


def device_sharing_groups(spark: SparkSession, folder: str) -> DataFrame:
    shared_folder(spark)
    st = staging(spark, folder)
    return graph.device_sharing_groups(st.egsn, st.egsn_5g)


# Party ----------------------------------------------------------------------

def party_bootstrap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a new party table from the extract; returns its rows."""
    root = fresh_folder(spark, "party")
    bootstrap_party(spark, _extract(spark, folder), root, "party")
    return party_rows(spark, root)


def party_current_state(spark: SparkSession, folder: str) -> DataFrame:
    return party.party_current_state(_extract(spark, folder), _events(spark, folder))


def party_fold_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap, apply the whole topic as one change batch, then fold."""
    root = fresh_folder(spark, "party")
    state = bootstrap_party(spark, _extract(spark, folder), root, "party")
    write_change_batch(_events(spark, folder), state, "000000000000")
    return fold_party(spark, root, "party")


def subscribers_by_wilaya(spark: SparkSession, folder: str) -> DataFrame:
    return reports.subscribers_by_wilaya(party_current_state(spark, folder))


def top_wilayas(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_wilayas(reports.subscribers_by_wilaya(party_current_state(spark, folder)))


def parse_party_events(spark: SparkSession, folder: str) -> DataFrame:
    return party.parse_party_events(_events(spark, folder))


def party_event_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return party.party_event_rejects(_events(spark, folder))


def precombine_party_events(spark: SparkSession, folder: str) -> DataFrame:
    return party.precombine_party_events(party.parse_party_events(_events(spark, folder)))


def party_wilaya_codes(spark: SparkSession, folder: str) -> DataFrame:
    cells = staging(spark, folder).cell_site
    return party.party_wilaya_codes(_extract(spark, folder), _events(spark, folder), cells)


def party_change_history(spark: SparkSession, folder: str) -> DataFrame:
    shared_folder(spark)
    return party.party_change_history(party.parse_party_events(_events(spark, folder)))


def party_extract_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.party_extract_quality(_extract(spark, folder))


def late_event_profile(spark: SparkSession, folder: str) -> DataFrame:
    return topic.late_event_profile(_events(spark, folder))


def unregistered_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unregistered_subscribers(_classified(spark, folder), party_current_state(spark, folder))


def segment_5g_volume(spark: SparkSession, folder: str) -> DataFrame:
    return quality.segment_5g_volume(_classified(spark, folder), party_current_state(spark, folder))


def customer_data_activity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_data_activity(_classified(spark, folder), party_current_state(spark, folder))


def _subscriptions(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    return subscriptions.subscriptions(_events(spark, folder), staging(spark, folder).ofr, as_of)


def plan_migrations(spark: SparkSession, folder: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return subscriptions.plan_migrations(_events(spark, folder), staging(spark, folder).ofr, as_of)


def unused_5g_subscriptions(spark: SparkSession, folder: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return subscriptions.unused_5g_subscriptions(
        _subscriptions(spark, folder, as_of), staging(spark, folder).egsn, _classified(spark, folder))


def customer_profile_job(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Write the customer profiles of ``run_date``, register them as ``customer_profile``, and return the table."""
    path = fresh_folder(spark, "customer_profile")
    bulk_load(subscriptions.customer_profiles(
        party_current_state(spark, folder), _subscriptions(spark, folder, run_date), _classified(spark, folder),
        kpi_job_rows(spark, folder, run_date)), path)
    register_table(spark, "customer_profile", path, subscriptions.PROFILE_SCHEMA)
    return spark.table("customer_profile")


def fiveg_coverage_by_commune(spark: SparkSession, folder: str, as_of: str = DEFAULT_RUN_DATE) -> DataFrame:
    return rollout.fiveg_coverage_by_commune(_classified(spark, folder), staging(spark, folder).cell_site, as_of)


def site_upgrade_plan(spark: SparkSession, folder: str, as_of: str = DEFAULT_RUN_DATE, sites: int = 20) -> DataFrame:
    return rollout.site_upgrade_plan(_classified(spark, folder), staging(spark, folder).cell_site, as_of, sites)


def home_wilaya_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    st = staging(spark, folder)
    return quality.home_wilaya_mismatch(_classified(spark, folder), st.cell_site, party_current_state(spark, folder))



def silver_sql_access(spark: SparkSession, folder: str) -> DataFrame:
    """Build both silver tables, publish them, and run a report in SQL over them."""
    kpi_table = fresh_folder(spark, "kpi_daily_subscriber")
    run_daily_kpi(spark, staging(spark, folder), kpi_table, DEFAULT_RUN_DATE)
    root = fresh_folder(spark, "party")
    state = bootstrap_party(spark, _extract(spark, folder), root)
    write_change_batch(_events(spark, folder), state, "000000000000")
    publish_silver(spark, kpi_table, root)
    return query_silver(spark, REGION_OVERVIEW_SQL)
