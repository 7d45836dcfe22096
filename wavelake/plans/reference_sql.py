"""Independent SQL statements (DuckDB) of what some jobs return, by job name."""

from wavelake.operators import daily_sql, lookups_sql, party_sql, quality_sql, subscriptions_sql

REFERENCE_SQL: dict[str, str] = {
    "offer_lookup": daily_sql.OFFER_LOOKUP_SQL,
    "cell_lookup": daily_sql.CELL_LOOKUP_SQL,
    "subscribers_5g": daily_sql.SUBSCRIBERS_5G_SQL,
    "usage_5g_enriched": daily_sql.USAGE_5G_ENRICHED_SQL,
    "usage_legacy_enriched": daily_sql.USAGE_LEGACY_ENRICHED_SQL,
    "daily_usage_5g": daily_sql.DAILY_USAGE_5G_SQL,
    "usage_by_line_type": daily_sql.USAGE_BY_LINE_TYPE_SQL,
    "daily_usage_legacy": daily_sql.DAILY_USAGE_LEGACY_SQL,
    "location_counts": daily_sql.LOCATION_COUNTS_SQL,
    "dominant_location": daily_sql.DOMINANT_LOCATION_SQL,
    "kpi_daily_subscriber": daily_sql.KPI_DAILY_SUBSCRIBER_SQL,
    "daily_kpi_job": daily_sql.DAILY_KPI_JOB_SQL,
    "kpi_backfill_dates": daily_sql.KPI_BACKFILL_DATES_SQL,
    "regional_5g_volume": daily_sql.REGIONAL_5G_VOLUME_SQL,
    "kpi_totals_by_date": daily_sql.KPI_TOTALS_BY_DATE_SQL,
    "wilaya_5g_volume": daily_sql.WILAYA_5G_VOLUME_SQL,
    "geography_volume_rollup": daily_sql.GEOGRAPHY_VOLUME_ROLLUP_SQL,
    "top_subscribers_by_volume": daily_sql.TOP_SUBSCRIBERS_BY_VOLUME_SQL,
    "line_type_mix": daily_sql.LINE_TYPE_MIX_SQL,
    "tariff_profile_volume": daily_sql.TARIFF_PROFILE_VOLUME_SQL,
    "fiveg_adoption_by_wilaya": daily_sql.FIVEG_ADOPTION_BY_WILAYA_SQL,
    "upgrade_candidates": daily_sql.UPGRADE_CANDIDATES_SQL,
    "parse_party_events": party_sql.PARSE_PARTY_EVENTS_SQL,
    "party_event_rejects": party_sql.PARTY_EVENT_REJECTS_SQL,
    "precombine_party_events": party_sql.PRECOMBINE_PARTY_EVENTS_SQL,
    "party_current_state": party_sql.PARTY_CURRENT_STATE_SQL,
    "party_bootstrap_job": party_sql.PARTY_BOOTSTRAP_JOB_SQL,
    "party_fold_changes": party_sql.PARTY_CURRENT_STATE_SQL,
    "subscribers_by_wilaya": party_sql.SUBSCRIBERS_BY_WILAYA_SQL,
    "top_wilayas": party_sql.TOP_WILAYAS_SQL,
    "party_change_history": party_sql.PARTY_CHANGE_HISTORY_SQL,
    "party_extract_quality": party_sql.PARTY_EXTRACT_QUALITY_SQL,
    "late_event_profile": party_sql.LATE_EVENT_PROFILE_SQL,
    "usage_volume_reconciliation": quality_sql.USAGE_VOLUME_RECONCILIATION_SQL,
    "unknown_offer_ids": quality_sql.UNKNOWN_OFFER_IDS_SQL,
    "unknown_cell_usage": quality_sql.UNKNOWN_CELL_USAGE_SQL,
    "usage_duplicate_summary": quality_sql.USAGE_DUPLICATE_SUMMARY_SQL,
    "duplicate_lookup_keys": quality_sql.DUPLICATE_LOOKUP_KEYS_SQL,
    "malformed_volume_values": quality_sql.MALFORMED_VOLUME_VALUES_SQL,
    "arrival_profile": quality_sql.ARRIVAL_PROFILE_SQL,
    "staging_null_profile": quality_sql.STAGING_NULL_PROFILE_SQL,
    "offer_usage_summary": quality_sql.OFFER_USAGE_SUMMARY_SQL,
    "cell_traffic": quality_sql.CELL_TRAFFIC_SQL,
    "hourly_5g_traffic": quality_sql.HOURLY_5G_TRAFFIC_SQL,
    "imsi_msisdn_mapping": quality_sql.IMSI_MSISDN_MAPPING_SQL,
    "unregistered_subscribers": quality_sql.UNREGISTERED_SUBSCRIBERS_SQL,
    "segment_5g_volume": quality_sql.SEGMENT_5G_VOLUME_SQL,
    "home_wilaya_mismatch": quality_sql.HOME_WILAYA_MISMATCH_SQL,
    "legacy_slot_usage": quality_sql.LEGACY_SLOT_USAGE_SQL,
    "subscriber_mobility": quality_sql.SUBSCRIBER_MOBILITY_SQL,
    "offer_version_conflicts": quality_sql.OFFER_VERSION_CONFLICTS_SQL,
    "silver_sql_access": quality_sql.SILVER_REGION_OVERVIEW_SQL,
    "device_sharing_groups": quality_sql.DEVICE_SHARING_GROUPS_SQL,
    "customer_data_activity": quality_sql.CUSTOMER_DATA_ACTIVITY_SQL,
    "approx_heavy_hitter_imsis": quality_sql.APPROX_HEAVY_HITTER_IMSIS_SQL,
    "plan_migrations": subscriptions_sql.PLAN_MIGRATIONS_SQL,
    "unused_5g_subscriptions": subscriptions_sql.UNUSED_5G_SUBSCRIPTIONS_SQL,
    "customer_profile_job": subscriptions_sql.CUSTOMER_PROFILE_JOB_SQL,
    "fiveg_coverage_by_commune": subscriptions_sql.FIVEG_COVERAGE_BY_COMMUNE_SQL,
    "offer_catalog_as_of": lookups_sql.OFFER_CATALOG_AS_OF_SQL,
    "cell_catalog_as_of": lookups_sql.CELL_CATALOG_AS_OF_SQL,
    "cell_region_imputation": lookups_sql.CELL_REGION_IMPUTATION_SQL,
}
