"""Dashboard reports over the KPI and party tables.

Every report is a grouped aggregate with map-side partial aggregation, so
a group holding a large share of the rows (one region, one wilaya) is
reduced per task before the shuffle. Top-k reports keep a limit because
the limit is the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelake.functions import volume_add, volume_sum

UNKNOWN = "UNKNOWN"

# Relative accuracy of the quantile sketch: 1 / 10,000 of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _known(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c)


def regional_5g_volume(kpi: DataFrame) -> DataFrame:
    """Total 5G volume per region; a NULL region is reported as ``UNKNOWN``."""
    return kpi.groupBy(_known("region")).agg(volume_sum("vol_5g").alias("vol_5g"))


def subscribers_by_wilaya(party: DataFrame) -> DataFrame:
    """Distinct customer ids per wilaya; a NULL wilaya is ``UNKNOWN``."""
    return party.groupBy(_known("wilaya")).agg(F.countDistinct("Id").alias("subscribers"))


def top_wilayas(by_wilaya: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` wilayas with the most customers, ties by wilaya; ``rank`` from 1."""
    top = by_wilaya.orderBy(F.col("subscribers").desc(), F.col("wilaya").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("subscribers").desc(), F.col("wilaya").asc()))
    return top.select(rank.cast("int").alias("rank"), "wilaya", "subscribers")


def kpi_totals_by_date(kpi: DataFrame) -> DataFrame:
    """Control totals of the KPI table per date."""
    return kpi.groupBy("date").agg(
        F.count(F.lit(1)).alias("kpi_rows"),
        F.count("servedimsi").alias("subscribers"),
        volume_sum("vol_4g").alias("vol_4g"),
        volume_sum("vol_5g").alias("vol_5g"),
        F.count_if(F.col("vol_5g") > 0).alias("users_5g"),
        F.count_if(F.col("line_type") == "5G").alias("line_5g"),
    )


def wilaya_5g_volume(kpi: DataFrame) -> DataFrame:
    """5G and 4G volume and distinct subscribers per (region, wilaya)."""
    return kpi.groupBy(_known("region"), _known("wilaya")).agg(
        volume_sum("vol_5g").alias("vol_5g"),
        volume_sum("vol_4g").alias("vol_4g"),
        F.countDistinct("servedimsi").alias("subscribers"),
    )


def geography_volume_rollup(kpi: DataFrame) -> DataFrame:
    """Volumes per commune, wilaya and region, with subtotals and a grand total."""
    named = kpi.select(_known("region"), _known("wilaya"), _known("commune"), "vol_5g", "vol_4g")
    rolled = named.rollup("region", "wilaya", "commune").agg(
        volume_sum("vol_5g").alias("vol_5g"),
        volume_sum("vol_4g").alias("vol_4g"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "commune")
        .when(F.col("_gid") == 1, "wilaya")
        .when(F.col("_gid") == 3, "region")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "region", "wilaya", "commune", "vol_5g", "vol_4g")


def top_subscribers_by_volume(kpi: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` subscribers with the largest total volume; ``rank`` from 1."""
    rows = kpi.filter(F.col("servedimsi").isNotNull()).select(
        "servedimsi", (volume_add(F.col("vol_4g"), F.col("vol_5g"))).alias("total"), "vol_5g", "vol_4g", "line_type"
    )
    order = [F.col("total").desc(), F.col("servedimsi").asc()]
    top = rows.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *rows.columns)


def line_type_mix(kpi: DataFrame) -> DataFrame:
    """Rows and volume per reported line type, with 5G-only subscribers."""
    return kpi.groupBy(_known("line_type")).agg(
        F.count(F.lit(1)).alias("kpi_rows"),
        volume_sum("vol_5g").alias("vol_5g"),
        volume_sum("vol_4g").alias("vol_4g"),
        F.count_if((F.col("vol_4g") == 0) & (F.col("vol_5g") > 0)).alias("only_5g"),
    )


def tariff_profile_volume(kpi: DataFrame) -> DataFrame:
    """Rows and volume per (main_tp, tariff_profile)."""
    return kpi.groupBy("main_tp", "tariff_profile").agg(
        F.count(F.lit(1)).alias("kpi_rows"),
        volume_sum("vol_5g").alias("vol_5g"),
        volume_sum("vol_4g").alias("vol_4g"),
    )


def fiveg_adoption_by_wilaya(kpi: DataFrame) -> DataFrame:
    """Share of active subscribers using 5G, and 5G share of volume, per wilaya."""
    agg = kpi.filter(F.col("servedimsi").isNotNull()).groupBy(_known("region"), _known("wilaya")).agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(F.col("vol_5g") > 0).alias("users_5g"),
        volume_sum("vol_5g").alias("_v5"),
        volume_sum("vol_4g").alias("_v4"),
    )
    total = volume_add(F.col("_v4"), F.col("_v5"))
    return agg.select(
        "region",
        "wilaya",
        "subscribers",
        "users_5g",
        (F.col("users_5g") / F.col("subscribers")).alias("share_5g"),
        F.when(total != 0, F.col("_v5") / total).alias("vol_share_5g"),
    )


def upgrade_candidates(kpi: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` heaviest 4G-only subscribers per wilaya.

    ``row_number() <= n`` per wilaya is planned with a group limit before
    the shuffle, so a wilaya with most subscribers sends only ``n`` rows
    per task.
    """
    rows = kpi.filter(
        F.col("servedimsi").isNotNull() & (F.col("vol_5g") == 0) & (F.col("vol_4g") > 0)
    ).select(_known("wilaya"), "servedimsi", "vol_4g", "main_tp", "tariff_profile")
    order = Window.partitionBy("wilaya").orderBy(F.col("vol_4g").desc(), F.col("servedimsi").asc())
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= n)
    return ranked.select("wilaya", "rank", "servedimsi", "vol_4g", "main_tp", "tariff_profile")


def approx_volume_quantiles(kpi: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily volume per region."""
    v = volume_add(F.col("vol_4g"), F.col("vol_5g"))
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = kpi.groupBy(_known("region")).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "region",
        "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_distinct_subscribers_by_wilaya(enriched_5g: DataFrame) -> DataFrame:
    """Estimated distinct IMSIs per wilaya of serving cell (HyperLogLog++)."""
    return (
        enriched_5g.filter(F.col("wilaya").isNotNull())
        .groupBy("wilaya")
        .agg(F.approx_count_distinct("servedimsi", DISTINCT_RSD).cast("double").alias("subscribers"))
    )
