"""Where 5G is missing, and which sites to upgrade next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelake.functions import volume_sum
from wavelake.operators.lookups import bounded_broadcast, newest_cell_rows
from wavelake.plans.workspace import fresh_folder

SITE_PLAN_SCHEMA = "rank int, cell_site_id string, new_subscribers bigint, covered bigint"


def cells_with_technology(cell_site: DataFrame, as_of: str) -> DataFrame:
    """Each cell valid on ``as_of`` with its place, its site, and whether it is a 5G cell.

    Of catalogue rows that tie, one that says 5G is enough, and the smallest site counts.
    """
    return newest_cell_rows(cell_site, as_of).groupBy("id", "wilaya", "commune").agg(
        F.max(F.coalesce(F.col("technologie") == "5G", F.lit(False))).alias("is_5g"),
        F.min("cell_site_id").alias("site"),
    )


def _place(name: str) -> Column:
    return F.coalesce(F.regexp_replace(name, r"^\s+|\s+$", ""), F.lit("UNKNOWN")).alias(name)


def usage_per_cell(classified: DataFrame) -> DataFrame:
    """Accepted usage per (cell, IMSI), so a busy cell or SIM is combined before it moves."""
    return classified.filter(F.col("reason") == "accepted").filter("cell_id IS NOT NULL").groupBy(
        "cell_id", "servedimsi").agg(volume_sum("volume").alias("volume"))


def fiveg_coverage_by_commune(classified: DataFrame, cell_site: DataFrame, as_of: str) -> DataFrame:
    """Per commune: cells, 5G cells, subscribers, volume, and the volume that other cells carry."""
    cells = cells_with_technology(cell_site, as_of).select("id", _place("wilaya"), _place("commune"), "is_5g")
    place = ["wilaya", "commune"]
    counted = cells.groupBy(*place).agg(F.count(F.lit(1)).alias("cells"), F.count_if("is_5g").alias("cells_5g"))
    usage = usage_per_cell(classified)
    used = usage.join(bounded_broadcast(cells), usage["cell_id"] == cells["id"]).groupBy(*place).agg(
        F.countDistinct("servedimsi").alias("subscribers"),
        volume_sum("volume").alias("volume"),
        volume_sum(F.when(~F.col("is_5g"), F.col("volume"))).alias("volume_off_5g"),
    )
    zero = F.lit(0).cast("bigint")
    return counted.join(used, place, "left").select(
        *place, "cells", "cells_5g", *[F.coalesce(c, zero).alias(c) for c in ("subscribers", "volume", "volume_off_5g")])


def site_upgrade_plan(classified: DataFrame, cell_site: DataFrame, as_of: str, sites: int = 20) -> DataFrame:
    """Up to ``sites`` cell sites in the order in which upgrading them covers the most new subscribers.

    Subscribers are first counted per set of sites they used; that table is
    written once. Each step then counts the sets that no chosen site is in, and
    brings one row to the driver.
    """
    spark = classified.sparkSession
    cells = cells_with_technology(cell_site, as_of).select("id", "is_5g", "site")
    usage = usage_per_cell(classified).filter("servedimsi IS NOT NULL")
    seen = usage.join(bounded_broadcast(cells), usage["cell_id"] == cells["id"]).groupBy("servedimsi").agg(
        F.max("is_5g").alias("is_5g"), F.array_sort(F.collect_set("site")).alias("sites"))
    folder = fresh_folder(spark, "used_sites")
    used = F.when(F.col("is_5g"), F.array().cast("array<string>")).otherwise(F.col("sites"))
    seen.groupBy("is_5g", used.alias("sites")).agg(F.count(F.lit(1)).alias("n")).write.parquet(folder)
    groups = spark.read.schema("is_5g boolean, sites array<string>, n bigint").parquet(folder)

    covered = groups.filter("is_5g").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    chosen, plan = [], []
    while len(plan) < sites:
        waiting = groups.filter(~F.col("is_5g"))
        if chosen:
            waiting = waiting.filter(~F.arrays_overlap("sites", F.array(*[F.lit(s) for s in chosen])))
        best = waiting.select(F.explode("sites").alias("site"), "n").groupBy("site").agg(
            F.sum("n").alias("n")).orderBy(F.desc("n"), "site").first()
        if best is None:
            break
        chosen.append(best["site"])
        covered += best["n"]
        plan.append((len(chosen), best["site"], best["n"], covered))
    return spark.createDataFrame(plan, SITE_PLAN_SCHEMA)
