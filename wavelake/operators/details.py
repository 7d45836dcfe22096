"""Usage records one by one, with the plan and geography valid on their day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelake.functions import dot_volume, first_slot_day, usage_day
from wavelake.operators.lookups import bounded_broadcast, offer_lookup
from wavelake.operators.periods import GEOGRAPHY, PLAN, cell_periods, offer_periods, valid_at
from wavelake.operators.quality import classified_usage
from wavelake.schemas import LEGACY_SLOTS

OWN_COLUMNS = ["feed", "file_id", "chargingid", "servedimsi", "servedmsisdn", "usage_day", "offering_id", "cell_id",
               "uplink_vol", "downlink_vol"]


def usage_records(egsn: DataFrame, egsn_5g: DataFrame, ofr: DataFrame) -> DataFrame:
    """Each different usage record once, with its day and the rule that drops it, or ``accepted``.

    Lines delivered again equal their first delivery in every column and are
    dropped by a digest, so whole lines are never shuffled.
    """

    def prepared(df: DataFrame, day) -> DataFrame:
        return df.withColumns({"_day": day, "_row": F.sha2(F.to_json(F.array(*df.columns)), 256)})

    rows = classified_usage(
        prepared(egsn, usage_day("timeoffirstusage")),
        prepared(egsn_5g, first_slot_day("ranstarttime", LEGACY_SLOTS)),
        offer_lookup(ofr),
        keep=["file_id", "chargingid", "_day", "_row"],
        # A 5G-side volume that can't be read stays NULL.
        keep_5g={"uplink_vol": dot_volume("datavolumefbcuplink"), "downlink_vol": dot_volume("datavolumefbcdownlink")},
    )
    is_5g = F.col("feed") == "5g"
    return rows.dropDuplicates(["feed", "_row"]).withColumns({
        "uplink_vol": F.when(is_5g, F.col("uplink_vol")).otherwise(F.col("uplink")),
        "downlink_vol": F.when(is_5g, F.col("downlink_vol")).otherwise(F.col("downlink")),
    }).withColumnRenamed("_day", "usage_day").select(*OWN_COLUMNS, "reason")


def with_lookups_of_the_day(records: DataFrame, ofr: DataFrame, cell_site: DataFrame) -> DataFrame:
    """Records with the plan and the geography valid on their day, or NULL; none is dropped or repeated.

    ``records`` is read several times, so it should be a stored table. Only
    its different offers and cells per day meet the catalogues.
    """
    days = records.select(F.col("offering_id").alias("ofr_id"), F.col("usage_day").alias("day"))
    plans = bounded_broadcast(valid_at(days, offer_periods(ofr), "ofr_id", "day", PLAN))
    days = records.select(F.col("cell_id").alias("id"), F.unix_date(F.col("usage_day").cast("date")).alias("number"))
    places = bounded_broadcast(valid_at(days, cell_periods(cell_site), "id", "number", GEOGRAPHY))
    number = F.unix_date(F.col("usage_day").cast("date"))
    joined = records.join(plans, (F.col("offering_id") == F.col("ofr_id")) & (F.col("usage_day") == F.col("day")), "left")
    joined = joined.join(places, (F.col("cell_id") == F.col("id")) & (number == F.col("number")), "left")
    own = [F.col(c).cast("date").alias(c) if c == "usage_day" else F.col(c) for c in OWN_COLUMNS]
    return joined.select(*own, *PLAN, *GEOGRAPHY)
