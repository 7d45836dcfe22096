"""Streaming jobs over usage files as they land.

``start_live_5g_volume`` keeps running totals per region of 5G-side
records and volume. ``start_incremental_kpi`` keeps the day's KPI table
current while usage files of both feeds keep landing: each micro-batch
adds its own totals and the rebuilt rows of the IMSIs it touches to a log
(``streaming.kpi_log``), which readers lay over the table. Both read the staging folders
with Spark's incremental file source, which remembers in the checkpoint
which files it has read, so a restart neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wavelake.functions import volume_add, volume_sum
from wavelake.operators.daily import ranked_lookups
from wavelake.operators.keyed import read_table
from wavelake.operators.lookups import BROADCAST_MAX_ROWS, lookup_rows
from wavelake.operators.usage import enrich_5g, usage_5g_volumes, usage_legacy_volumes
from wavelake.sources.staging import null_sentinel
from wavelake.streaming.batches import batch_folder, newest_batch, write_batch
from wavelake.streaming.kpi_log import FOLD_EVERY, current_kpi, log_batch

REGION_TOTALS_SCHEMA = "region string, records bigint, volume bigint"
NARROW_SCHEMA = (
    "feed string, servedimsi string, offering_id string, cell_id string, uplink_vol bigint, downlink_vol bigint"
)


def _strings(columns: list[str]) -> str:
    return ", ".join(f"`{c}` string" for c in columns)


def read_staging_stream(spark: SparkSession, folder: str, columns: list[str], fmt: str = "parquet",
                        files_per_trigger: int | None = None) -> DataFrame:
    """A stream of staging rows from files landing in ``folder``, ``?`` as NULL."""
    reader = spark.readStream.format(fmt).schema(_strings(columns))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return null_sentinel(reader.load(folder))


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_live_5g_volume(egsn: DataFrame, offers: DataFrame, cells: DataFrame, out: str, checkpoint: str,
                         run_date: str, available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Start the running 5G-side totals per region.

    ``egsn`` is a streaming DataFrame of 5G-side rows; ``offers`` and
    ``cells`` are static lookups. Records follow the KPI's enrichment rules,
    so repeated lookup rows multiply. Every trigger publishes the full,
    updated totals as one batch folder under ``out``.
    """
    enriched = enrich_5g(egsn, offers, cells, run_date)
    zero = F.lit(0).cast("bigint")
    volume = volume_add(F.coalesce(F.col("uplink_vol"), zero), F.coalesce(F.col("downlink_vol"), zero))
    totals = enriched.groupBy(F.coalesce(F.col("region"), F.lit("UNKNOWN")).alias("region")).agg(
        F.count(F.lit(1)).alias("records"), volume_sum(volume).alias("volume")
    )
    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write_batch(batch, out, batch_id)
    )
    return _trigger(writer, available_now, interval).start()


def live_region_totals(spark: SparkSession, out: str) -> DataFrame:
    """The latest published totals per region: the newest batch holds all of them."""
    newest = newest_batch(spark, out)
    if newest is None:
        return spark.createDataFrame([], REGION_TOTALS_SCHEMA)
    return spark.read.schema(REGION_TOTALS_SCHEMA).parquet(batch_folder(out, newest))


def narrow_usage(egsn: DataFrame, egsn_5g: DataFrame) -> DataFrame:
    """Accepted usage rows of both feeds narrowed to what the KPI needs."""
    return usage_5g_volumes(egsn).withColumn("feed", F.lit("5g")).unionByName(
        usage_legacy_volumes(egsn_5g).withColumn("feed", F.lit("legacy"))
    ).select(*[f.split()[0] for f in NARROW_SCHEMA.split(", ")])


def kept_lookups(spark: SparkSession, log: str, offers: DataFrame,
                 cells: DataFrame) -> tuple[DataFrame, DataFrame, bool]:
    """The ranked lookups that the totals in ``log`` are built with.

    Totals hold ranks of plans and locations, so the lookups of the first
    start are stored beside them and used by every later one. Returns them
    like :func:`ranked_lookups`.
    """
    kept, small = [], True
    for name, ranked in zip(("offers", "cells"), ranked_lookups(offers, cells)):
        path = f"{log}/{name}"
        schema = ", ".join(f"{c} {t}" for c, t in ranked.dtypes)
        stored = read_table(spark, path, schema)
        if stored is None or stored.isEmpty():
            ranked.write.mode("append").parquet(path)
            stored = spark.read.schema(schema).parquet(path)
        fits = lookup_rows(stored) <= BROADCAST_MAX_ROWS
        kept.append(F.broadcast(stored) if fits else stored)
        small = small and fits
    return kept[0], kept[1], small


def start_incremental_kpi(spark: SparkSession, egsn: DataFrame, egsn_5g: DataFrame, offers: DataFrame,
                          cells: DataFrame, log: str, table_path: str, checkpoint: str, run_date: str,
                          available_now: bool = False, interval: str = "5 minutes",
                          fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Start keeping the day's KPI table current from streams of both feeds.

    What a micro-batch changes is appended to ``log``, so the bytes it writes
    follow the batch and not the day. Every ``fold_every`` batches the log is
    folded into the table at ``table_path``. Read both with :func:`kpi_table`.
    A restart goes on with the lookups of the first start, so a changed offer
    or cell counts from the next day's log on.
    """
    ranked_offers, ranked_cells, small = kept_lookups(spark, log, offers, cells)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            log_batch(spark, batch, batch_id, log, ranked_offers, ranked_cells, small, table_path, run_date, fold_every)
        finally:
            batch.unpersist()

    writer = narrow_usage(egsn, egsn_5g).writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply_batch)
    return _trigger(writer, available_now, interval).start()


def kpi_table(spark: SparkSession, table_path: str, log: str) -> DataFrame:
    """The KPI table kept by :func:`start_incremental_kpi`, with all batches so far."""
    return current_kpi(spark, table_path, log)
