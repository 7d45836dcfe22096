"""Streaming jobs give the same result as the batch rule, whatever the batches."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.helpers import rows_of
from wavelake.operators.keyed import precombine
from wavelake.operators.lookups import cell_lookup, offer_lookup
from wavelake.operators.usage import enrich_5g
from wavelake.plans.kpi_job import KPI_PRECOMBINE, Staging, kpi_rows
from wavelake.schemas import EGSN_5G_COLUMNS, EGSN_COLUMNS, TOPIC_SCHEMA
from wavelake.sources.events import read_event_stream
from wavelake.sources.staging import null_sentinel
from wavelake.streaming.topic_streams import first_deliveries_written, start_retry_dedup
from wavelake.streaming.usage_streams import (
    kpi_table,
    live_region_totals,
    read_staging_stream,
    start_incremental_kpi,
    start_live_5g_volume,
)

FOLDER = tables("sf0.001")


def _topic(spark, scratch, parts=3):
    """The odd topic as files in delivery order: per partition by offset,
    partitions side by side by the latest producer time so far."""
    events = spark.read.schema(TOPIC_SCHEMA).parquet(f"{tables('odd')}/subscription_events.parquet")
    path = f"{scratch}/topic"
    upto = Window.partitionBy("partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    ranked = events.withColumn("_arrival", F.max("timestamp").over(upto)).withColumn(
        "_file", F.ntile(parts).over(Window.orderBy("_arrival", "partition", "offset")))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_file") == i).drop("_arrival", "_file").coalesce(1).write.mode("append").parquet(path)
    return events, read_event_stream(spark, "parquet", path, {"maxFilesPerTrigger": "1"})


def test_live_volume_equals_batch(spark, scratch):
    st = Staging.from_parquet(spark, FOLDER)
    landing = f"{scratch}/landing"
    spark.read.parquet(f"{FOLDER}/stg_egsn.parquet").repartition(3, "file_id").write.parquet(landing)
    offers, cells = offer_lookup(st.ofr), cell_lookup(st.cell_site)
    stream = read_staging_stream(spark, landing, EGSN_COLUMNS, files_per_trigger=1)
    start_live_5g_volume(stream, offers, cells, f"{scratch}/out", f"{scratch}/ck", "2026-06-01",
                         available_now=True).awaitTermination()
    enriched = enrich_5g(st.egsn, offers, cells, "2026-06-01")
    batch = enriched.groupBy(F.coalesce("region", F.lit("UNKNOWN")).alias("region")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce("uplink_vol", F.lit(0)) + F.coalesce("downlink_vol", F.lit(0))).alias("volume"))
    assert rows_of(live_region_totals(spark, f"{scratch}/out")) == rows_of(batch)


def test_incremental_kpi_matches_batch_after_each_wave(spark, scratch):
    st = Staging.from_parquet(spark, FOLDER)
    offers, cells = offer_lookup(st.ofr), cell_lookup(st.cell_site)
    raw5, rawl = (spark.read.parquet(f"{FOLDER}/{t}.parquet") for t in ("stg_egsn", "stg_egsn_5g"))
    ids = sorted(r[0] or "" for r in raw5.select("file_id").union(rawl.select("file_id")).distinct().collect())
    waves = [ids[: len(ids) // 3], ids[len(ids) // 3:]]
    landed5, landedl = [], []
    for i, wave in enumerate(waves):
        part5 = raw5.filter(F.coalesce("file_id", F.lit("")).isin(wave))
        partl = rawl.filter(F.coalesce("file_id", F.lit("")).isin(wave))
        part5.write.mode("append").parquet(f"{scratch}/in5")
        partl.write.mode("append").parquet(f"{scratch}/inl")
        landed5.append(part5)
        landedl.append(partl)
        start_incremental_kpi(
            spark,
            read_staging_stream(spark, f"{scratch}/in5", EGSN_COLUMNS, files_per_trigger=1),
            read_staging_stream(spark, f"{scratch}/inl", EGSN_5G_COLUMNS, files_per_trigger=1),
            offers, cells, f"{scratch}/landed", f"{scratch}/kpi", f"{scratch}/ck", "2026-06-01",
            available_now=True,
        ).awaitTermination()
        so_far = Staging(
            egsn=null_sentinel(landed5[0] if i == 0 else landed5[0].unionByName(landed5[1])),
            egsn_5g=null_sentinel(landedl[0] if i == 0 else landedl[0].unionByName(landedl[1])),
            ofr=st.ofr, cell_site=st.cell_site,
        )
        expected = precombine(kpi_rows(so_far, "2026-06-01"), ["record_key"], KPI_PRECOMBINE)
        assert rows_of(kpi_table(spark, f"{scratch}/kpi", f"{scratch}/landed")) == rows_of(expected)


def test_retry_dedup_with_one_message_copied_many_times(spark, scratch):
    # Made-up topic: one message re-sent 600 times across three files, plus a
    # few single messages, written in offset order but shuffled within files.
    import datetime

    t0 = datetime.datetime(2026, 6, 1)
    rows = [(b"k", b"hot", "customer-subscription", 0, o, t0, 0) for o in range(5, 605)]
    rows += [(None, f"m{o}".encode(), "customer-subscription", 0, o, t0, 0) for o in range(5)]
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    path = f"{scratch}/topic"
    for lo, hi in ((0, 200), (200, 400), (400, 700)):
        df.filter((F.col("offset") >= lo) & (F.col("offset") < hi)).orderBy(F.rand(7)).coalesce(1) \
            .write.mode("append").parquet(path)
    stream = read_event_stream(spark, "parquet", path, {"maxFilesPerTrigger": "1"})
    start_retry_dedup(stream, f"{scratch}/out", f"{scratch}/ck", available_now=True).awaitTermination()
    kept = sorted((r["offset"], bytes(r["value"])) for r in first_deliveries_written(spark, f"{scratch}/out").collect())
    assert kept == [(0, b"m0"), (1, b"m1"), (2, b"m2"), (3, b"m3"), (4, b"m4"), (5, b"hot")]
