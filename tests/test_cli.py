"""The command-line jobs, run in the test session."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.conftest import tables
from tests.helpers import rows_of
from wavelake.__main__ import main
from wavelake.plans import table_jobs
from wavelake.plans.kpi_job import read_kpi_table
from wavelake.sources.events import published
from wavelake.streaming.landing import FEEDS

CSV = 'Id|first_name|last_name|city|province|contact_phone|segmentation_category\n1|Ana|One|"Alger|Centre"|16|0700000001|GOLD\n'


def test_daily_kpi_and_backfill(spark, scratch):
    folder = tables("sf0.001")
    main(["daily-kpi", "--staging", folder, "--table", f"{scratch}/kpi", "--run-date", "2026-06-01"])
    assert rows_of(read_kpi_table(spark, f"{scratch}/kpi")) == rows_of(table_jobs.kpi_job_rows(spark, folder))
    main(["backfill", "--staging", folder, "--table", f"{scratch}/kpi", "--run-dates", "2026-06-02,2026-06-01"])
    assert read_kpi_table(spark, f"{scratch}/kpi").select("date").distinct().count() == 2


def test_kpi_from_landed_feeds(spark, scratch):
    """Files with headers arrive in two waves; the KPI of the landed text is that of the tables."""
    folder, source, staging = tables("sf0.001"), f"{scratch}/source", f"{scratch}/staging"
    land = ["land-feeds", "--source", source, "--staging", staging, "--checkpoint", f"{scratch}/landed"]
    rows = {feed: spark.read.parquet(f"{folder}/stg_{feed}.parquet") for feed in FEEDS}
    for wave in range(2):
        for feed, raw in rows.items():
            sep = "\t" if feed == "egsn_5g" else "|"
            part = raw.filter(F.pmod(F.xxhash64(*raw.columns), F.lit(2)) == wave)
            lines = part.select(F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("?")) for c in raw.columns]))
            header = spark.createDataFrame([(sep.join(raw.columns),)], "value string")
            header.unionByName(lines.toDF("value")).repartition(3).write.mode("append").text(f"{source}/{feed}")
        main(land)
    main(land)
    folders = json.dumps({f"stg_{feed}": f"{staging}/{feed}" for feed in FEEDS})
    main(["daily-kpi", "--text-folders", folders, "--landed", "--table", f"{scratch}/kpi", "--run-date", "2026-06-01"])
    assert rows_of(read_kpi_table(spark, f"{scratch}/kpi")) == rows_of(table_jobs.kpi_job_rows(spark, folder))


def test_published_lines_arrive_once(spark, scratch):
    publish = ["publish-events", "--source", f"{scratch}/in", "--checkpoint", f"{scratch}/ck",
               "--format", "parquet", "--path", f"{scratch}/topics"]
    sent = []
    for wave in (["{}", "{}", "é ", ""], ["last"], []):
        if wave:
            spark.createDataFrame([(line,) for line in wave], "value string").write.mode("append").text(f"{scratch}/in")
        sent += [line.encode() for line in wave if line]
        main(publish)
        assert sorted(bytes(r.value) for r in published(spark, f"{scratch}/topics").collect()) == sorted(sent)
