"""Delimited staging text, quoted CSV and topic files, written and read back.

Lines are made up for the test and include a header per file, '?',
empty fields, quotes, a short line and a line with extra fields.
"""

from __future__ import annotations

import os

from tests.helpers import normalized, rows_of
from wavelake.sources.events import lines_as_messages, publish_events, published
from wavelake.sources.staging import scan_catalog_table, scan_pipe_staging, scan_quoted_csv, scan_tab_staging
from wavelake.streaming.landing import land_files, landed_lines

COLUMNS = ["a", "b", "c"]


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_pipe_lines_by_position(spark, scratch):
    _write(f"{scratch}/in/f1.txt", 'A|B|C\n1|?|x\n"q"||\n2|y\n3|z|w|extra\n')
    _write(f"{scratch}/in/f2.txt", "servedIMSI|B|C\n4|?|?\n")
    rows = rows_of(scan_pipe_staging(spark, f"{scratch}/in", COLUMNS))
    assert rows == normalized([
        ("1", None, "x"), ('"q"', "", ""), ("2", "y", None), ("3", "z", "w"), ("4", None, None),
    ])


def test_tab_lines_and_catalog_name(spark, scratch):
    _write(f"{scratch}/tab/f.tsv", "a\tb\tc\n1\t \t?\n")
    assert rows_of(scan_tab_staging(spark, f"{scratch}/tab", COLUMNS)) == [("1", " ", None)]
    scan_catalog_table(spark, "stg_sample", f"{scratch}/tab", COLUMNS, "\t")
    assert spark.table("stg_sample").count() == 1


def test_quoted_csv(spark, scratch):
    _write(f"{scratch}/csv/p.csv", 'Id|city|seg\n"1"|"Alger|Centre"|"?"\n2||" a ""b"" "\n')
    rows = rows_of(scan_quoted_csv(spark, f"{scratch}/csv"))
    assert rows == normalized([("1", "Alger|Centre", "?"), ("2", None, ' a "b" ')])


def test_landing_is_exactly_once(spark, scratch):
    source, staging, checkpoint = f"{scratch}/src", f"{scratch}/stg", f"{scratch}/ck"
    _write(f"{source}/f1.txt", "l1\nl1\nl2\n")
    land_files(spark, source, staging, checkpoint)
    _write(f"{source}/f2.txt", "l3\n")
    land_files(spark, source, staging, checkpoint)
    land_files(spark, source, staging, checkpoint)
    lines = sorted(r["line"] for r in landed_lines(spark, staging).collect())
    assert lines == ["l1", "l1", "l2", "l3"]


def test_publish_lines_as_messages(spark, scratch):
    _write(f"{scratch}/lines/e.txt", '{"a":1}\n{"a":1}\n{"b":"é"}\n')
    publish_events(lines_as_messages(spark.read.text(f"{scratch}/lines")), fmt="parquet", path=f"{scratch}/sink")
    values = sorted(bytes(r["value"]) for r in published(spark, f"{scratch}/sink").collect())
    assert values == sorted([b'{"a":1}', b'{"a":1}', '{"b":"é"}'.encode()])


def test_kpi_from_landed_text_equals_kpi_from_parquet(spark, scratch):
    from pyspark.sql import functions as F

    from tests.conftest import tables
    from wavelake.plans.kpi_job import Staging, kpi_rows

    folder = tables("sf0.001")
    folders = {}
    for name, sep in (("stg_egsn", "|"), ("stg_egsn_5g", "\t"), ("stg_ofr", "|"), ("stg_cell_site", "|")):
        raw = spark.read.parquet(f"{folder}/{name}.parquet")
        line = F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("?")) for c in raw.columns]).alias(sep.join(raw.columns))
        out = f"{scratch}/{name}"
        raw.select(line).repartition(3).write.option("header", "true").option("sep", "\u0000") \
            .option("quote", "").csv(out)
        folders[name] = out
    from_text = kpi_rows(Staging.from_text(spark, folders), "2026-06-01")
    from_parquet = kpi_rows(Staging.from_parquet(spark, folder), "2026-06-01")
    assert rows_of(from_text) == rows_of(from_parquet)


def test_landed_parts_scan_without_loss(spark, scratch):
    """Landing splits large files and merges small ones; headers then stand anywhere."""
    from wavelake.sources.staging import scan_pipe_staging
    from wavelake.streaming.landing import land_files

    source = f"{scratch}/source"
    os.makedirs(source)
    wanted = []
    for name, rows in [("large", 20_000), *((f"small{i}", 1) for i in range(12))]:
        lines = [f"{name}|{i}" for i in range(rows)]
        wanted += lines
        with open(f"{source}/{name}.txt", "w", encoding="utf-8") as file:
            file.write("\n".join(['"File_ID"|"N"' if rows == 1 else "FILE_ID|N", *lines]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        land_files(spark, source, f"{scratch}/staging", f"{scratch}/checkpoint")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = scan_pipe_staging(spark, f"{scratch}/staging", ["file_id", "n"], landed=True)
    assert sorted("|".join(r) for r in found.collect()) == sorted(wanted)
