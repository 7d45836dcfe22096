"""The daily subscriber KPI job and its variants.

``run_daily_kpi`` reads the four staging feeds, computes the KPI rows of
one reporting day and upserts them by ``record_key`` into a Parquet table
partitioned by ``date``, touching only that day's partition, then
registers the table and its partitions in the catalog.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.functions import record_key
from wavelake.operators.audience import daily_summaries
from wavelake.operators.daily import kpi_by_usage_day, kpi_daily_subscriber
from wavelake.operators.details import usage_records, with_lookups_of_the_day
from wavelake.operators.keyed import register_table, upsert_partitioned
from wavelake.operators.lookups import cell_lookup, offer_lookup
from wavelake.plans.workspace import fresh_folder
from wavelake.schemas import (
    CELL_SITE_COLUMNS,
    EGSN_5G_COLUMNS,
    EGSN_COLUMNS,
    KPI_COLUMNS,
    KPI_SCHEMA,
    OFR_COLUMNS,
)
from wavelake.sources.staging import read_staging, scan_catalog_table

# Incoming KPI rows with equal keys: the greatest volumes survive.
KPI_PRECOMBINE = ["vol_5g", "vol_4g"]


@dataclass(frozen=True)
class Staging:
    """The four staging feeds, with ``?`` already read as NULL."""

    egsn: DataFrame
    egsn_5g: DataFrame
    ofr: DataFrame
    cell_site: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Staging:
        """Feeds stored as ``<folder>/<table>.parquet`` string tables."""
        return cls(
            egsn=read_staging(spark, f"{folder}/stg_egsn.parquet", EGSN_COLUMNS),
            egsn_5g=read_staging(spark, f"{folder}/stg_egsn_5g.parquet", EGSN_5G_COLUMNS),
            ofr=read_staging(spark, f"{folder}/stg_ofr.parquet", OFR_COLUMNS),
            cell_site=read_staging(spark, f"{folder}/stg_cell_site.parquet", CELL_SITE_COLUMNS),
        )

    @classmethod
    def from_text(cls, spark: SparkSession, folders: dict[str, str], landed: bool = False) -> Staging:
        """Feeds stored as delimited text, one folder per table, each
        declared in the catalog under its table name. ``landed`` says that a
        landing job wrote the files, so that not each begins with a header."""

        def feed(name: str, columns: list[str], sep: str = "|") -> DataFrame:
            return scan_catalog_table(spark, name, folders[name], columns, sep, landed)

        return cls(
            egsn=feed("stg_egsn", EGSN_COLUMNS),
            egsn_5g=feed("stg_egsn_5g", EGSN_5G_COLUMNS, "\t"),
            ofr=feed("stg_ofr", OFR_COLUMNS),
            cell_site=feed("stg_cell_site", CELL_SITE_COLUMNS),
        )


def kpi_rows(staging: Staging, run_date: str) -> DataFrame:
    """KPI rows of ``run_date`` over the whole staging content."""
    return kpi_daily_subscriber(
        staging.egsn, staging.egsn_5g, offer_lookup(staging.ofr), cell_lookup(staging.cell_site), run_date
    )


def read_kpi_table(spark: SparkSession, path: str) -> DataFrame:
    """The KPI table at ``path`` with its declared schema."""
    return spark.read.schema(KPI_SCHEMA).parquet(path).select(*KPI_COLUMNS)


def run_daily_kpi(spark: SparkSession, staging: Staging, table_path: str, run_date: str,
                  table_name: str | None = None) -> DataFrame:
    """Compute ``run_date``'s KPI rows and upsert them into the table.

    Only the ``date=run_date`` partition is rewritten, so other days stay
    as they are, and a rerun for the same day leaves it unchanged. Returns
    the table's full content after the run.
    """
    _store_day(spark, kpi_rows(staging, run_date), table_path, run_date, table_name)
    return read_kpi_table(spark, table_path)


def _store_day(spark: SparkSession, rows: DataFrame, table_path: str, run_date: str, table_name: str | None) -> None:
    """Upserts one day's KPI rows into the table and registers its partition."""
    upsert_partitioned(spark, rows, table_path, ["record_key"], "date", [run_date], KPI_PRECOMBINE, KPI_SCHEMA)
    if table_name:
        register_table(spark, table_name, table_path, KPI_SCHEMA, "date", [run_date])


def backfill_kpi(spark: SparkSession, staging: Staging, table_path: str, run_dates: Sequence[str],
                 table_name: str | None = None) -> DataFrame:
    """Run the daily KPI for each of ``run_dates`` (at least one) in order into one table.

    Each run replaces only its own date's partition. Totals don't depend on
    the date, so they are computed once, kept in the shared folder, and
    stamped with each date.
    """
    folder = fresh_folder(spark, "kpi_rows")
    kpi_rows(staging, run_dates[0]).write.parquet(folder)
    totals = spark.read.parquet(folder)
    for run_date in run_dates:
        dated = totals.withColumn("date", F.lit(run_date)).withColumn("record_key", record_key("date", "servedimsi"))
        _store_day(spark, dated, table_path, run_date, table_name)
    return read_kpi_table(spark, table_path)


def write_days(rows: DataFrame, path: str, day: str, order: str) -> None:
    """Writes each day's rows to its partition of the table at ``path``, in place of what it held.

    Days without rows stay as they are. Rows are dealt out by day, then
    ``order``, so a busy day fills many files and a quiet one few.
    """
    ordered = rows.repartitionByRange(day, order).sortWithinPartitions(day, order)
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)


def run_kpi_by_usage_day(spark: SparkSession, staging: Staging, table_path: str,
                         table_name: str | None = None) -> DataFrame:
    """Compute the KPI for every day found in the usage and store each in its partition.

    ``staging`` must hold those days' usage whole, late files included, since
    each day is replaced: a rerun changes nothing. Usage without a readable
    time lies in the partition UNKNOWN. Returns the table's full content.
    """
    rows = kpi_by_usage_day(staging.egsn, staging.egsn_5g, offer_lookup(staging.ofr), cell_lookup(staging.cell_site))
    write_days(rows.select(*KPI_COLUMNS), table_path, "date", "servedimsi")
    if table_name:
        register_table(spark, table_name, table_path, KPI_SCHEMA, "date")
    return read_kpi_table(spark, table_path)


def store_daily_subscribers(kpi: DataFrame, path: str) -> None:
    """Adds the subscriber summaries of the days in ``kpi`` to the table at ``path``, replacing the same days."""
    write_days(daily_summaries(kpi), path, "date", "wilaya")


def run_usage_details(spark: SparkSession, staging: Staging, root: str) -> DataFrame:
    """Store each usage record with the plan and geography valid on its day; returns the accepted ones.

    Accepted records lie under ``<root>/accepted``, by usage day, and rejected
    ones, headers aside, under ``<root>/rejected``, by reason. Days and reasons
    found are replaced, as in :func:`run_kpi_by_usage_day`.
    """
    folder = fresh_folder(spark, "usage_records")
    usage_records(staging.egsn, staging.egsn_5g, staging.ofr).filter("reason <> 'header'").write.parquet(folder)
    records = spark.read.parquet(folder)
    write_days(records.filter("reason <> 'accepted'"), f"{root}/rejected", "reason", "servedimsi")
    accepted = with_lookups_of_the_day(records.filter("reason = 'accepted'"), staging.ofr, staging.cell_site)
    columns = ", ".join(f"{c} {t}" for c, t in accepted.dtypes)
    write_days(accepted, f"{root}/accepted", "usage_day", "servedimsi")
    return spark.read.schema(columns).parquet(f"{root}/accepted").select(*accepted.columns)
