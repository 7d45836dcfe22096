"""A change log beside the day's KPI table.

A micro-batch of usage writes two small things under ``<log>``, each in a
folder of its own batch:

* ``partials``: the batch's own totals per (side, IMSI, location);
* ``rows``: the KPI rows of the IMSIs it touches, rebuilt from all totals
  so far.

Readers lay the newest logged row of each key over the table. Now and then
the log is folded: its rows are upserted into the table and its totals are
added up into ``totals``. A fold counts once ``folds`` names its batch,
which is the last thing it writes. Readers then start behind it.

A batch reads only what earlier batches wrote and replaces its own folders,
so one that is replayed after a failure, in the middle of a fold too, leaves
what it would have left the first time. Partials and rows of batches up to
the last fold but one are never read again and may be deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.functions import volume_sum
from wavelake.operators.daily import SIDE_5G_VALUES, SIDE_LEGACY_VALUES, kpi_from_partials, usage_partials
from wavelake.operators.keyed import precombine, read_table, upsert, upsert_partitioned
from wavelake.plans.kpi_job import KPI_PRECOMBINE
from wavelake.schemas import KPI_COLUMNS, KPI_SCHEMA
from wavelake.streaming.batches import batch_folder, newest_batch, write_batch

FOLD_EVERY = 12
SIDE_5G, SIDE_LEGACY, SIDE_MEMBER = "5g", "legacy", "member"
PARTIALS_SCHEMA = (
    "side string, servedimsi string, _loc_rank int, _n bigint, uplink_5g bigint, downlink_5g bigint, "
    "uplink_5g_from_legacy bigint, downlink_5g_from_legacy bigint, uplink_4g bigint, downlink_4g bigint, "
    "_plan_rank int"
)
_PARTIAL_COLUMNS = [f.split()[0] for f in PARTIALS_SCHEMA.split(", ")]
_SUMMED = ["_n", *SIDE_5G_VALUES, *SIDE_LEGACY_VALUES]


def _as_partials(df: DataFrame, side: str) -> DataFrame:
    present = set(df.columns)
    return df.select(*[
        F.lit(side).alias(c) if c == "side"
        else (F.col(c) if c in present else F.lit(None)).cast(t).alias(c)
        for c, t in (f.split() for f in PARTIALS_SCHEMA.split(", "))
    ])


def merge_partials(partials: DataFrame) -> DataFrame:
    """Partials of several batches added up per (side, IMSI, location rank)."""
    return partials.groupBy("side", "servedimsi", "_loc_rank").agg(
        *[volume_sum(c).alias(c) for c in _SUMMED], F.min("_plan_rank").alias("_plan_rank")
    ).select(*_PARTIAL_COLUMNS)


def _logged(spark: SparkSession, folder: str, schema: str, after: int | None, upto: int | None = None) -> DataFrame | None:
    """Rows with their ``batch`` that batches behind ``after``, up to ``upto``, wrote to ``folder``."""
    rows = read_table(spark, folder, f"{schema}, batch string")
    if rows is None:
        return None
    if after is not None:
        rows = rows.filter(F.col("batch") > f"{after:012d}")
    return rows if upto is None else rows.filter(F.col("batch") <= f"{upto:012d}")


def _all_partials(spark: SparkSession, log: str, fold: int | None, batch_id: int) -> DataFrame:
    """Totals up to ``fold`` and the partials of every batch behind it, not yet added up."""
    later = _logged(spark, f"{log}/partials", PARTIALS_SCHEMA, fold, batch_id).select(*_PARTIAL_COLUMNS)
    if fold is None:
        return later
    return spark.read.schema(PARTIALS_SCHEMA).parquet(batch_folder(f"{log}/totals", fold)).unionByName(later)


def log_batch(spark: SparkSession, batch: DataFrame, batch_id: int, log: str, offers: DataFrame, cells: DataFrame,
              small: bool, table_path: str, run_date: str, fold_every: int = FOLD_EVERY) -> None:
    """Log what one batch of narrowed usage changes, and fold the log when it is due.

    Each touched IMSI's row is rebuilt from its totals over every file landed
    so far, so the table with its log equals the KPI of all of them.
    """
    part_5g, part_legacy, members = usage_partials(
        batch.filter(F.col("feed") == "5g").drop("feed"), batch.filter(F.col("feed") == "legacy").drop("feed"),
        offers, cells)
    write_batch(
        _as_partials(part_5g, SIDE_5G).unionByName(_as_partials(part_legacy, SIDE_LEGACY)).unionByName(
            _as_partials(members, SIDE_MEMBER)),
        f"{log}/partials", batch_id)

    fold = newest_batch(spark, f"{log}/folds", before=batch_id)
    everything = _all_partials(spark, log, fold, batch_id)
    touched = spark.read.schema(PARTIALS_SCHEMA).parquet(batch_folder(f"{log}/partials", batch_id)).select(
        F.col("servedimsi").alias("_imsi")).distinct()
    mine = merge_partials(everything.join(touched, F.col("servedimsi").eqNullSafe(F.col("_imsi")), "left_semi"))
    side = F.col("side")
    kpi = kpi_from_partials(
        mine.filter(side == SIDE_5G).select("servedimsi", "_loc_rank", "_n", *SIDE_5G_VALUES, "_plan_rank"),
        mine.filter(side == SIDE_LEGACY).select("servedimsi", "_loc_rank", "_n", *SIDE_LEGACY_VALUES, "_plan_rank"),
        mine.filter(side == SIDE_MEMBER).select("servedimsi"),
        offers, cells, run_date, small)
    write_batch(kpi.select(*KPI_COLUMNS), f"{log}/rows", batch_id)

    if batch_id - (-1 if fold is None else fold) >= fold_every:
        changed = precombine(_logged(spark, f"{log}/rows", KPI_SCHEMA, fold, batch_id),
                             ["record_key"], ["batch", *KPI_PRECOMBINE])
        upsert_partitioned(spark, changed, table_path, ["record_key"], "date", [run_date], KPI_PRECOMBINE, KPI_SCHEMA)
        write_batch(merge_partials(everything), f"{log}/totals", batch_id)
        write_batch(spark.range(1), f"{log}/folds", batch_id)


def current_kpi(spark: SparkSession, table_path: str, log: str) -> DataFrame:
    """The KPI table with the newest logged row of each key laid over it."""
    table = read_table(spark, table_path, KPI_SCHEMA)
    table = spark.createDataFrame([], KPI_SCHEMA) if table is None else table
    changes = _logged(spark, f"{log}/rows", KPI_SCHEMA, newest_batch(spark, f"{log}/folds"))
    if changes is None:
        return table.select(*KPI_COLUMNS)
    return upsert(table.select(*KPI_COLUMNS), changes, ["record_key"], ["batch", *KPI_PRECOMBINE])
