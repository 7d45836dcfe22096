"""Keyed tables on plain Parquet: load, precombine, upsert and fold.

A keyed table has a record key and, optionally, a partition column. An
upsert inserts new keys and replaces a stored row with the same key whole,
NULL fields included; it never deletes. Among incoming rows with equal
keys one survives, chosen by the ``order_by`` columns.

Writes are not transactions: one writer per table is assumed. Partitioned
upserts rewrite only the partitions present in the input, through Spark's
dynamic partition overwrite, which stages new files before it replaces a
partition, so a retried task re-reads intact inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelake.sources.staging import sql_text


def bulk_load(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` with ``df``; duplicate keys stay."""
    df.write.mode("overwrite").parquet(path)


def precombine(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order_by``, NULLs lowest.

    ``row_number() = 1`` is planned with a group limit on both sides of the
    shuffle, so a key holding a large share of the rows is cut to one row
    per task before it moves.
    """
    order = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_by])
    return df.withColumn("_pick", F.row_number().over(order)).filter(F.col("_pick") == 1).drop("_pick")


def upsert(current: DataFrame, incoming: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """``current`` with ``incoming`` applied by key, as a lazy DataFrame.

    Keys present in ``incoming`` replace every stored row with that key;
    other stored rows, repeats included, are kept as they are. A key with a
    NULL in it replaces nothing. Both inputs are computed once: their rows
    are put together by key, and an incoming row ranks before stored ones.
    """
    latest = precombine(incoming, keys, order_by).select(*current.columns)
    rows = current.withColumn("_stored", F.lit(1)).unionByName(latest.withColumn("_stored", F.lit(0)))
    rank = F.rank().over(Window.partitionBy(*keys).orderBy("_stored"))
    no_key = reduce(or_, [F.col(k).isNull() for k in keys])
    return rows.withColumn("_rank", rank).filter((F.col("_rank") == 1) | no_key).drop("_stored", "_rank")


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path`` with ``schema``, or None when absent."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def upsert_partitioned(spark: SparkSession, incoming: DataFrame, path: str, keys: Sequence[str],
                       partition_by: str, partitions: Sequence[str], order_by: Sequence[str],
                       schema: str) -> None:
    """Upsert ``incoming`` into the partitioned table at ``path``.

    Only ``partitions`` (values of ``partition_by``) are read, merged and
    rewritten; incoming rows of other partitions are ignored, and every
    other partition is left untouched. Rerunning with the same input
    leaves the table as it was. Each file is sorted by ``keys``, so Parquet
    statistics let readers of a few keys skip most row groups.
    """
    columns = [f.split()[0] for f in schema.split(", ")]
    wanted = F.col(partition_by).isin(*partitions)
    incoming = incoming.select(*columns).filter(wanted)
    current = read_table(spark, path, schema)
    if current is None:
        current = spark.createDataFrame([], schema)
    merged = upsert(current.select(*columns).filter(wanted), incoming, keys, order_by)
    (
        merged.sortWithinPartitions(*keys).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def current_state(base: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Latest row per key over a base table and its appended changes (lazy)."""
    return upsert(base, changes, keys, order_by)


def fold_changes(state: DataFrame, path: str) -> None:
    """Write a current-state DataFrame to a new ``path`` as a plain table.

    ``path`` must differ from every location ``state`` reads, since a
    directory cannot be overwritten while it is being read.
    """
    state.write.mode("errorifexists").parquet(path)


def _registered_location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def _same_place(spark: SparkSession, location: str, path: str) -> bool:
    """Whether two paths name the same folder, each with its file system filled in."""
    sc = spark.sparkContext

    def qualified(name: str) -> str:
        place = sc._jvm.org.apache.hadoop.fs.Path(name)
        return place.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(place).toString()

    return qualified(location) == qualified(path)


def register_table(spark: SparkSession, name: str, path: str, schema: str,
                   partition_by: str | None = None, partitions: Sequence[str] | None = None) -> None:
    """Publish the Parquet table at ``path`` in the catalog as ``name``.

    When ``name`` already points at ``path`` and ``partitions`` are given,
    only those partitions are added, so a daily run does not relist the
    table's history. Otherwise the entry is (re)created and all partitions
    on disk are discovered. The files are never touched: the table is
    external.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    location = _registered_location(spark, name)
    if partition_by and partitions is not None and location and _same_place(spark, location, path):
        for value in partitions:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({partition_by} = {sql_text(value)})")
        return
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    partitioned = f" PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet{partitioned} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
