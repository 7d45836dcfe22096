"""SQL access to the silver tables.

``publish_silver`` registers the KPI table (with its date partitions) and a
view of the current party rows, so ad hoc SQL always sees the party base
with every accepted change applied, without waiting for a fold. The view
lies in the catalog and names folders, so each query lists their files
anew. A fold leaves it right, since the old base and its changes stay;
publishing again makes it read the new base. After a bootstrap, publish again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavelake.operators.keyed import register_table
from wavelake.plans.party_table import CHANGE_SCHEMA, read_state
from wavelake.schemas import KPI_SCHEMA, PARTY_COLUMNS

KPI_TABLE = "kpi_daily_subscriber"
PARTY_VIEW = "party_current"

# Per region: subscribers, their 5G and 4G volume, and the number of
# current customers, from both silver tables.
REGION_OVERVIEW_SQL = f"""
SELECT coalesce(region, 'UNKNOWN') AS region,
       count(servedimsi) AS subscribers,
       sum(vol_5g) AS vol_5g,
       sum(vol_4g) AS vol_4g,
       (SELECT count(DISTINCT Id) FROM {PARTY_VIEW}) AS customers
FROM {KPI_TABLE}
GROUP BY coalesce(region, 'UNKNOWN')
"""


def publish_silver(spark: SparkSession, kpi_path: str, party_root: str) -> None:
    """Register the KPI table and the current-party view in the catalog."""
    register_table(spark, KPI_TABLE, kpi_path, KPI_SCHEMA, "date")
    state = read_state(spark, party_root)
    since = "" if state.taken is None else f" AND unix_micros(timestamp) > {state.taken}"
    # An empty batch, so that the folder exists before the first change.
    no_changes = spark.createDataFrame([], CHANGE_SCHEMA).drop("batch")
    no_changes.write.mode("ignore").parquet(f"{state.changes}/batch=-1")
    columns = ", ".join(PARTY_COLUMNS)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {PARTY_VIEW} AS
        WITH latest AS (
            SELECT {columns} FROM (
                SELECT *, row_number() OVER (PARTITION BY Id ORDER BY offset DESC, partition DESC) AS newest
                FROM parquet.`{state.changes}` WHERE CAST(batch AS BIGINT) > {state.folded}{since}
            ) WHERE newest = 1
        )
        SELECT {columns} FROM parquet.`{state.base}` AS base WHERE NOT EXISTS (SELECT 1 FROM latest WHERE latest.Id = base.Id)
        UNION ALL SELECT {columns} FROM latest
    """)


def query_silver(spark: SparkSession, sql: str) -> DataFrame:
    """Run SQL over the published silver tables."""
    return spark.sql(sql)
