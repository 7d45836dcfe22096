"""Streaming jobs over the subscription topic.

``start_event_rate`` counts messages per 10-minute window of producer time
and event type, however late they are: topic partitions may be read one after
another, so there is no watermark, and the state keeps one small row for each
window and type. ``start_retry_dedup`` drops producer retries: per (partition,
key, value) only the first delivery is emitted, and the group's state
remembers it was seen, so a retry arriving in any later batch is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wavelake.operators.keyed import read_table
from wavelake.operators.topic import event_type
from wavelake.streaming.batches import newest_per_key, write_batch

EVENT_RATE_SCHEMA = "window_start timestamp, window_end timestamp, event_type string, messages bigint"
FIRST_DELIVERY_SCHEMA = "partition int, offset bigint, timestamp timestamp, key binary, value binary"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a store.

    State of window counts and of seen messages can outgrow executor memory;
    RocksDB keeps it on local disk, with changes checkpointed as usual.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_STATE_STORE)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_event_rate(events: DataFrame, out: str, checkpoint: str, window: str = "10 minutes",
                     available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Start counting messages per window and event type.

    Updated counts are published each trigger as one batch folder under ``out``.
    """
    use_disk_state_store(events.sparkSession)
    typed = events.select("timestamp", event_type(F.col("value")).alias("event_type"))
    counts = typed.groupBy(F.window("timestamp", window).alias("_w"), "event_type").agg(
        F.count(F.lit(1)).alias("messages")
    ).select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "event_type", "messages")
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write_batch(batch, out, batch_id)
    )
    return _trigger(writer, available_now, interval).start()


def event_rate(spark: SparkSession, out: str) -> DataFrame:
    """The latest published count per (window, event type)."""
    return newest_per_key(spark, out, EVENT_RATE_SCHEMA, ["window_start", "event_type"])


def start_retry_dedup(events: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                      interval: str = "1 minute") -> StreamingQuery:
    """Start writing each message's first delivery, one folder under ``out`` per batch.

    The state of a message is its earliest copy and the times of the first
    and the latest batch that held one. The two are equal only in the batch
    that brings the first copy, so later copies change the state but aren't
    written. A batch replayed after a stop keeps its time and rewrites its
    own folder, so readers never see a message twice.
    """
    use_disk_state_store(events.sparkSession)
    timed = events.withColumn("_batch_time", F.current_timestamp())
    seen = timed.groupBy("partition", "key", "value").agg(
        F.min(F.struct("offset", "timestamp")).alias("_copy"),
        F.min("_batch_time").alias("_first_batch"),
        F.max("_batch_time").alias("_latest_batch"),
    )
    firsts = seen.filter("_first_batch = _latest_batch").select(
        "partition", "_copy.offset", "_copy.timestamp", "key", "value"
    )
    writer = firsts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write_batch(batch, out, batch_id)
    )
    return _trigger(writer, available_now, interval).start()


def first_deliveries_written(spark: SparkSession, out: str) -> DataFrame:
    """Messages written by :func:`start_retry_dedup`; none before its first batch."""
    rows = read_table(spark, out, FIRST_DELIVERY_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], FIRST_DELIVERY_SCHEMA)
    return rows.select("partition", "offset", "timestamp", "key", "value")
