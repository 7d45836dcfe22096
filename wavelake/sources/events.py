"""The subscription topic as a source and as a sink.

On a cluster the topic is read from and written to the message broker
with Spark's Kafka connector. Where the connector is not installed, the
same rows can be exchanged as Parquet files with the broker's columns
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestamp_type``), which the file stream source reads incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.schemas import SUBSCRIPTION_TOPIC, TOPIC_SCHEMA


def read_event_stream(spark: SparkSession, fmt: str = "kafka", path: str | None = None,
                      options: dict[str, str] | None = None, topic: str = SUBSCRIPTION_TOPIC) -> DataFrame:
    """A streaming DataFrame of topic messages, from the earliest offsets.

    ``fmt='kafka'`` subscribes to ``topic`` (pass ``kafka.bootstrap.servers``
    in ``options``); any file format reads files with the topic's columns
    from ``path``, for example with ``maxFilesPerTrigger`` in ``options``.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", topic)
        opts.setdefault("startingOffsets", "earliest")
        return spark.readStream.format("kafka").options(**opts).load()
    if path is None:
        raise ValueError("a file source needs a path")
    return spark.readStream.format(fmt).schema(TOPIC_SCHEMA).options(**opts).load(path)


def read_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Topic messages stored as files with the topic's columns, in batch."""
    return spark.read.format(fmt).schema(TOPIC_SCHEMA).load(path)


def lines_as_messages(lines: DataFrame) -> DataFrame:
    """One message per text line, its value the line's UTF-8 bytes."""
    return lines.select(F.encode(F.col("value"), "UTF-8").alias("value"))


def publish_events(messages: DataFrame, fmt: str = "kafka", path: str | None = None,
                   options: dict[str, str] | None = None, topic: str = SUBSCRIPTION_TOPIC) -> None:
    """Publish messages with a binary ``value`` column to ``topic``.

    With ``fmt='kafka'`` the broker assigns key, partition and offset. A
    file sink appends the values under ``<path>/<topic>``.
    """
    out = messages.select("value")
    if fmt == "kafka":
        out.write.format("kafka").options(**(options or {})).option("topic", topic).save()
        return
    if path is None:
        raise ValueError("a file sink needs a path")
    out.write.mode("append").format(fmt).save(f"{path}/{topic}")


def published(spark: SparkSession, path: str, fmt: str = "parquet", topic: str = SUBSCRIPTION_TOPIC) -> DataFrame:
    """Messages published to a file sink by :func:`publish_events`."""
    return spark.read.format(fmt).schema("value binary").load(f"{path}/{topic}")
