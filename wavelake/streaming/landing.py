"""Landing of newly arrived source files into the staging folder.

Spark's incremental file source lists the source folder on every run and
records in its checkpoint which files it has taken; the file sink commits
each batch's output in its own log. Together they land every file's lines
exactly once, across repeated and interrupted runs, and readers of the
staging folder see only committed output. Subscription files reach the topic
in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavelake.schemas import SUBSCRIPTION_TOPIC
from wavelake.sources.events import lines_as_messages

# The feeds of the staging area; each has a folder of this name.
FEEDS = ["egsn", "egsn_5g", "ofr", "cell_site"]


def land_files(spark: SparkSession, source: str, staging: str, checkpoint: str) -> None:
    """Copy the lines of files new in ``source`` into ``staging`` and stop.

    Lines are kept as they are, repeats included; the run processes all
    files not yet landed and then returns.
    """
    lines = spark.readStream.format("text").load(source).select("value")
    query = (
        lines.writeStream.format("text")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(staging)
    )
    query.awaitTermination()


def landed_lines(spark: SparkSession, staging: str) -> DataFrame:
    """Lines committed to the staging folder."""
    return spark.read.format("text").load(staging).withColumnRenamed("value", "line")


def land_feeds(spark: SparkSession, source: str, staging: str, checkpoint: str) -> None:
    """Land the new files of all feeds, from ``<source>/<feed>`` into ``<staging>/<feed>``.

    A feed whose source folder is missing is an error, as a wrong path would be.
    """
    for feed in FEEDS:
        land_files(spark, f"{source}/{feed}", f"{staging}/{feed}", f"{checkpoint}/{feed}")


def publish_files(spark: SparkSession, source: str, checkpoint: str, fmt: str = "kafka", path: str | None = None,
                  options: dict[str, str] | None = None, topic: str = SUBSCRIPTION_TOPIC) -> None:
    """Publish each line of files new in ``source`` as one message to ``topic``, then stop.

    A file sink holds every line once. The broker may get lines again if a
    run stops between sending a batch and noting it; readers of the topic
    take such repeats as producer retries.
    """
    lines = spark.readStream.format("text").load(source).filter("value <> ''")
    writer = lines_as_messages(lines).writeStream.format(fmt).options(**(options or {}))
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if fmt == "kafka":
        query = writer.option("topic", topic).start()
    elif path is None:
        raise ValueError("a file sink needs a path")
    else:
        query = writer.start(f"{path}/{topic}")
    query.awaitTermination()
