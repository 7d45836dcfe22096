"""SIMs linked by shared devices, as connected components.

Two IMSIs are linked when they are seen with the same device (the first
14 digits of the IMEI or IMEISV). Components are found by iterated
minimum-label propagation over the bipartite IMSI-device graph: each
round, a device takes the smallest label of its IMSIs and each IMSI the
smallest label of its devices. Every round is two joins and two hash
aggregates, plus a pointer-jumping join; the label table is checkpointed
each round, so lineage stays short and a lost executor recomputes at most
one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelake.operators.usage import ARRIVAL_HEADER, OFFERING_HEADER, USAGE_TIME_HEADER

DEVICE_DIGITS = 14


def device_id(imei: Column) -> Column:
    """The first 14 characters of an IMEI(SV) when they are all digits, else NULL."""
    head = F.substring(imei, 1, DEVICE_DIGITS)
    return F.when(head.rlike(r"^[0-9]{14}\z"), head)


def device_sightings(egsn: DataFrame, egsn_5g: DataFrame) -> DataFrame:
    """(servedimsi, device) of non-header usage rows with an IMSI; device may be NULL."""
    e5 = egsn.filter(
        ~F.coalesce(F.col("timeoffirstusage") == USAGE_TIME_HEADER, F.lit(False)) & F.col("servedimsi").isNotNull()
    ).select("servedimsi", device_id(F.col("servedimeisv")).alias("device"))
    header = F.coalesce(F.col("offering_id") == OFFERING_HEADER, F.lit(False)) | F.coalesce(
        F.col("file_arriving_date") == ARRIVAL_HEADER, F.lit(False)
    )
    el = egsn_5g.filter(~header & F.col("servedimsi").isNotNull()).select(
        "servedimsi", device_id(F.col("servedimei")).alias("device")
    )
    return e5.unionByName(el)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest vertex of each vertex's component in a bipartite graph.

    ``vertices`` has ``vertex``; ``edges`` has (``vertex``, ``hub``), one row
    per distinct link. Returns (``vertex``, ``label``). Each round spreads
    the smallest label through the hubs, then lets every vertex take its
    label's own label (pointer jumping), so long chains settle in a number
    of rounds logarithmic in their length. Runs until no label changes;
    the session must have a checkpoint directory.
    """
    labels = vertices.select("vertex", F.col("vertex").alias("label")).checkpoint()
    edges = edges.checkpoint()
    while True:
        hub_labels = edges.join(labels, "vertex").groupBy("hub").agg(F.min("label").alias("hub_label"))
        offered = edges.join(hub_labels, "hub").groupBy("vertex").agg(F.min("hub_label").alias("offered"))
        spread = labels.join(offered, "vertex", "left").select(
            "vertex", F.least(F.col("label"), F.coalesce(F.col("offered"), F.col("label"))).alias("label")
        )
        jumps = spread.select(F.col("vertex").alias("_target"), F.col("label").alias("_jump"))
        jumped = spread.join(jumps, spread["label"] == jumps["_target"], "left").select(
            "vertex", F.least(F.col("label"), F.coalesce(F.col("_jump"), F.col("label"))).alias("label")
        )
        updated = jumped.join(labels.withColumnRenamed("label", "_old"), "vertex").select(
            "vertex", "label", (F.col("label") < F.col("_old")).alias("_moved")
        ).checkpoint()
        moved = updated.filter(F.col("_moved")).limit(1).count()
        labels = updated.drop("_moved")
        if moved == 0:
            return labels


def device_sharing_groups(egsn: DataFrame, egsn_5g: DataFrame) -> DataFrame:
    """Per IMSI: its group (smallest IMSI of the component) and the group's size."""
    sightings = device_sightings(egsn, egsn_5g)
    vertices = sightings.select(F.col("servedimsi").alias("vertex")).distinct()
    edges = sightings.filter(F.col("device").isNotNull()).select(
        F.col("servedimsi").alias("vertex"), F.col("device").alias("hub")
    ).distinct()
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("vertex").alias("servedimsi"), F.col("label").alias("group_id"), "group_size"
    )
