"""Nearest-neighbour imputation of missing cell regions.

Places are bucketed on a grid. A place with no region is paired only with
known places in the 3 by 3 grid squares around it. A neighbour found
closer than the side of a square is exact, because everything outside the
block is at least that far. Unresolved places retry with squares twice as
large, so a place costs nine probes in each round, however far it lies from
the others. Cells at the same coordinates are searched once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Side of a grid square, in degrees of longitude and latitude.
GRID_DEGREES = 0.25


def nearest_known_region(catalog: DataFrame, cell_degrees: float = GRID_DEGREES) -> DataFrame:
    """For each cell with coordinates but no region, the nearest known cell.

    ``catalog`` has id, region, longitude, latitude (one row per id).
    Distance is Euclidean in degrees, from the float coordinates; ties go
    to the smallest neighbour id. Returns (id, region, neighbour_id,
    distance). Coordinates too large for a float count as missing.
    """
    # NULL coordinates fail the comparison as well.
    places = catalog.filter("abs(longitude) < float('inf') AND abs(latitude) < float('inf')").select(
        "id", "region", F.col("longitude").cast("double").alias("x"), F.col("latitude").cast("double").alias("y")
    ).checkpoint()
    known = places.filter("region IS NOT NULL").groupBy(F.col("x").alias("nx"), F.col("y").alias("ny")).agg(
        F.min(F.struct(F.col("id").alias("neighbour_id"), F.col("region").alias("neighbour_region"))).alias("_cell")
    ).select("nx", "ny", "_cell.*").checkpoint()
    missing = places.filter("region IS NULL")
    todo = missing.select("x", "y").distinct().checkpoint()
    span = places.agg(F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))).first()[0]
    has_known = known.limit(1).count() > 0
    found, side = [], cell_degrees
    near = F.sequence(F.lit(-1), F.lit(1))
    while has_known and todo.limit(1).count() > 0:
        whole = side > span  # the block then holds every known place
        square = lambda c, size=side: F.floor(F.col(c) / F.lit(size)).cast("bigint")
        probes = todo.withColumn("dx", F.explode(near)).withColumn("dy", F.explode(near)).select(
            "x", "y", (square("x") + F.col("dx")).alias("gx"), (square("y") + F.col("dy")).alias("gy")
        )
        pairs = probes.join(known.withColumns({"gx": square("nx"), "gy": square("ny")}), ["gx", "gy"])
        dx, dy = F.col("x") - F.col("nx"), F.col("y") - F.col("ny")
        best = pairs.groupBy("x", "y").agg(F.min(F.struct(
            F.sqrt(dx * dx + dy * dy).alias("distance"), "neighbour_id", "neighbour_region"
        )).alias("_b")).select("x", "y", "_b.*")
        done = (best if whole else best.filter(F.col("distance") < F.lit(side))).checkpoint()
        found.append(done)
        if whole:
            break
        todo = todo.join(done.select("x", "y"), ["x", "y"], "left_anti").checkpoint()
        side *= 2
    if not found:
        return catalog.sparkSession.createDataFrame([], "id string, region string, neighbour_id string, distance double")
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return missing.select("id", "x", "y").join(out, ["x", "y"]).select(
        "id", F.col("neighbour_region").alias("region"), "neighbour_id", "distance"
    )
