"""Usage segments of subscribers, for targeting 5G upgrades.

Subscribers of one KPI day are clustered with k-means (Spark MLlib) on
scaled features of their day: log 4G and 5G volume, 5G share of volume,
whether the line is reported as 5G, whether the plan is postpaid or hybrid,
and how common 5G use is in the subscriber's wilaya. The model trains on
the whole table in distributed passes; no sample is taken.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelake.functions import volume_add

FEATURES = ["log_vol_4g", "log_vol_5g", "share_5g", "line_5g", "postpaid", "hybrid", "local_5g"]
SEGMENTS = 5
SEED = 7


def _is(column: str, value: str) -> Column:
    return F.coalesce((F.col(column) == value).cast("double"), F.lit(0.0))


def segment_features(kpi: DataFrame) -> DataFrame:
    """Per-subscriber feature columns from KPI rows with an IMSI.

    ``local_5g`` is the share of the wilaya's subscribers with 5G volume;
    subscribers without a wilaya form a group of their own. ``kpi`` is read
    twice, so it should be a stored table.
    """
    total = volume_add(F.col("vol_4g"), F.col("vol_5g"))
    rows = kpi.filter(F.col("servedimsi").isNotNull()).withColumn("_place", F.coalesce("wilaya", F.lit("")))
    places = rows.groupBy("_place").agg(F.avg((F.col("vol_5g") > 0).cast("double")).alias("local_5g"))
    return rows.join(places, "_place").select(
        "servedimsi",
        "vol_4g",
        "vol_5g",
        "line_type",
        "main_tp",
        "region",
        F.log1p(F.greatest(F.col("vol_4g"), F.lit(0)).cast("double")).alias("log_vol_4g"),
        F.log1p(F.greatest(F.col("vol_5g"), F.lit(0)).cast("double")).alias("log_vol_5g"),
        F.when(total > 0, F.col("vol_5g") / total).otherwise(F.lit(0.0)).alias("share_5g"),
        _is("line_type", "5G").alias("line_5g"),
        _is("main_tp", "POSTPAID").alias("postpaid"),
        _is("main_tp", "HYBRID").alias("hybrid"),
        "local_5g",
    )


def fit_usage_segments(features: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> PipelineModel:
    """Fit the scaler and k-means model on per-subscriber features."""
    stages = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, seed=seed),
    ])
    return stages.fit(features)


def usage_segments(kpi: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """Each subscriber's segment, with the features the segment was drawn from.

    Segments are numbered by ascending mean 5G share of their members, so
    segment 0 holds the subscribers furthest from 5G. The KPI rows are
    computed once and kept in the session's checkpoint directory.
    """
    features = segment_features(kpi.checkpoint())
    model = fit_usage_segments(features, k, seed)
    clustered = model.transform(features).drop("_raw", "_features")
    order = clustered.groupBy("_cluster").agg(F.avg("share_5g").alias("_share"), F.avg("log_vol_4g").alias("_v4"))
    ranks = order.select(
        "_cluster",
        (F.row_number().over(Window.orderBy("_share", "_v4", "_cluster")) - 1).cast("int").alias("segment"),
    )
    return clustered.join(F.broadcast(ranks), "_cluster").select(
        "servedimsi", "segment", "vol_4g", "vol_5g", "line_type", "main_tp", "region", "share_5g"
    )
