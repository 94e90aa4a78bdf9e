"""Carriers grouped by traffic profile, to spot unusual routing.

A carrier's profile is the share of its calls in each hour of the day and
the share that is SMS, built by one aggregation over the calls with a
conditional count per hour. Profiles, one row per carrier, are clustered
with MLlib's k-means (the profiles are small and read once per k-means
round, so callers checkpoint them first). Carriers weigh by their calls, so thin
profiles, which are mostly noise, hardly move the centres. A carrier is marked
unusual when its distance to the cluster centre, less what chance alone gives a
profile of so few calls, is more than ``outlier_sigma`` standard deviations above
the mean distance in its cluster.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intersettle.rules import DEFAULT_RULES, SettlementRules

HOURS = list(range(24))
STARTS = 4


def carrier_profiles(calls: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Per settled carrier: calls, hour-of-day shares ``h00``..``h23`` and SMS share."""
    tc = F.col("trans_co")
    known = calls.where(tc.isNotNull() & (tc != rules.unknown_direction_carrier))
    sms = F.col("service_type").isin(*rules.sms_service_types)
    counts = known.groupBy("trans_co").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(sms, F.lit(1))).alias("_sms"),
        *[F.count(F.when(F.col("start_hh") == h, F.lit(1))).alias(f"_h{h}") for h in HOURS],
    )
    return counts.select(
        "trans_co",
        "calls",
        *[(F.col(f"_h{h}") / F.col("calls")).alias(f"h{h:02d}") for h in HOURS],
        (F.col("_sms") / F.col("calls")).alias("sms_share"),
    )


def cluster_carriers(
    profiles: DataFrame,
    k: int = 4,
    seed: int = 7,
    outlier_sigma: float = 2.0,
) -> DataFrame:
    """Cluster id, distance to the cluster centre and an unusual flag per carrier."""
    features = [f"h{h:02d}" for h in HOURS] + ["sms_share"]
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(profiles)
    kmeans = KMeans(k=k, featuresCol="features", predictionCol="cluster", weightCol="calls")
    # The result depends on the first centres, so the best of several starts is taken.
    models = [kmeans.setSeed(seed + start).fit(assembled) for start in range(STARTS)]
    model = min(models, key=lambda m: m.summary.trainingCost)
    spark = profiles.sparkSession
    centres = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre array<double>",
    )
    assigned = model.transform(assembled).withColumn("_f", vector_to_array("features"))
    with_centre = assigned.join(F.broadcast(centres), "cluster")
    distance = F.sqrt(
        F.aggregate(
            F.zip_with("_f", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x
        )
    )
    scored = with_centre.withColumn("distance", distance)
    # Distance statistics per cluster as a grouped (partially aggregated)
    # result of at most k rows, joined back by broadcast.
    calls = F.sum("calls")
    mean, mean_square = (F.sum(F.col("calls") * F.pow("distance", F.lit(n))) / calls for n in (1, 2))
    deviation = F.sqrt(F.greatest(mean_square - mean * mean, F.lit(0.0)))
    limits = scored.groupBy("cluster").agg((mean + F.lit(outlier_sigma) * deviation).alias("_limit"))
    # Shares counted over n calls lie about 1 / sqrt(n) from the true ones.
    chance = 1 / F.sqrt("calls")
    limit = F.col("_limit")
    return scored.join(F.broadcast(limits), "cluster").select(
        F.col("trans_co").cast("int"),
        F.col("cluster").cast("int"),
        F.col("calls").cast("bigint"),
        F.col("distance").cast("double"),
        (F.col("distance") - chance > limit).alias("unusual"),
    )
