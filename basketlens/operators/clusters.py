"""Customer groups formed from the data instead of by named segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import materialize

FEATURES = ["recency_feature", "frequency_feature", "monetary_feature"]


def customer_clusters(metrics: DataFrame, k: int = 5, starts: int = 6) -> DataFrame:
    """Put customers into ``k`` clusters by recency, frequency and spend.

    Takes RFM metrics and uses customers with a purchase and finite spend above
    zero. Frequency and spend count by their logarithms, and all three features
    are scaled to 0 to 1. K-means runs from several starts, and the division with
    the least squared distance to the centres is kept. ``cluster`` numbers the
    clusters by mean spend, highest first. With at most ``k`` distinct points,
    every point is a cluster of its own.
    """
    finite = (F.col("monetary") > 0) & (F.col("monetary") < float("inf"))  # NaN counts as larger than infinity
    used = metrics.where((F.col("frequency") >= 1) & finite).select("customer_id", "recency", "frequency", "monetary")
    values = [F.col("recency").cast("double"), F.ln("frequency"), F.ln("monetary")]
    used = materialize(used.withColumns(dict(zip(FEATURES, values))))
    ends = used.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in FEATURES for f in (F.min, F.max)]).first()
    low, high = [[ends[f"{f}_{c}"] for c in FEATURES] for f in ("min", "max")]
    points = used.withColumns({c: (F.col(c) - a) / (b - a) if a != b else F.lit(0.0) for c, a, b in zip(FEATURES, low, high)})

    if len(points.select(*FEATURES).distinct().limit(k + 1).collect()) <= k:
        grouped = points.withColumn("group", F.struct(*FEATURES))
    else:
        points = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(points).drop(*FEATURES)
        kmeans = KMeans(k=k, maxIter=100, tol=1e-3, initSteps=5, predictionCol="group")
        # centres that move by less than a thousandth of a feature's range have settled
        models = [kmeans.copy({kmeans.seed: seed}).fit(points) for seed in range(starts)]
        # a start can leave clusters without customers; such a division comes last
        best = min(models, key=lambda m: (-sum(size > 0 for size in m.summary.clusterSizes), m.summary.trainingCost))
        grouped = best.transform(points)
    groups = grouped.groupBy("group").agg(F.avg("monetary").alias("mean"))
    # one row per cluster, so the ranking needs no partitions
    ranks = groups.select("group", F.row_number().over(Window.orderBy(F.desc("mean"), "group")).alias("cluster"))
    return grouped.join(F.broadcast(ranks), "group").select("customer_id", "recency", "frequency", "monetary", "cluster")
