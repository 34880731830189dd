"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.common import explode_rows
from feedworks.learning.evaluation import max_date
from feedworks.model.shop import Shop
from feedworks.session import run_concurrently
from feedworks.sources.scratch import materialize
from feedworks.sources.warehouse import Warehouse

MEASURES = ("recency_days", "frequency", "revenue")

_CELLS_PER_DEVIATION = 10
_STARTS = 3


def customer_segments(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers by the standardised logarithms of recency, frequency and revenue.

    Segment 0 has the lowest revenue. The ``segment_centres`` table stores the centroids and scaling
    parameters, which are sufficient to assign a new customer to a segment.
    """
    totals = materialize(
        Shop(spark, source)
        .dated_orders.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("order_date"),
            F.count("*").alias("frequency"),
            F.sum("line_total").alias("revenue"),
        )
    )
    customers = totals.withColumn(
        "recency_days", F.datediff(max_date(totals), "order_date")
    )
    log_features = [
        F.log1p(F.least(F.greatest(name, F.lit(0.0)), F.lit(1e300)))
        for name in MEASURES
    ]
    moments = customers.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    scaling = [(mean or 0.0, stddev or 1.0) for mean, stddev in moments]
    scaled_features = F.array(
        *((col - mean) / stddev for col, (mean, stddev) in zip(log_features, scaling))
    )
    customers = customers.withColumn("point", scaled_features)
    centroids = _fit_centroids(customers, segments, seed)

    distances = F.array(
        *(
            sum(
                (F.col("point")[axis] - coord) ** 2
                for axis, coord in enumerate(centroid)
            )
            for centroid in centroids
        )
    )
    nearest_segment = (
        (F.array_position(distances, F.array_min(distances)) - 1)
        .cast("int")
        .alias("segment")
    )
    centroid_rows = explode_rows(
        {
            "segment": segment,
            "measure": name,
            "centre": coord,
            "mean": mean,
            "deviation": stddev,
        }
        for segment, centroid in enumerate(centroids)
        for name, coord, (mean, stddev) in zip(MEASURES, centroid, scaling)
    )
    with Warehouse(spark, warehouse).transaction() as tx:
        tx.replace(
            "segment_centres", spark.range(1, numPartitions=1).select(centroid_rows)
        )
        return tx.replace(
            "customer_segments",
            customers.select("customer_id", *MEASURES, nearest_segment),
        )


def _fit_centroids(customers: DataFrame, segments: int, seed: int) -> list[list[float]]:
    """Run k-means several times and return the lowest-cost centroids, sorted by revenue.

    Customers are first aggregated into the weighted cells of a fine grid. The cell count stays in
    the thousands regardless of input size, and iterations and restarts do not rescan the customers.
    """
    coords = [F.col("point")[axis] for axis in range(len(MEASURES))]
    cells = materialize(
        customers.groupBy(*(F.floor(coord * _CELLS_PER_DEVIATION) for coord in coords))
        .agg(F.array(*map(F.avg, coords)).alias("point"), F.count("*").alias("weight"))
        .select(array_to_vector("point").alias("features"), "weight")
    )
    centroids = [cell.features.toArray() for cell in cells.take(segments + 1)]
    if len(centroids) > segments:
        estimators = [
            KMeans(k=segments, weightCol="weight", seed=seed + run, tol=0.01)
            for run in range(_STARTS)
        ]
        models = run_concurrently(
            cells.sparkSession, *(partial(kmeans.fit, cells) for kmeans in estimators)
        )
        centroids = min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    sorted_centroids = sorted(
        (centroid.tolist() for centroid in centroids), key=lambda x: x[::-1]
    )
    return sorted_centroids or [[0.0] * len(MEASURES)]
