"""Customer segmentation using k-means on recency, frequency and monetary (RFM) metrics."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.operators.rows import literal_rows
from tillmart.schemas import TableSpec
from tillmart.storage.warehouse import Warehouse

# One row per segment. Centroids are standardized, and every row repeats the scaling parameters.
SEGMENT_MODEL = TableSpec(
    "segment_model",
    "segment int, centre array<double>, means array<double>, scales array<double>",
    key=("segment",),
)


def _features() -> list[Column]:
    return [
        F.col("recency_days").cast("double"),
        F.ln("purchase_days"),
        F.log1p(F.greatest("spend", F.lit(0))),
    ]


def _standardize_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (feature - mean) / scale
        for feature, mean, scale in zip(_features(), means, scales)
    ]


def train_segment_model(
    warehouse: Warehouse, rfm_metrics: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Fit k-means to the output of `compute_rfm_metrics`, then save and return the model.

    Segments are numbered in ascending order of spend so that their IDs keep their meaning
    when the model is retrained.
    """
    customer_count, means, stddevs = rfm_metrics.agg(
        F.count("*"),
        F.array(*map(F.avg, _features())),
        F.array(*map(F.stddev_pop, _features())),
    ).first()
    scales = [stddev or 1.0 for stddev in stddevs]
    centroids = []
    if customer_count:
        training_data = rfm_metrics.select(
            array_to_vector(F.array(*_standardize_features(means, scales))).alias(
                "features"
            )
        )
        # The block solver fails when there are fewer distinct points than segments.
        kmeans_model = KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.01, solver="row"
        ).fit(training_data)
        centroids = sorted(
            kmeans_model.clusterCenters(), key=lambda centroid: centroid[-1]
        )
    rows = [
        (segment, centroid.tolist(), means, scales)
        for segment, centroid in enumerate(centroids)
    ]
    model = literal_rows(warehouse.spark, rows, SEGMENT_MODEL.columns)
    return warehouse.write(SEGMENT_MODEL, model)


def assign_segments(rfm_metrics: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each customer the `segment` with the nearest centroid in a saved model."""
    candidates = []
    for segment, centroid, means, scales in model.collect():
        squared_distance = sum(
            (feature - coord) ** 2
            for feature, coord in zip(_standardize_features(means, scales), centroid)
        )
        candidates.append(
            F.struct(
                squared_distance.alias("distance"), F.lit(segment).alias("segment")
            )
        )
    nearest_segment = (
        F.array_min(F.array(*candidates)).segment
        if candidates
        else F.lit(None).cast("int")
    )
    return rfm_metrics.withColumn("segment", nearest_segment)
