"""Customer segmentation using k-means on recency, frequency and revenue (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import create_small_df
from starmart.storage.warehouse import Warehouse
from starmart.tables import Table

# One row per segment. Points are scaled as (feature - means) * scales and assigned to the nearest
# centroid.
SEGMENT_MODEL = Table(
    "segment_model",
    "segment int, centre array<double>, means array<double>, scales array<double>",
    ("segment",),
)

# Log-transformed because a few customers buy orders of magnitude more than the rest.
_FEATURES = ("log1p(recency_days)", "log1p(n_orders)", "log1p(greatest(revenue, 0))")


def fit_segments(
    warehouse: Warehouse, profiles: DataFrame, k: int = 5, seed: int = 1
) -> None:
    """Fit `k` segments to purchase profiles and save the model. Segment 1 spends the most."""
    stat_exprs = [
        F.expr(f"struct(avg({f}) AS mean, stddev_pop({f}) AS spread)")
        for f in _FEATURES
    ]
    n_buyers, *feature_stats = profiles.agg(F.expr("count(*)"), *stat_exprs).first()
    rows = []
    if n_buyers:
        means = [stats.mean for stats in feature_stats]
        scales = [
            1 / stats.spread if stats.spread > 1e-12 else 0.0 for stats in feature_stats
        ]
        scaled_features = F.expr(
            f"array({', '.join(_scaled_feature_exprs(means, scales))})"
        )
        vectors = profiles.select(array_to_vector(scaled_features).alias("features"))
        centroids = (
            KMeans(k=k, seed=seed, maxIter=50, tol=0.02).fit(vectors).clusterCenters()
        )
        sorted_centroids = sorted(
            (centroid.tolist() for centroid in centroids), key=lambda c: -c[-1]
        )
        rows = [
            (segment, centroid, means, scales)
            for segment, centroid in enumerate(sorted_centroids, 1)
        ]
    with warehouse.transaction() as transaction:
        transaction.replace(
            SEGMENT_MODEL, create_small_df(warehouse.spark, rows, SEGMENT_MODEL.ddl)
        )


def assign_segments(warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    """Add each profile's `segment` using the saved model, or null if no segments were fitted."""
    distances = []
    for row in warehouse.read(SEGMENT_MODEL).collect():
        coordinate_pairs = zip(_scaled_feature_exprs(row.means, row.scales), row.centre)
        squared_distance = " + ".join(
            f"pow({value} - ({centre}D), 2)" for value, centre in coordinate_pairs
        )
        distances.append(
            f"struct({squared_distance} AS distance, {row.segment} AS segment)"
        )
    nearest = (
        f"array_min(array({', '.join(distances)})).segment"
        if distances
        else "int(NULL)"
    )
    return profiles.selectExpr("*", f"{nearest} AS segment")


def _scaled_feature_exprs(means: list[float], scales: list[float]) -> list[str]:
    return [
        f"({f} - ({mean}D)) * {scale}D"
        for f, mean, scale in zip(_FEATURES, means, scales)
    ]
