"""Fan segmentation by behaviour and by change in engagement."""

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    bit_xor,
    col,
    expr,
    lit,
    xxhash64,
)

from fanpulse.config import DEFAULT_MODEL, SIGNALS, ScoringModel
from fanpulse.functions.cleaning import finite_or_null
from fanpulse.models.churn import score_profiles
from fanpulse.operators.scoring import in_weeks
from fanpulse.workspace import materialize

# Initial centroid of each segment, as (first score, last score).
SHIFT_CENTROIDS = {
    "steady_low": (12.5, 12.5),
    "steady_middle": (50.0, 50.0),
    "steady_high": (87.5, 87.5),
    "fading": (75.0, 25.0),
    "rising": (25.0, 75.0),
}


def nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the index of each row's nearest centroid, breaking ties by lowest index."""

    def squared_distance(centroid: Sequence[float]) -> str:
        diffs = [
            f"(`{name}` - {float(coordinate)!r}D)"
            for name, coordinate in zip(feature_cols, centroid)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances = expr(f"array({', '.join(map(squared_distance, centroids))})")
    return array_position(distances, array_min(distances)).cast("int") - 1


def shift_segments(
    snapshots: DataFrame,
    initial_centroids: Mapping[str, tuple[float, float]] = SHIFT_CENTROIDS,
    max_iter: int = 20,
) -> DataFrame:
    """Run k-means on each fan's first and last score, naming each segment after its initial centroid."""
    feature_cols = ["first_score", "last_score"]
    points = materialize(
        score_profiles(snapshots)
        .filter(col("n_scores") >= 2)
        .select("fan_id", *feature_cols)
    )

    # A checksum of each segment's fan IDs detects whether any assignment changed.
    agg_exprs = [
        bit_xor(xxhash64("fan_id")).alias("members"),
        *[avg(name).alias(name) for name in feature_cols],
    ]
    centroids = list(initial_centroids.values())
    previous_checksums = None
    for _ in range(max_iter):
        assignments = points.withColumn(
            "segment", nearest_centroid(feature_cols, centroids)
        )
        # Safe to collect: at most one row per centroid.
        segment_stats = assignments.groupBy("segment").agg(*agg_exprs).collect()
        for row in segment_stats:
            centroids[row.segment] = (row.first_score, row.last_score)
        checksums = {row.segment: row.members for row in segment_stats}
        if checksums == previous_checksums:
            break
        previous_checksums = checksums

    segment_attributes = zip(
        ("segment_name", "centre_first", "centre_last"),
        (initial_centroids, *zip(*centroids)),
    )
    lookups = {
        name: lit(list(values))[col("segment")] for name, values in segment_attributes
    }
    return assignments.withColumns(lookups).drop("segment")


def behaviour_clusters(
    signals: DataFrame,
    model: ScoringModel = DEFAULT_MODEL,
    n_clusters: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Run k-means on each fan's unweighted means of the three signals, numbering clusters from least to most active."""
    feature_cols = [f"{signal}_mean" for signal in SIGNALS]
    points = materialize(
        signals.filter(in_weeks(model.weeks))
        .select(
            "fan_id",
            *[finite_or_null(f"{signal}_signal").alias(signal) for signal in SIGNALS],
        )
        .dropna()
        .groupBy("fan_id")
        .agg(*[avg(signal).alias(name) for signal, name in zip(SIGNALS, feature_cols)])
    )
    if points.isEmpty():
        return points.withColumn("cluster_no", lit(1))
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        points
    )
    kmeans = KMeans(k=n_clusters, seed=seed, maxIter=100, tol=1e-3, solver="row").fit(
        vectors
    )
    return points.withColumn(
        "cluster_no",
        nearest_centroid(feature_cols, sorted(kmeans.clusterCenters(), key=sum)) + 1,
    )
