"""K-means segmentation of athletes by race frequency, distance and speed."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.measures import finishes
from stridelake.sources.workspace import materialize

FEATURE_COLUMNS = ("finishes", "mean_km", "mean_speed_kmh")

# K-means can converge to a poor local optimum. Retry with the next seed while unexplained variance exceeds this ratio.
MAX_UNEXPLAINED_VARIANCE_RATIO = 0.5
SEEDS = range(5)

# A standard deviation this small is floating-point noise on a constant feature.
_EPSILON = 1e-12


def segment_athletes(results: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each athlete with a measurable finish, with their `FEATURE_COLUMNS` and a k-means ``segment``.

    Features are log-transformed and standardised so that none dominates the others. Segments
    are numbered from 0 in ascending order of race frequency.
    """
    athletes = materialize(
        finishes(results, "athlete_id", "event_distance_km", measure="speed_kmh")
        .where(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("finishes"),
            (F.sum("event_distance_km").cast("double") / F.count("*")).alias("mean_km"),
            F.avg("speed_kmh").alias("mean_speed_kmh"),
        )
    )
    standardized, total_variance = _standardize_features(athletes)
    if not total_variance:
        return athletes.withColumn("segment", F.lit(0))
    model = _fit_kmeans(standardized, num_segments, total_variance)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(standardized).select(
        *athletes.columns, F.get(segment_ids, "prediction").alias("segment")
    )


def _standardize_features(athletes: DataFrame) -> tuple[DataFrame, int]:
    """Add the standardised ``features`` vector, and also return its total sum of squares around the mean."""
    moments = (
        F.struct(F.avg(F.log(name)), F.stddev_pop(F.log(name)))
        for name in FEATURE_COLUMNS
    )
    count, *feature_stats = athletes.agg(F.count("*"), *moments).first()
    z_scores = [
        (F.log(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
        if count and stddev > _EPSILON
    ]
    features = array_to_vector(F.array(*z_scores).cast("array<double>"))
    return athletes.withColumn("features", features), count * len(z_scores)


def _fit_kmeans(df: DataFrame, num_segments: int, total_variance: float) -> KMeansModel:
    models = []
    for seed in SEEDS:
        models.append(KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(df))
        if (
            models[-1].summary.trainingCost
            <= MAX_UNEXPLAINED_VARIANCE_RATIO * total_variance
        ):
            break
    return min(models, key=lambda model: model.summary.trainingCost)
