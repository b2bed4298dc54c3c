"""K-means clustering of shops by their link failure profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from linkhealth.functions.statuses import probe_outcome
from linkhealth.sources.scratch import materialize

# Maps each profile column to the probe outcome whose rate it holds.
_PROFILE_OUTCOMES = {
    "https_ok": "https_ok",
    "unreachable": "unreachable",
    "not_found": "not_found",
    "other_error": "error_counted_alive",
    "http_ok": "http_ok",
}

# A fit converges once no centroid moves by more than one percentage point.
_TOLERANCE = 0.01
_RESTARTS = 3
_PROFILES_PER_TASK = 1_000_000


def build_failure_profiles(probe_log: DataFrame) -> DataFrame:
    """Compute the rate of each of the five probe outcomes per `domain`."""
    probes = probe_log.select(
        "probe_id", "domain", probe_outcome().alias("outcome")
    ).distinct()
    outcome_rates = (
        (count_if(col("outcome") == outcome) / count("*")).alias(name)
        for name, outcome in _PROFILE_OUTCOMES.items()
    )
    return probes.groupBy("domain").agg(*outcome_rates)


def cluster_profiles(profiles: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Add a `cluster_id` from the lowest-cost k-means restart on distinct, count-weighted profiles.

    K-means initialization depends on partitioning and row order. The training data is therefore
    repartitioned and sorted by value, so results are reproducible for any input partitioning.
    """
    profiles = materialize(profiles)
    profile_counts = materialize(profiles.groupBy(*_PROFILE_OUTCOMES).count())
    n_distinct = profile_counts.count()
    if n_distinct < 2:
        return profiles.withColumn("cluster_id", lit(0))

    features = array_to_vector(array(*_PROFILE_OUTCOMES))
    train_df = (
        profile_counts.repartition(
            1 + n_distinct // _PROFILES_PER_TASK, *_PROFILE_OUTCOMES
        )
        .sortWithinPartitions(*_PROFILE_OUTCOMES)
        .withColumn("features", features)
    )
    kmeans = KMeans(
        k=n_clusters, tol=_TOLERANCE, weightCol="count", predictionCol="cluster_id"
    )
    models = (kmeans.setSeed(seed).fit(train_df) for seed in range(_RESTARTS))
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(profiles.withColumn("features", features)).drop(
        "features"
    )
