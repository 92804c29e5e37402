"""Climate cluster profiling, refinement and evaluation, and climate zone assignment for huts."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnwatch.functions.measures import CORE_MEASURES, nan_to_null
from cairnwatch.functions.risk import DANGER
from cairnwatch.models.centres import mean_features, with_nearest_centre
from cairnwatch.models.estimators import (
    CLIMATE_CLUSTERS,
    climate_clusters,
    with_scaling,
)
from cairnwatch.models.evaluation import with_silhouette
from cairnwatch.models.features import (
    FEATURES,
    cached_for_fitting,
    build_feature_table,
    fit_scaler,
    split_samples,
    filter_training_rows,
)
from cairnwatch.models.store import assign_cluster
from cairnwatch.operators.rows import create_literal_df
from cairnwatch.plans.readings import join_to_huts_by_name, get_named_readings
from cairnwatch.session import run_concurrently
from cairnwatch.sources.tables import read_table
from cairnwatch.sources.workspace import stage

REFINEMENT_STEPS = 20
CLUSTER_COUNTS = range(2, 9)
ZONE_MEASURES = (*CORE_MEASURES, "precipitation")


def fit_climate_models(
    training: DataFrame,
    cluster_counts: Sequence[int],
    identity: str = "sample_id",
    features: Sequence[str] = FEATURES,
) -> list[PipelineModel]:
    """Fit a scaling and k-means pipeline for each k in ``cluster_counts``.

    All seeded clustering goes through this function, so the same rows yield the same clusters.
    """
    with cached_for_fitting(training.select(identity, *features), [identity]) as rows:
        scaler = fit_scaler(rows, features)
        fit_tasks = (
            partial(climate_clusters(k).fit, scaler.transform(rows))
            for k in cluster_counts
        )
        return [
            with_scaling(scaler, model)
            for model in run_concurrently(rows.sparkSession, fit_tasks)
        ]


def fit_climate_model(
    training: DataFrame, identity: str = "sample_id", features: Sequence[str] = FEATURES
) -> PipelineModel:
    """Fit the four-cluster climate model."""
    return fit_climate_models(training, [CLIMATE_CLUSTERS], identity, features)[0]


def summarize_clusters(labelled_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each cluster's size, unscaled feature means and fraction of ``DANGER`` labels."""
    means = {f"mean_{name}": F.avg(name) for name in FEATURES}
    means["danger_share"] = F.avg((F.col("label") == DANGER).cast("int"))
    profiles_df = stage(
        assign_cluster(labelled_df, model)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("samples"),
            *(mean.alias(name) for name, mean in means.items()),
        )
    )
    total_samples = profiles_df.agg(F.sum("samples")).scalar().alias("total_samples")
    return profiles_df.select("cluster_id", "samples", total_samples, *means)


def refine_centres(
    features: DataFrame,
    count: int = CLIMATE_CLUSTERS,
    max_iterations: int = REFINEMENT_STEPS,
) -> DataFrame:
    """Run Lloyd's k-means, initialised from the rows with the lowest ``sample_id``.

    An empty cluster keeps its centroid. The result is deterministic, unlike the built-in estimator,
    whose per-partition initialisation makes centroids and their IDs vary across Spark clusters.
    """
    mean_vector = mean_features(len(FEATURES))
    with cached_for_fitting(
        features.select("sample_id", "features"), ["sample_id"]
    ) as rows:
        centres = [row.features for row in rows.orderBy("sample_id").take(count)]
        for _ in range(max_iterations):
            clusters = with_nearest_centre(rows, centres).groupBy("cluster_id")
            means = dict(clusters.agg(mean_vector).collect())
            centres, previous_centres = [
                means.get(i, centre) for i, centre in enumerate(centres)
            ], centres
            if centres == previous_centres:
                break
        final_clusters = with_nearest_centre(rows, centres).groupBy("cluster_id")
        cluster_stats = dict(
            final_clusters.agg(F.struct(F.count("*"), F.sum("cost"))).collect()
        )
    return create_literal_df(
        features.sparkSession,
        [
            (i, centre, *cluster_stats.get(i, (0, 0.0)))
            for i, centre in enumerate(centres)
        ],
        "cluster_id int, centre array<double>, samples bigint, cost double",
    )


def sweep_cluster_counts(
    samples_df: DataFrame, cluster_counts: Sequence[int] = CLUSTER_COUNTS
) -> DataFrame:
    """Fit a model for each k on the training split and evaluate it on both splits."""
    spark = samples_df.sparkSession
    split_df = split_samples(samples_df)
    models = fit_climate_models(filter_training_rows(split_df), sorted(cluster_counts))
    results = run_concurrently(
        spark, (partial(_evaluate_clustering, split_df, model) for model in models)
    )
    best = max(results, key=lambda result: result[-1])
    return create_literal_df(
        spark,
        [(*result, result is best) for result in results],
        "k int, samples bigint, centres array<array<double>>, cost double, silhouette double, "
        "is_best boolean",
    )


def _evaluate_clustering(rows: DataFrame, model: PipelineModel) -> tuple:
    """Return k, the row count, the centroids, the total cost and the mean silhouette score."""
    kmeans_model = model.stages[-1]
    centres = [centre.tolist() for centre in kmeans_model.clusterCenters()]
    scaled_df = model.transform(rows).select(
        vector_to_array(F.col("features")).alias("features")
    )
    scored_df = with_silhouette(with_nearest_centre(scaled_df, centres), "cluster_id")
    row_count, cost, silhouette = scored_df.agg(
        F.count("*"), F.sum("cost"), F.avg("silhouette")
    ).first()
    return kmeans_model.getK(), row_count, centres, cost, silhouette


def assign_climate_zones(events_df: DataFrame, huts: DataFrame) -> DataFrame:
    """Cluster huts into four zones by mean weather, returning the means and ``zone_id``."""
    means = {f"mean_{name}": F.avg(nan_to_null(name)) for name in ZONE_MEASURES}
    by_name = get_named_readings(events_df).groupBy("name_key")
    by_name = by_name.agg(*(mean.alias(name) for name, mean in means.items())).dropna()
    hut_means_df = stage(join_to_huts_by_name(huts, by_name).select("hut_id", *means))
    # The estimator fails with fewer than two distinct rows.
    if hut_means_df.select(*means).distinct().limit(2).count() < 2:
        return hut_means_df.withColumn("zone_id", F.lit(0))
    model = fit_climate_model(hut_means_df, "hut_id", list(means))
    return assign_cluster(hut_means_df, model).withColumnRenamed(
        "cluster_id", "zone_id"
    )


def climate_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the four climate clusters in the original units so they can be interpreted."""
    split_df = split_samples(read_table(spark, data_dir, "training_samples"))
    return summarize_clusters(
        split_df, fit_climate_model(filter_training_rows(split_df))
    )


def climate_centroid_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four climate centroids that are reproducible across environments."""
    samples_df = read_table(spark, data_dir, "training_samples")
    return refine_centres(filter_training_rows(build_feature_table(samples_df)))


def climate_cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k from 2 to 8 to validate the choice of four clusters."""
    return sweep_cluster_counts(read_table(spark, data_dir, "training_samples"))


def hut_climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign huts to four climate zones based on their observed weather."""
    events_df = read_table(spark, data_dir, "weather_events")
    return assign_climate_zones(events_df, read_table(spark, data_dir, "huts"))
