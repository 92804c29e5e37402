"""Streaming k-means: update climate clusters incrementally with exponential time decay."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from cairnwatch.functions.times import to_micros, utc_hour
from cairnwatch.models.centres import replace_centres, with_nearest_centre
from cairnwatch.models.climate import fit_climate_model
from cairnwatch.models.features import FEATURES, split_samples, filter_training_rows
from cairnwatch.models.store import CLIMATE, assign_cluster, save_models
from cairnwatch.operators.rows import create_literal_df
from cairnwatch.plans.readings import TIMED_READING_INPUTS, get_timed_readings
from cairnwatch.plans.scoring import fill_measures
from cairnwatch.schemas import DOUBLE, TIMESTAMP, INT, LONG, make_struct
from cairnwatch.sources.merge_table import MergeTable
from cairnwatch.sources.tables import read_table
from cairnwatch.sources.workspace import new_run_folder, stage
from cairnwatch.streaming.runner import for_each_batch, replay_table

HALF_LIFE = timedelta(days=30)

# ``centre`` is in standardised units; the per-feature columns hold it in the original units.
CLUSTER_UPDATE_SCHEMA = make_struct(
    batch_id=LONG,
    as_of=TIMESTAMP,
    cluster_id=INT,
    readings=LONG,
    weight=DOUBLE,
    centre=ArrayType(DOUBLE),
    **dict.fromkeys(FEATURES, DOUBLE),
)


@dataclass(frozen=True)
class Cluster:
    """A cluster's centroid, time-decayed weight and reading count from the latest batch."""

    centre: list[float]
    weight: float
    readings: int = 0


def open_cluster_history(spark: SparkSession, output: str) -> MergeTable:
    """Open the table that records each cluster's state after every micro-batch."""
    return MergeTable(spark, output, CLUSTER_UPDATE_SCHEMA)


def adapt_clusters(
    events: DataFrame,
    training: DataFrame,
    output: str,
    model_dir: str,
    half_life: timedelta = HALF_LIFE,
) -> DataStreamWriter:
    """Fit initial clusters on the training data and update them with each micro-batch of events.

    Each centroid is the weighted mean of its training rows and assigned readings. Weights halve
    every ``half_life``, with training rows treated as having the first reading's timestamp.
    Centroids with no assigned readings are unchanged. The scaler is not refitted, so centroids stay
    comparable over time. Each updated model is saved to ``model_dir`` for use in scoring.
    """
    spark = events.sparkSession
    model = fit_climate_model(training)
    assembler, scaler, kmeans_model = model.stages
    history = open_cluster_history(spark, output)
    cluster_sizes = dict(
        assign_cluster(training, model).groupBy("cluster_id").count().collect()
    )
    initial_clusters = [
        Cluster(centroid.tolist(), float(cluster_sizes.get(cluster_id, 0)))
        for cluster_id, centroid in enumerate(kmeans_model.clusterCenters())
    ]
    unscaled_cols = {
        name: F.col("centre")[i] * float(scaler.std[i]) + float(scaler.mean[i])
        for i, name in enumerate(FEATURES)
    }

    def read_latest_clusters() -> list[Row]:
        updates = history.read().withColumn("at", F.unix_micros("as_of")).drop("as_of")
        return updates.orderBy(F.desc("batch_id"), "cluster_id").take(
            len(initial_clusters)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = stage(batch_df)
        min_ts, max_ts = batch_df.agg(F.min("at"), F.max("at")).first()
        if max_ts is None:
            return
        saved_clusters = read_latest_clusters()
        previous_ts = saved_clusters[0].at if saved_clusters else min_ts
        current_ts = max(max_ts, previous_ts)
        decay_factor = 0.5 ** ((current_ts - previous_ts) / to_micros(half_life))
        decayed_clusters = [
            Cluster(c.centre, c.weight * decay_factor)
            for c in saved_clusters or initial_clusters
        ]
        weighted_df = batch_df.withColumn(
            "weight", F.pow(0.5, (current_ts - F.col("at")) / to_micros(half_life))
        )
        clusters = _update_centroids(decayed_clusters, weighted_df)
        update_df = create_literal_df(
            spark,
            [
                (batch_id, i, c.readings, c.weight, c.centre)
                for i, c in enumerate(clusters)
            ],
            "batch_id bigint, cluster_id int, readings bigint, weight double, centre array<double>",
        )
        as_of = F.timestamp_micros(F.lit(current_ts))
        history.merge(
            update_df.withColumns({"as_of": as_of, **unscaled_cols}), batch_id
        )
        # The merge skips replayed batches, so the history table is the source of truth for centroids.
        updated_model = replace_centres(
            model, [cluster.centre for cluster in read_latest_clusters()]
        )
        save_models(spark, model_dir, {CLIMATE: updated_model}, {"batch_id": batch_id})

    readings = fill_measures(get_timed_readings(events)).withColumn(
        "hour", utc_hour("event_time")
    )
    # Cap event time at arrival time so that a sender's clock skew cannot over-decay other readings.
    points = scaler.transform(assembler.transform(readings)).select(
        vector_to_array(F.col("features")).alias("features"),
        F.unix_micros(F.least("event_time", "received_at")).alias("at"),
    )
    return for_each_batch(points, process_batch, output)


def _update_centroids(clusters: list[Cluster], points: DataFrame) -> list[Cluster]:
    """Update each centroid to the weighted mean of its previous value and its assigned points."""
    weight = F.col("weight")
    weighted_sums = F.array(
        *(F.sum(weight * F.col("features")[i]) for i in range(len(FEATURES)))
    )
    grouped = with_nearest_centre(points, [c.centre for c in clusters]).groupBy(
        "cluster_id"
    )
    updated = list(clusters)
    for cluster_id, count, batch_weight, sums in grouped.agg(
        F.count("*"), F.sum(weight), weighted_sums
    ).collect():
        prev = clusters[cluster_id]
        total_weight = prev.weight + batch_weight
        pairs = zip(prev.centre, sums, strict=True)
        centroid = (
            [(prev.weight * x + x_sum) / total_weight for x, x_sum in pairs]
            if total_weight
            else prev.centre
        )
        updated[cluster_id] = Cluster(centroid, total_weight, count)
    return updated


def stream_climate_cluster_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the year of archived events in five batches and return the cluster history."""
    training = filter_training_rows(
        split_samples(read_table(spark, data_dir, "training_samples"))
    )
    output = new_run_folder(spark, "climate")
    model_dir = new_run_folder(spark, "models")
    build_writer = partial(
        adapt_clusters, training=training, output=output, model_dir=model_dir
    )
    replay_table(
        spark,
        data_dir,
        "weather_events",
        build_writer,
        loads=5,
        columns=TIMED_READING_INPUTS,
    )
    return open_cluster_history(spark, output).read()
