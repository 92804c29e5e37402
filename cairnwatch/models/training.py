"""Model training, and batch scoring of the archive with the saved models."""

import logging
from datetime import datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnwatch.functions.risk import risk_class
from cairnwatch.models.classifier import fit_risk_model
from cairnwatch.models.climate import fit_climate_model
from cairnwatch.models.evaluation import with_silhouette
from cairnwatch.models.features import (
    extract_reading_features,
    split_samples,
    filter_training_rows,
)
from cairnwatch.models.store import (
    CLIMATE,
    RISK,
    load_models,
    predict_risk,
    save_models,
)
from cairnwatch.operators.rows import repartition_if_needed
from cairnwatch.session import run_concurrently
from cairnwatch.sources.tables import ARCHIVE_CLOCK, read_table
from cairnwatch.sources.versions import Snapshot, publish
from cairnwatch.sources.workspace import new_run_folder, stage

log = logging.getLogger(__name__)


def fit_models(training: DataFrame) -> dict[str, PipelineModel]:
    """Fit the risk classifier and climate model concurrently and return them keyed by name."""
    trainers = {RISK: fit_risk_model, CLIMATE: fit_climate_model}
    models = run_concurrently(
        training.sparkSession, (partial(fit, training) for fit in trainers.values())
    )
    return dict(zip(trainers, models, strict=True))


def train_models(samples_df: DataFrame, model_dir: str) -> DataFrame:
    """Fit both models on the training split, evaluate them, and save them with their metrics.

    Returns each complete sample's ``prediction`` and ``cluster_id``, along with the ``accuracy``
    on the test split and the ``silhouette`` over both splits.
    """
    models = fit_models(filter_training_rows(split_samples(samples_df)))
    predictions_df = predict_risk(
        split_samples(repartition_if_needed(samples_df)), models[RISK]
    )
    features = vector_to_array(F.col("features")).alias("features")
    scored_df = stage(
        models[CLIMATE]
        .transform(predictions_df)
        .select("sample_id", "is_test", "label", "prediction", "cluster_id", features)
    )

    is_correct = (F.col("prediction") == F.col("label")).cast("int")
    complete_count, accuracy, silhouette = (
        with_silhouette(scored_df, "cluster_id")
        .agg(
            F.count("*"),
            F.avg(F.when(F.col("is_test"), is_correct)),
            F.avg("silhouette"),
        )
        .first()
    )
    metrics = {"accuracy": accuracy, "silhouette": silhouette}
    counts = {
        "complete_rows": complete_count,
        "incomplete_rows": samples_df.count() - complete_count,
    }
    version = save_models(samples_df.sparkSession, model_dir, models, metrics | counts)
    log.info("Saved models %d at %s: %s", version, model_dir, metrics | counts)
    return scored_df.drop("features").withColumns(
        {name: F.lit(value).cast("double") for name, value in metrics.items()}
    )


def score_archive(
    events_df: DataFrame, model_dir: str, output: str, clock: datetime | None = None
) -> Snapshot:
    """Publish the saved models' scores and the rule-based class for each named event."""
    models = load_models(events_df.sparkSession, model_dir)
    readings_df = extract_reading_features(repartition_if_needed(events_df), clock)
    score_cols = ("weather_risk_index", "probabilities", "climate_cluster")
    scored_df = models.score(readings_df).select(
        "event_id", risk_class().alias("rule_class"), *score_cols
    )
    return publish(scored_df, output)


def train_to_new_dir(spark: SparkSession, data_dir: str) -> str:
    """Train and save both models without evaluating them, and return the new model directory."""
    split_df = split_samples(read_table(spark, data_dir, "training_samples"))
    model_dir = new_run_folder(spark, "models")
    save_models(spark, model_dir, fit_models(filter_training_rows(split_df)), report={})
    return model_dir


def model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save both models, and return their predictions for each sample."""
    samples_df = read_table(spark, data_dir, "training_samples")
    return train_models(samples_df, new_run_folder(spark, "models"))


def saved_model_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archive with saved models to compare predicted and rule-based classes."""
    events_df = read_table(spark, data_dir, "weather_events")
    model_dir = train_to_new_dir(spark, data_dir)
    return score_archive(
        events_df, model_dir, new_run_folder(spark, "scores"), ARCHIVE_CLOCK
    ).read()
