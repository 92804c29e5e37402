"""Labelled sample generation, train/test splitting and feature scaling shared by all models."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnwatch.functions.hashing import keyed_uniform
from cairnwatch.functions.risk import RISK_CLASSES, risk_class
from cairnwatch.plans.readings import get_named_readings
from cairnwatch.plans.scoring import fill_measures, with_time_columns
from cairnwatch.schemas import TRAINING_SAMPLE_SCHEMA
from cairnwatch.sources.tables import read_table
from cairnwatch.sources.versions import Snapshot, publish
from cairnwatch.sources.workspace import new_run_folder

# The features in vector order, each with the range [low, high) that training samples cover.
FEATURE_RANGES = {
    "temperature": (-15, 35),
    "humidity": (0, 100),
    "wind_speed": (0, 120),
    "precipitation": (0, 10),
    "weather_code": (0, 95),
    "hour": (0, 23),
}
FEATURES = tuple(FEATURE_RANGES)

BASE_FEATURE_SEED = 42
SPLIT_SEED = 123
TRAIN_FRACTION = 0.8

# Each task builds and sends its own statistics tables, so it needs enough rows to amortise them.
MIN_ROWS_PER_FITTING_TASK = 2_000
MAX_ROWS_PER_FITTING_TASK = 500_000
# Number of partitions to use when the rows per task fall within the bounds above.
DEFAULT_FITTING_TASKS = 8


def synthesize_samples(ids_df: DataFrame) -> DataFrame:
    """Generate independent uniform features and a rule-based label for each ``sample_id``."""
    features = [
        ((high - low) * keyed_uniform(seed, F.col("sample_id")) + low)
        .cast(TRAINING_SAMPLE_SCHEMA[name].dataType)
        .alias(name)
        for seed, (name, (low, high)) in enumerate(
            FEATURE_RANGES.items(), BASE_FEATURE_SEED
        )
    ]
    return ids_df.select("sample_id", *features).withColumn("label", risk_class())


def write_training_table(ids_df: DataFrame, output: str) -> Snapshot:
    """Publish a labelled sample for each ``sample_id``."""
    return publish(synthesize_samples(ids_df), output)


def split_samples(samples_df: DataFrame) -> DataFrame:
    """Keep complete, validly labelled samples and flag about 20% as ``is_test`` by ID hash."""
    complete_df = samples_df.dropna(subset=FEATURES).filter(
        F.col("label").isin(*RISK_CLASSES)
    )
    is_test = keyed_uniform(SPLIT_SEED, F.col("sample_id")) >= TRAIN_FRACTION
    return complete_df.withColumn("is_test", is_test)


def filter_training_rows(split_df: DataFrame) -> DataFrame:
    """Return the training split."""
    return split_df.filter(~F.col("is_test"))


def extract_reading_features(events_df: DataFrame, clock: datetime | None) -> DataFrame:
    """Return the named readings with all six features, imputed as in the scoring jobs."""
    return fill_measures(with_time_columns(get_named_readings(events_df), clock))


@contextmanager
def cached_for_fitting(
    rows: DataFrame,
    identity: Sequence[str],
    likeness: Sequence[str] = (),
    max_rows_per_task: int = MAX_ROWS_PER_FITTING_TASK,
) -> Iterator[DataFrame]:
    """Repartition ``rows`` deterministically and cache them for iterative model fitting.

    Seeded sampling depends on partitioning and row order. Deriving these from the row count and
    the ``identity`` key gives the same sample on any Spark cluster, even when a partition is
    recomputed after executor loss. Partitions are sorted by the ``likeness`` columns first, so
    that similar rows are adjacent.
    """
    row_count = rows.count()
    if not row_count:
        raise ValueError("There are no rows to fit a model on.")
    default_partitions = min(
        DEFAULT_FITTING_TASKS, 1 + row_count // MIN_ROWS_PER_FITTING_TASK
    )
    num_partitions = max(default_partitions, math.ceil(row_count / max_rows_per_task))
    cached_df = (
        rows.repartition(num_partitions, *identity)
        .sortWithinPartitions(*likeness, *identity)
        .persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def fit_scaler(
    training: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> PipelineModel:
    """Fit a pipeline that assembles the columns into a standardised ``features`` vector.

    Features are scaled to mean 0 and sample standard deviation 1. A constant feature becomes 0.
    """
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
    ]
    return Pipeline(stages=stages).fit(training)


def build_feature_table(samples_df: DataFrame) -> DataFrame:
    """Split the samples and build a ``features`` array scaled with training split statistics."""
    split_df = split_samples(samples_df)
    training = filter_training_rows(split_df)
    if training.isEmpty():
        scaled_df = split_df.withColumn("features", F.lit([0.0] * len(FEATURES)))
    else:
        scaled_df = fit_scaler(training).transform(split_df)
        scaled_df = scaled_df.withColumn("features", vector_to_array(F.col("features")))
    return scaled_df.select("sample_id", "is_test", "label", "features")


def training_table_synthesis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a new training table with one synthetic sample per stored sample ID."""
    ids_df = read_table(spark, data_dir, "training_samples")
    return write_training_table(ids_df, new_run_folder(spark, "training-table")).read()


def training_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete samples, split and standardised as model input."""
    return build_feature_table(read_table(spark, data_dir, "training_samples"))
