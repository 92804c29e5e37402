"""Tests for model training, persistence and batch scoring."""

import numpy as np
import pytest

from cairnwatch import schemas
from cairnwatch.models import features, training
from cairnwatch.plans.scoring_sql import HIKER_ADVICE
from cairnwatch.sources.tables import read_table
from tests.builders import NAN, make_df
from tests.comparison import assert_rows, collect_rows, run_sql
from tests.models.arithmetic import (
    load_samples_and_features,
    nearest_centroid_fraction,
    silhouette_scores,
)
from tests.models.outputs import get_latest_model_dir


@pytest.fixture(scope="module")
def trained(spark, rough_dir):
    """Run the training job and return the samples, model directory and job result."""
    result_df = training.model_training(spark, rough_dir)
    return (
        read_table(spark, rough_dir, "training_samples"),
        get_latest_model_dir(spark),
        result_df,
    )


def test_saved_models_mostly_match_rule_based_labels_on_real_readings(spark, rough_dir):
    result_df = training.saved_model_batch_scoring(spark, rough_dir)
    scored_pdf = result_df.toArrow().sort_by("event_id").to_pandas()
    rule_based_pdf = run_sql(HIKER_ADVICE, rough_dir).sort_by("event_id").to_pandas()
    assert scored_pdf.event_id.equals(rule_based_pdf.event_id)
    assert scored_pdf.rule_class.equals(rule_based_pdf.weather_risk_index)

    probabilities = np.stack(scored_pdf.probabilities)
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert (probabilities.argmax(axis=1) == scored_pdf.weather_risk_index).all()
    matches_rule = scored_pdf.weather_risk_index == scored_pdf.rule_class
    assert matches_rule.mean() >= 0.85
    assert matches_rule[scored_pdf.rule_class == 2].mean() >= 0.6


def test_synthetic_samples_do_not_depend_on_partitioning(spark):
    def generate_samples(num_partitions):
        return features.synthesize_samples(
            spark.range(0, 7000, 1, num_partitions).toDF("sample_id")
        )

    assert_rows(generate_samples(1), collect_rows(generate_samples(7)))
    class_distribution = np.bincount(generate_samples(3).toArrow()["label"]) / 7000
    assert class_distribution == pytest.approx([0.025, 0.256, 0.719], abs=0.015)


@pytest.mark.parametrize("count", [0, 1, 20])
def test_constant_features_are_scaled_to_zero(spark, count):
    feature_values = (0.1, 50.0, 5.0, 0.0, 3, 12)
    invalid_rows = [
        (-1, NAN, *feature_values[1:], 0),
        (-2, *feature_values, 3),
        (-3, *feature_values, None),
    ]
    valid_rows = [(sample_id, *feature_values, 0) for sample_id in range(count)]
    scaled_df = features.build_feature_table(
        make_df(spark, schemas.TRAINING_SAMPLE_SCHEMA, valid_rows + invalid_rows)
    )
    assert_rows(
        scaled_df.select("sample_id", "features"),
        [(n, [0.0] * 6) for n in range(count)],
    )
