"""Tests for climate clustering against NumPy reference implementations."""

import numpy as np
import pytest

from cairnwatch.functions.expressions_sql import observed
from cairnwatch.models import climate
from cairnwatch.models.features import FEATURES, split_samples
from cairnwatch.plans.readings_sql import NAMED_HUTS, NAMED_READINGS
from cairnwatch.sources.tables import read_table
from tests.builders import make_event, make_events_df, hut, make_huts_df, make_df
from tests.comparison import assert_matches_sql, assert_rows
from tests.models import arithmetic

POINT_SCHEMA = "sample_id bigint, features array<double>, label int"


def test_refinement_matches_lloyds_algorithm(spark, rough_dir):
    samples_pdf, points = arithmetic.load_samples_and_features(rough_dir)
    points = points[~samples_pdf.is_test]
    centroids = points[:4]
    for _ in range(20):
        labels = arithmetic.squared_distances(points, centroids).argmin(axis=1)
        centroids = arithmetic.cluster_centroids(points, labels)
    distances = arithmetic.squared_distances(points, centroids)
    costs = [
        distances[distances.argmin(axis=1) == cluster_id, cluster_id]
        for cluster_id in range(4)
    ]
    assert_rows(
        climate.climate_centroid_refinement(spark, rough_dir),
        [
            (n, centroids[n].tolist(), len(costs[n]), float(costs[n].sum()))
            for n in range(4)
        ],
    )


def test_empty_cluster_keeps_its_centroid(spark):
    points_df = make_df(
        spark,
        POINT_SCHEMA,
        [(n, [value] * 6) for n, value in enumerate([1.0, 1.0, 5.0, 7.0])],
    )
    assert_rows(
        climate.refine_centres(points_df, count=3),
        [(0, [1.0] * 6, 2, 0.0), (1, [1.0] * 6, 0, 0.0), (2, [6.0] * 6, 2, 12.0)],
    )


def test_sweep_metrics_match_returned_centroids(spark, tiny_dir):
    _, points = arithmetic.load_samples_and_features(tiny_dir)
    trials = climate.climate_cluster_count_sweep(spark, tiny_dir).orderBy("k").collect()
    max_cost_ratios = {2: 0.92, 3: 0.92, 4: 0.78, 5: 0.78, 6: 0.78, 7: 0.78, 8: 0.65}
    assert [trial.k for trial in trials] == list(max_cost_ratios)
    for trial in trials:
        distances = arithmetic.squared_distances(points, np.array(trial.centres))
        labels = distances.argmin(axis=1)
        assert (trial.samples, len(set(labels))) == (len(points), trial.k)
        assert trial.cost == pytest.approx(distances.min(axis=1).sum())
        assert trial.cost <= max_cost_ratios[trial.k] * arithmetic.sum_of_squares(
            points
        )
        assert trial.silhouette == pytest.approx(
            arithmetic.silhouette_scores(points, labels).mean()
        )
    assert [t for t in trials if t.is_best] == [
        max(trials, key=lambda trial: trial.silhouette)
    ]


def test_cluster_profiles_reconcile_with_overall_statistics(spark, rough_dir):
    samples_pdf = split_samples(
        read_table(spark, rough_dir, "training_samples")
    ).toPandas()
    profiles_pdf = climate.climate_cluster_profiles(spark, rough_dir).toPandas()
    assert sorted(profiles_pdf.cluster_id) == [0, 1, 2, 3]
    assert (
        set(profiles_pdf.total_samples)
        == {profiles_pdf.samples.sum()}
        == {len(samples_pdf)}
    )

    values = samples_pdf[list(FEATURES)].to_numpy()
    weights = profiles_pdf.samples / len(samples_pdf)
    means = profiles_pdf[[f"mean_{name}" for name in FEATURES]].to_numpy()
    assert np.allclose(weights @ means, values.mean(axis=0))
    assert weights @ profiles_pdf.danger_share == pytest.approx(
        (samples_pdf.label == 2).mean()
    )
    assert (
        np.mean(weights @ (means - values.mean(axis=0)) ** 2 / values.var(axis=0))
        >= 0.22
    )


def test_zones_cluster_huts_with_similar_weather(spark, data_dir):
    mean_exprs = {
        f"mean_{name}": f"avg({observed(name)})" for name in climate.ZONE_MEASURES
    }
    expected_sql = f"""
    SELECT hut_id, {", ".join(f"{expr} AS {name}" for name, expr in mean_exprs.items())}
    FROM {NAMED_HUTS} JOIN {NAMED_READINGS} USING (name_key)
    GROUP BY hut_id
    HAVING {" + ".join(mean_exprs)} IS NOT NULL"""
    result_df = climate.hut_climate_zones(spark, data_dir)
    assert_matches_sql(result_df.drop("zone_id"), expected_sql, data_dir)

    zones_pdf = result_df.toPandas()
    means_pdf = zones_pdf[list(mean_exprs)]
    zone_ids = zones_pdf.zone_id.to_numpy()
    points = ((means_pdf - means_pdf.mean()) / means_pdf.std()).to_numpy()
    between_cluster_ss = arithmetic.sum_of_squares(
        arithmetic.cluster_centroids(points, zone_ids)[zone_ids]
    )
    assert set(zone_ids) == {0, 1, 2, 3}
    assert arithmetic.nearest_centroid_fraction(points, zone_ids) >= 0.9
    assert between_cluster_ss >= 0.3 * arithmetic.sum_of_squares(points)


@pytest.mark.parametrize("count", [0, 1, 2])
def test_assigns_zones_with_fewer_huts_than_clusters(spark, count):
    huts_df = make_huts_df(spark, [hut(hut_id) for hut_id in range(count)])
    zones_df = climate.assign_climate_zones(
        make_events_df(spark, [make_event(1)]), huts_df
    )
    assert_rows(
        zones_df.select("hut_id", "zone_id"), [(hut_id, 0) for hut_id in range(count)]
    )
