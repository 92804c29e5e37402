"""Tests for streaming climate clustering."""

import shutil

import numpy as np
import pytest
from cairnwatch.plans.readings_sql import TIMED_READINGS
from cairnwatch.sources.tables import read_table
from cairnwatch.streaming.climate import (
    stream_climate_cluster_updates,
)
from tests.comparison import collect_sql_rows


def nearest(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def test_every_archived_reading_is_assigned_to_one_cluster(spark, tiny_dir):
    history_pdf = stream_climate_cluster_updates(spark, tiny_dir).toArrow().to_pandas()
    assert history_pdf.readings.sum() == len(
        collect_sql_rows(f"FROM {TIMED_READINGS}", tiny_dir)
    )
    assert history_pdf.sort_values("batch_id").as_of.is_monotonic_increasing
    assert set(history_pdf.groupby("batch_id").cluster_id.nunique()) == {4}
