"""Tests for rolling up expired risk history partitions into daily summaries."""

from pathlib import Path

import pytest

from cairnwatch.plans.retention import expire_days, read_retained
from cairnwatch.plans.scoring import backfill_risk_history
from cairnwatch.sources.versions import VersionedFolder
from tests.builders import (
    START,
    make_event,
    make_events_df,
    hut,
    make_huts_df,
    at_minute,
)
from tests.comparison import assert_rows

MINUTES_PER_DAY = 24 * 60


def test_expire_days_is_idempotent(spark, tmp_path, monkeypatch):
    history_path = f"{tmp_path}/history"
    summaries_path = f"{tmp_path}/summaries"
    old_events = [
        make_event(1, -3 * MINUTES_PER_DAY, wind_speed=90.0),
        make_event(2, -3 * MINUTES_PER_DAY, wind_speed=-1.0),
    ]
    archive_df = make_events_df(
        spark,
        [
            *old_events,
            make_event(3, -3 * MINUTES_PER_DAY, "Ignota"),
            make_event(4, -2 * MINUTES_PER_DAY),
        ],
    )
    backfill_risk_history(
        archive_df, make_huts_df(spark, [hut(7)]), history_path, START
    )

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VersionedFolder, "commit")
        expire_days(spark, history_path, summaries_path, days_kept=2, clock=START)
    assert read_retained(spark, history_path, summaries_path).count() == 4

    expired_date = at_minute(-3 * MINUTES_PER_DAY).date()
    retained_date = at_minute(-2 * MINUTES_PER_DAY).date()
    for _ in range(2):
        expired_paths = expire_days(
            spark, history_path, summaries_path, days_kept=2, clock=START
        )
        assert expired_paths == [f"{history_path}/event_date={expired_date}"]
        assert Path(expired_paths[0]).exists()
    assert_rows(
        read_retained(spark, history_path, summaries_path),
        [
            (expired_date, 7, None, 2, 1, 2, 4.1),
            (expired_date, None, None, 1, 0, 0, 8.6),
            (retained_date, 7, 4, 1, 0, 0, 8.6),
        ],
    )
