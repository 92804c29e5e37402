"""Input and output directory fixtures for the streaming tests."""

import pytest

from cairnwatch import schemas
from tests.builders import StreamInputDirectory


@pytest.fixture
def event_inbox(spark, tmp_path):
    return StreamInputDirectory(
        spark, tmp_path / "events", schemas.ARCHIVED_EVENT_SCHEMA
    )


@pytest.fixture
def message_inbox(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path / "messages", schemas.MESSAGE_SCHEMA)


@pytest.fixture
def line_inbox(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path / "lines", schemas.TAILED_LINE_SCHEMA)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
