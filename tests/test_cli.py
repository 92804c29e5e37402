"""End-to-end CLI tests that run commands in the same order as a deployment."""

import json
import shlex

import pytest

from cairnwatch import cli
from cairnwatch.plans.catalog_sql import HUT_CATALOG_FROM_EXTRACT, HUTS_PER_REGION
from cairnwatch.plans.collection import COVERAGE_FOLDER
from cairnwatch.plans.collection_audit_sql import CYCLE_COVERAGE
from cairnwatch.plans.collection_sql import WEATHER_REQUEST_PLAN
from cairnwatch.plans.risk_ledger import open_risk_ledger
from cairnwatch.plans.risk_ledger_sql import RISK_RECORD_UPSERT
from cairnwatch.sources.brokers import CATALOG_TOPIC, FolderBroker
from cairnwatch.sources.replay import read_archived_batches
from cairnwatch.sources.risk_stores import ParquetStore
from cairnwatch.sources.versions import get_current_snapshot
from cairnwatch.streaming.end_to_end_sql import RESPONSES_TO_ADVICE
from cairnwatch.streaming.live_tables import status_table
from cairnwatch.streaming.live_tables_sql import STREAM_HUT_STATUS
from tests.comparison import assert_matches_sql, assert_rows, collect_rows

CLOCK_ARGS = "--clock 2024-06-20T12:00:00Z"
CATALOG_ARGS = "--catalog {data}/huts.parquet"
BOXES_ARGS = "--boxes {data}/region_boxes.parquet"
WEATHER_RESPONSE_ARGS = "--weather-responses {data}/weather_responses.parquet --polled {data}/polled_huts.parquet"
SCORE_COMMAND = f"score --broker {{out}}/topics {CATALOG_ARGS} --store {{out}}/risk --progress {{out}}/scoring"


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    def run_command(command_line):
        cli.main(
            [
                arg.format(data=tiny_dir, out=tmp_path)
                for arg in shlex.split(command_line)
            ]
        )

    return run_command


@pytest.mark.parametrize("command", cli.COMMANDS, ids=lambda command: command.__name__)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert "--conf" in capsys.readouterr().out


def test_builds_and_refreshes_catalog(spark, run, tiny_dir, tmp_path):
    run(
        "build-catalog --map-responses {data}/map_responses.parquet --output {out}/huts"
    )
    extract_args = f"--extract {{data}}/map_nodes.parquet {BOXES_ARGS} {CLOCK_ARGS}"
    run(f"refresh-catalog {extract_args} --catalog {{out}}/huts")
    run(f"import-catalog {extract_args} --output {{out}}/new")
    for name in ("huts", "new"):
        published_df = get_current_snapshot(spark, f"{tmp_path}/{name}").read()
        assert_matches_sql(published_df, HUT_CATALOG_FROM_EXTRACT, tiny_dir)


def test_pipeline_from_requests_to_risk_records(spark, run, tiny_dir, tmp_path):
    run(f"plan-requests {CATALOG_ARGS} {BOXES_ARGS} --output {{out}}/plan")
    requests_df = get_current_snapshot(spark, f"{tmp_path}/plan").read("requests")
    assert_matches_sql(requests_df, WEATHER_REQUEST_PLAN, tiny_dir)

    run(f"collect {WEATHER_RESPONSE_ARGS} {CATALOG_ARGS} --output {{out}}/events")
    coverage_df = get_current_snapshot(
        spark, f"{tmp_path}/events/{COVERAGE_FOLDER}"
    ).read()
    assert_matches_sql(coverage_df, CYCLE_COVERAGE, tiny_dir)

    run(
        f"import-catalog --extract {{data}}/map_nodes.parquet {BOXES_ARGS} --output {{out}}/huts"
    )
    source_args = "--weather-lines {out}/events --catalog-lines {out}/huts"
    run(
        f"ship {source_args} --broker {{out}}/topics --progress {{out}}/shipping --once"
    )
    shipped_df = FolderBroker(f"{tmp_path}/topics").read(spark, CATALOG_TOPIC)
    assert (
        shipped_df.count()
        == get_current_snapshot(spark, f"{tmp_path}/huts").read().count()
    )
    run(f"{SCORE_COMMAND} {CLOCK_ARGS} --once")
    records_df = (
        ParquetStore(f"{tmp_path}/risk")
        .read(spark)
        .drop("message_id", "climate_cluster")
    )
    assert_matches_sql(records_df, RESPONSES_TO_ADVICE, tiny_dir)


def test_replay_scores_match_backfill(spark, run, tmp_path, capsys):
    run("train --models {out}/models --synthetic-samples 1500")
    assert json.loads(capsys.readouterr().out)["accuracy"] >= 0.9

    archive_args = "--events {data}/weather_events.parquet"
    model_args = "--models {out}/models"
    run(
        f"backfill {archive_args} {CATALOG_ARGS} {model_args} {CLOCK_ARGS} --output {{out}}/history"
    )
    run(f"replay {archive_args} --broker {{out}}/topics")
    run(f"{SCORE_COMMAND} {model_args} {CLOCK_ARGS} --once")
    history_df = spark.read.parquet(f"{tmp_path}/history").drop("event_date")
    assert_rows(
        ParquetStore(f"{tmp_path}/risk").read(spark).drop("event_time"),
        collect_rows(history_df),
    )


def test_tables_update_incrementally_from_archive(spark, run, tiny_dir, tmp_path):
    for batch_df in read_archived_batches(spark, tiny_dir, "weather_events", loads=2):
        batch_df.write.mode("append").parquet(f"{tmp_path}/archive")
        run(
            "track --table hut-status --events {out}/archive --output {out}/status --once"
        )
        run(
            f"upsert --events {{out}}/archive {CATALOG_ARGS} --output {{out}}/ledger --period 720"
        )
    statuses_df = status_table(spark, f"{tmp_path}/status").read()
    assert_matches_sql(statuses_df, STREAM_HUT_STATUS, tiny_dir)
    ledger_df = open_risk_ledger(spark, f"{tmp_path}/ledger").read()
    assert_matches_sql(ledger_df.drop("received_at"), RISK_RECORD_UPSERT, tiny_dir)


def test_query_command_publishes_results(spark, run, tiny_dir, tmp_path):
    run("query --name huts_per_region --data {data} --output {out}")
    assert_matches_sql(
        get_current_snapshot(spark, str(tmp_path)).read(), HUTS_PER_REGION, tiny_dir
    )
