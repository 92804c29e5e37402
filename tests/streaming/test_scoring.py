"""Tests for log shipping and message scoring across restarts and crashes."""

import json
import shutil
from cairnwatch.models.features import synthesize_samples
from cairnwatch.plans.messages_sql import DECODED_READINGS
from cairnwatch.sources.brokers import FolderBroker
from cairnwatch.sources.risk_stores import ParquetStore
from cairnwatch.sources.tables import read_table
from cairnwatch.streaming import model_swap
from cairnwatch.streaming.end_to_end import relay
from cairnwatch.streaming.runner import await_available_data, run_until_caught_up
from cairnwatch.streaming.scoring import risk_scoring_stream, score_messages
from cairnwatch.streaming.scoring_sql import RISK_STREAM_RESTART
from cairnwatch.streaming.shipping import Route, ship_lines
from tests.builders import START, hut, make_huts_df, make_message, at_minute
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.streaming.crashes import lose_last_commit

READING = {"hut_name": "Baita Alta", "temperature": 12}


def test_shipping_resumes_without_data_loss_or_duplicates(spark, line_inbox, tmp_path):
    broker = FolderBroker(f"{tmp_path}/topics")
    checkpoint_dir = f"{tmp_path}/progress"
    routes = {"a.json": Route("first", "one"), "b.json": Route("second", "two")}
    timestamped_line = '{"ingestion_time": "2024-02-29T07:00:00Z"}'
    max_length_line = "è" * 16_384

    line_inbox.deliver(
        [
            (1, "a.json", START, timestamped_line),
            (2, "a.json", START, max_length_line + "!"),
        ]
    )
    assert (
        run_until_caught_up(
            ship_lines(line_inbox.stream, broker, checkpoint_dir, routes)
        )["over_long"]
        == 1
    )
    lose_last_commit(checkpoint_dir)
    line_inbox.deliver(
        [(3, "b.json", START, max_length_line), (4, "A.json", START, ""), (5, "a.json")]
    )
    for _ in range(2):
        run_until_caught_up(
            ship_lines(line_inbox.stream, broker, checkpoint_dir, routes)
        )
    assert_rows(
        broker.read(spark, "one", "two").drop("headers"),
        [
            (1, at_minute(-60), "first", timestamped_line.encode(), "one"),
            (3, START, "second", max_length_line.encode(), "two"),
        ],
    )


def test_records_are_stored_exactly_once_across_crashes(spark, message_inbox, tmp_path):
    store = ParquetStore(f"{tmp_path}/records")
    checkpoint_dir = f"{tmp_path}/progress"
    catalog_df = make_huts_df(spark, [hut(7)])

    def run_scoring():
        return run_until_caught_up(
            score_messages(
                message_inbox.stream, catalog_df, store, checkpoint_dir, clock=START
            )
        )

    message_inbox.deliver(
        [make_message(1, READING), make_message(2, None), make_message(3, {})]
    )
    assert run_scoring() == {"input_rows": 3, "malformed": 1, "nameless": 1}
    lose_last_commit(checkpoint_dir)
    message_inbox.deliver(
        [make_message(4, READING), make_message(5, {"station_name": "Ignota"})]
    )
    for _ in range(3):
        run_scoring()
    assert_rows(
        store.read(spark).select("message_id", "hut_id"), [(1, 7), (4, 7), (5, None)]
    )
    assert "@timestamp" in spark.read.parquet(store.path).columns
    assert [
        store.read(spark, since=at_minute(minute).date()).count()
        for minute in (0, 24 * 60)
    ] == [3, 0]


def test_models_only_affect_prediction_columns(spark, tiny_dir):
    prediction_columns = ("weather_risk_index", "target_user", "advice")
    records_df = risk_scoring_stream(spark, tiny_dir)
    rule_based_sql = f"SELECT * EXCLUDE ({', '.join(prediction_columns)}) FROM ({RISK_STREAM_RESTART})"
    assert_matches_sql(
        records_df.drop("climate_cluster", *prediction_columns),
        rule_based_sql,
        tiny_dir,
    )
    assert set(collect_rows(records_df, "climate_cluster")) <= {(0,), (1,), (2,), (3,)}


def test_relay_writes_scored_lines_to_store(spark, line_inbox, tmp_path):
    broker = FolderBroker(f"{tmp_path}/topics")
    store = ParquetStore(f"{tmp_path}/records")
    line = json.dumps(READING)
    line_inbox.deliver(
        [(1, "weather.json", START, line), (2, "huts.json", START, line)]
    )
    catalog_df = make_huts_df(spark, [hut(7)])
    with relay(
        line_inbox.stream, catalog_df, broker, store, f"{tmp_path}/progress"
    ) as queries:
        for query in queries:
            await_available_data(query)
    assert not spark.streams.active
    assert_rows(
        store.read(spark).select("message_id", "hut_id", "temperature"), [(1, 7, 12.0)]
    )


def test_scoring_uses_model_and_catalog_versions_as_of_broker_time(spark, tiny_dir):
    def build_version_sql(table_name):
        published_clause = (
            f"FROM {table_name} WHERE published_at <= messages.broker_time"
        )
        return f"1 + (SELECT count(DISTINCT published_at) {published_clause})"

    expected_sql = f"""
    SELECT message_id, {build_version_sql("training_editions")} AS model_version,
        {build_version_sql("hut_editions")} AS catalog_version
    FROM messages SEMI JOIN ({DECODED_READINGS}) USING (message_id)"""
    records_df = model_swap.stream_model_swap(spark, tiny_dir)
    versions_df = records_df.select(
        "message_id", "model_version", "catalog_version"
    ).distinct()
    assert_matches_sql(versions_df, expected_sql, tiny_dir)
    assert (
        records_df.count()
        == records_df.select("message_id", "hut_id").distinct().count()
    )
