"""Integration tests for shipping collector output files to broker topics."""

import json
from pathlib import Path

from cairnwatch.plans.catalog import publish_catalog
from cairnwatch.plans.collection import read_collection_tables
from cairnwatch.sources.brokers import FolderBroker, header, to_kafka_records
from cairnwatch.sources.lines import WEATHER_FILE, tail_lines
from cairnwatch.streaming.catalog_feed import (
    catalog_publication_to_topic,
    following_catalog,
    send_pending_catalogs,
)
from cairnwatch.streaming.catalog_feed_sql import SHIPPED_CATALOGS
from cairnwatch.streaming.end_to_end import run_advice_pipeline
from cairnwatch.streaming.runner import (
    await_available_data,
    run_until_caught_up,
    started,
)
from cairnwatch.streaming.shipping import route_lines, ship_lines
from tests.builders import START, hut, make_huts_df, make_df
from tests.comparison import assert_matches_sql, assert_rows, collect_rows
from tests.streaming.crashes import lose_last_commit


def read_shipped_huts(spark, broker):
    messages = collect_rows(broker.read(spark, "rifugi"), header("origin"), "value")
    return sorted(
        (int(version), json.loads(value)["hut_id"]) for version, value in messages
    )


def test_empty_and_duplicate_lines_are_shipped_with_unique_ids(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "events.json").write_text("{}\n\n{}\n \n")
    broker = FolderBroker(f"{tmp_path}/topics")
    lines_df = tail_lines(spark, f"{tmp_path}/lines", WEATHER_FILE)
    run_until_caught_up(ship_lines(lines_df, broker, f"{tmp_path}/progress"))
    payloads_by_id = dict(
        collect_rows(broker.read(spark, "meteo"), "message_id", "value")
    )
    assert sorted(payloads_by_id.values()) == [b"", b" ", b"{}", b"{}"]


def test_ships_only_committed_huts_once_per_version(spark, tmp_path):
    catalog_dir = f"{tmp_path}/catalog"
    checkpoint_dir = f"{tmp_path}/progress"
    broker = FolderBroker(f"{tmp_path}/topics")
    publish_catalog(
        make_huts_df(spark, [hut(1), hut(2)]),
        catalog_dir,
        changes=make_huts_df(spark, [hut(8)]),
    )
    Path(catalog_dir, "rows-unfinished").mkdir()
    Path(catalog_dir, "rows-unfinished", "part.json").write_text(json.dumps(hut(9)))

    send_pending_catalogs(spark, catalog_dir, broker, checkpoint_dir)
    lose_last_commit(checkpoint_dir)
    lose_last_commit(f"{checkpoint_dir}/catalogs/_progress")
    send_pending_catalogs(spark, catalog_dir, broker, checkpoint_dir)
    assert read_shipped_huts(spark, broker) == [(1, 1), (1, 2)]

    with (
        following_catalog(spark, catalog_dir, checkpoint_dir) as (
            lines_df,
            catalog_query,
        ),
        started(ship_lines(lines_df, broker, checkpoint_dir)) as shipping_query,
    ):
        publish_catalog(make_huts_df(spark, [hut(2)]), catalog_dir)
        await_available_data(catalog_query)
        await_available_data(shipping_query)
    assert read_shipped_huts(spark, broker) == [(1, 1), (1, 2), (2, 2)]


def test_initial_and_refreshed_catalogs_are_shipped_to_topic(spark, rough_dir):
    shipped_df = catalog_publication_to_topic(spark, rough_dir)
    assert_matches_sql(shipped_df.drop("value"), SHIPPED_CATALOGS, rough_dir)


def test_kafka_records_contain_raw_line_and_record_time_header(spark):
    line = '{"name":  "Baità", "ingestion_time": "2024-06-20T09:00:00Z"}'
    schema = "line_id long, file_name string, read_at timestamp, line string"
    lines_df = make_df(
        spark, schema, [(1, "huts.json", START, line), (2, "weather.json", START, "")]
    )
    records_df = to_kafka_records(route_lines(lines_df))
    assert records_df.dtypes[-1] == (
        "headers",
        "array<struct<key:string,value:binary>>",
    )
    assert_rows(
        records_df,
        [
            (
                "rifugi",
                line.encode(),
                [("record_time", b"2024-06-20T09:00:00.000000+00:00")],
            ),
            ("meteo", b"", [("record_time", b"2024-02-29T08:00:00.000000+00:00")]),
        ],
    )


def test_advice_pipeline_is_idempotent(spark, tiny_dir, output):
    inputs = read_collection_tables(spark, tiny_dir)
    first_count, second_count = (
        run_advice_pipeline(*inputs, output).read(spark).count() for _ in range(2)
    )
    assert first_count == second_count > 0
