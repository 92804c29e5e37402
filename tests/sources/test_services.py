"""Tests for brokers and risk stores. Kafka and Elasticsearch coverage stops at connector options."""

import pytest

from cairnwatch import schemas
from cairnwatch.sources.brokers import FolderBroker, from_kafka_records, open_broker
from cairnwatch.sources.replay import split_by_arrival
from cairnwatch.sources.risk_stores import ParquetStore, open_store
from cairnwatch.streaming.runner import run_until_caught_up
from tests.builders import (
    NAN,
    START,
    StreamInputDirectory,
    make_message,
    make_messages_df,
    make_df,
)
from tests.comparison import assert_rows, collect_rows


def test_kafka_subscription_starts_at_latest_offset():
    broker = open_broker("kafka://one.example:9092,two.example:9092?minPartitions=64")
    assert broker.subscription("meteo") == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "meteo",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    schema = (
        "partition int, offset bigint, topic string, timestamp timestamp, value binary"
    )
    records = [
        (partition, offset, "meteo", START, b"{}")
        for partition in (0, 1)
        for offset in (0, 1, 2**40)
    ]
    messages_df = from_kafka_records(make_df(spark, schema, records))
    assert messages_df.dtypes == make_messages_df(spark, []).dtypes
    assert len(set(collect_rows(messages_df, "message_id"))) == len(records)


def test_elasticsearch_connects_only_to_configured_nodes():
    assert open_store(
        "elasticsearch://search.example?es.batch.size.entries=500"
    ).connection() == {
        "es.nodes": "search.example",
        "es.resource": "huts_weather_risk",
        "es.nodes.wan.only": "true",
        "es.batch.size.entries": "500",
    }
    assert open_store("elasticsearch://search.example/trial").index == "trial"


def test_documents_replace_nan_with_null_and_have_optional_stable_id(spark):
    schema = (
        "message_id bigint, hut_id bigint, wind_chill double, processed_at timestamp"
    )
    records_df = make_df(spark, schema, [(1, 7, NAN, START), (2, None, -3.0, START)])
    uri = "elasticsearch://search.example"
    assert open_store(uri).documents(records_df).columns[-1] == "@timestamp"
    documents_df = open_store(f"{uri}?es.mapping.id=record_id").documents(records_df)
    assert_rows(
        documents_df.select("record_id", "wind_chill"), [("1:7", None), ("2", -3.0)]
    )


def test_other_uris_use_file_based_backends():
    assert open_broker("hdfs:///topics") == FolderBroker("hdfs:///topics")
    assert open_store("/data/risk") == ParquetStore("/data/risk")


def test_folder_broker_partitions_by_topic(spark, tmp_path):
    broker = FolderBroker(str(tmp_path))
    broker.send(
        make_messages_df(spark, [make_message(1, "a"), make_message(2, "b", "rifugi")])
    )
    broker.send(make_messages_df(spark, [make_message(3, "c")]).drop("broker_time"))
    assert_rows(
        broker.read(spark, "meteo").select("message_id", "value"),
        [(1, b"a"), (3, b"c")],
    )
    assert {path.name for path in tmp_path.glob("topic=*")} == {
        "topic=meteo",
        "topic=rifugi",
    }


def test_batch_write_to_streaming_sink_directory_is_rejected(spark, tmp_path):
    broker = FolderBroker(f"{tmp_path}/topics")
    input_dir = StreamInputDirectory(spark, tmp_path / "inbox", schemas.MESSAGE_SCHEMA)
    input_dir.deliver([make_message(1, "a")])
    run_until_caught_up(
        broker.producer(input_dir.stream).option(
            "checkpointLocation", f"{tmp_path}/progress"
        )
    )
    with pytest.raises(ValueError, match="A stream feeds"):
        broker.send(make_messages_df(spark, [make_message(2, "b")]))


@pytest.mark.parametrize("minutes", [[], [5] * 6, range(30)])
def test_batches_contain_every_row_once_in_arrival_order(spark, minutes):
    archive_df = make_messages_df(
        spark,
        [
            make_message(message_id, "", at=minute)
            for message_id, minute in enumerate(minutes)
        ],
    )
    batches = split_by_arrival(archive_df, "broker_time", 3)
    replayed_ids = [
        message_id
        for batch_df in batches
        for (message_id,) in sorted(collect_rows(batch_df, "message_id"))
    ]
    assert replayed_ids == list(range(len(minutes)))
