"""Encode and decode topic messages, and quarantine invalid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairnwatch.functions import json_text
from cairnwatch.functions.measures import CORE_MEASURES, MEASURES, nan_to_null
from cairnwatch.functions.rules import first_match
from cairnwatch.functions.text import is_blank
from cairnwatch.functions.times import parse_time, record_time
from cairnwatch.operators.decoding import with_decoded
from cairnwatch.operators.rows import repartition_if_needed
from cairnwatch.schemas import (
    CATALOG_UPDATE_SCHEMA,
    DOUBLE,
    EVENT_SCHEMA,
    HUT_SCHEMA,
    STRING,
    make_struct,
)
from cairnwatch.sources.brokers import (
    CATALOG_TOPIC,
    WEATHER_TOPIC,
    Broker,
    FolderBroker,
)
from cairnwatch.sources.lines import CATALOG_FILE
from cairnwatch.sources.tables import read_table
from cairnwatch.sources.versions import Snapshot, publish
from cairnwatch.sources.workspace import new_run_folder, stage

# The weather topic carries collector events and station messages, which use different fields
# for the hut name. Some producers write the weather code as a float, such as 3.0.
_WEATHER_MESSAGE_SCHEMA = make_struct(
    **{field.name: field.dataType for field in EVENT_SCHEMA} | {"weather_code": DOUBLE},
    station_name=STRING,
)


def encode_event() -> Column:
    """Serialize an event as a JSON message. JSON does not support NaN, so it is written as null."""
    location = F.struct(
        nan_to_null("location.lat").alias("lat"),
        nan_to_null("location.lon").alias("lon"),
    )
    fields = {
        f.name: nan_to_null(f.name) if f.dataType == DOUBLE else F.col(f.name)
        for f in EVENT_SCHEMA
    }
    fields["location"] = F.when(F.col("location").isNotNull(), location)
    return json_text.encode(*(value.alias(name) for name, value in fields.items()))


def decode_topic_messages(
    messages: DataFrame, topic: str, schema: StructType
) -> DataFrame:
    """Decode a topic's messages into a ``content`` column, which is null for malformed messages."""
    text = json_text.utf8_text(F.col("value"))
    return with_decoded(
        messages.filter(F.col("topic") == topic), "content", text, schema
    )


def _sender_name() -> Column:
    return F.coalesce("content.hut_name", "content.station_name")


def decode_readings(messages: DataFrame) -> DataFrame:
    """Return one typed row per well-formed weather message with a hut or station name.

    For streaming input, dropped messages are counted in the ``malformed`` and ``nameless``
    observed metrics.
    """
    decoded = decode_topic_messages(messages, WEATHER_TOPIC, _WEATHER_MESSAGE_SCHEMA)
    if decoded.isStreaming:
        is_malformed = F.col("content").isNull()
        decoded = decoded.observe(
            "decoding",
            F.count_if(is_malformed).alias("malformed"),
            F.count_if(~is_malformed & _sender_name().isNull()).alias("nameless"),
        )
    return decoded.filter(_sender_name().isNotNull()).select(
        "message_id",
        "broker_time",
        _sender_name().alias("hut_name"),
        "content.timestamp",
        "content.region",
        *(
            F.col("content")[m].try_cast(EVENT_SCHEMA[m].dataType).alias(m)
            for m in MEASURES
        ),
        "content.location.*",
    )


def decode_hut_records(messages: DataFrame) -> DataFrame:
    """Return one typed row per well-formed catalog message with an integer hut id."""
    decoded = decode_topic_messages(messages, CATALOG_TOPIC, HUT_SCHEMA)
    records = decoded.select("message_id", "broker_time", "content.*")
    return records.filter(F.col("hut_id").isNotNull())


def extract_catalog_updates(messages: DataFrame) -> DataFrame:
    """Extract hut records from the catalog topic and add their ``record_time``."""
    timestamp = record_time(F.col("ingestion_time"), F.col("broker_time"))
    records = decode_hut_records(messages).withColumn("record_time", timestamp)
    return records.select(CATALOG_UPDATE_SCHEMA.names)


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return weather messages that scoring drops or applies defaults to, with the first ``problem``.

    Dropped messages keep their original bytes in ``value``, so they can be repaired and resent.
    """
    measures = F.array(*(F.col("content")[name] for name in CORE_MEASURES))
    problem = first_match(
        {
            "malformed": F.col("content").isNull(),
            "no_name": _sender_name().isNull(),
            "bad_time": parse_time(F.col("content.timestamp")).isNull(),
            "missing_measure": F.exists(measures, F.isnull),
        }
    )
    return (
        decode_topic_messages(messages, WEATHER_TOPIC, _WEATHER_MESSAGE_SCHEMA)
        .select(
            "message_id",
            problem.alias("problem"),
            _sender_name().isNull().alias("dropped"),
            F.octet_length("value").alias("value_bytes"),
            F.when(_sender_name().isNull(), F.col("value")).alias("value"),
        )
        .filter(F.col("problem").isNotNull())
    )


def land_readings(messages: DataFrame, output: str) -> Snapshot:
    """Publish the weather topic as a typed table of readings."""
    return publish(decode_readings(messages).drop("broker_time"), output)


def quarantine_messages(messages: DataFrame, output: str) -> Snapshot:
    """Publish invalid weather messages, including the raw payload of dropped messages."""
    return publish(find_invalid_messages(messages), output)


def replay_events(events: DataFrame, broker: Broker) -> None:
    """Replay archived events to the weather topic so that the stream rescores them."""
    broker.send(
        events.select(
            F.col("event_id").alias("message_id"),
            F.lit(WEATHER_TOPIC).alias("topic"),
            encode_event().cast("binary").alias("value"),
        )
    )


def load_catalog_lines(lines: DataFrame, output: str) -> Snapshot:
    """Publish the catalog file as a typed table, writing invalid lines to ``quarantine``."""
    line = F.col("line")
    non_blank_lines = lines.filter(
        (F.col("file_name") == CATALOG_FILE) & ~is_blank(line)
    )
    is_valid = F.col("hut.hut_id").isNotNull()
    decoded = with_decoded(non_blank_lines, "hut", line, HUT_SCHEMA)
    decoded = stage(
        decoded.select("line_id", "hut", F.when(~is_valid, line).alias("line"))
    )
    return publish(
        decoded.filter(is_valid).select("line_id", "hut.*"),
        output,
        quarantine=decoded.filter(~is_valid).select("line_id", "line"),
    )


def decoded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather topic into a typed table and return it."""
    messages = repartition_if_needed(read_table(spark, data_dir, "messages"))
    return land_readings(messages, new_run_folder(spark, "readings")).read()


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather messages that scoring would silently drop or apply defaults to."""
    messages = repartition_if_needed(read_table(spark, data_dir, "messages"))
    return (
        quarantine_messages(messages, new_run_folder(spark, "quarantine"))
        .read()
        .drop("value")
    )


def archive_replay_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event archive to the weather topic and return the topic's messages."""
    broker = FolderBroker(new_run_folder(spark, "topics"))
    replay_events(
        repartition_if_needed(read_table(spark, data_dir, "weather_events")), broker
    )
    return broker.read(spark, WEATHER_TOPIC).select(
        F.col("message_id").alias("event_id"), "topic", F.col("value").cast("string")
    )


def catalog_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of the catalog file into a typed table and return it."""
    lines = read_table(spark, data_dir, "tailed_lines")
    return load_catalog_lines(lines, new_run_folder(spark, "catalog-lines")).read()
