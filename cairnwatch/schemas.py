"""Explicit schemas for all stored and transmitted records. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


LOCATION_SCHEMA = make_struct(lat=DOUBLE, lon=DOUBLE)

REGION_BOX_SCHEMA = make_struct(
    priority=LONG, region=STRING, south=DOUBLE, west=DOUBLE, north=DOUBLE, east=DOUBLE
)

MAP_NODE_SCHEMA = make_struct(
    id=LONG, lat=DOUBLE, lon=DOUBLE, tags=MapType(STRING, STRING)
)

MAP_RESPONSE_SCHEMA = make_struct(
    response_id=LONG,
    request_id=LONG,
    region=STRING,
    attempt=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

HUT_SCHEMA = make_struct(
    hut_id=LONG,
    name=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    region=STRING,
    ingestion_time=STRING,
)

# A hut update from the catalog topic.
CATALOG_UPDATE_SCHEMA = make_struct(
    hut_id=LONG,
    name=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    region=STRING,
    record_time=TIMESTAMP,
    message_id=LONG,
)

POLLED_HUT_SCHEMA = make_struct(hut_id=LONG, batch_id=LONG, pos=INT)

WEATHER_RESPONSE_SCHEMA = make_struct(
    cycle_id=LONG, batch_id=LONG, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)

# A weather event emitted by the collector. Units: °C, %, km/h, mm, WMO code, %.
EVENT_SCHEMA = make_struct(
    timestamp=STRING,
    hut_name=STRING,
    region=STRING,
    temperature=DOUBLE,
    humidity=DOUBLE,
    wind_speed=DOUBLE,
    precipitation=DOUBLE,
    weather_code=INT,
    cloud_cover=DOUBLE,
    location=LOCATION_SCHEMA,
)

ARCHIVED_EVENT_SCHEMA = StructType(
    [*make_struct(event_id=LONG), *EVENT_SCHEMA, *make_struct(received_at=TIMESTAMP)]
)

TAILED_LINE_SCHEMA = make_struct(
    line_id=LONG, file_name=STRING, read_at=TIMESTAMP, line=STRING
)

MESSAGE_SCHEMA = make_struct(
    message_id=LONG, topic=STRING, broker_time=TIMESTAMP, value=BinaryType()
)

TRAINING_SAMPLE_SCHEMA = make_struct(
    sample_id=LONG,
    temperature=DOUBLE,
    humidity=DOUBLE,
    wind_speed=DOUBLE,
    precipitation=DOUBLE,
    weather_code=INT,
    hour=INT,
    label=INT,
)

# The user-facing fields of a risk record. Rule-based scoring does not produce ``climate_cluster``.
RISK_ASSESSMENT_SCHEMA = make_struct(
    hut_name=STRING,
    temperature=DOUBLE,
    humidity=DOUBLE,
    wind_speed=DOUBLE,
    wind_chill=DOUBLE,
    region=STRING,
    ice_probability=STRING,
    hypothermia_risk=STRING,
    daylight_remaining=DOUBLE,
    daylight_status=STRING,
    weather_risk_index=INT,
    climate_cluster=INT,
    target_user=STRING,
    advice=STRING,
    location=STRING,
)

STORED_RISK_RECORD_SCHEMA = StructType(
    [
        *make_struct(message_id=LONG, event_time=TIMESTAMP, hut_id=LONG),
        *RISK_ASSESSMENT_SCHEMA,
    ]
).add("@timestamp", TIMESTAMP)

TABLE_SCHEMAS = {
    "region_boxes": REGION_BOX_SCHEMA,
    "map_nodes": MAP_NODE_SCHEMA,
    "map_responses": MAP_RESPONSE_SCHEMA,
    "huts": HUT_SCHEMA,
    "polled_huts": POLLED_HUT_SCHEMA,
    "weather_responses": WEATHER_RESPONSE_SCHEMA,
    "weather_events": ARCHIVED_EVENT_SCHEMA,
    "tailed_lines": TAILED_LINE_SCHEMA,
    "messages": MESSAGE_SCHEMA,
    "training_samples": TRAINING_SAMPLE_SCHEMA,
    "hut_editions": StructType([*HUT_SCHEMA, *make_struct(published_at=TIMESTAMP)]),
    "training_editions": StructType(
        [*TRAINING_SAMPLE_SCHEMA, *make_struct(published_at=TIMESTAMP)]
    ),
}
