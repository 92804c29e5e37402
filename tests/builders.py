"""Builders for small test DataFrames and streams. All huts and readings are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cairnwatch import schemas

NAN = float("nan")
START = datetime(2024, 2, 29, 8, tzinfo=UTC)


def at_minute(minutes):
    """Return the timestamp ``minutes`` minutes after ``START``."""
    return START + timedelta(minutes=minutes)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_event(event_id, at=0, name="Baita Alta", **fields):
    """Build a calm-weather event whose event time and arrival time are both minute ``at``."""
    return {
        "event_id": event_id,
        "timestamp": at_minute(at).isoformat(),
        "hut_name": name,
        "region": "Nord",
        "temperature": 10.0,
        "humidity": 50.0,
        "wind_speed": 10.0,
        "precipitation": 0.0,
        "weather_code": 1,
        "cloud_cover": 20.0,
        "location": {"lat": 46.5, "lon": 11.8},
        "received_at": at_minute(at),
    } | fields


def hut(hut_id, name="Baita Alta", lat=46.5, lon=11.8, region="Nord"):
    """Build a hut catalog record."""
    values = (hut_id, name, lat, lon, region, "2023-06-30T05:00:00Z")
    return dict(zip(schemas.HUT_SCHEMA.names, values, strict=True))


def make_node(node_id, name="Baita Alta", lat=46.5, lon=11.8, **tags):
    """Build a map node, tagged as an alpine hut unless other tags are given."""
    tags = (tags or {"tourism": "alpine_hut"}) | (
        {} if name is None else {"name": name}
    )
    return {"id": node_id, "lat": lat, "lon": lon, "tags": tags}


def make_message(message_id, payload, topic="meteo", at=0):
    """Build a broker message from a dict, string or bytes payload."""
    payload = json.dumps(payload) if isinstance(payload, dict) else payload
    payload = payload.encode() if isinstance(payload, str) else payload
    return {
        "message_id": message_id,
        "topic": topic,
        "broker_time": at_minute(at),
        "value": payload,
    }


def make_events_df(spark, rows):
    return make_df(spark, schemas.ARCHIVED_EVENT_SCHEMA, rows)


def make_huts_df(spark, rows):
    return make_df(spark, schemas.HUT_SCHEMA, rows)


def make_messages_df(spark, rows):
    return make_df(spark, schemas.MESSAGE_SCHEMA, rows)


class StreamInputDirectory:
    """A file stream source directory that receives rows one Parquet file at a time."""

    def __init__(self, spark, folder, schema):
        self._folder, self._schema = Path(folder), schema
        self._folder.mkdir()
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def deliver(self, rows):
        # Write, then rename atomically, so a running stream never reads a partial file.
        temp_path = self._folder / "_draft"
        pq.write_table(_to_arrow_table(self._schema, rows), temp_path)
        temp_path.rename(self._folder / f"{uuid4().hex}.parquet")


def _to_arrow_table(schema, rows):
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=False))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
