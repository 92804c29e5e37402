"""Generate test copies of the sample tables with synthetic data quality issues."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

NULL_FRACTION = 0.04
DUPLICATE_FRACTION = 0.05

# Non-nullable columns per table. If the first is in ID_COLUMNS, it is the table's unique key.
REQUIRED_COLUMNS = {
    "map_nodes": ("id",),
    "map_responses": ("response_id", "request_id", "attempt", "fetched_at"),
    "huts": ("hut_id", "lat", "lon"),
    "weather_responses": ("cycle_id", "batch_id", "fetched_at"),
    "weather_events": ("event_id", "received_at"),
    "tailed_lines": ("line_id", "read_at"),
    "messages": ("message_id", "broker_time"),
    "training_samples": ("sample_id",),
}
ID_COLUMNS = {"response_id", "hut_id", "event_id", "line_id", "message_id", "sample_id"}
UNMODIFIED_TABLES = ("region_boxes", "polled_huts", "hut_editions", "training_editions")

# To simulate skew, about a third of the rows get the first row's value in this column.
HOT_KEY_COLUMNS = {
    "weather_events": "hut_name",
    "huts": "region",
    "map_responses": "request_id",
}


def write_dirty_tables(source_dir, target_dir):
    """Copy the tables, injecting duplicate rows, hot keys and nulls in nullable columns."""
    for table_name in (*REQUIRED_COLUMNS, *UNMODIFIED_TABLES):
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        if table_name in REQUIRED_COLUMNS:
            table = pa.Table.from_pylist(
                list(_make_dirty_rows(table_name, table.to_pylist())), table.schema
            )
        pq.write_table(table, target_dir / f"{table_name}.parquet")


def _make_dirty_rows(table_name, rows):
    required_cols = REQUIRED_COLUMNS[table_name]
    hot_key_col = HOT_KEY_COLUMNS.get(table_name)
    key_col = required_cols[0]
    for row in rows:
        # Seed with the row's key so that duplicate input rows remain identical.
        rng = random.Random(repr([row[column] for column in required_cols]))
        dirty_row = row | (
            {hot_key_col: rows[0][hot_key_col]}
            if hot_key_col and rng.random() < 1 / 3
            else {}
        )
        dirty_row |= {
            c: None
            for c in row
            if c not in required_cols and rng.random() < NULL_FRACTION
        }
        yield dirty_row
        if rng.random() < DUPLICATE_FRACTION:
            yield dirty_row | (
                {key_col: -1 - row[key_col]} if key_col in ID_COLUMNS else {}
            )
