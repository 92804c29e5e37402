"""Strict JSON decoding that parses each well-formed row only once.

The input is wrapped in a JSON array between two sentinels derived from its hash. If both sentinels
are parsed in position and the record is not flagged as corrupt, the input is valid and matches the
schema. Only the remaining rows are parsed again, to distinguish type mismatches from syntax errors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cairnwatch.functions import json_text
from cairnwatch.operators.rows import with_column_evaluated_once
from cairnwatch.schemas import LONG, STRING, make_struct

_TEMP_COLUMNS = ("_text", "_marker", "_frame", "_objects")


def with_decoded(
    df: DataFrame, output_col: str, json_col: Column, schema: StructType
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``; null unless it is a single JSON object.

    A field with a type mismatch becomes null without affecting the other fields.
    """
    raw_json = F.col("_text")
    strict_result = F.when(
        F.array_size("_objects") == 1, F.get("_objects", 0).dropFields("_marker")
    )
    decoded = strict_result.when(
        json_text.is_json_object(raw_json), json_text.decode(raw_json, schema)
    )
    parsed_df = _with_strictly_decoded_objects(
        df.withColumn("_text", json_col), raw_json, schema
    )
    return with_column_evaluated_once(parsed_df, output_col, decoded).drop(
        *_TEMP_COLUMNS
    )


def with_decoded_list(
    df: DataFrame, output_col: str, json_col: Column, schema: StructType
) -> DataFrame:
    """Parse ``json_col`` into the array ``output_col``; null unless it is a single JSON array.

    A top-level object is treated as a one-element array. An element with a type mismatch keeps
    its position and is decoded with nulls.
    """
    raw_json = F.col("_text")
    is_bracketed = raw_json.startswith("[") & raw_json.endswith("]")
    array_body = F.when(is_bracketed, F.substring(raw_json, 2, F.length(raw_json) - 2))
    is_object = json_text.has_object_prefix(raw_json)
    raw_items = F.when(is_object, F.array(raw_json)).otherwise(
        json_text.non_string_items(raw_json)
    )
    fallback_result = F.transform(
        raw_items, lambda item: json_text.decode(item, schema)
    )
    decoded = F.coalesce(
        F.transform("_objects", lambda item: item.dropFields("_marker")),
        F.when(json_text.is_json(raw_json), fallback_result),
    )
    trimmed_df = df.withColumn(
        "_text", F.btrim(json_col, F.lit(json_text.JSON_WHITESPACE))
    )
    parsed_df = _with_strictly_decoded_objects(trimmed_df, array_body, schema)
    return with_column_evaluated_once(parsed_df, output_col, decoded).drop(
        *_TEMP_COLUMNS
    )


def _with_strictly_decoded_objects(
    df: DataFrame, objects_json: Column, schema: StructType
) -> DataFrame:
    """Parse comma-separated JSON objects into ``_objects``; null on any syntax or type error."""
    marker = F.col("_marker")
    items = F.col("_frame.items")
    sentinel = F.concat(F.lit('{"_marker":'), marker.cast("string"), F.lit("}"))
    array_body = F.concat(sentinel, F.lit(","), objects_json, F.lit(","), sentinel)
    envelope_json = F.concat(F.lit('{"items":['), array_body, F.lit("]}"))
    item_schema = StructType([*schema, *make_struct(_marker=LONG)])
    envelope_schema = make_struct(items=ArrayType(item_schema)).add(
        json_text.CORRUPT_RECORD_COLUMN, STRING
    )
    first, last = (
        F.try_element_at(items, F.lit(index))["_marker"] for index in (1, -1)
    )
    is_valid = (
        (first == marker)
        & (last == marker)
        & F.col("_frame")[json_text.CORRUPT_RECORD_COLUMN].isNull()
    )
    payload_items = F.slice(items, 2, F.array_size(items) - 2)
    return (
        df.withColumn("_marker", F.xxhash64("_text"))
        .withColumn("_frame", json_text.decode(envelope_json, envelope_schema))
        .withColumn("_objects", F.when(is_valid, payload_items))
    )
