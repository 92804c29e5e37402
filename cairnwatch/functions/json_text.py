"""Strict JSON parsing and null-preserving serialization.

``from_json`` ignores content after the first value and returns partial results for truncated
input. ``is_json`` and ``is_json_object`` validate the entire string; ``decode`` then sets fields
with a type mismatch to null without affecting the other fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType

# If a schema has a string field with this name, it is null unless the parser hits an error.
CORRUPT_RECORD_COLUMN = "_complaint"

JSON_WHITESPACE = " \t\r\n"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def utf8_text(value: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(value.cast("string"))


def is_json(text: Column) -> Column:
    """Check whether the entire string is exactly one JSON value. Never returns null."""
    # The sentinel is the second array element only if the whole input parses as a single value.
    # It is a hash of the input, so the input cannot spoof it.
    sentinel = F.xxhash64(text).cast("string")
    array_json = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    return F.get(items(array_json), 1).eqNullSafe(sentinel)


def is_json_object(text: Column) -> Column:
    """Check whether the entire string is exactly one JSON object. Never returns null."""
    return has_object_prefix(text) & is_json(text)


def has_object_prefix(text: Column) -> Column:
    """Check whether the string starts with an opening brace, ignoring leading whitespace."""
    return text.rlike(r"\A\s*\{")


def has_keys(value: Column) -> Column:
    """Check whether a variant is an object with at least one key. Never returns null."""
    return F.coalesce(F.to_json(value).startswith('{"'), F.lit(False))


def items(text: Column) -> Column:
    """Parse a JSON array into strings, so that one bad element does not affect the others."""
    return F.from_json(text, ArrayType(StringType()), _STRICT_JSON_OPTIONS)


def non_string_items(text: Column) -> Column:
    """Parse like ``items``, but null out string elements, which could be mistaken for JSON."""
    variants = F.from_json(text, ArrayType(VariantType()), _STRICT_JSON_OPTIONS)

    def null_if_string(item: Column, value: Column) -> Column:
        return F.when(F.to_json(value).startswith('"'), None).otherwise(item)

    return F.zip_with(items(text), F.coalesce(variants, F.array()), null_if_string)


def decode(text: Column, schema: StructType) -> Column:
    """Parse a valid JSON object into a struct. Fields declared as strings receive raw JSON."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def encode(*fields: Column | str) -> Column:
    """Serialize the fields as a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
