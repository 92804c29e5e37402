"""String normalization and coordinate formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_REGION = "Unknown"


def name_key(name: Column | str) -> Column:
    """Normalize a hut name into a join key by trimming spaces and lowercasing.

    Only U+0020 is trimmed; names that differ in tabs, accents or Unicode composition stay distinct.
    """
    return F.lower(F.trim(name))


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    # The lookbehind avoids rescanning long runs of internal whitespace.
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or whitespace-only."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def region_or_unknown(region: Column | str) -> Column:
    """Replace a null region with ``UNKNOWN_REGION``."""
    return F.coalesce(region, F.lit(UNKNOWN_REGION))


def format_coordinate(degrees: Column) -> Column:
    """Format a double as the shortest plain decimal that round-trips, e.g. 12.0, 46.5, 0.0005."""
    text = degrees.cast("string")
    # Within 0.001 degrees of zero the cast produces scientific notation, such as -5.0E-4.
    digits = F.regexp_replace(text, r"0?E.*|[-.]", "")
    zeros = F.repeat(F.lit("0"), F.substring_index(text, "E-", -1).try_cast("int") - 1)
    prefix = F.when(degrees < 0, "-0.").otherwise("0.")
    return F.when(text.contains("E-"), F.concat(prefix, zeros, digits)).otherwise(text)


def location_text(lat: Column, lon: Column) -> Column:
    """Format a ``lat,lon`` geo point for search indexes. Empty if both coordinates are null."""
    return F.concat_ws(",", format_coordinate(lat), format_coordinate(lon))
