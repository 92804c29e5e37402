"""Slowly changing dimension (SCD Type 2) history of huts, built from the catalog topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnwatch.operators.ordered import (
    nearest_non_null_agg,
    with_running_aggregates,
    total,
)
from cairnwatch.operators.rows import latest_per_key, repartition_if_needed
from cairnwatch.plans.messages import extract_catalog_updates
from cairnwatch.sources.tables import read_table
from cairnwatch.sources.workspace import stage

TRACKED_FIELDS = ("name", "lat", "lon", "region")


def build_hut_history(records: DataFrame) -> DataFrame:
    """Return one row per hut and version of its tracked fields, numbered from 1.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the
    current version). Records are deduplicated by hut and time, keeping the highest message id.
    """
    keys = ["hut_id"]
    order_by = ["record_time"]
    fields = F.struct(*TRACKED_FIELDS)
    deduplicated = stage(latest_per_key(records, [*keys, *order_by], ["message_id"]))
    with_previous = with_running_aggregates(
        deduplicated, keys, order_by, before={"earlier": nearest_non_null_agg(fields)}
    )
    changes = stage(
        with_previous.filter(~fields.eqNullSafe(F.col("earlier"))).drop("earlier")
    )
    return with_running_aggregates(
        changes,
        keys,
        order_by,
        before={"older": total(F.lit(1))},
        after={"valid_to": nearest_non_null_agg(F.col("record_time"))},
    ).select(
        "hut_id",
        (F.zeroifnull("older") + 1).alias("version"),
        *TRACKED_FIELDS,
        F.col("record_time").alias("valid_from"),
        "valid_to",
    )


def hut_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each hut, tracking changes to its name, coordinates and region."""
    return build_hut_history(
        extract_catalog_updates(
            repartition_if_needed(read_table(spark, data_dir, "messages"))
        )
    )
