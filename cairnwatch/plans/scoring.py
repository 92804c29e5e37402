"""Transform readings into risk records. Shared by batch and streaming jobs."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnwatch.functions import cold, daylight, risk
from cairnwatch.functions.measures import CORE_MEASURES, DEFAULTS
from cairnwatch.functions.text import location_text
from cairnwatch.functions.times import (
    resolve_current_time,
    parse_time,
    utc_date,
    utc_hour,
)
from cairnwatch.operators.joins import lookup_join
from cairnwatch.operators.rows import rebalance_by
from cairnwatch.plans.readings import get_named_huts, get_named_readings
from cairnwatch.schemas import RISK_ASSESSMENT_SCHEMA
from cairnwatch.sources.tables import (
    ARCHIVE_CLOCK,
    read_table,
    create_partition_overwrite_writer,
)
from cairnwatch.sources.workspace import new_run_folder

# A scorer takes imputed measures and ``hour`` and adds ``weather_risk_index``, plus
# ``climate_cluster`` if it supports clustering.
Scorer = Callable[[DataFrame], DataFrame]


def score_by_rule(readings: DataFrame) -> DataFrame:
    """Add a rule-based ``weather_risk_index``. Requires no trained models."""
    return readings.withColumn("weather_risk_index", risk.risk_class())


def build_hut_lookup(huts: DataFrame) -> DataFrame:
    """Build a lookup of ``hut_id``, ``region`` and ``location`` keyed by ``name_key``."""
    location = location_text(F.col("lat"), F.col("lon"))
    return get_named_huts(huts).select(
        "name_key", "hut_id", "region", location.alias("location")
    )


def match_huts(readings: DataFrame, hut_lookup: DataFrame) -> DataFrame:
    """Left join each reading to every hut with its name, taking the hut's region and location.

    Unmatched readings are kept with an empty location.
    """
    joined = lookup_join(
        readings.drop("region", "location"), hut_lookup, ["name_key"], "left"
    )
    return joined.fillna({"location": ""})


def with_time_columns(
    readings: DataFrame, clock: datetime | None, season_from_clock: bool = False
) -> DataFrame:
    """Add ``event_time``, ``hour`` and ``day_of_year``, using the clock for invalid timestamps.

    With ``season_from_clock``, the day always comes from the clock, so replay results can differ.
    """
    now = resolve_current_time(clock)
    parsed = readings.withColumn(
        "event_time", F.coalesce(parse_time(F.col("timestamp")), now)
    )
    date = utc_date(now if season_from_clock else "event_time")
    return parsed.withColumns(
        {"hour": utc_hour("event_time"), "day_of_year": F.dayofyear(date)}
    )


def with_daylight(readings: DataFrame) -> DataFrame:
    """Add ``estimated_sunset``, ``daylight_remaining`` and ``daylight_status``."""
    remaining = daylight.daylight_remaining(F.col("estimated_sunset"), F.col("hour"))
    return (
        readings.withColumn(
            "estimated_sunset", daylight.estimated_sunset(F.col("day_of_year"))
        )
        .withColumn("daylight_remaining", remaining)
        .withColumn(
            "daylight_status", daylight.daylight_status(F.col("daylight_remaining"))
        )
    )


def fill_measures(
    readings: DataFrame, defaults: Mapping[str, float] = DEFAULTS
) -> DataFrame:
    """Fill missing measures with defaults. Implausible values are left unchanged."""
    return readings.fillna(dict(defaults))


def with_cold_hazards(readings: DataFrame) -> DataFrame:
    """Add ``wind_chill``, ``ice_probability`` and ``hypothermia_risk`` to imputed readings."""
    temperature, humidity, wind_speed = map(F.col, CORE_MEASURES)
    return (
        readings.withColumn("wind_chill", cold.wind_chill(temperature, wind_speed))
        .withColumn("ice_probability", cold.ice_probability(temperature, humidity))
        .withColumn("hypothermia_risk", cold.hypothermia_risk(F.col("wind_chill")))
    )


def with_advice(scored: DataFrame) -> DataFrame:
    """Add ``target_user`` and ``advice`` to scored readings."""
    risk_index = F.col("weather_risk_index")
    return scored.withColumns(
        {
            "target_user": risk.target_user(
                risk_index, F.col("wind_speed"), F.col("temperature")
            ),
            "advice": risk.advice(F.col("daylight_remaining"), risk_index),
        }
    )


def assess_risk(readings: DataFrame, scorer: Scorer = score_by_rule) -> DataFrame:
    """Add daylight, cold hazard, risk and advice columns to readings that have time columns.

    Spark prunes unused columns, so they add no runtime cost.
    """
    return (
        readings.transform(with_daylight)
        .transform(fill_measures)
        .transform(with_cold_hazards)
        .transform(scorer)
        .transform(with_advice)
    )


def build_risk_records(
    events: DataFrame,
    hut_lookup: DataFrame,
    id_col: str,
    scorer: Scorer = score_by_rule,
    clock: datetime | None = None,
    season_from_clock: bool = False,
) -> DataFrame:
    """Build one risk record per named event and matching hut, with ``id_col`` first."""
    readings = with_time_columns(
        _match_events_to_huts(events, hut_lookup, id_col), clock, season_from_clock
    )
    return _select_output_columns(
        assess_risk(readings, scorer), [id_col, "event_time", "hut_id"], clock
    )


def backfill_risk_history(
    events: DataFrame,
    huts: DataFrame,
    output: str,
    clock: datetime | None = None,
    scorer: Scorer = score_by_rule,
) -> DataFrame:
    """Score archived events, write them partitioned by date and return the full history.

    Partitions for dates in the input are overwritten, so pass all events for each date. Other
    partitions are left unchanged.
    """
    readings = with_time_columns(
        _match_events_to_huts(events, build_hut_lookup(huts), "event_id"), clock
    )
    with_date = readings.withColumn("event_date", utc_date("event_time"))
    # Shuffle and sort before scoring, while the rows are still narrow.
    partitioned = rebalance_by(with_date, "event_date").sortWithinPartitions(
        "event_date"
    )
    records = _select_output_columns(
        assess_risk(partitioned, scorer), ["event_id", "hut_id", "event_date"], clock
    )
    create_partition_overwrite_writer(records, "event_date").parquet(output)
    return (
        events.sparkSession.read.schema(records.schema)
        .parquet(output)
        .select(records.columns)
    )


def _match_events_to_huts(
    events: DataFrame, hut_lookup: DataFrame, id_col: str
) -> DataFrame:
    readings = get_named_readings(
        events.select(id_col, "hut_name", "timestamp", *DEFAULTS)
    )
    return match_huts(readings, hut_lookup)


def _select_output_columns(
    assessed: DataFrame, keys: Sequence[str], clock: datetime | None
) -> DataFrame:
    assessment_cols = [
        name for name in RISK_ASSESSMENT_SCHEMA.names if name in assessed.columns
    ]
    return assessed.select(
        *keys, *assessment_cols, resolve_current_time(clock).alias("processed_at")
    )


def assess_archived_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rule-based risk assessment on archived readings that have a hut name."""
    events = read_table(spark, data_dir, "weather_events")
    return assess_risk(with_time_columns(get_named_readings(events), ARCHIVE_CLOCK))


def risk_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the risk history from the full event archive."""
    events = read_table(spark, data_dir, "weather_events")
    huts = read_table(spark, data_dir, "huts")
    return backfill_risk_history(
        events, huts, new_run_folder(spark, "risk-history"), ARCHIVE_CLOCK
    )


def reading_hut_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with the catalog region and location for its hut name."""
    events = read_table(spark, data_dir, "weather_events").select(
        "event_id", "hut_name"
    )
    enriched = match_huts(
        get_named_readings(events),
        build_hut_lookup(read_table(spark, data_dir, "huts")),
    )
    return enriched.select("event_id", "hut_id", "hut_name", "region", "location")


def daylight_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sunset and remaining daylight for each reading."""
    readings = get_named_readings(read_table(spark, data_dir, "weather_events"))
    daylight_cols = ("estimated_sunset", "daylight_remaining", "daylight_status")
    enriched = with_daylight(with_time_columns(readings, ARCHIVE_CLOCK))
    return enriched.select("event_id", "hour", "day_of_year", *daylight_cols)


def cold_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind chill, ice probability and hypothermia risk for each reading."""
    readings = get_named_readings(read_table(spark, data_dir, "weather_events"))
    hazard_cols = ("wind_chill", "ice_probability", "hypothermia_risk")
    return with_cold_hazards(fill_measures(readings)).select(
        "event_id", *CORE_MEASURES, *hazard_cols
    )


def hiker_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based risk index, target user group and advice for each reading."""
    advice_cols = ("weather_risk_index", "daylight_remaining", "target_user", "advice")
    return assess_archived_readings(spark, data_dir).select("event_id", *advice_cols)
