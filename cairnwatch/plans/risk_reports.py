"""Dashboard tables that aggregate risk by region, hour, elevation and grid cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnwatch.functions import cold, risk
from cairnwatch.functions.geo import is_located
from cairnwatch.functions.text import region_or_unknown
from cairnwatch.functions.times import hour_start, format_month, utc_date
from cairnwatch.operators.rows import top_n_per_key
from cairnwatch.plans.readings import read_archived_readings, join_to_huts_by_name
from cairnwatch.plans.scoring import assess_archived_readings
from cairnwatch.sources.tables import read_table

ALL = "ALL"
RANKING_TOP_N = 10
BAND_METRES = 500
UNKNOWN_BAND = -1
CELL_DEGREES = 0.25

# Matches elevations such as 2140, 2140.5 and "2140 m". Other formats are ignored as unreliable.
_ELEVATION_PATTERN = r"\A(\d{1,4})(?:\.\d+)?(?: m)?\z"


def build_risk_rollup(readings: DataFrame) -> DataFrame:
    """Count readings per risk class by region and month, with subtotals and a grand total."""
    class_columns = {
        f"class_{risk_class}": risk_class for risk_class in risk.RISK_CLASSES
    }
    # Pre-aggregate per hut so that the cube expands these rows instead of every reading.
    per_hut = readings.groupBy(
        region_or_unknown("region").alias("region"),
        format_month(utc_date("event_time")).alias("month"),
        "name_key",
    ).agg(
        *(
            F.count_if(F.col("risk_class") == n).alias(name)
            for name, n in class_columns.items()
        )
    )
    level = F.lit(["region_month", "region", "month", "all"])[F.grouping_id()]
    reading_count = sum(map(F.col, class_columns))
    return (
        per_hut.cube("region", "month")
        .agg(
            level.alias("level"),
            *(F.sum(name).alias(name) for name in class_columns),
            F.count_distinct("name_key").alias("hut_count"),
        )
        .fillna(ALL, ["region", "month"])
        .select(
            "level",
            "region",
            "month",
            reading_count.alias("readings"),
            *class_columns,
            "hut_count",
        )
        .withColumn("danger_share", F.col(f"class_{risk.DANGER}") / F.col("readings"))
    )


def rank_huts_by_danger(
    readings: DataFrame, huts: DataFrame, top_n: int = RANKING_TOP_N
) -> DataFrame:
    """Return the ``top_n`` huts per catalog region by clock hours with a dangerous reading."""
    hourly_risk = readings.groupBy("name_key", hour_start("event_time")).agg(
        F.max("risk_class").alias("risk_class")
    )
    per_name = hourly_risk.groupBy("name_key").agg(
        F.count_if(F.col("risk_class") == risk.DANGER).alias("danger_hours"),
        F.count("*").alias("observed_hours"),
    )
    dangerous_huts = join_to_huts_by_name(
        huts, per_name.filter(F.col("danger_hours") > 0)
    )
    dangerous_huts = dangerous_huts.withColumn("region", region_or_unknown("region"))
    sort_order = [F.desc("danger_hours"), "hut_id"]
    return top_n_per_key(
        dangerous_huts, ["region"], sort_order, top_n, "danger_rank"
    ).select(
        "region", "danger_rank", "hut_id", "name", "danger_hours", "observed_hours"
    )


def compute_advice_distribution(assessments: DataFrame) -> DataFrame:
    """Count readings for each advice type and audience by region and hour of day."""
    advice = F.col("advice")
    audience = F.col("target_user")
    return assessments.groupBy(region_or_unknown("region").alias("region"), "hour").agg(
        F.count("*").alias("readings"),
        F.count_if(advice == risk.CRITICAL_ADVICE).alias("critical"),
        F.count_if(advice == risk.URGENT_ADVICE).alias("urgent"),
        F.count_if(advice == risk.DANGER_ADVICE).alias("danger"),
        F.count_if(advice == risk.STABLE_ADVICE).alias("stable"),
        F.count_if(audience == risk.FAMILIES).alias("families"),
        F.count_if(audience == risk.HIKERS).alias("hikers"),
        F.count_if(audience == risk.EXPERTS).alias("experts"),
    )


def count_hazards_by_elevation(
    assessments: DataFrame, huts: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Count records with ice or hypothermia risk per elevation band, using map node tags."""
    count_exprs = {
        "records": F.count("*"),
        "ice_records": F.count_if(F.col("ice_probability") != cold.NO_RISK),
        "hypothermia_records": F.count_if(
            F.col("hypothermia_risk") == cold.MODERATE_OR_HIGH
        ),
    }
    per_name = assessments.groupBy("name_key").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    metres = F.regexp_extract(F.col("tags")["ele"], _ELEVATION_PATTERN, 1).try_cast(
        "int"
    )
    elevations = (
        nodes.select(F.col("id").alias("hut_id"), metres.alias("metres"))
        .dropna()
        .distinct()
    )
    band = F.coalesce(
        F.col("metres") - F.col("metres") % BAND_METRES, F.lit(UNKNOWN_BAND)
    )
    return (
        join_to_huts_by_name(huts, per_name)
        .join(elevations, "hut_id", "left")
        .groupBy(band.alias("band_start"))
        .agg(
            F.count("*").alias("hut_count"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
    )


def build_heat_map(
    readings: DataFrame, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Aggregate reading counts, hut counts and risk by day and grid cell of the reading location."""
    south, west = (
        F.floor(F.col("location")[axis] / cell_degrees) * cell_degrees
        for axis in ("lat", "lon")
    )
    return (
        readings.filter(is_located("location.lat", "location.lon"))
        .groupBy(
            utc_date("event_time").alias("event_date"),
            south.alias("cell_south"),
            west.alias("cell_west"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("name_key").alias("hut_count"),
            F.max("risk_class").alias("worst_class"),
            F.avg((F.col("risk_class") == risk.DANGER).cast("int")).alias(
                "danger_share"
            ),
        )
    )


def region_month_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the risk class distribution by region and month, with subtotals and a grand total."""
    return build_risk_rollup(read_archived_readings(spark, data_dir))


def most_dangerous_huts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten huts in each region with the most hours of dangerous weather."""
    return rank_huts_by_danger(
        read_archived_readings(spark, data_dir), read_table(spark, data_dir, "huts")
    )


def advice_mix_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of advice and target audience by region and hour."""
    return compute_advice_distribution(assess_archived_readings(spark, data_dir))


def cold_hazard_by_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ice and hypothermia hazards by 500-metre elevation band."""
    huts, nodes = (read_table(spark, data_dir, name) for name in ("huts", "map_nodes"))
    return count_hazards_by_elevation(
        assess_archived_readings(spark, data_dir), huts, nodes
    )


def risk_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily risk in quarter-degree grid cells for a heat map."""
    return build_heat_map(read_archived_readings(spark, data_dir))
