"""Default region bounding boxes, used when the user does not supply any."""

from pyspark.sql import DataFrame, SparkSession

from cairnwatch.schemas import REGION_BOX_SCHEMA

# Italian regions as (south, west, north, east) in degrees. Where bounding boxes overlap, the first
# match takes precedence, so no huts are assigned to Umbria or Valle d'Aosta.
ITALIAN_REGIONS = {
    "Abruzzo": (41.7, 13.0, 42.9, 15.1),
    "Basilicata": (39.9, 15.3, 41.2, 16.9),
    "Calabria": (37.9, 15.5, 40.2, 17.3),
    "Campania": (39.9, 13.7, 41.5, 15.9),
    "Emilia-Romagna": (43.7, 9.1, 45.2, 12.8),
    "Friuli-Venezia Giulia": (45.5, 12.3, 46.7, 13.9),
    "Lazio": (41.2, 11.4, 42.9, 14.1),
    "Liguria": (43.7, 7.5, 44.6, 10.1),
    "Lombardia": (44.7, 8.5, 46.6, 11.0),
    "Marche": (42.7, 12.3, 44.0, 14.0),
    "Molise": (41.3, 13.9, 42.1, 15.2),
    "Piemonte": (44.3, 6.6, 46.1, 9.2),
    "Puglia": (39.7, 14.9, 42.0, 18.6),
    "Sardegna": (38.8, 8.1, 41.3, 9.8),
    "Sicilia": (36.6, 12.4, 38.3, 15.6),
    "Toscana": (42.2, 9.6, 44.5, 12.4),
    "Trentino-Alto Adige": (45.7, 10.4, 47.1, 12.5),
    "Umbria": (42.3, 11.9, 43.6, 13.2),
    "Valle d'Aosta": (45.5, 6.8, 45.9, 7.9),
    "Veneto": (44.8, 10.6, 46.7, 13.1),
}


def create_italian_region_boxes(spark: SparkSession) -> DataFrame:
    """Return the default bounding boxes as a ``region_boxes`` DataFrame."""
    boxes = [
        (rank, name, *bounds)
        for rank, (name, bounds) in enumerate(ITALIAN_REGIONS.items())
    ]
    return spark.createDataFrame(boxes, REGION_BOX_SCHEMA)
