"""Single-linkage clustering of points with a distance threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnwatch.operators import grid
from cairnwatch.operators.components import connected_components
from cairnwatch.operators.joins import lookup_join
from cairnwatch.operators.nearest import nearest
from cairnwatch.sources.workspace import stage

# Slightly below 1/sqrt(3), so that a cell's diagonal is shorter than the link distance.
_EDGE_PER_LINK_DISTANCE = 0.57


def cluster_by_distance(points: DataFrame, link_km: float) -> DataFrame:
    """Assign a ``group_id`` and ``group_size`` to each point (``id``, ``lat``, ``lon``).

    Points at most ``link_km`` apart share a cluster, identified by its lowest id. Points are first
    bucketed into grid cells small enough that all points in a cell are linked. Connected components
    then runs on the cells, which avoids generating all point pairs in dense areas.
    """
    cell = grid.grid_cell(link_km * _EDGE_PER_LINK_DISTANCE)
    cell_points = grid.with_cartesian_coordinates(
        points.select("id", "lat", "lon")
    ).withColumn("cell", cell)
    cells = stage(
        cell_points.groupBy("cell").agg(
            F.min("id").alias("group_id"),
            F.count("*").alias("group_size"),
            *grid.bounding_box(),
        )
    )
    components = connected_components(_find_linked_cells(cell_points, cells, link_km))
    cell_components = stage(
        cells.join(components.withColumnRenamed("node", "cell"), "cell", "left").select(
            "cell",
            "group_id",
            "group_size",
            F.coalesce("component", "cell").alias("component"),
        )
    )
    clusters = cell_components.groupBy("component").agg(
        F.min("group_id").alias("group_id"), F.sum("group_size").alias("group_size")
    )
    labels = cell_components.select("cell", "component")
    labelled_points = lookup_join(cell_points.select("id", "cell"), labels, ["cell"])
    clustered_points = lookup_join(labelled_points, clusters, ["component"])
    return points.join(clustered_points, "id", "left").select(
        "id",
        F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _find_linked_cells(
    cell_points: DataFrame, cells: DataFrame, link_km: float
) -> DataFrame:
    """Return the cell pairs connected by at least one pair of points within ``link_km``."""
    # Replicate each cell to every coarse block that could contain a point linked to it.
    block_km = 8 * link_km
    corners = cells.withColumns({axis: F.col(f"{axis}_low") for axis in grid.AXES})
    candidate_cells = (
        grid.with_cells_in_radius(corners, "block", block_km, 2 * link_km)
        .drop(*grid.AXES, "group_id", "group_size")
        .withColumnRenamed("cell", "neighbour")
    )

    origins = (
        lookup_join(
            cell_points.withColumn("block", grid.grid_cell(block_km)),
            candidate_cells,
            ["block"],
        )
        .filter(F.col("cell") < F.col("neighbour"))
        .filter(grid.min_distance_to_box() <= link_km + grid.TOLERANCE_KM)
        .withColumn("origin_id", F.struct("cell", "id"))
    )
    targets = cell_points.select(
        F.col("cell").alias("neighbour"), F.col("id").alias("target_id"), "lat", "lon"
    )
    links = nearest(origins, targets, within_km=link_km, by=["neighbour"])
    return links.select(F.col("origin_id.cell").alias("node"), "neighbour").distinct()
