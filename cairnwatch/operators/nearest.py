"""Exact geospatial k-nearest-neighbour joins for densely clustered points.

With a fixed grid, a dense area such as a massif becomes a cross join of its origins and targets.
Instead, dense cells are subdivided recursively, and child cells that cannot contain an origin's
nearest targets are pruned. Each origin then joins to a few small cells, regardless of density.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairnwatch.functions.geo import EARTH_RADIUS_KM, distance_km
from cairnwatch.operators import grid
from cairnwatch.operators.joins import lookup_join
from cairnwatch.operators.rows import top_n_per_key
from cairnwatch.sources.workspace import stage

CELL_CAPACITY = 64
SUBDIVISIONS_PER_AXIS = 4


def nearest(
    origins_df: DataFrame,
    targets_df: DataFrame,
    *,
    count: int = 1,
    within_km: float | None = None,
    by: Sequence[str] = (),
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Join each origin to its ``count`` nearest targets with matching ``by`` columns.

    Origins have ``origin_id``, ``lat`` and ``lon``; targets have ``target_id``, ``lat``, ``lon``
    and any other columns. The result has ``by``, ``origin_id``, the target's ID and other columns,
    ``distance_km`` and ``rank``. Ties are broken by lowest ``target_id``. ``cell_capacity`` only
    affects performance.
    """
    # Among targets with identical coordinates, only the lowest ``count`` IDs can be selected.
    points_df = top_n_per_key(
        targets_df, [*by, "lat", "lon"], ["target_id"], count, "_rank"
    ).drop("_rank")
    points_df = grid.with_cartesian_coordinates(points_df)
    queries_df = grid.with_cartesian_coordinates(
        origins_df.select(*by, "origin_id", "lat", "lon")
    )
    if within_km is None:
        points_df = points_df.withColumn("_cell", _root_cell())
        queries_df = queries_df.withColumn("_cell", _root_cell())
    else:
        cell_size_km = 2 * (within_km + grid.TOLERANCE_KM)
        points_df = points_df.withColumn("_cell", grid.grid_cell(cell_size_km))
        queries_df = grid.with_cells_in_radius(
            queries_df, "_cell", cell_size_km, within_km
        )

    points_df = stage(points_df)
    cells_df = stage(_summarize_cells(points_df, by))
    is_dense = (F.col("_size") > cell_capacity) & (
        grid.box_extent() > grid.TOLERANCE_KM
    )
    radius_km = 2 * EARTH_RADIUS_KM if within_km is None else float(within_km)
    queries_df = queries_df.withColumn("_reach", F.lit(radius_km))
    while not cells_df.filter(is_dense).isEmpty():
        points_df = stage(_split_dense_cells(points_df, cells_df.filter(is_dense), by))
        cells_df = stage(
            _summarize_cells(
                points_df.filter(F.col("_parent").isNotNull()), [*by, "_parent"]
            )
        )
        queries_df = stage(_descend_to_child_cells(queries_df, cells_df, by, count))

    target_cols = [
        name for name in targets_df.columns if name not in (*by, "lat", "lon")
    ]
    candidates_df = points_df.select(
        *by, "_cell", *target_cols, F.struct("lat", "lon").alias("_spot")
    )
    distance = distance_km(
        F.col("lat"), F.col("lon"), F.col("_spot.lat"), F.col("_spot.lon")
    )
    pairs_df = lookup_join(queries_df, candidates_df, [*by, "_cell"])
    pairs_df = pairs_df.select(
        *by, "origin_id", *target_cols, distance.alias("distance_km")
    )
    if within_km is not None:
        pairs_df = pairs_df.filter(F.col("distance_km") <= within_km)
    return top_n_per_key(
        pairs_df, [*by, "origin_id"], ["distance_km", "target_id"], count, "rank"
    )


def _root_cell() -> Column:
    """Return one cell ID for all points, derived from a column so joins on it stay equi-joins."""
    return F.when(F.col("x").isNotNull(), "globe")


def _summarize_cells(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return points_df.groupBy(*keys, "_cell").agg(
        F.count("*").alias("_size"), *grid.bounding_box()
    )


def _split_dense_cells(
    points_df: DataFrame, dense_cells_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Reassign points in dense cells to child cells, recording the original cell as ``_parent``."""
    points_df = points_df.drop("_parent")
    child_size_km = grid.box_extent() / SUBDIVISIONS_PER_AXIS
    child_indexes = [
        F.floor((F.col(axis) - F.col(f"{axis}_low")) / child_size_km)
        for axis in grid.AXES
    ]
    parent = F.when(F.col("_size").isNotNull(), F.col("_cell"))
    return (
        lookup_join(points_df, dense_cells_df.drop("_parent"), [*by, "_cell"], "left")
        .withColumn("_parent", parent)
        .withColumn(
            "_cell",
            F.coalesce(F.concat("_parent", F.lit("/"), *child_indexes), "_cell"),
        )
        .select(*points_df.columns, "_parent")
    )


def _descend_to_child_cells(
    queries_df: DataFrame, child_cells_df: DataFrame, by: Sequence[str], count: int
) -> DataFrame:
    """Replace split cells with their children, pruning those outside the origin's search radius."""
    child_cells_df = child_cells_df.withColumnRenamed(
        "_cell", "_part"
    ).withColumnRenamed("_parent", "_cell")
    upper_bound_km = F.when(F.col("_size") >= count, grid.max_distance_to_box())
    radius_km = F.min(F.least("_reach", upper_bound_km)).over(
        Window.partitionBy(*by, "origin_id")
    )
    is_in_radius = grid.min_distance_to_box() <= F.col("_reach") + grid.TOLERANCE_KM
    return (
        lookup_join(queries_df, child_cells_df, [*by, "_cell"], "left")
        .filter(F.col("_part").isNull() | is_in_radius)
        .withColumn("_reach", radius_km)
        .filter(F.col("_part").isNull() | is_in_radius)
        .withColumn("_cell", F.coalesce("_part", "_cell"))
        .select(queries_df.columns)
    )
