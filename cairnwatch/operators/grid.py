"""Cubic grid cells and bounding boxes for points with ``x``, ``y`` and ``z`` columns in km."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnwatch.functions.geo import cartesian_km, is_located

AXES = ("x", "y", "z")

# One micrometre: well above floating-point error, so rounding never excludes a neighbour.
TOLERANCE_KM = 1e-9


def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``lat`` and ``lon`` and add their Cartesian coordinates."""
    return df.filter(is_located("lat", "lon")).withColumns(cartesian_km("lat", "lon"))


def grid_cell(cell_size_km: float) -> Column:
    """Return the ID of the regular grid cell containing the point."""
    return F.concat_ws(":", *(F.floor(F.col(axis) / cell_size_km) for axis in AXES))


def with_cells_in_radius(
    df: DataFrame, output_col: str, cell_size_km: float, radius_km: float
) -> DataFrame:
    """Explode each point into one row per grid cell that may be within ``radius_km`` of it."""
    for axis in AXES:
        bounds = (
            F.floor((F.col(axis) + sign * (radius_km + TOLERANCE_KM)) / cell_size_km)
            for sign in (-1, 1)
        )
        df = df.withColumn(f"_{axis}", F.explode(F.sequence(*bounds)))
    index_cols = [f"_{axis}" for axis in AXES]
    return df.withColumn(output_col, F.concat_ws(":", *index_cols)).drop(*index_cols)


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of points."""
    return [
        agg_func(axis).alias(f"{axis}_{suffix}")
        for axis in AXES
        for suffix, agg_func in (("low", F.min), ("high", F.max))
    ]


def box_extent() -> Column:
    """Return the length of the bounding box's longest edge."""
    return F.greatest(*(F.col(f"{axis}_high") - F.col(f"{axis}_low") for axis in AXES))


def min_distance_to_box() -> Column:
    """Return a lower bound on the distance from the point to any point in the bounding box."""
    return _l2_norm(
        F.greatest(below, above, F.lit(0.0)) for below, above in _box_axis_offsets()
    )


def max_distance_to_box() -> Column:
    """Return an upper bound on the distance from the point to any point in the bounding box."""
    return _l2_norm(F.least(below, above) for below, above in _box_axis_offsets())


def _box_axis_offsets() -> list[tuple[Column, Column]]:
    return [(F.col(f"{a}_low") - F.col(a), F.col(a) - F.col(f"{a}_high")) for a in AXES]


def _l2_norm(components) -> Column:
    return F.sqrt(reduce(add, (component * component for component in components)))
