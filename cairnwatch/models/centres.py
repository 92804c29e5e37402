"""Compute distances from the ``features`` array column to a small number of cluster centres."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centres = Sequence[Sequence[float]]


def with_distances(df: DataFrame, centres: Centres) -> DataFrame:
    """Add ``distances``: the squared Euclidean distance to each centre."""
    with_centres_df = df.withColumn(
        "_centres", F.lit([list(map(float, centre)) for centre in centres])
    )
    distances = F.expr(_distances_sql(len(centres), len(centres[0])))
    return with_centres_df.withColumn("distances", distances).drop("_centres")


def with_nearest_centre(df: DataFrame, centres: Centres) -> DataFrame:
    """Add the nearest centre as ``cluster_id`` and its squared distance as ``cost``.

    Ties go to the first centre.
    """
    distances_df = with_distances(df, centres).withColumn(
        "cost", F.array_min("distances")
    )
    nearest_index = F.array_position("distances", F.col("cost")) - 1
    return distances_df.withColumn("cluster_id", nearest_index.cast("int")).drop(
        "distances"
    )


def replace_centres(model: PipelineModel, centres: Centres) -> PipelineModel:
    """Return a model that keeps the fitted scaling of ``model`` but assigns rows to ``centres``."""
    assembler, scaler, _ = model.stages
    scaled_exprs = [
        f"({name} - {float(mean)}D) / {float(std)}D" if std else "0D"
        for name, mean, std in zip(assembler.getInputCols(), scaler.mean, scaler.std)
    ]
    distance_exprs = (
        " + ".join(
            f"pow({feature} - {float(coord)}D, 2)"
            for feature, coord in zip(scaled_exprs, centre)
        )
        for centre in centres
    )
    candidates_sql = ", ".join(
        f"struct({cost}, {cluster_id})"
        for cluster_id, cost in enumerate(distance_exprs)
    )
    statement = (
        f"SELECT *, array_min(array({candidates_sql})).col2 AS cluster_id FROM __THIS__"
    )
    return PipelineModel([SQLTransformer(statement=statement)])


def mean_features(dimensions: int) -> Column:
    """Return an aggregate expression for the element-wise mean of a group's ``features``."""
    return F.array(*(F.avg(F.col("features")[axis]) for axis in range(dimensions)))


def _distances_sql(num_centres: int, dimensions: int) -> str:
    # Expand term by term, because higher-order array functions do not support code generation.
    def build_distance_sql(cluster_id: int) -> str:
        diffs = (
            f"(features[{axis}] - _centres[{cluster_id}][{axis}])"
            for axis in range(dimensions)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return f"array({', '.join(map(build_distance_sql, range(num_centres)))})"
