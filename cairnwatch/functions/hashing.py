"""Deterministic, hash-based pseudorandom values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_uniform(seed: int, key: Column) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the key.

    ``rand`` depends on how rows are partitioned, so it is not reproducible across clusters.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 2**32
