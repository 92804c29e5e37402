"""Sliding time window aggregates whose cost is independent of the number of rows per window.

A range window or range join processes every pair of nearby rows. Here time is bucketed into blocks
of the window's length. Each window is then a suffix of one block plus a prefix of the next, and
both can be computed as running aggregates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnwatch.operators.ordered import PartialAggregate, with_running_aggregates
from cairnwatch.operators.rows import union_all

# Each fact is emitted twice: in its own block, and in the next block as a previous-block row.
_OWN_BLOCK, _PROBE, _PREVIOUS_BLOCK = 0, 1, 2


def aggregate_trailing_window(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    identity: str,
    span: int,
    folds: Mapping[str, PartialAggregate],
    row_count: int | None = None,
) -> DataFrame:
    """For each probe, aggregate its key's facts in the inclusive range ``[at - span, at]``.

    Both DataFrames need the key columns, the integer position column ``at`` and the unique row id
    column ``identity``. ``folds`` must be sum, max or min aggregates of the fact columns. For a
    forward-looking window, negate ``at``.

    Passing the same DataFrame as both inputs makes each fact its own probe, which halves the scans.
    Passing that DataFrame's ``row_count``, if known, saves one more.
    """
    roles = F.explode(F.array(F.lit(_OWN_BLOCK), F.lit(_PREVIOUS_BLOCK)))
    if probes is facts:
        probe_role = _OWN_BLOCK
        exploded_count = None if row_count is None else 2 * row_count
        dfs = [facts.withColumn("_role", roles)]
    else:
        probe_role, exploded_count = _PROBE, None
        values = F.struct(*(agg.value.alias(name) for name, agg in folds.items()))
        folds = {
            name: replace(agg, value=F.col("_values")[name])
            for name, agg in folds.items()
        }
        dfs = [
            probes.withColumn("_role", F.lit(_PROBE)),
            facts.select(
                *keys, at, identity, values.alias("_values"), roles.alias("_role")
            ),
        ]
    combined = union_all(dfs)
    offset = F.pmod(at, F.lit(span))
    shift = F.when(F.col("_role") == _PREVIOUS_BLOCK, span).otherwise(0)
    blocks = combined.withColumns(
        {"_block": F.col(at) - offset + shift, "_offset": offset}
    )

    def value_for_role(name: str, role: int) -> Column:
        return F.when(F.col("_role") == role, folds[name].value)

    aggregated = with_running_aggregates(
        blocks,
        [*keys, "_block"],
        ["_offset", "_role", identity],
        before={
            f"_own_{n}": replace(agg, value=value_for_role(n, _OWN_BLOCK))
            for n, agg in folds.items()
        },
        after={
            f"_old_{n}": replace(agg, value=value_for_role(n, _PREVIOUS_BLOCK))
            for n, agg in folds.items()
        },
        with_ties=True,
        row_count=exploded_count,
    )
    result_cols = [
        agg.merge(F.col(f"_own_{n}"), F.col(f"_old_{n}")).alias(n)
        for n, agg in folds.items()
    ]
    return aggregated.filter(F.col("_role") == probe_role).select(
        *probes.columns, *result_cols
    )
