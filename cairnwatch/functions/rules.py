"""Decision tables as CASE WHEN expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    rules: Mapping[str | int, Column], default: str | int | None = None
) -> Column:
    """Return the outcome of the first matching rule. Null conditions are treated as false."""
    (outcome, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, outcome)
    for outcome, condition in remaining_rules:
        case_expr = case_expr.when(condition, outcome)
    return case_expr.otherwise(default)
