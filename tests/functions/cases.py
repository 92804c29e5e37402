"""Helper for table-driven tests of column expressions."""

from tests.builders import make_df
from tests.comparison import assert_rows


def assert_cases(spark, func, input_schema, cases):
    """Check ``func`` against ``(*inputs, expected)`` cases, with inputs in ``input_schema``."""
    df = make_df(spark, input_schema, [case[:-1] for case in cases])
    assert_rows(df.withColumn("result", func(*(df[c] for c in df.columns))), cases)
