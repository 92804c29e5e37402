"""Spark config overrides that make small test tables use the same query plans as large ones."""

from contextlib import contextmanager

NO_BROADCASTS = ("spark.sql.autoBroadcastJoinThreshold", "-1")
NO_COALESCING = ("spark.sql.adaptive.coalescePartitions.enabled", "false")


@contextmanager
def changed_setting(spark, key, value):
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
