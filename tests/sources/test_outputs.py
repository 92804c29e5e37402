"""Tests for table publishing, merging and staging."""

import json
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cairnwatch import schemas
from cairnwatch.operators.rows import latest_per_key
from cairnwatch.schemas import LONG, STRING, make_struct
from cairnwatch.sources.merge_table import MergeTable, Partitioning, partition_by_hash
from cairnwatch.sources.tables import read_input
from cairnwatch.sources.versions import VersionedFolder, get_current_snapshot, publish
from cairnwatch.sources.workspace import get_checkpoint_folder, stage, staging_scope
from tests.builders import hut, make_huts_df, make_df
from tests.comparison import assert_rows

COUNT_SCHEMA = make_struct(key=STRING, n=LONG)


def add_up(counts):
    return counts.groupBy("key").agg(F.sum("n").alias("n"))


def make_failing_counts(spark):
    """Build a counts DataFrame that raises an error in its last task when evaluated."""
    count_col = F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("lost"))
    return spark.range(8, numPartitions=4).select(
        F.lit("a").alias("key"), count_col.alias("n")
    )


def get_input_files(df):
    return [Path(urlsplit(uri).path) for uri in df.inputFiles()]


def test_publish_replaces_table_without_affecting_existing_readers(spark, tmp_path):
    old_df = publish(make_df(spark, COUNT_SCHEMA, [("old", 1)]), str(tmp_path)).read()
    publish(
        make_df(spark, COUNT_SCHEMA, [("new", 2)]),
        str(tmp_path),
        summary=spark.range(1),
    )
    assert_rows(old_df, [("old", 1)])
    assert_rows(get_current_snapshot(spark, str(tmp_path)).read(), [("new", 2)])
    assert_rows(get_current_snapshot(spark, str(tmp_path)).read("summary"), [(0,)])


def test_failed_report_aborts_publish(spark, tmp_path):
    publish(make_df(spark, COUNT_SCHEMA, [("old", 1)]), str(tmp_path))
    with pytest.raises(SparkRuntimeException):
        publish(
            make_df(spark, COUNT_SCHEMA, [("new", 2)]),
            str(tmp_path),
            summary=make_failing_counts(spark),
        )
    assert_rows(get_current_snapshot(spark, str(tmp_path)).read(), [("old", 1)])


def test_conflicting_commit_is_rejected(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path))
    for version_number in range(11):
        base_version = output.current()
        assert base_version.number == version_number
        output.commit(base_version, {"writer": "first"})
    with pytest.raises(FileExistsError):
        output.commit(base_version, {"writer": "second"})
    assert output.current().content == {"writer": "first"}


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_current_snapshot(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="summary"):
        publish(spark.range(1), str(tmp_path)).read("summary")


def test_json_lines_output_is_utf8_with_explicit_nulls(spark, tmp_path):
    snapshot = publish(
        make_df(spark, COUNT_SCHEMA, [("Città", None)]), str(tmp_path), "json"
    )
    written_bytes = b"".join(
        path.read_bytes() for path in get_input_files(snapshot.read())
    )
    assert written_bytes == '{"key":"Città","n":null}\n'.encode()


def test_read_input_supports_published_tables_json_lines_and_parquet(spark, tmp_path):
    huts = [hut(1), hut(2, None, region=None)]
    publish(make_huts_df(spark, huts), str(tmp_path / "published"), "json")
    make_huts_df(spark, huts).write.parquet(str(tmp_path / "plain"))
    (tmp_path / "huts.json").write_text("\n\n".join(map(json.dumps, huts)))
    for name in ("published", "plain", "huts.json"):
        assert_rows(read_input(spark, str(tmp_path / name), schemas.HUT_SCHEMA), huts)


def test_merge_accumulates_batches_and_read_avoids_shuffle(spark, tmp_path, capsys):
    table = MergeTable(
        spark, str(tmp_path), COUNT_SCHEMA, add_up, partition_by_hash("key")
    )
    assert_rows(table.read(), [])
    for batch_id in range(6):
        table.merge(
            make_df(spark, COUNT_SCHEMA, [("a", 1), (None, batch_id)]), batch_id
        )
    assert_rows(table.read(), [("a", 6), (None, sum(range(6)))])
    assert len({path.parent for path in get_input_files(table.read())}) == 2
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    by_length = Partitioning("length", F.length("key"))
    table = MergeTable(spark, str(tmp_path), COUNT_SCHEMA, add_up, by_length)
    table.merge(make_df(spark, COUNT_SCHEMA, [("a", 1), ("b", 1), ("cc", 1)]))
    (affected_file,), (unaffected_file,) = (
        get_input_files(table.read({partition}.__contains__)) for partition in (1, 2)
    )
    table.merge(make_df(spark, COUNT_SCHEMA, [("a", 1)]))
    assert_rows(table.read(), [("a", 2), ("b", 1), ("cc", 1)])
    assert {affected_file, unaffected_file} & set(get_input_files(table.read())) == {
        unaffected_file
    }

    output = VersionedFolder(spark, str(tmp_path))
    assert [output.superseded(versions_to_keep) for versions_to_keep in (1, 2)] == [
        [str(affected_file.parent)],
        [],
    ]
    with pytest.raises(ValueError, match="partitioned as length"):
        MergeTable(
            spark, str(tmp_path), COUNT_SCHEMA, add_up, partition_by_hash("key")
        ).merge(table.read())


def test_replayed_or_failed_batch_is_not_counted(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), COUNT_SCHEMA, add_up)
    batch_df = make_df(spark, COUNT_SCHEMA, [("a", 1)])
    table.merge(batch_df, 0)
    table.merge(batch_df, 0)
    with pytest.raises(SparkRuntimeException):
        table.merge(make_failing_counts(spark), 1)
    table.merge(batch_df, 1)
    assert_rows(table.read(), [("a", 2)])


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    keep_latest = partial(latest_per_key, keys=["key"], order=["n"])
    table = MergeTable(spark, str(tmp_path), COUNT_SCHEMA, keep_latest)
    table.merge(make_df(spark, COUNT_SCHEMA, [("a", 5), ("b", 1)]))
    table.merge(make_df(spark, COUNT_SCHEMA, [("a", 4), ("b", 2)]))
    assert_rows(table.read(), [("a", 5), ("b", 2)])


def test_staged_files_remain_in_checkpoint_dir_until_scope_exits(spark):
    outer_df = stage(spark.range(3))
    with staging_scope():
        scoped_files = get_input_files(stage(spark.range(3)))
        assert all(
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for path in scoped_files
        )
    assert scoped_files
    assert not any(path.exists() for path in scoped_files)
    assert_rows(outer_df, [(0,), (1,), (2,)])


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
