"""Tests that directory and table writes are atomic, even when a write fails."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, raise_error, when

from starsift.cli import main
from starsift.operators.aggregates import replace_rows
from starsift.storage.folders import Folder, validate_paths, write_table
from starsift.storage.partitions import (
    PartitionedTable,
    PartitionSpec,
    partition_by_bucket,
)
from starsift.storage.scratch import checkpoint, materialize, new_scratch_path
from starsift.storage.tables import AppendTable, SnapshotTable
from tests.support import create_df, rows, write_text


@pytest.fixture
def failing(spark):
    """Return a DataFrame whose last task fails after the others have written their files."""
    failing_col = when(col("id") == 99, raise_error("lost")).otherwise(col("id"))
    return spark.range(0, 100, 1, 4).select(failing_col.alias("id"))


def test_directory_is_not_visible_until_published(spark, tmp_path):
    folder = Folder(spark, tmp_path / "deep/out")
    with folder.publishing() as staging_path:
        spark.range(3).write.parquet(staging_path)
        assert not folder.exists()
    assert folder.is_complete() and Folder(spark, tmp_path / "deep").names() == ["out"]


def test_failed_write_leaves_no_output_directory(failing, tmp_path):
    with pytest.raises(Exception, match="lost"):
        write_table(failing, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_write_rejects_existing_directory_without_modifying_it(spark, tmp_path):
    existing_file = Path(write_text(tmp_path / "out/notes.txt", "mine"))
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), tmp_path / "out")
    assert list(existing_file.parent.iterdir()) == [existing_file]


def test_validate_paths_reports_all_missing_inputs(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=r"gone.*\*\.txt"):
        validate_paths(spark, tmp_path, [tmp_path / "gone", tmp_path / "*.txt"])


def test_snapshot_and_side_tables_are_published_atomically(spark, failing, tmp_path):
    table = SnapshotTable(spark, tmp_path)
    table.publish(spark.range(1), ledger=spark.range(10, 11))
    with pytest.raises(Exception, match="lost"):
        table.publish(spark.range(2), ledger=failing)
    assert (rows(table.read()), rows(table.read("ledger"))) == ([(0,)], [(10,)])
    table.publish(spark.range(5, 6), version=10)
    table.publish(spark.range(6, 7))
    assert (table.version(), rows(table.read())) == (11, [(6,)])


def test_retention_only_expires_versions_from_current_run(spark, tmp_path):
    SnapshotTable(spark, tmp_path).publish(spark.range(1))
    table = SnapshotTable(spark, tmp_path, keep=2)
    for _ in range(3):
        table.publish(table.read())
    assert table.folder.names() == ["version=0", "version=2", "version=3"]
    with pytest.raises(PermissionError):
        (table.folder / "version=0").withdraw()


def test_append_is_idempotent_and_staged_batches_are_not_read(spark, tmp_path):
    table = AppendTable(spark, tmp_path)
    for batch_id, value in ((0, 1), (0, 2), (1, 3)):
        table.append(spark.range(value, value + 1), batch_id)
    with Folder(spark, tmp_path / "batch=2").publishing() as staging_path:
        spark.range(1).write.parquet(staging_path)
        assert rows(table.read()) == [(1, 0), (3, 1)]


def create_range_partitioned_table(spark, path, keep=10):
    return PartitionedTable(
        spark, path, PartitionSpec("ten", expr("key div 10"), ["key"]), keep
    )


def upsert(table, batch_id, changes):
    batch_df = create_df(table.spark, "key int, value string", changes.items())
    table.update(batch_df, batch_id, lambda old, new: replace_rows(old, new, ["key"]))


def list_partition_dirs(path):
    return sorted(
        f"{folder.parent.name}/{folder.name}" for folder in path.glob("batch=*/*=*")
    )


def test_batch_overwrites_affected_partitions_idempotently(spark, tmp_path):
    table = create_range_partitioned_table(spark, tmp_path)
    batches = [{1: "a", 2: "b", 11: "c"}, {2: "B"}, {2: "x"}, {}]
    for batch_id, changes in zip([0, 1, 1, 2], batches):
        upsert(table, batch_id, changes)
    assert dict(rows(table.read())) == {1: "a", 2: "B", 11: "c"}
    assert list_partition_dirs(tmp_path) == [
        "batch=0/ten=0",
        "batch=0/ten=1",
        "batch=1/ten=0",
    ]
    table.replace({"0"}, table.read().limit(0), 3)
    assert rows(table.read()) == [(11, "c")]
    with pytest.raises(ValueError, match="follow"):
        upsert(table, 5, {})
    with pytest.raises(ValueError, match="bucket_of_4"):
        upsert(
            PartitionedTable(spark, tmp_path, partition_by_bucket(["key"], 4)), 4, {}
        )


def test_retention_only_expires_partitions_from_current_run(spark, tmp_path):
    upsert(create_range_partitioned_table(spark, tmp_path), 0, {})
    table = create_range_partitioned_table(spark, tmp_path, keep=1)
    assert table.read().columns == ["key", "value"]
    for batch_id, changes in enumerate(
        [{1: "a", 11: "b"}, {2: "c"}, {3: "d"}, {1: "e"}], 1
    ):
        upsert(table, batch_id, changes)
    assert dict(rows(table.read())) == {1: "e", 2: "c", 3: "d", 11: "b"}
    assert list_partition_dirs(tmp_path) == [
        f"batch={n}/ten={int(n == 1)}" for n in (0, 1, 3, 4)
    ]
    assert "batch=2" not in table.folder.names()


def test_superseded_directories_from_earlier_runs_are_listed_but_not_deleted(
    spark, tmp_path, capsys
):
    for batch_id, changes in enumerate([{1: "a", 11: "b"}, {1: "c"}, {1: "d"}]):
        upsert(
            create_range_partitioned_table(spark, tmp_path / "values"),
            batch_id,
            changes,
        )
        SnapshotTable(spark, tmp_path / "top").publish(spark.range(1))
    assert main(["list-superseded", f"{tmp_path}/values", f"{tmp_path}/top"]) == 0
    assert main(["list-current", f"{tmp_path}/values"]) == 0
    listed_paths = [
        Path(line.removeprefix("file:")) for line in capsys.readouterr().out.split()
    ]
    assert [str(path.relative_to(tmp_path)) for path in listed_paths] == [
        *("values/batch=0/ten=0", "values/batch=1", "top/version=0", "top/version=1"),
        *("values/batch=0/ten=1", "values/batch=2/ten=0"),
    ]
    assert all(path.exists() for path in listed_paths)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")
    assert rows(checkpoint(materialized_df)) == [(0,), (1,), (2,)]


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")
