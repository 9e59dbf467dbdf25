"""Tests for atomic, idempotent writes to versioned Parquet tables and for the shared workspace folder."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyhouse.schemas import DAILY_STATS, INT, TEXT, build_schema
from tallyhouse.sources import folders, workspace
from tallyhouse.sources.data_folder import read_table, table_path, create_working_copy
from tallyhouse.sources.versioned import ConcurrentWriteError, VersionedTable, read_rows
from tests.comparing import to_sorted_tuples
from tests.made_up import make_df, make_report
from tests.stopping import stop_while_writing

SCHEMA = build_schema(id=INT, name=TEXT)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *row_ids: make_df(
        spark, "name string, id int", [("x", row_id) for row_id in row_ids]
    )


def ids(table):
    return [row[0] for row in to_sorted_tuples(table.read())]


def test_new_table_is_empty_with_declared_schema(spark, table):
    (version,) = table.create_if_absent().versions()
    assert spark.read.parquet(version.folder).schema == table.read().schema == SCHEMA
    assert ids(table) == []


def test_create_if_absent_preserves_existing_table(table, rows):
    table.append(rows(1))
    assert ids(table.create_if_absent()) == [1]


def test_append_replace_and_truncate(table, rows):
    table.append(rows(1))
    table.append(rows(1, 2))
    snapshot_df = table.read()
    table.replace(table.read().filter("id = 2"))
    assert ids(table) == [2]
    table.truncate()
    assert ids(table) == []
    assert to_sorted_tuples(snapshot_df) == [(1, "x"), (1, "x"), (2, "x")]


def test_labeled_write_is_idempotent_until_table_is_truncated(table, rows):
    table.append(rows(1), "load-1")
    table.replace(table.read())
    table.append(rows(1), "load-1")
    assert ids(table) == [1]
    table.truncate()
    table.append(rows(2), "load-1")
    assert ids(table) == [2]


def test_rejects_path_traversal_in_label(table, rows):
    with pytest.raises(ValueError, match="label"):
        table.append(rows(1), "../elsewhere")


def test_interrupted_write_is_not_visible_and_can_be_retried(table, rows):
    table.append(rows(1))
    with stop_while_writing(table.path):
        table.replace(rows(2), "load-2")
    assert ids(table) == [1]
    table.replace(rows(2), "load-2")
    assert ids(table) == [2]


def test_adopted_files_are_read_in_place_and_never_modified(table, rows, tmp_path):
    rows(1, 2).write.partitionBy("id").parquet(str(tmp_path / "old"))
    original_paths = sorted((tmp_path / "old").rglob("*"))
    table.create_if_absent(adopt=str(tmp_path / "old"))
    assert not list(Path(table.path).rglob("*.parquet"))
    table.append(rows(3))
    assert ids(table) == [1, 2, 3]
    table.truncate()
    assert sorted((tmp_path / "old").rglob("*")) == original_paths


def test_data_folder_supports_versioned_tables(spark, tmp_path):
    daily_table = VersionedTable(
        spark, table_path(str(tmp_path), "daily_stats"), DAILY_STATS
    )
    for row_id, write in enumerate(
        [daily_table.append, daily_table.replace, daily_table.append]
    ):
        write(make_df(spark, DAILY_STATS, [make_report(row_id, 1, 1)]))
    working_copy = VersionedTable(
        spark, create_working_copy(spark, str(tmp_path), "daily_stats"), DAILY_STATS
    )
    working_copy.append(make_df(spark, DAILY_STATS, [make_report(3, 1, 1)]))
    assert ids(working_copy) == [1, 2, 3]
    assert to_sorted_tuples(
        read_table(spark, str(tmp_path), "daily_stats").select("id")
    ) == [(1,), (2,)]


def test_create_if_absent_rejects_existing_unversioned_parquet(table, rows):
    rows(1).write.parquet(table.path)
    with pytest.raises(ValueError, match="adopt"):
        table.create_if_absent()


def test_mixed_layouts_raise_on_read_and_write(spark, table, rows):
    table.append(rows(1))
    rows(2).drop("id").write.parquet(f"{table.path}/id=2")
    for op in (
        lambda: read_rows(spark, SCHEMA, table.path),
        table.create_if_absent,
        lambda: table.append(rows(3)),
    ):
        with pytest.raises(ValueError, match="id=2"):
            op()


def test_only_first_writer_commits_when_pinned_to_same_version(table, rows):
    table.append(rows(1))
    first_writer = table.pinned()
    second_writer = table.pinned()
    first_writer.append(rows(2))
    first_writer.append(rows(3))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(rows(4))
    assert (ids(table), ids(first_writer), ids(second_writer)) == (
        [1, 2, 3],
        [1, 2, 3],
        [1],
    )


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        assert (
            sum(
                pool.map(
                    lambda _: folders.try_claim(spark, str(tmp_path / "claim")),
                    range(8),
                )
            )
            == 1
        )


def test_next_writer_completes_commit_interrupted_after_claim(table, rows):
    table.append(rows(1), "load-1")
    Path(table.versions()[-1].folder.removeprefix("file:"), "_SUCCESS").unlink()
    table.append(rows(1), "load-1")
    assert ids(table) == [1]


def test_adopting_missing_path_raises(table, tmp_path):
    with pytest.raises(FileNotFoundError):
        table.create_if_absent(adopt=str(tmp_path / "missing"))


def test_materialize_writes_to_shared_folder(spark, rows):
    shared_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or workspace.shared_folder(spark)
    files = workspace.materialize(rows(1), "rows").inputFiles()
    assert files and all(shared_dir.removeprefix("file:") in path for path in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(spark)
