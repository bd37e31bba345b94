"""Tests for output tables, scratch storage and file exports."""

from itertools import permutations
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import assert_true, col, lit

from pagemill.scratch import materialize, scratch_scope
from pagemill.sources.files import export_files
from pagemill.sources.tables import (
    PARTS_PER_CHECK,
    ConcurrentWriteError,
    KeyedTable,
    Table,
)
from tests.support.dataset import assert_rows

BOOK_SCHEMA = "url STRING, title STRING, price BIGINT, tags MAP<STRING, STRING>"


@pytest.fixture
def numbers(spark, tmp_path):
    return Table(spark, str(tmp_path / "numbers"), "id BIGINT")


@pytest.fixture
def books(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "books"), BOOK_SCHEMA, keys=["url"])


def test_append_is_idempotent_only_with_same_label(spark, numbers):
    assert not numbers.exists()
    assert numbers.read().count() == 0
    for label in (None, None, "batch.1", "batch.1"):
        numbers.append(spark.range(2), label)
    assert numbers.read().count() == 6


def test_failed_write_is_not_committed_and_can_be_retried(spark, numbers):
    numbers.append(spark.range(1))
    failing_df = spark.range(0, 8, 1, 8).where(assert_true(col("id") < 7).isNull())
    for write in (numbers.replace, lambda df: numbers.append(df, "second")):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert_rows(numbers.read(), [(0,)])
    numbers.append(spark.range(1, 2), "second")
    assert_rows(numbers.read(), [(0,), (1,)])


def test_files_without_commit_marker_are_ignored(spark, numbers):
    spark.range(3).write.parquet(f"{numbers.path}/part=00000001-added-0")
    numbers.append(spark.range(1))
    assert_rows(numbers.read(), [(0,)])


@pytest.mark.parametrize("slow, quick", [("append", "compact"), ("compact", "append")])
def test_write_fails_when_concurrent_write_commits_first(
    spark, numbers, monkeypatch, slow, quick
):
    writes = {
        "append": lambda: numbers.append(spark.range(9, 10)),
        "compact": numbers.compact,
    }
    original_save = DataFrameWriter.save

    def save_with_concurrent_write(writer, path):
        original_save(writer, path)
        monkeypatch.undo()
        writes[quick]()

    for _ in range(2):
        numbers.append(spark.range(1))
    monkeypatch.setattr(DataFrameWriter, "save", save_with_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        writes[slow]()
    writes[slow]()
    assert_rows(numbers.read(), [(0,), (0,), (9,)])


def test_auto_compaction_bounds_partition_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pagemill.sources.tables.PARTS_PER_CHECK", 4)
    monkeypatch.setattr("pagemill.sources.tables.MOST_PARTS", 4)
    table = Table(spark, str(tmp_path), "id BIGINT", compacts=True)
    for batch_id in [*range(20), 0, 19]:
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), f"batch.{batch_id}")
        assert len({Path(file).parent for file in table.read().inputFiles()}) < 4
    assert_rows(table.read(), [(batch_id,) for batch_id in range(20)])


def test_auto_compaction_bounds_partition_count_with_default_limits(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id BIGINT", compacts=True)
    for batch_id in [*range(200), 0, 100, 199]:
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), f"batch.{batch_id}")
    assert (
        len({Path(file).parent for file in table.read().inputFiles()}) < PARTS_PER_CHECK
    )
    assert_rows(table.read(), [(batch_id,) for batch_id in range(200)])


def test_replace_keeps_old_files_for_existing_readers(spark, numbers):
    numbers.append(spark.range(1))
    snapshot_df = numbers.read()
    numbers.replace(spark.range(5, 6))
    assert_rows(snapshot_df, [(0,)])
    assert_rows(numbers.read(), [(5,)])
    (obsolete_dir,) = numbers.obsolete_folders()
    assert obsolete_dir.startswith(f"{numbers.path}/part=00000001-added")


def test_rejects_path_traversal_in_label(spark, numbers):
    with pytest.raises(ValueError, match="label"):
        numbers.append(spark.range(1), "../x")


@pytest.mark.parametrize("arrival", list(permutations(range(3))))
def test_upserts_merge_by_version_regardless_of_arrival_order(spark, books, arrival):
    versions = [
        ("u", "first", 10, {"a": "1", "b": "2"}, 1),
        ("u", None, 20, {"a": "3"}, 2),
        ("u", "third", None, None, 3),
    ]
    for index in (*arrival, arrival[0]):
        books.upsert(
            spark.createDataFrame([versions[index]], f"{BOOK_SCHEMA}, v INT"),
            order=["v"],
        )
        if index == 2:
            books.compact()
    assert_rows(books.read(), [("u", "third", 20, [("a", "3")])])


def test_totals_are_correct_after_auto_compaction_and_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pagemill.sources.tables.PARTS_PER_CHECK", 3)
    hits = KeyedTable(
        spark, str(tmp_path), "id BIGINT, hits BIGINT", keys=["id"], totals=["hits"]
    )
    for label in "abcdca":
        hits.upsert(spark.range(2).withColumn("hits", lit(1)), label=label)
    assert_rows(hits.read(), [(0, 4), (1, 4)])
    assert len(hits.obsolete_folders()) == 3


def test_upsert_with_nulls_overwrite_preserves_missing_columns(spark, books):
    books.upsert(spark.createDataFrame([("u", "title", 10, None)], BOOK_SCHEMA))
    books.upsert(
        spark.createDataFrame([("u", None)], "url STRING, price INT"),
        nulls_overwrite=True,
    )
    assert_rows(books.read(), [("u", "title", None, None)])


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df):
        return Path(urlsplit(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1)))
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert unscoped_file.is_relative_to(urlsplit(root).path)
    assert unscoped_file.exists()
    assert not scoped_file.exists()


def test_export_never_writes_outside_root(spark, tmp_path):
    root = tmp_path / "root"
    outside_dir = tmp_path / "elsewhere"
    (root / "folder").mkdir(parents=True)
    outside_dir.mkdir()
    (root / "link").symlink_to(outside_dir)
    (root / "file").touch()
    unsafe_paths = [
        "../x",
        "a/../../x",
        f"{outside_dir}/x",
        "link/x",
        "a\\..\\x",
        "я" * 200,
        "a/",
        "a\0",
    ]
    paths = [*unsafe_paths, "folder", "file/x", "a/..b.gz"]
    files_df = spark.createDataFrame(
        [(path, b"bytes") for path in paths], "path STRING, content BINARY"
    )

    rejected_df = export_files(files_df, root.as_uri())

    name_conflicts = [("folder", "name_taken"), ("file/x", "name_taken")]
    assert_rows(
        rejected_df, [(path, "unsafe_path") for path in unsafe_paths] + name_conflicts
    )
    assert (root / "a/..b.gz").read_bytes() == b"bytes"
    assert not list(outside_dir.iterdir())
    assert not (tmp_path / "x").exists()
