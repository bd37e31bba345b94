"""Tests for incremental capture imports and the streams that consume the imported data."""

import os
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pagemill.plans.crawling.captures import capture_import, import_new_files
from pagemill.sources.capture_files import CaptureFiles, CaptureSchemaError
from pagemill.sources.folders import Folder
from pagemill.sources.tables import Table
from pagemill.sources.warehouse import Warehouse
from pagemill.streaming.collections import follow_captures, stream_capture_ingest
from pagemill.streaming.counters import stream_follower_counts
from pagemill.streaming.runner import run_stream
from pagemill.streaming.table_source import read_table_stream
from tests.jobs.test_crawling import expected_validation_results
from tests.jobs.test_news import all_news
from tests.jobs.test_streams import write_input_parts
from tests.support import listings, streams
from tests.support.awkward import A, ResponseLogBuilder
from tests.support.dataset import assert_rows, write_tables
from tests.support.plans import scanned_folders
from tests.support.records import accepted_pages, peers

FRONT_PAGE_KINDS = ("news_a_front", "news_b_front", "news_c_front")


def collections(data):
    def count_links(*kinds):
        return Counter(item.link for item in listings.valid_items(data.good(*kinds)))

    card_counts = count_links("book_list")
    headline_counts = count_links(*FRONT_PAGE_KINDS)
    edges = [
        (f"{user_id}/{subs_type}/{peer_id}", label)
        for (user_id, subs_type), page in accepted_pages(data)
        for _, peer_id, label, *_ in peers(page)
    ]
    edge_counts = Counter(key for key, _ in edges)
    return [
        *(("vacancies", *v[:2], v[3], None, v[-1]) for v in streams.vacancies(data)),
        *(
            ("books", *b[:2], b[-1], None, card_counts[b[0]])
            for b in streams.cards_with_details(data)
        ),
        *(("news", *n[:2], None, n[4], headline_counts[n[0]]) for n in all_news(data)),
        *(
            ("edges", key, label, None, None, edge_counts[key])
            for key, label in dict(edges).items()
        ),
    ]


def test_import_skips_unchanged_files(spark, awkward, tmp_path):
    input_dir = tmp_path / "in box"
    root = str(tmp_path / "warehouse")
    write_input_parts(awkward, ["responses"], input_dir, [0, 1], of=3)
    first, second = (input_dir / f"responses.parquet/{n}.parquet" for n in range(2))
    shutil.copy(first, second)
    os.utime(first, (0, 0))
    capture_import(spark, str(input_dir), files_per_import=1, warehouse=root)
    assert len(list(tmp_path.glob("warehouse/responses/part=*"))) == 1

    # Deliberately corrupt the file, including its footer, but preserve its size and mtime.
    stat = first.stat()
    first.write_bytes(b"\xff" * stat.st_size)
    os.utime(first, ns=(stat.st_atime_ns, stat.st_mtime_ns))
    write_input_parts(awkward, ["responses"], input_dir, [1, 2], of=3)

    assert_rows(
        capture_import(spark, str(input_dir), warehouse=root),
        expected_validation_results(awkward),
    )


def test_import_handles_mtime_ties_empty_files_and_duplicates(spark, awkward, tmp_path):
    log = awkward.table("responses")
    input_dir = tmp_path / "in box"
    root = str(tmp_path / "warehouse")
    input_dir.mkdir()
    boundary_rows = log.sort_by("seq").take([0, len(log) - 1, 0])
    for name, rows, mtime in [
        ("d", boundary_rows, 1),
        ("a", log[:0], 2),
        ("b", log, 2),
        ("c", boundary_rows, 2),
    ]:
        pq.write_table(rows, input_dir / f"{name}.parquet")
        os.utime(input_dir / f"{name}.parquet", (mtime, mtime))
    imported_df = capture_import(
        spark, "", files=[str(input_dir)], files_per_import=1, warehouse=root
    )
    assert_rows(imported_df, expected_validation_results(awkward))
    assert len(list(tmp_path.glob("warehouse/responses/part=*"))) == 2
    assert len(list(tmp_path.glob("warehouse/imported_files/part=*"))) == 4

    null_kind_rows = boundary_rows.set_column(
        boundary_rows.schema.get_field_index("kind"), "kind", pa.nulls(3, "str")
    )
    pq.write_table(null_kind_rows, input_dir / "e.parquet")
    with pytest.raises(CaptureSchemaError, match="Every response needs"):
        capture_import(spark, "", files=[str(input_dir)], warehouse=root)


def test_import_scans_new_files_three_times_and_response_log_once(
    spark, awkward, tmp_path
):
    log = awkward.table("responses").sort_by("seq")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, rows in {"early": log[:100], "late": log[100:]}.items():
        pq.write_table(rows, input_dir / f"{name}.parquet")
    with scanned_folders(spark) as folders:
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        assert list(
            import_new_files(CaptureFiles(spark, [str(input_dir)]), warehouse, 1)
        ) == [1, 1]
    assert folders.count(str(input_dir)) == 2 * 3
    assert sum("warehouse/responses" in folder for folder in folders) == 1
    assert not any("imported_files" in folder for folder in folders)


@pytest.mark.parametrize("column", ["final_url", "status", "body", "content"])
def test_import_fails_when_one_file_is_missing_a_column(
    spark, awkward, tmp_path, column
):
    log = awkward.table("responses")
    input_dir = tmp_path / "inbox"
    root = str(tmp_path / "warehouse")
    input_dir.mkdir()
    pq.write_table(log[:100], input_dir / "early.parquet")
    pq.write_table(log[100:].drop_columns(column), input_dir / "late.parquet")
    with pytest.raises(
        CaptureSchemaError, match=f"late.parquet lacks the column {column}"
    ):
        capture_import(spark, "", files=[str(input_dir)], warehouse=root)
    assert not Warehouse(spark, root)["captures"].exists()

    pq.write_table(log[100:], input_dir / "late.parquet")
    assert_rows(
        capture_import(spark, "", files=[str(input_dir)], warehouse=root),
        expected_validation_results(awkward),
    )


def test_stream_reads_each_committed_append_exactly_once(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    consumed_rows = []
    table = Table(
        spark, str(tmp_path / "a log"), "id BIGINT, sort STRING", partition_by=["sort"]
    )

    def make_batch(start):
        partition_expr = (
            "CASE id % 10 WHEN 0 THEN 'a/b' WHEN 1 THEN 'other' END AS sort"
        )
        return spark.range(start, start + 3).selectExpr("id", partition_expr)

    def process_available():
        stream_df = read_table_stream(table, "id BIGINT, sort STRING", sort=["a/b"])
        run_stream(
            stream_df,
            warehouse,
            "numbers",
            lambda batch_df, _: consumed_rows.extend(batch_df.collect()),
            None,
        )

    table.append(make_batch(0))
    table.replace(make_batch(10))
    process_available()
    table.append(make_batch(20))
    make_batch(90).write.partitionBy("sort").parquet(
        f"{table.path}/part=00000004-added-0"
    )
    table.compact()
    table.append(make_batch(30))
    process_available()
    assert sorted(consumed_rows) == [(10, "a/b"), (20, "a/b"), (30, "a/b")]


def test_import_and_stream_recover_from_failed_commits(
    spark, awkward, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    root = str(tmp_path / "warehouse")
    original_touch = Folder.touch
    tables_to_fail = ["captured_news", "responses"]

    def flaky_touch(folder, marker):
        if tables_to_fail and folder.uri().endswith(tables_to_fail[0]):
            raise OSError(f"stopped before {tables_to_fail.pop(0)} for the test")
        original_touch(folder, marker)

    monkeypatch.setattr(Folder, "touch", flaky_touch)
    write_input_parts(awkward, ["responses"], input_dir, [0], of=3)
    with pytest.raises(StreamingQueryException, match="captured_news"):
        stream_capture_ingest(spark, str(input_dir), warehouse=root)
    write_input_parts(awkward, ["responses"], input_dir, [1, 2], of=3)
    with pytest.raises(OSError, match="responses"):
        capture_import(spark, str(input_dir), warehouse=root)
    capture_import(spark, str(input_dir), warehouse=root)

    assert_rows(follow_captures(spark, root), collections(awkward))
    pages = awkward.good("jobs_a_list", "jobs_b_list", "book_list", *FRONT_PAGE_KINDS)
    items = [item for page in pages for item in listings.listed(page)]
    rejected_df = (
        Warehouse(spark, root)["rejected_items/collections"].read().select("seq", "pos")
    )
    assert_rows(
        rejected_df, [(i.page.seq, i.pos) for i in items if not (i.title and i.link)]
    )


def test_running_stream_picks_up_later_imports(spark, data, tmp_path):
    write_input_parts(data, ["responses"], tmp_path, [0, 1], of=2)
    assert_rows(
        stream_capture_ingest(spark, str(tmp_path), files_per_batch=1),
        collections(data),
    )


def test_batch_without_matching_pages_writes_nothing(spark, tmp_path):
    log = ResponseLogBuilder()
    log.add("wall", f"{A}/wall", "a page that no collection takes")
    data = write_tables(tmp_path, responses=log.rows)
    root = tmp_path / "warehouse"
    assert_rows(stream_capture_ingest(spark, data.path, warehouse=str(root)), [])
    assert not list(root.glob("captured_*"))


def test_stateful_stream_reads_warehouse_incrementally(spark, awkward, tmp_path):
    root = str(tmp_path / "warehouse")
    for part in range(2):
        write_input_parts(awkward, ["responses"], tmp_path, [part], of=2)
        capture_import(spark, str(tmp_path), warehouse=root)
        counts_df = stream_follower_counts(spark, root, warehouse=root)
    assert_rows(counts_df, streams.follower_counts(awkward))
