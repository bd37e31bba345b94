"""Tests that streaming jobs match batch results regardless of arrival order or interruptions."""

import random
from contextlib import suppress
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pagemill.plans.books.items import upsert_book_items
from pagemill.sources.folders import Folder
from pagemill.sources.tables import Table
from pagemill.sources.warehouse import Warehouse
from pagemill.streaming import catalogues, counters, requests
from tests.support import streams
from tests.support.awkward import START, A, ResponseLogBuilder
from tests.support.dataset import assert_rows, collect_rows, write_tables
from tests.support.plans import scanned_folders

MAX_WRITES_PER_BATCH = 2
STREAMS = {
    catalogues.stream_vacancy_upsert: (["responses"], streams.vacancies),
    catalogues.stream_listing_detail_join: (["responses"], streams.cards_with_details),
    catalogues.stream_book_upsert: (["book_items"], streams.books),
    counters.stream_follower_counts: (["responses"], streams.follower_counts),
    counters.stream_failure_windows: (["responses"], streams.failure_hours),
    requests.stream_new_requests: (["found_links"], streams.queued_requests),
    requests.stream_unanswered_requests: (
        ["found_links", "responses"],
        streams.unanswered,
    ),
}


def write_input_parts(data, tables, input_dir, parts, of):
    """Shuffle each table, split it into ``of`` parts and write ``parts`` to its source folder."""
    for name in tables:
        table = data.table(name)
        folder = input_dir / f"{name}.parquet"
        shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
        folder.mkdir(parents=True, exist_ok=True)
        for part in parts:
            indices = shuffled_indices[part::of]
            pq.write_table(
                table.take(indices) if indices else table[:0],
                folder / f"{part}.parquet",
            )


@pytest.mark.parametrize("job", STREAMS)
def test_exactly_once_when_interrupted_between_writes(
    spark, data, tmp_path, monkeypatch, job
):
    tables, expected = STREAMS[job]
    input_dir = tmp_path / "inbox"
    original_touch = Folder.touch
    interruptions = []

    def touch_then_fail_in_second_batch(folder, marker):
        original_touch(folder, marker)
        if marker.endswith(".1"):
            interruptions.append(marker)
            raise OSError("stopped for the test")

    def run():
        return job(
            spark,
            str(input_dir),
            files_per_batch=1,
            warehouse=str(tmp_path / "warehouse"),
        )

    monkeypatch.setattr(Folder, "touch", touch_then_fail_in_second_batch)
    write_input_parts(data, tables, input_dir, [0, 1], of=3)
    for _ in range(MAX_WRITES_PER_BATCH):
        with suppress(StreamingQueryException):
            run()
    write_input_parts(data, tables, input_dir, [2], of=3)

    assert_rows(run(), expected(data))
    assert interruptions or not data.responses


def test_counts_all_attempts_within_one_hour_window(spark, tmp_path):
    log = ResponseLogBuilder()
    hour = timedelta(hours=1)
    epsilon = timedelta(microseconds=1)
    for status, delay in [
        (200, -epsilon),
        (None, 0 * hour),
        (503, hour),
        (200, hour + epsilon),
    ]:
        log.add(
            "book_list", f"{A}/failing", "cached page", status, fetched_at=START + delay
        )
    log.add("book_list", f"{A}/just-in-time", "page", fetched_at=START + hour)
    links = [(1, A, "/failing", None, START), (2, A, "/just-in-time", None, START)] * 2
    data = write_tables(tmp_path, responses=log.rows, found_links=links)
    unanswered = requests.stream_unanswered_requests(spark, data.path)
    assert_rows(unanswered, [(1, f"{A}/failing", START, 2)])


def test_late_event_reprocesses_only_affected_windows(spark):
    schema = "url STRING, at BIGINT, link_id BIGINT, tried BIGINT, good BIGINT"
    log = spark.createDataFrame(
        [(u, ts, ts, 0, 0) for u in "ab" for ts in range(1000)], schema
    )
    new_events = spark.createDataFrame(
        [("a", 25, None, 1, 1), ("a", 995, 995, 0, 0)], schema
    )
    affected = requests.get_affected_events(new_events, log, wait=10).select(
        "url", "at"
    )
    assert_rows(affected, [("a", ts) for ts in (*range(10, 30), *range(990, 1000))])


def test_drops_events_with_null_timestamp_or_url_and_counts_repeated_attempts(
    spark, tmp_path, either_path
):
    log = ResponseLogBuilder()
    input_dir = tmp_path / "inbox"
    for url, ts in [
        (f"{A}/x", START),
        (f"{A}/x", START),
        (f"{A}/x", None),
        (None, START),
    ]:
        log.add("book_list", url, None, 503, fetched_at=ts)
    links = [
        (1, A, "/x", None, START),
        (2, A, "/x", None, None),
        (3, A, None, None, START),
    ] * 2
    data = write_tables(tmp_path, responses=log.rows, found_links=links)
    write_input_parts(data, ["found_links", "responses"], input_dir, [0, 1], of=2)
    unanswered = requests.stream_unanswered_requests(
        spark, str(input_dir), files_per_batch=1
    )
    assert_rows(unanswered, [(1, f"{A}/x", START, 2)])


def test_first_batch_scans_event_log_once_and_skips_join(spark, awkward):
    with scanned_folders(spark) as folders:
        requests.stream_unanswered_requests(spark, awkward.path)
    (warehouse_folder,) = (
        folder for folder in folders if not folder.startswith(awkward.path)
    )
    assert "request_events" in warehouse_folder


def test_read_before_returns_rows_from_earlier_batches(spark, tmp_path):
    log = Table(spark, str(tmp_path), "id BIGINT")
    for batch_id in range(3):
        log.append(spark.range(batch_id, batch_id + 1), f"batch.{batch_id}")
        log.compact()
    for batch_id in range(4):
        assert_rows(
            log.read_before(f"batch.{batch_id}"), [(n,) for n in range(batch_id)]
        )


def test_streams_from_single_file(spark, awkward):
    windows = counters.stream_failure_windows(spark, awkward.path)
    assert_rows(windows, streams.failure_hours(awkward))


def test_streamed_and_batch_book_tables_are_equal(spark, awkward, tmp_path):
    write_input_parts(awkward, ["book_items"], tmp_path, range(2), of=2)
    streamed, batch = (
        Warehouse(spark, str(tmp_path / name)) for name in ("streamed", "batch")
    )
    catalogues.stream_book_upsert(
        spark, str(tmp_path), files_per_batch=1, warehouse=streamed.root
    )
    upsert_book_items(spark, awkward.path, warehouse=batch.root)
    for table in ("books", "rejected_book_items"):
        assert_rows(streamed[table].read(), collect_rows(batch[table].read()))
