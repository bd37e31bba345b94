"""Test that the image store deduplicates content and never shuffles it. All images are synthetic."""

from hashlib import sha256
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs

from pagemill.plans.books.catalog import book_catalog_crawl, book_image_store
from pagemill.plans.books.cleanup import image_store_cleanup
from pagemill.plans.books.images import content_summary_columns
from pagemill.scratch import materialize
from pagemill.sources.files import _ParquetContentReader
from pagemill.sources.image_store import ImageStore
from pagemill.sources.warehouse import Warehouse
from tests.jobs.test_books import read_files_under
from tests.support.awkward import SHOP, START, ResponseLogBuilder, book_list, book_page
from tests.support.dataset import assert_rows, write_tables
from tests.support.plans import collect_shuffle_stats


@pytest.fixture
def store(spark, tmp_path):
    return ImageStore(spark, str(tmp_path / "my pictures"))


def put(spark, store, files):
    files_df = spark.createDataFrame(
        files, "path STRING, image_url STRING, seq LONG, content BINARY"
    )
    responses_df = files_df.select("seq", "content").distinct()
    metadata_df = materialize(
        files_df.select("path", "image_url", "seq", *content_summary_columns())
    )
    return store.put(metadata_df, responses_df)


def stored_contents(store):
    return sorted(bytes(row.content) for row in store._contents.read().collect())


def test_content_is_deduplicated_and_read_without_shuffle(
    spark, store, either_path, configure
):
    configure("parquet.block.size", "20000")
    images = [b"", b"placeholder", *(Random(n).randbytes(300) for n in range(900))]
    seqs = [*range(len(images)), *[1] * 450]
    files = [(f"full/{n}", f"u/{seq}", seq, images[seq]) for n, seq in enumerate(seqs)]
    put(spark, store, files[:800])
    put(spark, store, files[400:])

    assert stored_contents(store) == sorted(images)
    parquet_files = (
        file.replace("%20", " ")[5:] for file in store._contents.read().inputFiles()
    )
    assert max(pq.ParquetFile(file).num_row_groups for file in parquet_files) > 1
    result_df = store.read()
    assert not any(
        "content" in columns for columns, _ in collect_shuffle_stats(result_df)
    )
    assert_rows(result_df, files)


def test_put_does_not_reread_stored_content(spark, store):
    files_df = put(spark, store, [("old title", "u", 1, b"cover")])
    unreadable_df = spark.range(2).selectExpr(
        "id AS seq", "binary(raise_error('read')) AS content"
    )
    store.put(files_df.replace("old title", "new title"), unreadable_df)
    assert_rows(
        store.read(),
        [(f"{version} title", "u", 1, b"cover") for version in ("old", "new")],
    )


def test_export_uses_single_map_in_arrow(spark, store, either_path, tmp_path, capsys):
    images = {f"full/{n}": Random(n % 40).randbytes(n % 40) for n in range(90)}
    files = [(path, "u", len(content), content) for path, content in images.items()]
    stored_df = put(spark, store, [*files, ("full/..", "u", 0, b"")])
    rejected_df = store.export(stored_df, str(tmp_path / "images"))
    rejected_df.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert_rows(
        rejected_df.select("path", "image_url", "reason"),
        [("full/..", "u", "unsafe_path")],
    )
    assert read_files_under(tmp_path / "images") == images


def test_content_reader_does_not_load_entire_row_group(tmp_path):
    images = [Random(n).randbytes(20_000) for n in range(2000)]
    pq.write_table(
        pa.table({"content": images}), tmp_path / "part", write_batch_size=16
    )
    reader = _ParquetContentReader(fs.LocalFileSystem(), str(tmp_path))
    baseline_bytes = pa.total_allocated_bytes()
    for row_index in (0, 15, 16, 16, 700, 1999, 3):
        assert reader.content("part", row_index) == images[row_index]
        assert pa.total_allocated_bytes() - baseline_bytes < sum(map(len, images)) / 4


def test_empty_store_returns_no_rows(store):
    assert not store.exists()
    assert store.read().collect() == []


def make_shop_dataset(folder, *images):
    """Write a shop dataset with one book whose gallery has the given (seq, url, content) images."""
    log = ResponseLogBuilder()
    log.add("book_list", f"{SHOP}/", book_list([("Book", "/1")]))
    log.add(
        "book_detail", f"{SHOP}/1", book_page(gallery=[url for _, url, _ in images])
    )
    for seq, url, content in images:
        log.add("image", url, content=content, seq=seq)
    return write_tables(
        folder, responses=log.rows, searches=[(1, "books", "", 1, False)]
    ).path


SMALLER = (1, "https://a.example/c.jpg", b"a")
LARGER = (2, "https://b.example/c.jpg", b"b")
RECAPTURED = (3, LARGER[1], b"b again")


@pytest.mark.parametrize(
    "first, second, winner",
    [
        ([LARGER], [SMALLER, LARGER], SMALLER),
        ([SMALLER], [LARGER], LARGER),
        ([RECAPTURED], [LARGER], RECAPTURED),
    ],
)
def test_table_files_and_result_are_consistent_after_two_runs(
    spark, tmp_path, first, second, winner
):
    root, (seq, url, content) = str(tmp_path / "warehouse"), winner
    book_catalog_crawl(
        spark, make_shop_dataset(tmp_path / "first", *first), warehouse=root
    )
    result_df = book_image_store(
        spark, make_shop_dataset(tmp_path / "second", *second), warehouse=root
    )

    path = "full/book/c.jpg"
    assert_rows(result_df, [(path, url, len(content), sha256(content).hexdigest())])
    assert_rows(
        Warehouse(spark, root)["book_images"].read(), [(path, url, seq, content)]
    )
    assert read_files_under(tmp_path / "warehouse/images") == {path: content}


def test_cleanup_deletes_unreferenced_content(spark, tmp_path, either_path):
    log = ResponseLogBuilder()
    root = str(tmp_path / "warehouse")
    for name in ("shared", "dropped", "added"):
        log.add("image", f"https://i.example/{name}", content=name.encode())
    items = [
        (
            seq,
            "book",
            title,
            1,
            [f"https://i.example/{name}" for name in names],
            None,
            START,
        )
        for seq, title, names in (
            (1, "Old", ["shared", "dropped"]),
            (2, "New", ["shared", "added"]),
        )
    ]
    for count in (1, 2):
        dataset = write_tables(
            tmp_path / str(count), responses=log.rows, book_items=items[:count]
        )
        image_store_cleanup(spark, dataset.path, warehouse=root)

    store = Warehouse(spark, root)["item_images"]
    expected = [("full/new/added", b"added"), ("full/new/shared", b"shared")]
    assert_rows(store.read().select("path", "content"), expected)
    assert stored_contents(store) == [b"added", b"shared"]
