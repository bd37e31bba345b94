"""Tests for the book catalog, image and item jobs."""

import json
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from pagemill.operators.stages import Stage
from pagemill.plans.books import catalog, cleanup, images, items, reports
from pagemill.plans.books.image_folder import import_image_folder
from pagemill.sources.warehouse import Warehouse
from tests.support import listings
from tests.support.dataset import assert_matches_sql, assert_rows, collect_rows
from tests.support.dom import attr_equals, attr_contains, tag
from tests.support.records import book_price
from tests.support.values import image_path, is_in_domain


def properties(page):
    values_by_name = {}
    for row in page.dom.every(attr_equals("div", "class", "product-prop")):
        name = row.child(attr_contains("div", "class", "__title")).text()
        cell = row.child(attr_contains("div", "class", "__value"))
        value = (
            cell.own_text()
            or cell.child(tag("a")).own_text()
            or cell.child(tag("a")).child(tag("span")).text()
            or cell.child(tag("div")).child(tag("span")).text()
        )
        if name and value:
            values_by_name[name] = value
    return values_by_name


def book_image_urls(page):
    gallery, cover = (
        [
            img.attrs["data-src"]
            for img in page.dom.every(
                attr_contains("img", "data-src"), child_of=container
            )
        ]
        for container in (
            attr_equals("div", "class", "product-media__icon"),
            attr_contains("div", "class", "product__image"),
        )
    )
    return gallery or cover


def crawled_books(data):
    details = data.current("book_detail")
    return {
        details[card.link].address: (card.title, details[card.link])
        for card in listings.valid_items(listings.crawled_pages(data, "books"))
        if is_in_domain(card.link, "books.example") and card.link in details
    }


def downloaded_image_paths(data, title, urls):
    downloaded_urls = [url for url in urls if url in data.current("image")]
    return (
        "\n".join(sorted({image_path(title, url) for url in downloaded_urls}))
        if urls
        else None
    )


def read_files_under(root):
    return {
        str(file.relative_to(root)): file.read_bytes()
        for file in root.rglob("*")
        if file.is_file()
    }


@pytest.mark.parametrize(
    "job",
    [
        items.upsert_book_items,
        reports.book_price_changes,
        reports.book_feature_facets,
        images.duplicate_images,
        images.pending_image_requests,
    ],
)
def test_matches_sql(spark, data, job):
    assert_matches_sql(job, spark, data)


def test_catalog_crawl(spark, data):
    expected = [
        (
            url,
            title,
            book_price(page),
            downloaded_image_paths(data, title, book_image_urls(page)),
            "\n".join(
                f"{name}={value}" for name, value in sorted(properties(page).items())
            ),
        )
        for url, (title, page) in crawled_books(data).items()
    ]
    assert_rows(catalog.book_catalog_crawl(spark, data.path), expected)


def test_catalog_crawl_is_idempotent_and_preserves_types(spark, awkward, tmp_path):
    tables = []
    for _ in range(2):
        catalog.book_catalog_crawl(
            spark, awkward.path, keyword="", warehouse=str(tmp_path)
        )
        tables.append(Warehouse(spark, str(tmp_path))["book_catalog"].read())
    assert_rows(tables[1], collect_rows(tables[0]))
    book = tables[1].where("title = 'Мир книг'").first()
    assert book.img_info == ["full/mir-knig/1.png", "full/mir-knig/stub.png"]
    assert book.features_books["Жанр"] == "Поэзия"


def test_book_features(spark, data):
    pages = data.current("book_detail")
    expected = [
        (url, *pair) for url, page in pages.items() for pair in properties(page).items()
    ]
    assert_rows(catalog.book_features(spark, data.path), expected)


def test_image_path_collision_keeps_smallest_url(spark, data):
    images_by_url = data.current("image")
    url_path_pairs = [
        (url, image_path(title, url))
        for title, page in crawled_books(data).values()
        for url in book_image_urls(page)
        if url in images_by_url
    ]
    expected = [
        (
            path,
            url,
            len(images_by_url[url].content),
            sha256(images_by_url[url].content).hexdigest(),
        )
        for path, url in {
            path: url for url, path in sorted(url_path_pairs, reverse=True)
        }.items()
    ]
    assert_rows(catalog.book_image_store(spark, data.path), expected)


def test_image_export_completes_partial_output(spark, awkward, tmp_path):
    root = tmp_path / "pictures"
    warehouse = str(tmp_path / "warehouse")
    (root / "full/mir-knig").mkdir(parents=True)
    (root / "full/mir-knig/stub.png").write_bytes(b"st")

    catalog.book_image_store(
        spark, awkward.path, image_root=str(root), warehouse=warehouse
    )

    assert read_files_under(root) == {
        "full/mir-knig/1.png": b"\x00\xff",
        "full/mir-knig/stub.png": b"stub",
        "full/iozh-i-shchuka/stub.png": b"stub",
        "full/empty.png": b"",
    }
    rejected_exports = Warehouse(spark, warehouse)["rejected_exports"].read()
    assert_rows(
        rejected_exports.selectExpr(
            "path", "substring_index(image_url, '/', -1)", "reason"
        ),
        [
            ("full/iozh-i-shchuka/..", "..", "unsafe_path"),
            ("full//", "", "unsafe_path"),
        ],
    )


def test_cleanup_removes_only_unreferenced_images(spark, data, tmp_path):
    images_by_url = data.current("image")
    urls_by_path = defaultdict(set)
    paths_by_book = {}
    for item in sorted(data.book_items, key=lambda item: item.item_seq):
        if item.url and (urls := set(item.img_urls or []) - {None}):
            paths = {
                url: image_path(item.title or "", url)
                for url in urls & images_by_url.keys()
            }
            paths_by_book[item.url] = set(paths.values())
            for url, path in paths.items():
                urls_by_path[path].add(url)
    ref_counts = Counter(path for paths in paths_by_book.values() for path in paths)
    files = [
        (path, min(urls), images_by_url[min(urls)].content)
        for path, urls in urls_by_path.items()
    ]
    store = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        report = cleanup.image_store_cleanup(spark, data.path, warehouse=store.root)
        assert_rows(
            report,
            [(p, url, len(c), ref_counts[p], not ref_counts[p]) for p, url, c in files],
        )
        assert_rows(
            store["item_images"].read().drop("seq"),
            [f for f in files if ref_counts[f[0]]],
        )
    removed = store["removed_images"].read().select("path")
    assert_rows(removed, [(path,) for path in urls_by_path if not ref_counts[path]])


def test_import_image_folder(spark, tmp_path):
    folder = tmp_path / "downloads"
    folder.mkdir()
    contents = {"a b.png": b"same", "_b.png": b"same", "empty.png": b""}
    for name, content in {**contents, "../outside": b"private"}.items():
        (folder / name).write_bytes(content)
    invalid_paths = ["gone.png", "../outside", None]
    manifest = (
        json.dumps({"path": path, "url": f"u/{path}"})
        for path in [*contents, *invalid_paths]
    )
    (folder / "manifest.jsonl").write_text("\n".join(manifest))

    imported = import_image_folder(
        spark, str(folder), warehouse=str(tmp_path / "warehouse")
    )

    expected = [
        (f"u/{name}", True, len(c), sha256(c).hexdigest())
        for name, c in contents.items()
    ]
    assert_rows(
        imported,
        expected + [(f"u/{path}", False, None, None) for path in invalid_paths],
    )
    store = Warehouse(spark, str(tmp_path / "warehouse"))
    assert store["rejected_files/downloads"].read().count() == 3


def test_image_paths(spark, data):
    pairs = {
        (item.title or "", url)
        for item in data.book_items
        for url in item.img_urls or []
    }
    expected = [
        (title, url, image_path(title, url)) for title, url in pairs if url is not None
    ]
    assert_rows(images.image_paths(spark, data.path), expected)


def test_images_are_attached_before_storage(spark, data):
    expected = set()
    for item in filter(lambda item: item.url, data.book_items):
        urls = set(item.img_urls or []) - {None}
        num_downloaded = len(urls & data.current("image").keys())
        paths = downloaded_image_paths(data, item.title, urls)
        expected.add(
            (
                item.item_seq,
                item.url,
                len(urls),
                num_downloaded,
                paths,
                not urls and item.img_urls is not None,
            )
        )
    assert_rows(items.book_item_stages(spark, data.path), expected)


def test_custom_stages_run_in_priority_order(spark, awkward, tmp_path):
    def set_price(amount):
        return lambda df: df.withColumn("price", lit(amount))

    stages = [
        Stage(400, set_price(3)),
        Stage(200, set_price(2)),
        Stage(100, set_price(1)),
    ]
    items.book_item_stages(spark, awkward.path, stages=stages, warehouse=str(tmp_path))

    store = Warehouse(spark, str(tmp_path))
    assert_rows(store["books"].read().select("price").distinct(), [(2,)])
    expected_rejects = {(item.item_seq,) for item in awkward.book_items if not item.url}
    assert_rows(
        store["rejected_book_items"].read().select("item_seq"), expected_rejects
    )


def test_upsert_is_idempotent_and_independent_of_batching(spark, awkward, tmp_path):
    expected = collect_rows(items.upsert_book_items(spark, awkward.path, batches=1))
    for num_batches in (4, 3):
        merged = items.upsert_book_items(
            spark, awkward.path, batches=num_batches, warehouse=str(tmp_path)
        )
        assert_rows(merged, expected)
