"""Tests that compare incremental crawls with full crawls of all responses up to each cutoff."""

from datetime import timedelta
from itertools import count

import pytest

from pagemill.plans.books.catalog import book_incremental_crawl, update_books
from pagemill.plans.followers.crawl import follower_incremental_crawl, update_followers
from pagemill.plans.vacancies.crawls import update_vacancies, vacancy_incremental_crawl
from pagemill.sources.folders import Folder
from pagemill.sources.warehouse import Warehouse
from tests.jobs.test_books import (
    crawled_books,
    downloaded_image_paths,
    book_image_urls,
    properties,
)
from tests.jobs.test_followers import crawled_edges
from tests.jobs.test_vacancy_pages import board_a_crawl, board_b_crawl
from tests.support import awkward as made_up
from tests.support.awkward import (
    A_SEARCH,
    B_SEARCH,
    BLOGS,
    IMG,
    SHOP,
    START,
    A,
    B,
    ResponseLogBuilder,
)
from tests.support.dataset import (
    Dataset,
    assert_matches_sql,
    assert_rows,
    collect_rows,
    write_tables,
)
from tests.support.records import book_price, latest_vacancies
from tests.support.values import image_path

DAYS = [START + timedelta(days) for days in range(4)]
INPUTS = ("searches", "tracked_users", "stored_vacancies")


def vacancies(data, table):
    for link, (name, *values) in (board_a_crawl(data) | board_b_crawl(data)).items():
        yield (link,), (name, table.get((link,), [None] * 2)[1], *values)


def books(data, table):
    for url, (title, page) in crawled_books(data).items():
        features = "\n".join(
            f"{name}={value}" for name, value in sorted(properties(page).items())
        )
        new_row = (
            title,
            book_price(page),
            downloaded_image_paths(data, title, book_image_urls(page)),
            features,
        )
        yield (url,), tuple(
            old if new is None else new
            for new, old in zip(new_row, table.get((url,), new_row))
        )


def edges(data, _):
    for edge, details in crawled_edges(data).items():
        names = {
            user.user_name for user in data.tracked_users if user.user_id == edge[0]
        }
        yield edge, (min(names - {None}, default=None), *details)


def pictures(data):
    downloads = data.current("image")
    book_pages = crawled_books(data).values()
    image_refs = [
        (url, title) for title, page in book_pages for url in book_image_urls(page)
    ]
    return {
        image_path(title, url): (url, downloads[url].seq, downloads[url].content)
        for url, title in sorted(image_refs, reverse=True)
        if url in downloads
    }


CRAWLS = {
    vacancy_incremental_crawl: (vacancies, update_vacancies, "vacancies"),
    book_incremental_crawl: (books, update_books, "book_catalog"),
    follower_incremental_crawl: (edges, update_followers, "stored_edges"),
}


def assert_matches_full_crawls(job, spark, data, cutoffs, work_dir):
    table, images, expected = {}, {}, []
    if job is vacancy_incremental_crawl:
        for link, row in latest_vacancies(data).items():
            _, name, company, _, *values, _ = vars(row).values()
            table[link,] = (name, company, *values)
    for run, cutoff in enumerate([*cutoffs, None], start=1):
        responses = [r for r in data.responses if not cutoff or r.fetched_at < cutoff]
        other_inputs = {name: map(vars, getattr(data, name)) for name in INPUTS}
        snapshot = write_tables(
            work_dir / str(run), responses=map(vars, responses), **other_inputs
        )
        for key, row in list(CRAWLS[job][0](snapshot, table)):
            if row != table.get(key):
                expected.append(
                    (run, *key, "updated" if key in table else "inserted", *row)
                )
            table[key] = row
        images |= pictures(snapshot) if job is book_incremental_crawl else {}
    warehouse = Warehouse(spark, str(work_dir / "warehouse"))
    assert_rows(job(spark, data.path, cuts=cutoffs, warehouse=warehouse.root), expected)
    assert_rows(
        warehouse["book_images"].read(),
        [(path, *image) for path, image in images.items()],
    )
    return warehouse, expected


@pytest.fixture(scope="module")
def three_days(tmp_path_factory):
    """Build synthetic data with related pages split across days, broken pagination and late rows."""
    log = ResponseLogBuilder()

    def add_response(day, kind, url, body=None, **columns):
        log.add(kind, url, body, fetched_at=DAYS[day], **columns)

    def salary_html(amount):
        return f'<div data-qa="vacancy-salary"><span>{amount} руб.</span></div>'

    card_a = made_up.card_a
    page_a = made_up.page_a
    card_b = made_up.card_b
    page_b = made_up.page_b
    add_response(0, "jobs_a_detail", f"{A}/early", salary_html(1))
    add_response(
        0, "jobs_a_list", f"{A}/second", page_a([card_a("Second page", "/early")])
    )
    add_response(
        1, "jobs_a_list", f"{A_SEARCH}x", page_a([card_a("Waits", "/late")], "/second")
    )
    add_response(2, "jobs_a_detail", f"{A}/early", salary_html(2), seq=1)
    add_response(
        2, "jobs_a_detail", f"{A}/late", salary_html(3), final_url=f"{A}/stored"
    )
    add_response(
        0, "jobs_b_list", f"{B}/older", page_b([card_b("Older card", "/1", "10 руб.")])
    )
    cards = [card_b("Newer", "/1"), card_b("Gone", "/2")]
    add_response(0, "jobs_b_list", f"{B_SEARCH}x", page_b(cards, "/older"))
    add_response(1, "jobs_b_list", f"{B_SEARCH}x", page_b([], "/older"))
    add_response(
        2,
        "jobs_b_list",
        f"{B_SEARCH}y",
        page_b([card_b("Other search", "/1", "30 руб.")]),
    )

    add_response(0, "image", f"{IMG}/b/1.png", content=b"early")
    add_response(0, "book_list", f"{SHOP}/", made_up.book_list([("Book", "/1")]))
    gallery = [f"{IMG}/a/1.png", f"{IMG}/b/1.png", f"{IMG}/2.png"]
    add_response(
        1,
        "book_detail",
        f"{SHOP}/1",
        made_up.book_page("5 ₽", gallery, [], [("Год", "2001")]),
    )
    add_response(2, "book_detail", f"{SHOP}/1", made_up.book_page("", gallery))
    add_response(2, "image", gallery[0], content=b"smaller", seq=2)
    add_response(2, "image", gallery[2], content=b"late")

    start_url = f"{BLOGS}/subscribers/1"
    add_response(
        0,
        "followers",
        f"{start_url}?lastId=7&lastSortingValue=8&mode=raw",
        made_up.followers([7, 9]),
    )
    add_response(1, "followers", start_url, made_up.followers([6, 7], 7, 8, label=None))
    add_response(2, "followers", start_url, made_up.followers([], 7, 8))
    add_response(0, "followers", f"{BLOGS}/subscriptions/1", made_up.followers([5]))
    add_response(1, "followers", f"{BLOGS}/subscriptions/1", {"rc": 403})
    return write_tables(
        tmp_path_factory.mktemp("three_days"),
        responses=log.rows,
        searches=[(1, "jobs_a", "x"), (2, "jobs_b", "x"), (3, "books", "")],
        tracked_users=[("1", "Owner")],
        stored_vacancies=[
            (1, "Stored", "Firm", f"{A}/stored", 0, 0, None, True, "s", START)
        ],
    )


@pytest.mark.parametrize("job", CRAWLS)
def test_incremental_runs_match_full_crawls_on_sample(spark, samples, tmp_path, job):
    data = Dataset(samples / "sf0.01")
    cutoffs = [START + timedelta(10), START + timedelta(20)]
    _, changes = assert_matches_full_crawls(job, spark, data, cutoffs, tmp_path)
    assert {row[0] for row in changes} == {1, 2, 3}


@pytest.mark.parametrize("job", CRAWLS)
def test_joins_pages_across_runs_and_rerun_is_idempotent(
    spark, three_days, tmp_path, configure, job
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse, changes = assert_matches_full_crawls(
        job, spark, three_days, DAYS[1:3], tmp_path
    )
    assert {"inserted", "updated"} <= {value for row in changes for value in row}
    _, update, table_name = CRAWLS[job]
    rows_before = collect_rows(warehouse[table_name].read())
    assert (
        update(
            spark, three_days.path, until=DAYS[1], warehouse=warehouse.root
        ).collect()
        == []
    )
    assert_rows(warehouse[table_name].read(), rows_before)


@pytest.mark.parametrize("job", CRAWLS)
def test_run_can_be_retried_after_final_commit_fails(
    spark, three_days, tmp_path, monkeypatch, job
):
    (_, update, table_name), original_touch, attempts = (
        CRAWLS[job],
        Folder.touch,
        count(),
    )

    def flaky_touch(folder, marker):
        is_final_commit = (
            folder.uri().endswith(table_name) and "collection" not in marker
        )
        if is_final_commit and not next(attempts):
            raise OSError("stopped for the test")
        original_touch(folder, marker)

    monkeypatch.setattr(Folder, "touch", flaky_touch)
    with pytest.raises(OSError, match="stopped"):
        update(spark, three_days.path, warehouse=str(tmp_path / "warehouse"))
    assert_matches_full_crawls(job, spark, three_days, [], tmp_path)


def test_keyword_run_does_not_overwrite_newer_data_from_another_keyword(
    spark, three_days, tmp_path
):
    def update_and_get_names(keyword):
        changes_df = update_vacancies(
            spark, three_days.path, keyword=keyword, warehouse=str(tmp_path)
        )
        return [
            row.vacancy_name
            for row in changes_df.where(f"vacancy_link = '{B}/1'").collect()
        ]

    assert [update_and_get_names("y"), update_and_get_names("x")] == [
        ["Other search"],
        [],
    ]


def test_follower_incremental_crawl_matches_sql(spark, samples):
    assert_matches_sql(follower_incremental_crawl, spark, Dataset(samples / "sf0.01"))
