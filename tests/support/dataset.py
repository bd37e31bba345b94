"""Test datasets loaded as Python lists, and assertions for comparing job output to expected rows."""

import inspect
from collections import defaultdict
from datetime import UTC, datetime
from functools import cache, cached_property
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.dom import parse_html
from tests.support.values import resolve

TEXT = pa.string()
LONG = pa.int64()
FLAG = pa.bool_()
TIME = pa.timestamp("us", "UTC")
COLUMNS = {
    "responses": dict(
        seq=LONG,
        url=TEXT,
        final_url=TEXT,
        kind=TEXT,
        status=pa.int32(),
        fetched_at=TIME,
        body=TEXT,
        content=pa.binary(),
    ),
    "found_links": dict(
        link_id=LONG, page_url=TEXT, href=TEXT, dont_filter=FLAG, found_at=TIME
    ),
    "pages": dict(page_id=LONG, url=TEXT, html=TEXT),
    "searches": dict(
        search_id=LONG, site=TEXT, keyword=TEXT, page_count=pa.int32(), only_new=FLAG
    ),
    "cities": dict(city=TEXT),
    "code_accounts": dict(username=TEXT),
    "tracked_users": dict(user_id=TEXT, user_name=TEXT),
    "stored_vacancies": dict(
        record_id=LONG,
        vacancy_name=TEXT,
        company_name=TEXT,
        vacancy_link=TEXT,
        salary_min=LONG,
        salary_max=LONG,
        salary_currency=TEXT,
        by_agreement=FLAG,
        site=TEXT,
        stored_at=TIME,
    ),
    "vacancy_archives": dict(file_name=TEXT, body=TEXT),
    "stored_edges": dict(
        record_id=LONG,
        user_id=TEXT,
        user_name=TEXT,
        subs_type=TEXT,
        peer=pa.struct(dict(id=LONG, name=TEXT, url=TEXT, image_url=TEXT)),
        stored_at=TIME,
    ),
    "book_items": dict(
        item_seq=LONG,
        url=TEXT,
        title=TEXT,
        price=LONG,
        img_urls=pa.list_(TEXT),
        features_books=pa.map_(TEXT, TEXT),
        scraped_at=TIME,
    ),
    "scraped_fields": dict(
        field_id=LONG,
        item_id=LONG,
        entity=TEXT,
        field_name=TEXT,
        fragments=pa.list_(TEXT),
    ),
}
JSON_KINDS = {"followers", "repos", "geocode", "weather"}
HTML_KINDS = set(
    "jobs_a_list jobs_a_detail jobs_b_list book_list book_detail news_a_front news_a_article "
    "news_b_front news_b_article news_c_front wall".split()
)


def to_arrow_table(table_name, rows) -> pa.Table:
    """Build an input table from rows given as full tuples or as dicts with a subset of columns."""
    records = [
        row if isinstance(row, dict) else dict(zip(COLUMNS[table_name], row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(COLUMNS[table_name]))


def write_tables(folder: Path, **tables) -> "Dataset":
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return Dataset(folder)


def only(responses, folder: Path) -> "Dataset":
    """Write a dataset that contains only the given responses."""
    return write_tables(folder, responses=map(vars, responses))


class Response(SimpleNamespace):
    @property
    def address(self):
        return self.url if self.final_url is None else self.final_url

    @property
    def payload(self):
        if self.kind == "image":
            return self.content
        return None if self.body is None else self.body.encode()

    @property
    def has_good_status(self):
        return self.status in (range(200, 400) if self.kind in HTML_KINDS else [200])

    @property
    def is_good(self):
        return self.has_good_status and self.payload is not None

    @cached_property
    def dom(self):
        return parse_html(self.body)

    def link(self, node):
        return resolve(node.attrs.get("href"), self.address)


class Dataset:
    """Input tables as lists of rows (e.g. ``dataset.searches``), loaded from ``dataset.path``."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        for name in COLUMNS:
            row_type = Response if name == "responses" else SimpleNamespace
            setattr(
                self, name, [row_type(**row) for row in self.table(name).to_pylist()]
            )
        self.responses.sort(key=lambda response: response.seq)
        self.current = cache(self._current)

    def table(self, name) -> pa.Table:
        return pq.read_table(f"{self.path}/{name}.parquet")

    def good(self, *kinds):
        """Return the successful responses of the given kinds, oldest first."""
        return [r for r in self.responses if r.kind in kinds and r.is_good]

    def _current(self, kind):
        return {response.url: response for response in self.good(kind)}

    def sql(self, query) -> pa.Table:
        with duckdb.connect() as connection:
            for name in COLUMNS:
                connection.register(name, self.table(name))
            return connection.sql(query).to_arrow_table()


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def collect_rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, with timestamps converted to UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_rows(result, expected):
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""

    def sort_key(row):
        return [f"{v:.6g}" if isinstance(v, float) else str(v) for v in row]

    actual = sorted(collect_rows(result), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
    assert len(actual) == len(expected)


def assert_matches_sql(job, spark, dataset: Dataset):
    """Assert that a job's output matches the ``<job name>.sql`` query next to its module."""
    query = (
        Path(inspect.getfile(job))
        .with_name(f"{job.__name__}.sql")
        .read_text(encoding="utf-8")
    )
    result = job(spark, dataset.path)
    expected = dataset.sql(query)
    assert result.columns == expected.column_names
    assert_rows(result, collect_rows(expected))
