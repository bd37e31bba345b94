"""Tests for physical plan properties that affect performance on large inputs."""

import re
from datetime import datetime
from functools import partial

import pytest

from pagemill.plans.apis import weather
from pagemill.plans.books import catalog, images
from pagemill.plans.cleaning import scraped_fields
from pagemill.plans.crawling import captures, extraction, links
from pagemill.plans.followers import crawl, reports
from pagemill.plans.posts import walls
from pagemill.plans.vacancies import cards, collection, crawls


@pytest.fixture
def plan_of(spark, awkward, capsys, monkeypatch):
    """Return a function that captures the plan of every DataFrame a job writes or returns."""
    write_property = type(spark.range(0)).write

    def explain_and_get_writer(df):
        df.explain("formatted")
        return write_property.fget(df)

    def explain(job):
        monkeypatch.setattr(
            type(spark.range(0)), "write", property(explain_and_get_writer)
        )
        job(spark, awkward.path).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job, condition",
    [
        (collection.vacancy_search_min_salary, "GreaterThanOrEqual(salary_min,0)"),
        (collection.vacancy_search_by_agreement, "EqualTo(by_agreement,true)"),
        (reports.follower_report_edges, "EqualTo(user_name,"),
        (cards.well_paid_vacancies_from_pages, "In(kind, [jobs_a_list,jobs_b_list])"),
        (weather.weather_daily_summary, "EqualTo(kind,weather)"),
    ],
)
def test_filters_are_pushed_down_to_single_scan(plan_of, job, condition):
    (pushed_filters,) = re.findall("PushedFilters: .*", plan_of(job))
    assert condition in pushed_filters


@pytest.mark.parametrize(
    "job, column",
    [
        (cards.well_paid_vacancies_from_pages, "content"),
        (captures.first_success, "body"),
        (images.duplicate_images, "body"),
    ],
)
def test_large_unused_columns_are_pruned(plan_of, job, column):
    assert not re.search(f"ReadSchema: .*{column}:", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [
        scraped_fields.normalize_salaries,
        scraped_fields.normalize_counters,
        scraped_fields.normalize_dates,
        scraped_fields.clean_text,
        scraped_fields.field_processors,
        links.resolve_urls,
        images.image_paths,
        weather.weather_readings,
    ],
)
def test_cleaning_and_decoding_use_no_python_udfs(plan_of, job):
    assert not re.search("EvalPython|InArrow|InPandas", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [
        cards.well_paid_vacancies_from_pages,
        cards.listing_detail_pay_conflicts,
        catalog.book_features,
        images.duplicate_images,
        weather.geocode,
        captures.crawl_health_daily,
        walls.wall_posts_ingest,
        walls.chosen_wall_ingest,
        walls.post_keyword_search,
        walls.wall_top_posts,
    ],
)
def test_payloads_are_never_shuffled(plan_of, configure, job):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    exchanges = re.findall(r"\) Exchange\nInput .*", plan_of(job))
    assert exchanges
    assert not re.search(r"\b(body|content)#", "".join(exchanges))


def test_capture_import_reads_and_shuffles_payloads_once(plan_of, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = partial(captures.capture_import, warehouse=str(tmp_path))
    plans = plan_of(job)
    assert len(re.findall("ReadSchema: .*body:", plans)) == 1
    assert len(re.findall(r"\) Exchange\nInput .*\bbody#", plans)) == 1
    assert not re.search("ReadSchema: .*(body|content):", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [crawls.update_vacancies, catalog.update_books, crawl.update_followers],
)
def test_time_filter_is_pushed_down_to_every_payload_scan(plan_of, job):
    plans = plan_of(partial(job, since=datetime(2024, 4, 2)))
    (page_scan,) = re.findall(r"PushedFilters: .*\nReadSchema: .*body:", plans)
    image_scans = re.findall(r"PushedFilters: .*\nReadSchema: .*content:", plans)
    assert all(
        "GreaterThanOrEqual(fetched_at," in scan for scan in (page_scan, *image_scans)
    )


def test_extraction_needs_no_shuffle(plan_of):
    assert "Exchange" not in plan_of(extraction.extract_links)


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan_of(walls.last_snapshot))
