"""Tests for the vacancy collection's search, report and archive jobs."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pagemill.plans.vacancies import archive, collection, reports
from pagemill.sources.inputs import read_input
from pagemill.sources.schemas import VACANCY_COLUMNS
from pagemill.sources.warehouse import Warehouse
from tests.support.awkward import START
from tests.support.dataset import (
    assert_matches_sql,
    assert_rows,
    group_by_key,
    collect_rows,
    write_tables,
)
from tests.support.records import latest_vacancies
from tests.support.values import decode, get_json_path


@pytest.mark.parametrize(
    "job",
    [
        archive.vacancy_archive_read,
        collection.vacancy_search_min_salary,
        collection.vacancy_search_by_agreement,
        collection.recent_vacancies,
        collection.compact_vacancies,
        reports.saved_search_top_offers,
        reports.employer_pay_summary,
        reports.vacancy_pay_history,
        reports.cross_board_matches,
        archive.vacancy_archive_append,
    ],
)
def test_matches_sql(spark, data, job):
    assert_matches_sql(job, spark, data)


@pytest.mark.parametrize("threshold", [1.5, "100", None, True])
def test_rejects_non_integer_threshold(spark, awkward, threshold):
    with pytest.raises(ValueError, match="whole number"):
        collection.search_vacancies(spark, awkward.path, threshold=threshold)


def test_by_agreement_overrides_threshold(spark, awkward):
    matches = collection.search_vacancies(
        spark, awkward.path, threshold=10**12, by_agreement=True
    )
    assert matches.count() == sum(
        row.by_agreement is True for row in awkward.stored_vacancies
    )


def test_recent_vacancies_as_of_timestamp(spark, tmp_path):
    loads = [
        (1, "old", 5),
        (2, "old", 3),
        (3, "new", 2),
        (4, "edge", 4),
        (5, "later", 1),
    ]
    rows = [
        dict(record_id=n, vacancy_link=link, stored_at=START - timedelta(hours=h))
        for n, link, h in loads
    ]
    recent = collection.recent_vacancies(
        spark,
        write_tables(tmp_path, stored_vacancies=rows).path,
        as_of=START.replace(tzinfo=None) - timedelta(hours=2),
        period=timedelta(hours=2),
    )
    assert_rows(recent.select("record_id", "is_new"), [(2, False), (3, True)])


def test_approx_percentiles_are_within_rank_error(spark, data):
    offers = [
        row for row in latest_vacancies(data).values() if (row.salary_min or 0) > 0
    ]
    groups = group_by_key(offers, lambda row: (row.site, row.salary_currency))
    estimates = collect_rows(reports.approx_pay_percentiles(spark, data.path))
    assert {row[:2] for row in estimates} == {key for key in groups if None not in key}
    for site, currency, count, *percentiles in estimates:
        amounts = sorted(row.salary_min for row in groups[site, currency])
        assert count == len(amounts)
        for quantile, value in zip((0.1, 0.5, 0.9), percentiles):
            ranks = [
                rank for rank, amount in enumerate(amounts, start=1) if amount == value
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def expected_archive_rows(files):
    return [
        (file.file_name, batch_no, pos, *(record.get(name) for name in VACANCY_COLUMNS))
        for file in files
        for batch_no, batch in enumerate(
            get_json_path(decode(file.body), "vacancy", of=list) or []
        )
        for pos, record in enumerate(batch)
    ]


def test_archive_read_is_all_or_nothing_per_file(spark, data):
    assert_rows(
        archive.vacancy_archive_read(spark, data.path),
        expected_archive_rows(data.vacancy_archives),
    )


@pytest.mark.parametrize(
    "options", [{}, {"whole_file_bytes": 0}], ids=["whole", "in pieces"]
)
def test_reads_folder_and_quarantines_unreadable_files(
    spark, awkward, tmp_path, options
):
    folder = tmp_path / "archives"
    root = str(tmp_path / "warehouse")
    folder.mkdir()
    for file in awkward.vacancy_archives:
        (folder / file.file_name).write_text(file.body or "", encoding="utf-8")
    (folder / "другая кодировка.json").write_bytes(
        '{"vacancy": [[{"site": "я"}]]}'.encode("cp1251")
    )

    records = archive.vacancy_archive_read(
        spark, "", folder=str(folder), warehouse=root, **options
    )

    assert_rows(records, expected_archive_rows(awkward.vacancy_archives))
    unreadable = "blank cut foreign list null text twice".split() + ["другая кодировка"]
    quarantined = (
        Warehouse(spark, root)["rejected_files/archives"].read().select("file_name")
    )
    assert_rows(quarantined, [(f"{name}.json",) for name in unreadable])


def test_appended_archive_is_plain_json_and_round_trips(spark, awkward, tmp_path):
    written = collect_rows(
        archive.vacancy_archive_append(spark, awkward.path, warehouse=str(tmp_path))
    )
    folder = tmp_path / "vacancy_archive"
    text = "".join(file.read_text(encoding="utf-8") for file in folder.rglob("*.json"))
    assert "Инженер" in text
    assert len([json.loads(line) for line in text.splitlines()]) == len(written)
    assert_rows(
        archive.vacancy_archive_read(spark, "", folder=str(folder)).drop("file_name"),
        written,
    )
    assert_rows(
        archive.vacancy_archive_append(spark, awkward.path, warehouse=str(tmp_path)),
        written,
    )


def test_append_increments_batch_number(spark, awkward, tmp_path):
    table = Warehouse(spark, str(tmp_path))["vacancy_archive"]
    records = read_input(spark, awkward.path, "stored_vacancies")
    for _ in range(2):
        archive.append_batches(table, records)
    size = len(awkward.stored_vacancies)
    assert_rows(
        table.read().groupBy("batch_no").agg(F.max("pos") + 1), [(0, size), (1, size)]
    )
