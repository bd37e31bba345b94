"""End-to-end CLI tests for the training data jobs. All pages, lists and archives are synthetic."""

import gzip

import pytest

from pagemill import cli
from pagemill.llm.__main__ import JOBS
from pagemill.llm.warc_records import read_warc
from tests.llm.corpora import table
from tests.llm.test_warc import parse_warc_record, response


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a job on ``tmp_path`` in the test session and reads its output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_job(name: str, *options: str) -> list:
        output = str(tmp_path / "output")
        cli.main([name, str(tmp_path), "--output", output, *options], JOBS)
        return sorted(spark.read.parquet(output).collect())

    return run_job


def test_every_job_is_a_subcommand():
    parser = cli.build_parser(JOBS)
    assert tuple(parser.parse_args([job.__name__, "data"]).job for job in JOBS) == JOBS


def test_url_report_applies_block_list_file_and_cli_rules(spark, tmp_path, run):
    verdicts = {
        "https://www.a.example/bad/": "block",
        "https://a.example/good": "allow",
        "http://b.example/go?to=http://c.example": "block",
        "http://c.example/listed": "allow",
        "http://d.example/commented": "allow",
        "http://e.example/listed": "block",
        "http://cdn.f.example/ads/1": "block",
        None: "allow",
    }
    pages = table(spark, enumerate(verdicts), "page_id LONG, url STRING")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    (tmp_path / "block_list.txt").write_text(
        "\ufeffa.example/bad\r\n\r\n# d.example/commented\nb.example/go?to=http://c.example\n"
        "c.example/listed\n  HTTPS://E.example/listed  # reported twice\n",
        encoding="utf-8",
    )
    rows = run("url_report", "--allow", "C.example", "--block", "f.example/ads/")
    assert [row.verdict for row in rows] == list(verdicts.values())


def test_convert_archives_writes_derived_warc_files(spark, tmp_path, run):
    (tmp_path / "first.warc").write_bytes(response(b"<p>one"))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(response(b"<p>two")))
    (tmp_path / "notes.txt").write_text("no archive")
    derived_dir = str(tmp_path / "derived")
    rows = run("convert_archives", "--archive-folder", derived_dir)
    assert [row.warc_type for row in rows] == ["conversion", "metadata"] * 2
    assert [parse_warc_record(row.record)[1] for row in rows[::2]] == [b"one", b"two"]
    written = read_warc(spark, derived_dir).collect()
    assert sorted(row.record for row in written) == sorted(row.record for row in rows)
