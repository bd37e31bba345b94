"""Test each pipeline stage on the output of the previous stage."""

import re
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pagemill.llm.jobs import read_table
from pagemill.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import read_rows, with_conflicting_columns

# Synthetic rows: missing text or ID, a duplicate row, an email address and a fake secret.
EDGE_CASE_ROWS = [
    {"doc_id": -1},
    {"doc_id": -2, "text": ""},
    {
        "doc_id": -4,
        "text": "".join(f"w{n} " for n in range(100_000)) + 'token = "madeup4test"',
    },
    {"text": "a text without an id"},
    *[{"doc_id": -3, "text": "write to Anna Weber at anna@site.example", "n_chars": 40}]
    * 2,
]


def write_data_folder(data_dir, sample_dir, documents) -> str:
    for name in ("documents", "labels", "benchmark"):
        arrow_table = pq.read_table(sample_dir / f"{name}.parquet")
        if name == "documents":
            arrow_table = pa.Table.from_pylist(documents, arrow_table.schema)
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def steps(spark, samples, tmp_path_factory) -> dict[str, tuple[list, list]]:
    """Run the pipeline and return each stage's input and output rows, keyed by stage name."""
    sample_dir = samples / "sf0.01"
    rows = read_rows(sample_dir, "documents") + EDGE_CASE_ROWS
    data_dir = write_data_folder(tmp_path_factory.mktemp("corpus"), sample_dir, rows)
    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "score", "row", "replaced"
    )
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes or name == "tokens"
        rows_by_stage[name], docs = (docs.collect(), result.collect()), result
    return rows_by_stage


def test_removes_toxic_documents_and_keeps_clean_ones(steps, samples):
    input_rows, output_rows = steps["toxicity"]
    removed_ids = {row.doc_id for row in set(input_rows) - set(output_rows)}
    labels = read_rows(samples / "sf0.01", "labels")
    clean_ids, toxic_ids = (
        {row["doc_id"] for row in labels if row["toxic"] == n} for n in (0, 1)
    )
    assert set(output_rows) < set(input_rows) and removed_ids.isdisjoint(
        {-1, -2, -3, -4, None}
    )
    assert len(removed_ids & toxic_ids) >= 0.8 * len(toxic_ids)
    assert len(removed_ids & clean_ids) <= 0.01 * len(clean_ids)


def test_keeps_one_document_per_near_duplicate_group(steps):
    input_rows, output_rows = steps["near_duplicates"]
    groups = brute_force.near_duplicates([row[:2] for row in input_rows], 5, 0.8)
    expected = {
        row for row, group in zip(input_rows, groups) if row.doc_id == group[-1]
    }
    assert (
        set(output_rows) == expected
        and len(output_rows) == len(expected) < len(input_rows) - 20
    )


def test_removes_benchmark_contaminated_documents(steps, samples):
    input_rows, output_rows = steps["decontamination"]
    items = [tuple(row.values()) for row in read_rows(samples / "sf0.01", "benchmark")]
    overlaps = brute_force.contamination([row[:2] for row in input_rows], items, 10)
    assert (
        set(output_rows)
        == {row for row, (_, _, hit, _) in zip(input_rows, overlaps) if not hit}
        < set(input_rows)
    )


def test_personal_data_is_replaced_in_place(steps):
    input_rows, output_rows = steps["personal_data"]
    changed = {row.doc_id: row for row in set(output_rows) - set(input_rows)}
    assert len(output_rows) == len(input_rows) > 5 * len(changed)
    assert "Weber" not in changed[-3].text and "anna@" not in changed[-3].text
    assert all(
        (row.n_chars, row.replaced) == (len(row.text), "theirs")
        for row in changed.values()
    )


def test_secrets_are_replaced_before_tokenization(steps):
    before, after = (
        set(re.findall(r'(?i)token = "(\w+)', " ".join(row.text or "" for row in rows)))
        for rows in steps["personal_data"]
    )
    assert "madeup4test" in before and len(before) == len(after - before) > 5


def test_tokens_decode_to_final_texts(steps):
    input_rows, token_rows = steps["tokens"]
    expected = {
        row.doc_id: sha256((row.text or "").encode()).hexdigest() for row in input_rows
    }
    assert {row.doc_id: row.decoded_sha256 for row in token_rows} == expected
    assert all(row.n_tokens == len(row.token_ids) for row in token_rows)


def test_pipeline_handles_empty_input(spark, samples, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(tmp_path, samples / "sf0.001", [])
        ).count()
        == 0
    )
