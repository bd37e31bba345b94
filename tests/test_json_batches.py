"""Test chunked parsing of JSON archives against whole-file parsing. All corruption is synthetic."""

import io
import json
import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st

from pagemill.plans.vacancies.archive import vacancy_archive_read
from pagemill.sources.json_batches import iter_chunks
from tests.support.dataset import assert_rows

TEXTS = st.text('a"\\]é😀\n', max_size=30)
KEYS = st.sampled_from(["a", "key"])
SCALARS = st.none() | st.booleans() | st.integers() | st.floats() | TEXTS
VALUES = st.recursive(
    SCALARS, lambda inner: st.lists(inner) | st.dictionaries(KEYS, inner), max_leaves=6
)
BATCHES = st.lists(st.lists(VALUES, max_size=4) | VALUES, max_size=4)
MEMBERS = st.lists(
    st.tuples(st.sampled_from(["key", "key", "other"]), BATCHES), max_size=3
)


def refuse(constant):
    raise ValueError(constant)


def whole(text):
    try:
        members = dict(json.loads(text, parse_constant=refuse).items())
        batches = enumerate(members["key"] + [])
    except (ValueError, AttributeError, KeyError, TypeError):
        return None
    valid_batches = ((n, batch) for n, batch in batches if type(batch) is list)
    return [(n, *record) for n, batch in valid_batches for record in enumerate(batch)]


def parse_in_chunks(text, window):
    rows = list(iter_chunks(io.StringIO(text, newline=""), "key", window))
    discard_reasons = {occurrence: reason for occurrence, *_, reason in rows if reason}
    return (
        None
        if "unreadable" in discard_reasons.values()
        else [
            (batch_no, *record)
            for occurrence, batch_no, first_pos, batch, _ in rows
            if occurrence not in discard_reasons
            for record in enumerate(json.loads(batch), first_pos)
        ]
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(MEMBERS, st.sampled_from([None, 2]), st.integers(1, 40), st.data())
def test_chunked_parse_matches_full_parse_for_any_window_size(
    members, indent, window, data
):
    text = "{%s}\n" % ", ".join(
        f'"{k}" : {json.dumps(v, indent=indent)}' for k, v in members
    )
    assert parse_in_chunks(text, window) == whole(text)
    offset = data.draw(st.integers(0, len(text)))
    for corrupted in (
        text[:offset],
        text[:offset] + text[offset + 1 :],
        f"{text[:offset]},{text[offset:]}",
    ):
        assert parse_in_chunks(corrupted, window) == whole(corrupted)


def test_memory_is_bounded_for_large_and_corrupt_files(tmp_path):
    records = [{"vacancy_name": "x" * 1000, "salary_min": n} for n in range(4000)]
    text = json.dumps({"other": records, "key": [records]})
    for content, expected in ((text, 4000), (text.replace("3000}", "3000;"), 0)):
        (tmp_path / "large.json").write_text(content)
        with open(tmp_path / "large.json") as file:
            tracemalloc.start()
            count = sum(
                len(json.loads(row[3] or "[]"))
                for row in iter_chunks(file, "key", 1 << 14)
            )
            peak_bytes = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
        assert count == expected and peak_bytes < len(text) / 20


def test_large_archive_preserves_positions_and_is_dropped_if_truncated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pagemill.sources.json_batches.WINDOW_CHARACTERS", 500)
    batches = [
        [{"site": "я", "salary_min": n} for n in range(size)] for size in (700, 0, 3)
    ]
    text = json.dumps({"vacancy": batches}, ensure_ascii=False, indent=1)
    (tmp_path / "whole.json").write_text(text, encoding="utf-8-sig")
    (tmp_path / "cut.json").write_text(text[:-1], encoding="utf-8")

    records_df = vacancy_archive_read(
        spark, "", folder=str(tmp_path), whole_file_bytes=1000
    )

    expected = [
        ("whole.json", n, pos, pos, "я")
        for n in (0, 2)
        for pos in range(len(batches[n]))
    ]
    assert_rows(
        records_df.select("file_name", "batch_no", "pos", "salary_min", "site"),
        expected,
    )
