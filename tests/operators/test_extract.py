"""Test HTML extraction, including that specs are validated before any page is read."""

import pyarrow as pa
import pytest

from pagemill.operators.extract import extract, extract_by_kind, extract_items
from pagemill.operators.fields import all_texts, items, link, own_text, text
from tests.support.dataset import assert_rows


@pytest.fixture
def pages(spark):
    rows = [
        ("list", "http://h/", "<ul><li>a<b>1</b><b>2</b><li>b</ul>"),
        ("item", "http://h/", "<div>x<div>y</div></div>"),
        ("other", "http://h/", "<li>"),
    ]
    return spark.createDataFrame(rows, "kind STRING, address STRING, body STRING")


@pytest.mark.parametrize(
    "run",
    [
        lambda pages: extract(pages, {}),
        lambda pages: extract(pages, {"title": "h1"}),
        lambda pages: extract(pages, {"a.b": text("h1")}),
        lambda pages: extract(pages, {"kind": text("h1")}),
        lambda pages: extract_items(pages, items("li[", name=text(""))),
        lambda pages: extract_items(pages, items("li", pos=text(""))),
        lambda pages: extract_items(pages, {"name": text("")}),
        lambda pages: extract_by_kind(
            pages, {"list": {"x": text("a")}, "item": {"x": link("a")}}
        ),
    ],
)
def test_rejects_invalid_specs(pages, run):
    with pytest.raises(ValueError):
        run(pages)


def test_extract_by_kind_applies_nested_spec_per_kind(pages):
    specs = {
        "list": {
            "rows": items("li", name=own_text(""), parts=items("b", value=text("")))
        },
        "item": {"all": all_texts("div")},
    }
    actual_df = extract_by_kind(pages, specs).selectExpr(
        "kind", "rows.name", "rows[0].parts.value", "all"
    )
    assert_rows(
        actual_df, [("list", ["a", "b"], ["1", "2"], None), ("item", None, None, "xy")]
    )


def test_splits_large_input_batch_into_small_output_batches(spark, monkeypatch):
    pages = spark.createDataFrame([], "address STRING, body STRING")
    captured_funcs = []
    map_in_arrow = type(pages).mapInArrow
    monkeypatch.setattr(
        type(pages),
        "mapInArrow",
        lambda *args: captured_funcs.append(args[1]) or map_in_arrow(*args),
    )
    extract(pages, {"value": text("p")})
    values = [f"{n:04}" * 5000 for n in range(400)]
    bodies = [None, *(f"<p>{value}" for value in values)]
    batch = pa.record_batch({"address": [*map(str, range(401))], "body": bodies})

    output_batches = list(captured_funcs[0](iter([batch[:0], batch])))

    assert max(output.nbytes for output in output_batches) < batch.nbytes / 4
    actual = pa.Table.from_batches(output_batches).to_pydict()
    assert actual["address"] == batch["address"].to_pylist()
    assert [raw["value"] for raw in actual["_raw"]] == [None, *values]
