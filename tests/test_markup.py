"""Tests for HTML parsing and CSS selectors. All malformed markup here is synthetic."""

import re
import sys

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pagemill.markup.selectors import Selector
from pagemill.markup.tree import DocumentIndex, parse


def outline(node):
    return (
        node
        if type(node) is str
        else f"{node.tag}({' '.join(map(outline, node.children))})"
    )


def select(path, markup):
    return Selector(path).select(parse(markup))


@pytest.mark.parametrize(
    "markup, tree",
    [
        ("<p>a<p>b<div>c</div>", "p(a) p(b) div(c)"),
        ("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>", "ul(li(a ul(li(b) li(c))) li(d))"),
        ("<dl><dt>a<dd>b<dt>c</dl>", "dl(dt(a) dd(b) dt(c))"),
        ("<select><option>a<option>b</select>", "select(option(a) option(b))"),
        (
            "<table><td>a<td>b<tr><th>c</table>d",
            "table(tbody(tr(td(a) td(b)) tr(th(c)))) d",
        ),
        ("<table><td><b>a<td>b</table>", "table(tbody(tr(td(b(a)) td(b))))"),
        (
            "<div><table><td>a</div><td>b</table></div>",
            "div(table(tbody(tr(td(a) td(b)))))",
        ),
        ("<td>no table", "no table"),
        ("<h1>a<h2>b</h1>c", "h1(a) h2(b) c"),
        ("<p><b>a<br><p>b", "p(b(a br())) p(b(b))"),
        ("<b>a<i>b</b>c</i>d", "b(a i(b)) i(c) d"),
        ("<b>a<p>b</b>c</p>", "b(a) p(b(b) c)"),
        ("<a><b><i><u><s><p>x</a>y", "a(b(i(u(s())))) i(u(s(p(a(x) y))))"),
        ("<a>a<a>b", "a(a) a(b)"),
        ("<span><div>a</span></div>b", "span(div(a) b)"),
        ("<div/>a</p></br>", "div(a p() br())"),
        ("<svg><path/><g/></svg>a", "svg(path() g()) a"),
        ("<DIV>a</div></body></html>b", "div(a) b"),
        (
            "a<script>'</p><p>'</SCRIPT >b<!-- <p> -->c<!-->d",
            "a script('</p><p>') b c d",
        ),
        (
            "a < b &amp; c &copy d<textarea><p>&lt;</textarea>",
            "a < b & c © d textarea(<p><)",
        ),
        ("<p title='a>b'>c\r\nd", "p(c\nd)"),
        ('<p>a<a href="cut', "p(a)"),
        ("<p>a<!-- cut <p>", "p(a)"),
    ],
)
def test_builds_same_tree_as_browser(markup, tree):
    assert outline(select("body", markup)[0]) == f"body({tree})"


def test_head_and_body_are_implied():
    page = select("html", "\n<title>a<b></title> <meta><p>b")[0]
    assert outline(page) == "html(head(title(a<b>) meta()) body(p(b)))"


def test_parses_attributes():
    (link,) = select(
        "a",
        """<a HREF = "?a=1&copy=2&amp;b&region" id=x/y id=z title='&#171;"' hidden>""",
    )
    values = [link.attribute(name) for name in ("href", "id", "title", "hidden", "rel")]
    assert values == ["?a=1&copy=2&b&region", "x/y", '«"', "", None]


SAMPLE_HTML = """
<div id=1 class="card big"><p id=2><a id=3 href="http://x/a.pdf"></a></p>
  <div id=4 class=card><a id=5 data-x="a b"></a></div><a id=6 class="cards"></a></div>
<template><a id=7></a></template>
"""


@pytest.mark.parametrize(
    "path, ids",
    [
        ("a", "356"),
        (".card", "14"),
        ("div.card.big", "1"),
        ("[class=card]", "4"),
        ("[class*=card]", "146"),
        ("a[href^=http][href$='.pdf']", "3"),
        ('A[DATA-X="a b"]', "5"),
        ("[data-x~=b]", "5"),
        ("div a", "356"),
        ("div > a", "56"),
        ("#1>*", "246"),
        ("div:first > a", "6"),
        ("a:last", "6"),
        ("a:nth(2)", "5"),
        ("a:nth(4)", ""),
        ("> div", ""),
    ],
)
def test_selects_each_match_once_in_document_order(path, ids):
    assert (
        "".join(element.attribute("id") for element in select(path, SAMPLE_HTML)) == ids
    )


@pytest.mark.parametrize(
    "path", ["a >", "a[", "a,b", "a + b", "a:hover", "a:nth(0)", "//a", "a .", ">>"]
)
def test_rejects_unsupported_selectors(path):
    with pytest.raises(ValueError, match="Invalid selector"):
        Selector(path)


@pytest.mark.parametrize(
    "markup", ["<div>" * 5000, "<b><div>" * 900 + "</b>" * 900, f"&#{'9' * 5000};"]
)
def test_parses_pathological_markup(markup):
    assert parse(f"{markup}<p>end").text_nodes()[-1] == "end"


@pytest.mark.parametrize("depth", [600, 5000])
def test_deeply_nested_block_preserves_siblings(depth):
    nested_ad = f"{'<div>' * depth}ad{'</div>' * depth}"
    page = f"<div id=list><div>1</div>{nested_ad}<div>2</div><div>3</div></div>"
    assert [card.text_nodes() for card in select("#list > div", page)] == [
        ["1"],
        ["ad"],
        ["2"],
        ["3"],
    ]


@pytest.mark.parametrize(
    "markup, path, texts",
    [
        (
            "<article><table><h1>Head</h1><tr><td>c</table></article>",
            "article > h1",
            ["Head"],
        ),
        ("<table><tr><td><li>cell</td></tr><li>stray</table>", "li", ["stray", "cell"]),
        ("<table><div>open<tr><td>cell</table>", "table > tbody > tr > td", ["cell"]),
        ("<div>a<table> <tr><td>c</td>b</table></div>", "div", ["ab c"]),
        ("<table><form><tr><td>c</table>", "table > *", ["", "c"]),
        ("<table><tr><td>a</td><table><tr><td>b</table>", "body > table", ["a", "b"]),
    ],
)
def test_misnested_table_content_is_foster_parented(markup, path, texts):
    assert ["".join(element.text_nodes()) for element in select(path, markup)] == texts


TAGS = "a b i p div span ul li table tr td h1 button option br body".split()


@given(
    st.lists(
        st.sampled_from(["x", "y", *(f"<{s}{tag}>" for tag in TAGS for s in ("", "/"))])
    )
)
def test_text_is_preserved_and_only_reordered_by_tables(tokens):
    markup = "".join(tokens)
    normalize = sorted if "<table>" in tokens else list
    assert normalize("".join(parse(markup).text_nodes())) == normalize(
        re.sub("<.*?>", "", markup)
    )


def count_executed_lines(func):
    """Count the Python lines that `func` executes, a machine-independent proxy for runtime."""
    line_count = 0

    def tracer(*_):
        nonlocal line_count
        line_count += 1
        return tracer

    previous_tracer = sys.gettrace()
    sys.settrace(tracer)
    try:
        func()
    finally:
        sys.settrace(previous_tracer)
    return line_count


@pytest.mark.parametrize(
    "parts",
    [
        ["<div><a href=x>t</a>"],
        ["<span>", "<li>x</li>"],
        ["<span>", "</q></p><img/>"],
        ["<b>", "<div><span>", "</b>"],
        ["<b>", "<i>", "<div>", "</b>"],
        ["<div>", "<b>", "</div>", "</i>"],
        ["<div>", "<td></tr>"],
    ],
    ids="".join,
)
def test_parse_cost_scales_linearly_with_depth(parts):
    def measure_cost(repeats):
        return count_executed_lines(
            lambda: parse("".join(part * repeats for part in parts))
        )

    assert measure_cost(1000) < 2.1 * measure_cost(500)


@pytest.mark.parametrize(
    "path",
    [
        "a",
        "a:nth(2)",
        "span > a",
        "div span:first > *",
        "b",
        "span > b",
        "div a b",
        "> div a",
    ],
)
def test_first_match_cost_per_item_is_independent_of_depth(path):
    def measure_cost(depth):
        index = DocumentIndex(parse("<div><span><a>t</a></span>" * depth))
        items = Selector("div").find(index, 0)
        selector = Selector(path)
        return count_executed_lines(
            lambda: [next(selector.find(index, item), None) for item in items]
        )

    assert measure_cost(1000) < 2.1 * measure_cost(500)


NESTABLE_TAGS = ["div", "span", "q"]
POSITION_SLICES = {
    "": slice(None),
    ":first": slice(1),
    ":last": slice(-1, None),
    ":nth(2)": slice(1, 2),
}
SELECTOR_STEP = st.tuples(
    st.booleans(),
    st.sampled_from([*NESTABLE_TAGS, "*"]),
    st.sampled_from(["", *POSITION_SLICES]),
)


@given(
    st.lists(
        st.sampled_from([f"<{s}{t}>" for t in NESTABLE_TAGS for s in ("", "", "/")]),
        min_size=12,
    ),
    st.lists(SELECTOR_STEP, max_size=3),
)
def test_index_lookup_matches_tree_traversal_for_every_scope(tags, steps):
    def walk(element, children_only):
        for child in element.children:
            yield from [child] if children_only else [child, *walk(child, False)]

    index = DocumentIndex(parse("".join(tags)))
    selector = Selector(
        " ".join(f"{'> ' * is_child}{tag}{pseudo}" for is_child, tag, pseudo in steps)
    )
    for position, scope in enumerate(index.elements):
        expected = [scope]
        for is_child, tag, pseudo in steps:
            candidates = (
                element for parent in expected for element in walk(parent, is_child)
            )
            matched = {element for element in candidates if tag in (element.tag, "*")}
            expected = [e for e in walk(scope, False) if e in matched][
                POSITION_SLICES[pseudo]
            ]
        assert [
            index.elements[match] for match in selector.find(index, position)
        ] == expected
