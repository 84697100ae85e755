"""Tests for the HTML parser on deliberately malformed markup."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rimcast.functions import markup
from tests.support.data import evaluate_expression
from tests.support.plain_pages import Page


def parse_rows_by_table(spark, html, **options):
    [tables] = evaluate_expression(
        spark, lambda column: markup.tables(column, **options), [html]
    )
    return {table_id: table.rows for table_id, table in tables.items()}


def test_entity_decoding_in_urls_matches_browsers(spark):
    html = '<a href="/x?a=1&amp;b=2&copy=3&region=4&#33;&eacute;">'
    assert evaluate_expression(spark, markup.links, [html]) == [
        ["/x?a=1&b=2&copy=3&region=4!é"]
    ]


def test_ignores_content_after_unclosed_comment_or_script(spark):
    pages = [
        '<a href="/1"><!-- <a href="/2">',
        '<a href="/1"><SCRIPT src=x><a href="/2">',
    ]
    assert evaluate_expression(spark, markup.links, pages) == [["/1"], ["/1"]]


def test_nested_table_is_flattened_to_text_in_outer_cell(spark):
    inner_html = "<table id=inner><tr><td>b</td><td>c</td></tr></table>"
    html = f"<table id=outer><tr><td class=left>a {inner_html} d</td><td>e</td></tr></table>"
    assert parse_rows_by_table(spark, html) == {
        "outer": [["a bc d", "e"]],
        "inner": [["b", "c"]],
    }
    [cells] = evaluate_expression(
        spark, lambda column: markup.extract_cells_by_class(column, "left"), [html]
    )
    assert cells.td == ["a bc d"]


def test_parses_only_closed_tables_matching_id_pattern(spark):
    html = "<table id=a><tr><td>1</table><table id=ab><tr><td>2</table><table id=b><tr><td>3</td>"
    assert parse_rows_by_table(spark, html, id_pattern="a|b") == {"a": [["1"]]}


def test_expands_only_positive_int32_colspans(spark):
    width_by_colspan = {
        "0": 1,
        "-2": 1,
        "a": 1,
        "9" * 30: 1,
        str(2**31): 1,
        " +03 ": 3,
        "1500": 1500,
    }
    rows_html = "".join(
        f'<tr><td colspan="{colspan}">x</td><td>y' for colspan in width_by_colspan
    )
    actual = parse_rows_by_table(spark, f"<table id=t>{rows_html}</table>")["t"]
    assert actual == [["x"] * width + ["y"] for width in width_by_colspan.values()]


def test_cells_read_caps_large_colspan_and_preserves_first_and_last_cells(spark):
    html = "<table id=t><tr><td>a<td colspan=2000000000>x<td>y</table>"
    assert parse_rows_by_table(spark, html, cells_read=3) == {
        "t": [["a", "x", "x", "x", "y"]]
    }


def test_unmatched_end_tag_does_not_drop_cells(spark):
    html = "<table id=t><tr><th>a</th></td><td>b</td><td>c</td><tr></td><td>d</table>"
    assert parse_rows_by_table(spark, html) == {"t": [["a", "b", "c"], ["d"]]}


def test_extract_section_includes_nested_elements(spark):
    inner_html = '<div><a href="/may">May</a></div>'
    html = f'<p class=filter>no</p><div id="content"><DIV class="a filter">{inner_html}</DIV>rest</div>'
    pages = [html, "<h1>Not found</h1>", html[:-30], None]
    actual = evaluate_expression(
        spark, lambda column: markup.extract_section(column, "#content .filter"), pages
    )
    assert actual == [inner_html, None, None, None]


@pytest.mark.parametrize(
    "junk", ["<a ", "<td ", "<table ", '<a b="', "<script>", "<tr><td><b"]
)
def test_unterminated_tags_are_parsed_in_linear_time(spark, junk):
    pages = [junk * 50_000, f"<table id=t><tr><td>{junk * 50_000}</td></table>"]
    start_time = time.monotonic()
    for parse in (markup.links, markup.tables):
        evaluate_expression(spark, parse, pages)
    assert time.monotonic() - start_time < 20


CONTENTS = [
    "7",
    " ",
    "\n",
    "&nbsp;",
    "&lt;",
    "é",
    "<b>",
    '<a href="/p">',
    "<!--<td>-->",
]
CELLS = st.builds(
    "<{0}{1}>{2}{3}".format,
    st.sampled_from(["td", "td", "th", "TD"]),
    st.sampled_from(
        ["", "", " colspan=2", " class='x left'", ' title="a>b" class="lefty"']
    ),
    st.lists(st.sampled_from(CONTENTS)).map("".join),
    st.sampled_from(["</td>", "</td>", "", "</td> ", "</td></td>"]),
)
ROWS = st.builds(
    "{}{}{}".format,
    st.sampled_from(
        ["<tr>", '<tr class="thead">', "<thead><tr>", "<tbody><TR>", "</thead><tr>"]
    ),
    st.lists(CELLS, max_size=5).map("".join),
    st.sampled_from(["</tr>", ""]),
)
TABLES = st.builds(
    '<table id="{}">{}</table>'.format,
    st.sampled_from(["a", "b", ""]),
    st.lists(ROWS, max_size=4).map("".join),
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(TABLES, max_size=3).map("".join), min_size=8, max_size=8))
def test_matches_standard_parser_on_random_pages(spark, pages):
    for html, actual in zip(pages, evaluate_expression(spark, markup.tables, pages)):
        expected = {
            key: (table["headings"], table["rows"])
            for key, table in Page(html).tables.items()
        }
        assert {key: tuple(table) for key, table in actual.items()} == expected
