"""Column expressions that extract links, tables and cells from HTML pages.

Spark's string functions cannot handle entities, optional end tags or nested tables, so pages are
parsed in Python in small chunks. The parser only extracts text; all rules for interpreting it
are Spark expressions in ``plans``.

Comments, scripts and styles are ignored. A table or cell that is still open at the end of the page
is treated as a truncated download and dropped.
"""

import re
from collections.abc import Callable, Iterator
from functools import cache
from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

# CSS classes of repeated or grouping header rows, which contain no data.
HEADER_ROW_CLASSES = {"over_header", "thead"}
# Number of characters to parse before yielding results to Spark. As Python objects, a page's cells
# use several times as much memory as its markup.
CHUNK_CHARS = 2**20

_FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII
_NOT_MARKUP = re.compile(
    r"""<(?:
        !-- .*? (?:-->|\Z)
        | (script|style)[\s/>] .*? (?:</\1[^<>]*>|\Z)
        | (?P<tag>                    # only a tag with an angle bracket in a quoted value
            [a-z] (?= (?:[^=<>]*+=)+? \s*+ (?:"[^"<>]*+|'[^'<>]*+) [<>] )
            (?: =\s*+(?:"[^"]*+"?|'[^']*+'?) | [^>] )*+
        )
    )""",
    _FLAGS | re.VERBOSE,
)
_TAG = re.compile(r"</?[a-z][^<>]*>", _FLAGS)
_START_TAG = re.compile(r"<([a-z][^\s/<>]*+)([^<>]*)>", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _FLAGS
)
_ENTITY = re.compile(r"&(#\w{1,9};?|\w+;|\w++(?!=))", _FLAGS)
_ANCHOR = re.compile(r"<a[\s/]([^<>]*)>", _FLAGS)
_TABLE_TAG = re.compile(r"<(/?)table(?=[\s/>])([^<>]*)>", _FLAGS)
_ROW_BOUNDARY_TAG = re.compile(r"<(/?t(?:r|head|body|foot))(?=[\s/>])([^<>]*)>", _FLAGS)
_CELL_BOUNDARY_TAG = re.compile(
    r"<(/?t(?:[dhr]|head|body|foot|able))(?=[\s/>])([^<>]*)>", _FLAGS
)
_CELL = re.compile(
    r"(?:<t[dh](?=[\s/>])([^<>]*)>|\0)([^<]*+(?:<(?!/?t[dh][\s/>])[^<]*+)*+)", _FLAGS
)
_POSITIVE_INT = re.compile(r"\s*\+?0*([1-9][0-9]{0,9})\s*", _FLAGS)

# Most adjacent cells are separated by exactly these tags. Replacing them with a one-character
# delimiter lets consecutive cells be parsed at once, which is several times faster. Outside a
# cell, the delimiter starts a new cell.
_SEAM, _SEAM_MARK = "</td><td>", "\0"

_STRING_ARRAY = ArrayType(StringType())


def links(html: Column) -> Column:
    """Extract the non-empty anchor hrefs in document order, with entities decoded."""
    return _per_page(_parse_links, _STRING_ARRAY, html)


def tables(
    html: Column, id_pattern: str = ".+", cells_read: int | None = None
) -> Column:
    """Return a map of table id to ``(headings, rows)`` for ids that fully match ``id_pattern``.

    For duplicate ids, the first table is used. ``headings`` is the last ``thead`` row. ``rows``
    contains the body and footer rows, excluding repeated headers. A cell that spans n columns
    appears n times and an empty cell is null. Callers that need only a row's first ``cells_read``
    cells and its last cell can set ``cells_read`` to cap colspan expansion.
    """
    id_regex = re.compile(id_pattern, re.DOTALL)
    table_type = (
        StructType()
        .add("headings", _STRING_ARRAY)
        .add("rows", ArrayType(_STRING_ARRAY))
    )
    map_type = MapType(StringType(), table_type)
    return _per_page(
        lambda page: _parse_tables(page, id_regex, cells_read), map_type, html
    )


def extract_cells_by_class(html: Column, name: str) -> Column:
    """Extract the ``th`` and ``td`` values with CSS class ``name``, each in document order."""
    schema = StructType().add("th", _STRING_ARRAY).add("td", _STRING_ARRAY)
    return _per_page(lambda page: _parse_cells_by_class(page, name), schema, html)


def extract_section(html: Column, selector: str) -> Column:
    """The markup inside the element that a chain such as "#content .filter" leads to, or null."""
    return _per_page(
        lambda page: extract_page_section(page, selector), StringType(), html
    )


def extract_page_section(page: str, selector: str) -> str | None:
    """Like ``extract_section``, for a single page. An empty selector returns the whole page."""
    return _find_section(page, selector.split())


def has_content(html: Column) -> Column:
    """Return whether the fetched HTML is neither null nor empty."""
    return html.isNotNull() & (html != "")


def _per_page(scan: Callable[[str], object], returns: DataType, html: Column) -> Column:
    arrow_type = to_arrow_type(returns)

    @arrow_udf(returns)
    def scan_markup(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for chunk in _portions(pages):
                yield pa.array([scan(page) for page in chunk], arrow_type)

    return scan_markup(html)


def _portions(pages: pa.Array) -> Iterator[list[str]]:
    """Yield chunks of whole pages in order, ending each chunk once it reaches ``CHUNK_CHARS``."""
    chunk, n_chars = [], 0
    for page in pages:
        chunk.append(page.as_py() or "")
        n_chars += len(chunk[-1])
        if n_chars >= CHUNK_CHARS:
            yield chunk
            chunk, n_chars = [], 0
    if chunk:
        yield chunk


def _clean_markup(page: str) -> str:
    """Drop comments, scripts and styles, and escape the angle brackets in attribute values."""

    def escape_or_drop(match: re.Match) -> str:
        tag = match["tag"]
        return "<" + tag.replace("<", "&lt;").replace(">", "&gt;") if tag else ""

    return _NOT_MARKUP.sub(escape_or_drop, page)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, leaving URL query parameters such as "&copy=1" unchanged."""
    return _ENTITY.sub(_decode_entity, text) if "&" in text else text


def _decode_entity(entity: re.Match) -> str:
    return (
        unescape(entity[0]) if entity[1][0] == "#" else html5.get(entity[1], entity[0])
    )


def _get_attribute(attributes: str, attribute_name: str) -> str:
    """Return an attribute's value, or "" if it is absent."""
    if attribute_name in attributes.lower():
        for name, *value in _ATTRIBUTE.findall(attributes):
            if name.lower() == attribute_name:
                return _decode_entities("".join(value))
    return ""


def _normalize_text(content: str) -> str:
    if "<" in content:
        content = _TAG.sub("", content)
    return " ".join(_decode_entities(content).split())


def _parse_links(page: str) -> list[str]:
    anchors = _ANCHOR.findall(_clean_markup(page))
    return [href for anchor in anchors if (href := _get_attribute(anchor, "href"))]


def _edges(pattern: re.Pattern, markup: str) -> zip:
    """Return (name, attributes, markup up to the next match) for each tag matching ``pattern``."""
    parts = pattern.split(markup)
    return zip(map(str.lower, parts[1::3]), parts[2::3], parts[3::3])


def _parse_tables(
    page: str, id_regex: re.Pattern, cells_read: int | None
) -> list[tuple[str, dict]]:
    page = _clean_markup(page.replace(_SEAM_MARK, "").replace(_SEAM, _SEAM_MARK))
    closed_tables, open_tables = [], []
    for index, (is_end_tag, attributes, fragment) in enumerate(
        _edges(_TABLE_TAG, page)
    ):
        if not is_end_tag:
            open_tables.append((index, _get_attribute(attributes, "id"), [fragment]))
        elif open_tables:
            closed_tables.append(open_tables.pop())
            if open_tables:
                inner_text = _TAG.sub("", "".join(closed_tables[-1][2])).replace(
                    _SEAM_MARK, ""
                )
                open_tables[-1][2].extend([inner_text, fragment])
    tables_by_id = {}
    for _, table_id, content in sorted(closed_tables):
        if table_id not in tables_by_id and id_regex.fullmatch(table_id):
            tables_by_id[table_id] = _parse_table("".join(content), cells_read)
    return list(tables_by_id.items())


def _parse_table(content: str, cells_read: int | None) -> dict:
    header, rows, in_thead = None, [], False
    for tag, attributes, fragment in _edges(_ROW_BOUNDARY_TAG, content):
        if tag not in ("tr", "/tr"):
            in_thead = tag == "thead"
        elif tag == "tr" and in_thead:
            header = fragment
        elif tag == "tr" and HEADER_ROW_CLASSES.isdisjoint(_get_classes(attributes)):
            rows.append(_parse_row(fragment, cells_read))
    return {
        "headings": None if header is None else _parse_row(header, cells_read),
        "rows": rows,
    }


def _parse_row(content: str, cells_read: int | None) -> list[str | None]:
    values = []
    for attributes, inner_html in _CELL.findall(content):
        cells = _normalize_text(inner_html).split(_SEAM_MARK)
        if attributes and (span := _parse_colspan(attributes)) > 1:
            values += cells[:1] * (min(span, cells_read or span) - 1)
        values += cells
    return [value.strip() or None for value in values]


def _parse_colspan(attributes: str) -> int:
    """Return a cell's colspan, or 1 if it is missing or not a positive 32-bit integer."""
    span = _POSITIVE_INT.fullmatch(_get_attribute(attributes, "colspan"))
    return int(span[1]) if span and int(span[1]) < 2**31 else 1


def _get_classes(attributes: str) -> list[str]:
    return _get_attribute(attributes, "class").split()


def _parse_cells_by_class(page: str, name: str) -> dict:
    has_class = cache(lambda attributes: name in _get_classes(attributes))
    closed_cells = []
    open_cells = []
    fragments = []
    depth = 0
    for index, (tag, attributes, fragment) in enumerate(
        _edges(_CELL_BOUNDARY_TAG, _clean_markup(page))
    ):
        if tag != "table" and open_cells and open_cells[-1][1] == depth:
            start, _, kind = open_cells.pop()
            closed_cells.append(
                (start, kind, _normalize_text("".join(fragments[start:])) or None)
            )
        depth += (tag == "table") - (tag == "/table")
        if tag in ("th", "td") and has_class(attributes):
            open_cells.append((index, depth, tag))
        fragments.append(fragment)
    closed_cells.sort()
    return {
        tag: [value for _, kind, value in closed_cells if kind == tag]
        for tag in ("th", "td")
    }


def _find_section(page: str, selectors: list[str]) -> str | None:
    """Match selectors on a copy with comments and scripts masked, then slice the original page."""
    if not selectors:
        return page
    masked_page = _NOT_MARKUP.sub(_mask_match, page)
    by_id, target = selectors[0].startswith("#"), selectors[0][1:]
    for start in _START_TAG.finditer(masked_page):
        if target in (
            [_get_attribute(start[2], "id")] if by_id else _get_classes(start[2])
        ):
            tag_regex = re.compile(rf"<(/?){re.escape(start[1])}[\s/>]", _FLAGS)
            depth = 1
            for tag_match in tag_regex.finditer(masked_page, start.end()):
                depth += -1 if tag_match[1] else 1
                if depth == 0:
                    return _find_section(
                        page[start.end() : tag_match.start()], selectors[1:]
                    )
            break
    return None


def _mask_match(match: re.Match) -> str:
    return (
        "<" + re.sub("[<>]", " ", match["tag"]) if match["tag"] else " " * len(match[0])
    )
