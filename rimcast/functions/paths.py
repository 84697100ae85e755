"""Column expressions for file paths and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)


def file_name(path: Column) -> Column:
    """Return the base name of a path that uses forward slashes or backslashes."""
    return substring_index(last_path_segment(path), "\\", -1)


def stem(name: Column) -> Column:
    """Strip the last extension from a file name."""
    return regexp_replace(name, r"\.[^.]*\z", "")


def last_path_segment(url: Column) -> Column:
    """Return the text after a URL's last slash, which is used as the saved page's file name."""
    return substring_index(url, "/", -1)


def absolute_url(href: Column, page_url: Column) -> Column:
    """Prepend the scheme and host of ``page_url`` to a root-relative href."""
    origin = regexp_extract(page_url, r"(?s)\A.*?://[^/?#]*", 0)
    is_root_relative = (
        href.startswith("/") & ~href.startswith("//") & page_url.isNotNull()
    )
    return when(is_root_relative, concat(origin, href)).otherwise(href)
