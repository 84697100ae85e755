"""Tests that parsing jobs keep only a few pages and parsed results in Python memory at once."""

import weakref

import pytest

from rimcast.functions import markup
from rimcast.jobs import pages, runs
from rimcast.session import ARROW_BATCH_BYTES, SMALL_BATCH_BYTES, small_batches
from rimcast.sources import inputs
from rimcast.streaming import ingest
from tests.support import awkward, plain_models, plain_pages
from tests.support.data import assert_same_rows, write_tables

TABLE_CHARS = 24_000_000
MAX_BATCH_BYTES = 4_500_000
MAX_RETAINED_CHARS = 2_000_000


def write_tables_with_long_pages(directory, *table_names):
    """Write the edge-case tables, padding the pages in `table_names` with a dummy HTML comment."""
    tables = dict(awkward.tables())
    for name in table_names:
        padding = f"<!--{'x' * (TABLE_CHARS // len(tables[name]))}-->"
        tables[name] = [
            page | {"html": page["html"] and padding + page["html"]}
            for page in tables[name]
        ]
    return write_tables(directory, **tables)


@pytest.fixture(autouse=True)
def little_memory(monkeypatch):
    """Coalesce pages into one partition and fail if its task retains too many pages or results."""
    original_per_page = markup._per_page
    original_split = markup._portions

    def split_with_size_limit(batch):
        if batch[:-1].nbytes > MAX_BATCH_BYTES:
            raise MemoryError(f"{batch.nbytes} bytes of pages came in one batch.")
        return original_split(batch)

    def tracked_per_page(parse, return_type, html):
        retained_sizes = []

        def parse_with_memory_limit(page):
            if sum(retained_sizes) > MAX_RETAINED_CHARS:
                raise MemoryError(
                    f"The results of {len(retained_sizes)} pages are held at once."
                )
            parsed = parse(page)
            # Built-in lists and dicts do not support weak references, but their subclasses do.
            result = type("Result", (type(parsed),), {})(parsed)
            retained_sizes.append(len(page))
            weakref.finalize(result, retained_sizes.remove, len(page))
            return result

        return original_per_page(parse_with_memory_limit, return_type, html)

    monkeypatch.setattr(markup, "_per_page", tracked_per_page)
    monkeypatch.setattr(markup, "_portions", split_with_size_limit)
    for module in (ingest, inputs, pages):
        monkeypatch.setattr(module, "spread", lambda df: df.coalesce(1))


@pytest.mark.parametrize(("own", "inside"), [("1k", 1024), ("32m", SMALL_BATCH_BYTES)])
def test_arrow_batch_limit_is_never_increased_and_is_restored(
    spark, configure, own, inside
):
    configure({ARROW_BATCH_BYTES: own})
    with pytest.raises(InterruptedError), small_batches(spark):
        assert spark.conf.get(ARROW_BATCH_BYTES) == str(inside)
        raise InterruptedError
    assert spark.conf.get(ARROW_BATCH_BYTES) == own


def test_stream_game_log_uses_bounded_memory(spark, tmp_path):
    data_dir = write_tables_with_long_pages(tmp_path, "game_pages")
    assert_same_rows(
        ingest.stream_game_log(spark, data_dir), plain_pages.build_game_log(data_dir)
    )


def test_game_page_audit_uses_bounded_memory(spark, tmp_path):
    data_dir = write_tables_with_long_pages(tmp_path, "game_pages")
    assert_same_rows(
        pages.game_page_audit(spark, data_dir), plain_pages.game_page_audit(data_dir)
    )


def test_build_game_log_uses_bounded_memory(spark, tmp_path):
    data_dir = write_tables_with_long_pages(tmp_path, "game_pages")
    assert_same_rows(
        pages.build_game_log(spark, data_dir), plain_pages.build_game_log(data_dir)
    )


def test_full_refresh_uses_bounded_memory_for_all_page_types(spark, tmp_path):
    data_dir = write_tables_with_long_pages(
        tmp_path, "game_pages", "schedule_pages", "team_pages"
    )
    original_limit = spark.conf.get(ARROW_BATCH_BYTES)
    assert_same_rows(
        runs.full_refresh(spark, data_dir), plain_models.full_refresh(data_dir)
    )
    assert spark.conf.get(ARROW_BATCH_BYTES) == original_limit
