"""Download pages from the live site or replay them from recorded responses.

In both cases, an attempt succeeds if the page contains the requested section, and the result has
one ``DOWNLOADS_SCHEMA`` row per requested URL.
"""

import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    lit,
    localtimestamp,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rimcast.functions import markup
from rimcast.operators.joins import with_membership_flag, lookup_join
from rimcast.schemas import INT, TEXT, TIME
from rimcast.sources.scratch import materialize

MAX_ATTEMPTS = 3
MISSING_SECTION_ERROR = "The page lacks the wanted section."
NO_RESPONSE_ERROR = "The site did not answer."

DOWNLOADS_SCHEMA = (
    StructType()
    .add("url", TEXT)
    .add("file_name", TEXT)
    .add("html", TEXT)
    .add("tries", INT)
    .add("error", TEXT)
    .add("fetched_at", TIME)
)


@dataclass(frozen=True)
class Site:
    """An HTTP page source with retries and rate limiting.

    Each attempt is delayed by ``pause_seconds`` times the attempt number (linear backoff).
    ``connections`` is the number of concurrent download tasks. Set it according to the site's
    limits, not the cluster size.
    """

    base_url: str
    tries: int = MAX_ATTEMPTS
    pause_seconds: float = 5.0
    timeout_seconds: float = 30.0
    connections: int = 8
    pages_per_commit: int = 1000

    def fetch(self, url: str, selector: str = "") -> dict:
        """Fetch a page section from ``url``, or return the last error. Rejects off-site URLs."""
        if not url.startswith(f"{self.base_url}/") or "/../" in url:
            return {"tries": 0, "error": "The address is not on the site."}
        error = None
        for attempt in range(1, self.tries + 1):
            time.sleep(self.pause_seconds * attempt)
            try:
                with urlopen(url, timeout=self.timeout_seconds) as response:
                    charset = response.headers.get_content_charset("utf-8")
                    html = markup.extract_page_section(
                        response.read().decode(charset, "replace"), selector
                    )
                if html is not None:
                    return {"tries": attempt, "html": html}
                error = MISSING_SECTION_ERROR
            except (OSError, HTTPException, LookupError, ValueError) as exc:
                error = f"{type(exc).__name__}: {exc}"
        return {"tries": self.tries, "error": error}

    def download(self, fetch_list: DataFrame, selector: str) -> DataFrame:
        """Fetch every ``(url, file_name)``. Materialize the result, as each action refetches."""
        arrow_schema = to_arrow_schema(DOWNLOADS_SCHEMA)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for record in batch.to_pylist():
                    record |= self.fetch(record["url"], selector)
                    record["fetched_at"] = datetime.now(UTC).replace(tzinfo=None)
                    yield pa.RecordBatch.from_pylist([record], arrow_schema)

        partitioned = fetch_list.select("url", "file_name").repartition(
            self.connections, "url"
        )
        return partitioned.mapInArrow(fetch_partition, DOWNLOADS_SCHEMA)


@dataclass(frozen=True)
class Recording:
    """A page source that replays attempts recorded in ``site_responses`` by a crawler or proxy.

    An attempt with no row or null HTML is treated as a timeout. Duplicate attempts keep the first
    row. No requests are sent, so there are no delays or concurrency limits.
    """

    responses: DataFrame
    tries: int = MAX_ATTEMPTS
    pages_per_commit: int = 10_000_000

    def download(self, fetch_list: DataFrame, selector: str) -> DataFrame:
        """Replay every ``(url, file_name)`` fetch, shuffling only the matching attempts' pages."""
        fetch_list = fetch_list.select("url", "file_name")
        attempts = self.responses.where(col("try_no").between(1, self.tries))
        first_ids = (
            lookup_join(attempts, fetch_list, "url", "left_semi")
            .groupBy("url", "try_no")
            .agg(F.min("response_id").alias("response_id"))
        )
        flagged = with_membership_flag(
            attempts, materialize(first_ids.select("response_id")), "counts"
        )
        sections = flagged.where("counts AND html IS NOT NULL").withColumn(
            "html", markup.extract_section(col("html"), selector)
        )
        success = when(col("html").isNotNull(), struct("try_no", "html"))
        outcomes = sections.groupBy("url").agg(
            F.min(success).alias("success"), lit(MISSING_SECTION_ERROR).alias("error")
        )
        error = when(col("success").isNull(), coalesce("error", lit(NO_RESPONSE_ERROR)))
        return fetch_list.join(outcomes, "url", "left").select(
            "url",
            "file_name",
            "success.html",
            coalesce("success.try_no", lit(self.tries)).alias("tries"),
            error.alias("error"),
            convert_timezone(None, lit("UTC"), localtimestamp()).alias("fetched_at"),
        )
