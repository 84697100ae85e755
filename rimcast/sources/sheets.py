"""CSV exports for spreadsheets and dashboards."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from rimcast.sources.tables import VersionedStore

# Use RFC 4180 quoting and disable trimming so strings round-trip exactly.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Fields may contain newlines, so files are not splittable and each is read by a single task. This
# many game log rows take about 20 MB.
MAX_FILE_ROWS = 100_000
# Numbers and dates are short, but names and descriptions are unbounded, so string bytes per file
# are capped too. A row that exceeds the cap is written to its own file.
MAX_FILE_TEXT_BYTES = 32 * 2**20


def format_as_text(df: DataFrame) -> DataFrame:
    """Cast every column to string, with dates as yyyy-MM-dd and nulls as empty strings."""
    return df.select(*(col(f"`{name}`").cast("string") for name in df.columns)).fillna(
        ""
    )


def _rows_per_file(df: DataFrame) -> Column:
    """Return each row's records-per-file limit, a power of ten based on its total string bytes."""
    string_cols = (col(f"`{name}`") for name, dtype in df.dtypes if dtype == "string")
    size = sum(
        (coalesce(octet_length(c), lit(0)) for c in string_cols), lit(0).cast("long")
    )
    limits = (MAX_FILE_ROWS // 10**power for power in range(5))
    return coalesce(
        *(when(size <= MAX_FILE_TEXT_BYTES // n, n) for n in limits), lit(1)
    )


class CsvExport(VersionedStore):
    """A versioned export whose latest commit contains the CSV files, each with a header row."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the export with ``df`` and return the data read back from the CSV files.

        Large rows are written separately, with fewer records per file, so they do not lower the
        limit for other rows. ``df`` is scanned once, plus once per larger size tier it contains,
        so it should be materialized or cheap to recompute.
        """
        row_limit = _rows_per_file(df)
        commit = self.begin()
        limit = MAX_FILE_ROWS
        while limit:
            # Each write also observes the next smaller limit required by any row.
            observation = Observation()
            next_limit = F.max(when(row_limit < limit, row_limit))
            tier_df = format_as_text(
                df.observe(observation, next_limit.alias("limit")).filter(
                    row_limit == limit
                )
            )
            writer = tier_df.write.option("maxRecordsPerFile", limit)
            writer.csv(commit.folder, mode="append", quoteAll=True, **CSV_OPTIONS)
            limit = observation.get["limit"]
        self.finish(commit)
        return self.spark.read.csv(
            commit.folder,
            schema=format_as_text(df).schema,
            enforceSchema=False,
            multiLine=True,
            mode="FAILFAST",
            **CSV_OPTIONS,
        ).fillna("")
