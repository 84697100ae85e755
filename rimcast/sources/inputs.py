"""Read job input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    convert_timezone,
    lit,
    try_validate_utf8,
    xxhash64,
)

from rimcast.operators.ranking import with_ordered_ids
from rimcast.schemas import INPUT_SCHEMAS, SAVED_PAGES_SCHEMA
from rimcast.sources.files import Location, count_files, list_scan_files
from rimcast.sources.scratch import materialize
from rimcast.sources.tables import Warehouse


class MissingColumnsError(ValueError):
    """An input is missing declared columns, which Spark would otherwise fill with nulls."""


class Inputs:
    """Reader for the tables in a data directory.

    Tables are read from ``<name>.parquet`` (a file or directory), falling back to another job's
    output at ``<name>`` so jobs can be chained. Saved pages may also be raw files under ``<name>``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def parquet_path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        schema = INPUT_SCHEMAS[name]
        path = self.parquet_path(name)
        if Location(self.spark, path).exists():
            rows = self.spark.read.schema(schema).parquet(path)
            if count_files(rows):
                _require_columns(self.spark.read.parquet(path), name)
            return rows
        upstream = Warehouse(self.spark, self.root).table(name)
        if upstream.exists():
            return _require_columns(upstream.read(), name).to(schema)
        is_raw_dir = (
            Location(self.spark, upstream.path).is_folder() and not upstream.begun()
        )
        if schema is SAVED_PAGES_SCHEMA and is_raw_dir:
            return read_page_files(self.spark, upstream.path)
        raise FileNotFoundError(f"There is no table {name} in {self.root}.")

    def has(self, name: str) -> bool:
        """Return whether a table with this name exists in any format."""
        paths = self.parquet_path(name), f"{self.root}/{name}"
        return any(Location(self.spark, path).exists() for path in paths)

    def optional(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        try:
            return self.table(name)
        except FileNotFoundError:
            return self.spark.createDataFrame([], INPUT_SCHEMAS[name]).limit(0)

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning as needed for costly per-row work (parsing, rewriting)."""
        return spread(self.table(name))


def _require_columns(rows: DataFrame, name: str) -> DataFrame:
    actual_cols = {column.lower() for column in rows.columns}
    if missing := [
        column for column in INPUT_SCHEMAS[name].names if column not in actual_cols
    ]:
        raise MissingColumnsError(
            f"Table {name} lacks the columns {', '.join(missing)}."
        )
    return rows


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would otherwise use at most half of them.

    Pages and box scores compress so well that even a small file can be expensive to process. Large
    tables already have enough partitions and are not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if 2 * rows.rdd.getNumPartitions() > cores else rows.repartition(cores)


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as saved pages, assigning IDs in modification time order.

    Empty, missing, unreadable and non-UTF-8 files become empty pages, so they are quarantined
    instead of failing the job. Each file is opened once. Later passes read a Parquet copy, and page
    content is never shuffled.
    """
    files = spark.read.load(
        folder,
        format="binaryFile",
        recursiveFileLookup=True,
        ignoreMissingFiles=True,
        ignoreCorruptFiles=True,
    )
    fetched_at = convert_timezone(None, lit("UTC"), "modificationTime").alias(
        "fetched_at"
    )
    html = try_validate_utf8(col("content").cast("string")).alias("html")
    loaded_files = materialize(files.select("path", fetched_at, html))
    skipped_files = materialize(
        list_scan_files(files).join(loaded_files, "path", "left_anti")
    )
    pages = loaded_files.unionByName(skipped_files, allowMissingColumns=True)
    pages = pages.withColumn("file", xxhash64("path"))
    page_index = with_ordered_ids(pages.drop("html"), ["fetched_at"], "page_id")
    # Safe to broadcast: 16 bytes per file is far less than Spark's in-memory listing for the scan.
    page_ids = broadcast(materialize(page_index.select("file", "page_id")))
    return pages.join(page_ids, "file").select(*SAVED_PAGES_SCHEMA.names)
