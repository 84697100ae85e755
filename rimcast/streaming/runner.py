"""Read input tables as streams and run streaming queries over all available input."""

import hashlib
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from rimcast.sources.files import Location, count_files
from rimcast.sources.inputs import Inputs, spread
from rimcast.sources.tables import Table, VersionedStore, Warehouse

# Target number of micro-batches for a backlog; more are used if they would exceed the file limit.
BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
# By default Spark ignores a file that is a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


class LiveTable:
    """The table ``live/<name>``, with the checkpoint and state of the stream that writes to it.

    Processing is incremental while ``streaming_inputs`` are append-only. Replacing one of them, or
    making any change to ``static_inputs``, invalidates all previous results. The next run then
    starts a new generation: it truncates the table and reprocesses its inputs from the beginning.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        name: str,
        streaming_inputs: Sequence[str],
        static_inputs: Sequence[str] = (),
    ):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.warehouse = Warehouse(spark, output_dir)
        self._origins = {source: self._origin(source) for source in streaming_inputs}
        versions = [version for version, _ in self._origins.values()]
        versions += [self._location(source).stamp() for source in static_inputs]
        self._generation = self._generation_of(name, versions)
        self._folder = self.warehouse.path(
            f"streams/{name}/generation-{self._generation}"
        )
        self.table = self.output(f"live/{name}")

    def output(self, name: str) -> Table:
        """Return an output table, truncating it on first use in this generation."""
        table = self.warehouse.table(name)
        marker = Location(self.spark, f"{self._folder}/{name}")
        if not marker.exists():
            if table.exists():
                table.replace(table.read().limit(0))
            marker.touch()
        return table

    def state(
        self, name: str, key: Sequence[str] = (), part: Column | None = None
    ) -> Table:
        """Return a table that persists state across micro-batches."""
        return Table(self.spark, f"{self._folder}/{name}", key, part)

    def source(self, name: str, *columns: str) -> DataFrame:
        """Read an input table, or selected columns, as a file stream with the declared schema."""
        df = self.inputs.table(name)
        df = df.select(*columns) if columns else df
        source_path = self._origins[name][1] or self._backfill_folder(df, name)
        n_files = count_files(self.spark.read.schema(df.schema).parquet(source_path))
        return self.spark.readStream.load(
            source_path,
            format="parquet",
            schema=df.schema,
            maxFilesPerTrigger=min(math.ceil(n_files / BATCHES), MAX_FILES_PER_BATCH),
            maxFileAge=MAX_FILE_AGE,
        )

    def _location(self, name: str) -> Location:
        parquet = Location(self.spark, self.inputs.parquet_path(name))
        return (
            parquet
            if parquet.exists()
            else Location(self.spark, f"{self.inputs.root}/{name}")
        )

    def _origin(self, name: str) -> tuple[str, str | None]:
        """Return an input's version, stable across appends, and the path to stream from, if any."""
        path = self.inputs.parquet_path(name)
        parquet = Location(self.spark, path)
        table = Warehouse(self.spark, self.inputs.root).table(name)
        if parquet.is_folder():
            return (
                ("landing", path)
                if count_files(self.inputs.table(name))
                else ("empty", None)
            )
        if parquet.exists() or not table.exists():
            return self._location(name).stamp(), None
        commits = table.current()
        if any(commit.kind == "upsert" for commit in commits):
            return f"commit-{commits[-1].number}", None
        folders = ",".join(commit.folder.rpartition("/")[2] for commit in commits)
        return f"commit-{commits[0].number}", f"{table.path}/{{{folders}}}"

    def _generation_of(self, name: str, versions: Sequence[str]) -> int:
        generations = VersionedStore(
            self.spark, self.warehouse.path(f"streams/{name}/generations")
        )
        tag = hashlib.sha256(" ".join(versions).encode()).hexdigest()[:16]
        if not generations.exists() or generations.current()[0].tag != tag:
            generations.finish(generations.begin(tag=tag))
        return generations.current()[0].number

    def _backfill_folder(self, df: DataFrame, name: str) -> str:
        """Split a non-appendable input, such as a single file, into staging files once."""
        staging = VersionedStore(self.spark, f"{self._folder}/inbox/{name}")
        if not staging.exists():
            n_files = BATCHES * self.spark.sparkContext.defaultParallelism
            commit = staging.begin()
            rows_per_file = math.ceil(df.count() / n_files)
            spread(df).write.option("maxRecordsPerFile", rows_per_file).parquet(
                commit.folder
            )
            staging.finish(commit)
        return staging.current()[0].folder

    def run(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> DataFrame:
        """Call ``batch_fn`` with each micro-batch and its commit tag, then return the table."""
        query = (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{self._folder}/checkpoint")
            .foreachBatch(
                lambda df, batch_id: batch_fn(
                    df, f"{self._generation}-batch-{batch_id}"
                )
            )
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.table.read()

    def write_changes(self, stateful_df: DataFrame) -> DataFrame:
        """Write a stateful stream's updates: upsert if the table has a key, otherwise append."""
        write = self.table.upsert if self.table.key else self.table.append

        def write_batch(batch_df: DataFrame, tag: str) -> None:
            if self.table.tagged(tag):
                # Spark commits a batch's state only when the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                write(batch_df, tag)

        return self.run(stateful_df, write_batch, mode="update")
