"""Versioned output tables, each stored as a directory of numbered Parquet commits.

Every write goes to a new directory, such as ``player_games/000002.upsert.batch-7``, and becomes
visible atomically when its marker file is created. Readers never see partial writes, interrupted
jobs lose no data, and a job can read the table it is overwriting. Tagged writes are idempotent,
which lets jobs resume. Files are never deleted, and each table supports one writer at a time.
"""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rimcast.operators.joins import lookup_join
from rimcast.session import run_concurrently
from rimcast.sources.files import Location
from rimcast.sources.scratch import new_scratch_path

COMMIT_MARKER = "_COMMITTED"
_COMMIT_FOLDER_GLOB = "[0-9]*.{snapshot,append,upsert}*"
# Compact a table once it has this many delta commits and their size exceeds the last snapshot's.
CHANGES_BEFORE_COMPACTION = 16

# Merge key columns for each table that supports upserts.
UPSERT_KEYS = {
    "season_pages": ["file_name"],
    "schedule_pages": ["file_name"],
    "team_pages": ["file_name"],
    "merged_game_log": ["game_id"],
    "player_list": ["team", "player"],
    "injury_history": ["report_key"],
    "incremental_projections": ["roster_id"],
    "live/game_log": ["game_id"],
    "live/feed_game_log": ["game_id"],
    "live/deviations": ["player_name"],
    "live/recent_projections": ["player_name"],
    "live/injury_status": ["team_code", "player"],
    "live/daily_leaders": ["game_date"],
    "seasons/schedule_fetch_list": ["season"],
    "seasons/game_fetch_list": ["season"],
    "seasons/calendar": ["season"],
    "quarantine/seasons": ["season"],
}


class Commit(NamedTuple):
    folder: str
    number: int
    kind: str
    tag: str

    @classmethod
    def at(cls, folder: str) -> "Commit":
        number, kind, *tag = folder.rpartition("/")[2].split(".", 2)
        return cls(folder, int(number), kind, "".join(tag))


class VersionedStore:
    """A directory of commits, independent of file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def begun(self) -> list[Commit]:
        """List all commits, including incomplete ones."""
        folders = Location(self.spark, f"{self.path}/{_COMMIT_FOLDER_GLOB}").matches()
        return [Commit.at(folder) for folder in folders]

    def commits(self) -> list[Commit]:
        """List completed commits, oldest first."""
        markers = Location(
            self.spark, f"{self.path}/{_COMMIT_FOLDER_GLOB}/{COMMIT_MARKER}"
        ).matches()
        completed = (Commit.at(marker.rpartition("/")[0]) for marker in markers)
        return sorted(completed, key=lambda commit: commit.number)

    def current(self) -> list[Commit]:
        """List the commits in the current version. Earlier commits are safe to expire."""
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == "snapshot"
        ]
        return commits[max(snapshot_indices, default=0) :]

    def exists(self) -> bool:
        return bool(self.commits())

    def tagged(self, tag: str | None) -> Commit | None:
        return next((commit for commit in self.commits() if commit.tag == tag), None)

    def begin(self, kind: str = "snapshot", tag: str | None = None) -> Commit:
        """Return the next commit, skipping numbers left incomplete by interrupted jobs."""
        if tag and not re.fullmatch(r"[\w.-]+", tag):
            raise ValueError(
                f"A tag may hold only letters, digits, dots and dashes: {tag!r}"
            )
        number = 1 + max((commit.number for commit in self.begun()), default=0)
        return Commit.at(
            f"{self.path}/{number:06d}.{kind}" + (f".{tag}" if tag else "")
        )

    def finish(self, commit: Commit) -> None:
        Location(self.spark, f"{commit.folder}/{COMMIT_MARKER}").touch()


class Table(VersionedStore):
    """A table that supports overwrites and either appends or, if it has a ``key``, upserts.

    If ``part`` is set, each commit is partitioned by it and key lookups use partition pruning. It
    must be a low-cardinality integer expression derived from the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        part: Column | None = None,
    ):
        super().__init__(spark, path)
        self.key, self.part = list(key), part
        self._schema: StructType | None = None

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the committed rows."""
        return self.scan([self._commit(df, "snapshot", tag)])

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``df`` to an unkeyed table, creating it if needed; return the committed rows."""
        if self.key:
            raise ValueError(
                f"{self.path} has a key, so it takes upserts and not appends."
            )
        return self.scan([self._commit(df, "append", tag)])

    def upsert(
        self, df: DataFrame, tag: str | None = None, clear: DataFrame | None = None
    ) -> DataFrame:
        """Replace all existing rows for each key in ``df`` or ``clear`` with the rows in ``df``.

        Only the delta is written, so the cost does not grow with the table. Keys must be non-null.
        Returns the committed rows of ``df``.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by.")
        changes = df.withColumn("_cleared", lit(False))
        if clear is not None:
            tombstones = clear.select(*self.key, lit(True).alias("_cleared"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        committed = self.scan([self._commit(changes, "upsert", tag)])
        return committed.filter("NOT _cleared").select(*df.columns)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current version of the table, isolated from later writes.

        If ``only`` is given, read just its keys or, for an unkeyed table, just its partitions.
        """
        partitions = None
        if only is not None and self.part is not None:
            partitions = [row[0] for row in only.select(self.part).distinct().collect()]

        def scan_filtered(commits: Sequence[Commit]) -> DataFrame:
            df = self.scan(commits, partitions)
            if only is None or not self.key:
                return df
            return lookup_join(
                df, only.select(*self.key).distinct(), self.key, "left_semi"
            )

        commits = self.current()
        upsert_commits = [commit for commit in commits if commit.kind == "upsert"]
        base_commits = [commit for commit in commits if commit.kind != "upsert"]
        if not upsert_commits:
            return scan_filtered(base_commits)
        changes = scan_filtered(upsert_commits)
        latest = changes.groupBy(*self.key).agg(F.max("_commit").alias("_commit"))
        df = changes.filter("NOT _cleared")
        if len(upsert_commits) > 1:
            df = lookup_join(df, latest, [*self.key, "_commit"], "left_semi")
        if base_commits:
            unchanged = lookup_join(
                scan_filtered(base_commits), latest, self.key, "left_anti"
            )
            df = df.drop("_commit", "_cleared").unionByName(unchanged)
        return df.select(*self._schema.names)

    def prepare(
        self, df: DataFrame, kind: str = "snapshot", tag: str | None = None
    ) -> Commit:
        """Stage ``df`` in a commit that is invisible to readers until ``finish`` is called."""
        commit = self.begin(kind, tag)
        self._schema = df.drop("_cleared").schema
        if kind == "upsert":
            df = df.withColumn("_commit", lit(commit.number))
        if self.part is None:
            df.write.parquet(commit.folder)
        else:
            # An empty file preserves the schema when a commit or read has no partitions.
            df.limit(0).write.parquet(f"{commit.folder}/empty")
            partitioned = df.withColumn("part", self.part).hint("rebalance", "part")
            partitioned.write.parquet(f"{commit.folder}/parts", partitionBy="part")
        return commit

    def _commit(self, df: DataFrame, kind: str, tag: str | None) -> Commit:
        if tag and (existing := self.tagged(tag)):
            return existing
        commit = self.prepare(df, kind, tag)
        self.finish(commit)
        if kind == "upsert" and self._is_mostly_changes():
            self.replace(self.read())
        return commit

    def _is_mostly_changes(self) -> bool:
        commits = self.current()
        if len(commits) <= CHANGES_BEFORE_COMPACTION:
            return False
        base_size, *delta_sizes = (
            Location(self.spark, commit.folder).size() for commit in commits
        )
        return sum(delta_sizes) > base_size

    def scan(
        self, commits: Sequence[Commit], partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read raw rows from commits of the same kind, optionally limited to ``partitions``."""
        folders = [commit.folder for commit in commits]
        if self.part is not None:
            pattern = (
                "*" if partitions is None else f"{{{','.join(map(str, partitions))}}}"
            )
            matches = (
                Location(self.spark, f"{f}/parts/part={pattern}").matches()
                for f in folders
            )
            folders = [*chain(*matches), f"{folders[-1]}/empty"]
        if self._schema is None:
            self._schema = (
                self.spark.read.parquet(folders[-1]).drop("_commit", "_cleared").schema
            )
        schema = StructType(list(self._schema))
        if commits[0].kind == "upsert":
            schema.add("_cleared", "boolean").add("_commit", "integer")
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )


class Warehouse:
    """A job's output directory. Defaults to a new scratch directory if ``root`` is omitted."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name), UPSERT_KEYS.get(name, ()))

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for rows rejected from the input ``name``."""
        return self.table(f"quarantine/{name}")

    def replace_together(
        self, results: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite several tables, staging all before committing any; return their contents."""
        tables = {name: self.table(name) for name in results}
        writes = (partial(tables[name].prepare, df) for name, df in results.items())
        for table, commit in zip(
            tables.values(), run_concurrently(self.spark, *writes)
        ):
            table.finish(commit)
        return {name: table.read() for name, table in tables.items()}
