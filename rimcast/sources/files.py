"""File listing and marker files via the Hadoop FileSystem API, for any storage Spark can read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode


class Location:
    """A path on HDFS, in an object store or on a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        statuses = self._fs.globStatus(self._path) or []
        return sorted(status.getPath().toString() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def stamp(self) -> str:
        """Return a change-detection fingerprint of modification time, file count and total size."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return f"{modified_at}-{summary.getFileCount()}-{summary.getLength()}"

    def touch(self) -> None:
        """Create an empty file and its parent directories if the file does not exist."""
        self._fs.createNewFile(self._path)


def count_files(df: DataFrame) -> int:
    """Return the number of input files Spark listed for a scan."""
    return len(df._jdf.inputFiles())


def list_scan_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file Spark listed for a scan, including skipped files."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris_jdf = spark._jsparkSession.createDataset(uris, string_encoder).toDF()
    decoded = url_decode(replace("value", lit("+"), lit("%2B")))
    return DataFrame(uris_jdf, spark).select(
        regexp_replace(decoded, ":///", ":/").alias("path")
    )
