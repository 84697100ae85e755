"""Materialize intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from rimcast.session import run_concurrently, is_local


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path below ``spark.checkpoint.dir``, in one folder per Spark application."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"{root or _get_local_root().name}/rimcast-{sc.applicationId}/{uuid.uuid4().hex}"


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint directory for local mode, removed when Python exits."""
    return tempfile.TemporaryDirectory(prefix="rimcast-", ignore_cleanup_errors=True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to shared storage and reading them back.

    Unlike a cache, the result survives executor loss and gives Spark accurate size statistics for
    planning broadcast joins.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
