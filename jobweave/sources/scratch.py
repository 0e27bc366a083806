"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results reused by several downstream steps are written there as Parquet. Unlike cached blocks, they
survive executor loss, and readers get column pruning and accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from jobweave.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Japanese text and hexadecimal IDs compress much better with Zstandard than with Spark's default codec.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back, truncating their lineage."""
    spark = rows.sparkSession
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    _scoped_temp_folders.get([]).append(temp_dir)
    rows.write.options(**PARQUET_OPTIONS).parquet(f"{temp_dir.path}/rows")
    return spark.read.schema(rows.schema).parquet(f"{temp_dir.path}/rows")


def materialize_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all data materialized in this context on exit. Callers must write their results before exiting."""
    temp_dirs: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="jobweave-", ignore_cleanup_errors=True)
