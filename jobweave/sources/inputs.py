"""Batch and streaming readers for the input tables shared by all jobs."""

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from jobweave.functions.common import with_pushdown_barrier
from jobweave.sources.filesystem import Folder
from jobweave.sources.rules import Rules
from jobweave.sources.schemas import DATA_TABLES, TIMESTAMP, LONG, TEXT, require_columns

# Sentinels that never occur in real data. The Parquet reader uses them as defaults for columns missing from a file.
_MISSING_COLUMN_SENTINELS = {
    TEXT: "'\uffff absent'",
    LONG: f"{1 - 2**63}L",
    TIMESTAMP: "TIMESTAMP '9999-12-30 23:59:59.999999Z'",
}

# By default, a file stream ignores files that are more than a week older than the newest one.
_MAX_FILE_AGE = "36500d"


class Inputs:
    """Input tables stored at `<folder>/<name>.parquet`, as either a single file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.rules = Rules(spark, folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a data table with its declared schema."""
        self._require_columns(name)
        schema = DATA_TABLES[name]
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*schema.names)
        )

    def table_on_all_cores(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning only if it would use at most half the cores."""
        df = self.table(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if df.rdd.getNumPartitions() * 2 <= parallelism
            else df
        )

    @cached_property
    def raw(self) -> DataFrame:
        """The raw zone, with one row per fetch of a posting."""
        return self.table("raw_postings")

    @cached_property
    def complete_raw(self) -> DataFrame:
        """The validated raw zone for load jobs. A missing column fails the scan, reporting the file and column."""
        self._require_columns("raw_postings")
        reader = self.spark.read.schema(_build_schema_with_sentinels("raw_postings"))
        return _fail_on_missing_columns(reader.parquet(self.path("raw_postings")))

    def stream(
        self,
        name: str,
        max_files_per_trigger: int | None = None,
        complete: bool = False,
    ) -> DataFrame:
        """Read a data table's files as a stream, oldest first. The table's directory may be empty at startup.

        If `complete` is set, every file is checked for missing columns, as in `complete_raw`.
        """
        if not (Folder(self.spark, self.path(name)).is_empty() or complete):
            self._require_columns(name)
        schema = _build_schema_with_sentinels(name) if complete else DATA_TABLES[name]
        reader = self.spark.readStream.schema(schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A file stream rejects a single-file path but accepts a glob that matches only that path.
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.folder)
        df = reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")
        return _fail_on_missing_columns(df) if complete else df

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint of the table's file metadata for change detection. File contents are not read."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path(name))
        )
        count, digest = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        return f"{count} files, digest {digest}"

    def _require_columns(self, name: str) -> None:
        # With an explicit schema, a missing Parquet column would silently be read as nulls.
        require_columns(
            self.path(name),
            self.spark.read.parquet(self.path(name)).schema,
            DATA_TABLES[name],
        )


def _build_schema_with_sentinels(table_name: str) -> StructType:
    fields = ((field.name, field.dataType) for field in DATA_TABLES[table_name])
    return StructType(
        [
            StructField(
                column,
                dtype,
                True,
                {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[dtype]},
            )
            for column, dtype in fields
        ]
    )


def _fail_on_missing_columns(df: DataFrame) -> DataFrame:
    missing = [
        F.when(
            F.col(field.name) == F.expr(_MISSING_COLUMN_SENTINELS[field.dataType]),
            field.name,
        )
        for field in df.schema
    ]
    error_message = F.concat(
        "_metadata.file_path",
        F.lit(" lacks the column(s) "),
        F.concat_ws(", ", *missing),
    )
    # Implementing this check as a filter would slow down every downstream plan.
    check = with_pushdown_barrier(
        F.assert_true(F.coalesce(*missing).isNull(), error_message).isNull()
    ).alias("checked")
    return df.select(
        *(F.col(name).alias(name, metadata={}) for name in df.columns), check
    ).drop("checked")
