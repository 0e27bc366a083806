"""Bucketed tables that support upserts, reads and joins by key without shuffling the stored data."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobweave.sources.filesystem import Folder
from jobweave.sources.schemas import create_empty_df
from jobweave.sources.scratch import PARQUET_OPTIONS
from jobweave.sources.tables import VERSION_DIGITS, KeyedTable

_BUCKETS_FILE = "_buckets"


class BucketedTable(KeyedTable):
    """A keyed table whose parts are plain Parquet directories in which each file holds one hash bucket of the key."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        # The catalog would resolve a relative path against its own warehouse directory.
        super().__init__(spark, Folder(spark, path).absolute_path(), key)

    @cached_property
    def buckets(self) -> int:
        """The number of buckets, which the first write takes from `spark.sql.shuffle.partitions` for good."""
        table_dir = Folder(self.spark, self.path)
        if not table_dir.holds(_BUCKETS_FILE):
            if self.version():
                raise ValueError(
                    f"{self.path} was written without buckets; load it anew into another folder"
                )
            table_dir.create_text(
                _BUCKETS_FILE, self.spark.conf.get("spark.sql.shuffle.partitions")
            )
        return int(table_dir.read_text(_BUCKETS_FILE))

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the buckets, so a join with the table and a write can share one shuffle."""
        return df.repartition(self.buckets, *self._key)

    def written_after(self, version_number: int) -> DataFrame:
        """Return the current rows written or compacted after `version_number`, without reading older parts."""
        parts, schema = self._contents()
        newer_parts = [
            part for part in parts if int(part[:VERSION_DIGITS]) > version_number
        ]
        return (
            self._combine(newer_parts, schema)
            if newer_parts
            else create_empty_df(self.spark, schema)
        )

    def rewrite(
        self, retained_df: DataFrame, incoming_df: DataFrame, note: Any = None
    ) -> None:
        """Overwrite the table with `retained_df`, a subset of its rows, plus `incoming_df`. Keys must not overlap.

        The retained rows are already bucketed, so only the incoming rows are shuffled.
        """
        df = retained_df.unionByName(self.aligned(incoming_df))
        version_number = self.version().number + 1
        self._commit(
            version_number,
            version_number,
            super()._new_part(df, version_number),
            df.schema,
            note,
        )

    def _new_part(self, df: DataFrame, version_number: int) -> dict[str, int]:
        return super()._new_part(self.aligned(df), version_number)

    def _write_files(self, df: DataFrame, path: str) -> None:
        with _temporary_table_name(df.sparkSession) as table_name:
            writer = df.write.options(**PARQUET_OPTIONS).bucketBy(
                self.buckets, *self._key
            )
            writer.saveAsTable(table_name, format="parquet", path=path)

    def _scan(self, parts: list[str], schema: StructType) -> DataFrame:
        schema_ddl = schema.toNullable().toDDL()
        bucket_ddl = (
            f"CLUSTERED BY ({', '.join(self._key)}) INTO {self.buckets} BUCKETS"
        )
        location = f"{self.path}/{{{','.join(parts)}}}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with _temporary_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_ddl} LOCATION '{location}'"
            )
            return self.spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Spark only reads bucketing metadata from its catalog. Dropping an external table does not affect its files or
    the DataFrames created from it.
    """
    table_name = f"jobweave_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
