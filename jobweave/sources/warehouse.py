"""Warehouse tables shared by the load, matching and mart jobs."""

from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobweave.sources.buckets import BucketedTable
from jobweave.sources.filesystem import Folder, OwnedFolder
from jobweave.sources.scratch import PARQUET_OPTIONS, get_checkpoint_dir
from jobweave.sources.tables import KeyedTable, SheetTable, Table

RAW_ZONE = "raw_zone"

_AnyTable = TypeVar("_AnyTable", bound=Table)


class Warehouse:
    """The tables under one output folder; without one, under a new folder in `spark.checkpoint.dir`."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or f"{get_checkpoint_dir(spark)}/tables-{uuid4().hex}"
        self._tables: dict[tuple, Table] = {}
        self._written_zones: list[OwnedFolder] = []

    @property
    def quarantine(self) -> Table:
        """Rejected raw records, stored in full with their rejection reasons."""
        return self.table("quarantine")

    @property
    def postings(self) -> BucketedTable:
        """The canonical postings."""
        return self.bucketed_table("canonical_postings", "posting_id")

    @property
    def positions(self) -> BucketedTable:
        """The position assigned to each posting."""
        return self.bucketed_table("position_assignments", "posting_id")

    @property
    def answer_key(self) -> SheetTable:
        """The ground truth for a batch of synthetic postings."""
        return self.sheets("answer_key")

    @property
    def raw_zone(self) -> str:
        """The path of the raw zone, a plain Parquet directory partitioned by platform and readable by any tool."""
        return f"{self.folder}/{RAW_ZONE}"

    def replace_raw_zone(self, df: DataFrame, platform_column: str) -> DataFrame:
        """Overwrite the raw zone with `df`, partitioned by `platform_column`, and return the written data.

        The data is staged and swapped in only after the write completes. The previous zone is kept in a sibling
        directory for a retention policy to delete.
        """
        staging_dir = OwnedFolder(self.spark, self.folder, f"{RAW_ZONE}-draft")
        df.write.options(**PARQUET_OPTIONS).partitionBy(platform_column).parquet(
            staging_dir.path
        )
        superseded_name = staging_dir.name.replace("draft", "superseded")
        if self._written_zones:
            self._written_zones[-1].move_to(superseded_name)
        elif self.has_raw_zone():
            Folder(self.spark, self.folder).rename(RAW_ZONE, superseded_name)
        staging_dir.move_to(RAW_ZONE)
        self._written_zones.append(staging_dir)
        return self.read_raw_zone(df.schema)

    def has_raw_zone(self) -> bool:
        return Folder(self.spark, self.folder).holds(RAW_ZONE)

    def read_raw_zone(self, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(self.raw_zone).select(schema.names)
        )

    def replace_result(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as a plain Parquet directory and return the written data.

        Intended for results that no job merges into or resumes from. As with the raw zone, the previous result is
        kept in a sibling directory for a retention policy to delete.
        """
        staging_dir = OwnedFolder(self.spark, self.folder, f"{name}-draft")
        parent = Folder(self.spark, self.folder)
        df.write.parquet(staging_dir.path)
        if parent.holds(name):
            parent.rename(name, staging_dir.name.replace("-draft-", "-superseded-"))
        staging_dir.move_to(name)
        return self.spark.read.schema(df.schema).parquet(staging_dir.path)

    def canonical_state(self) -> dict[str, int]:
        """Return commit metadata marking a table as built from the current version of the canonical postings."""
        return {"canonical_version": self.postings.version().number}

    def table(self, name: str, *partition_by: str) -> Table:
        return self._open(Table, name, *partition_by)

    def keyed_table(self, name: str, *key: str) -> KeyedTable:
        return self._open(KeyedTable, name, *key)

    def bucketed_table(self, name: str, *key: str) -> BucketedTable:
        return self._open(BucketedTable, name, *key)

    def sheets(self, name: str) -> SheetTable:
        return self._open(SheetTable, name)

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the streaming query that maintains a table."""
        return f"{self.folder}/_checkpoints/{name}"

    def superseded_folders(self) -> list[str]:
        """List superseded and uncommitted directories of the raw zone and of the tables opened by this instance."""
        zones = [
            name
            for name in Folder(self.spark, self.folder).names()
            if name.startswith(f"{RAW_ZONE}-")
        ]
        parts = [
            part
            for table in self._tables.values()
            if table.version()
            for part in table.superseded_folders()
        ]
        return sorted({*(f"{self.folder}/{name}" for name in zones), *parts})

    def erase_own_superseded(self) -> None:
        """Delete only the superseded directories written by this instance."""
        superseded_paths = set(self.superseded_folders())
        for directory in [
            *self._written_zones,
            *(part for table in self._tables.values() for part in table.written),
        ]:
            if directory.path in superseded_paths:
                directory.remove()

    def _open(self, table_cls: type[_AnyTable], name: str, *columns: str) -> _AnyTable:
        """Return a cached table instance, so that one object tracks all the parts written during this run."""
        if (cache_key := (table_cls, name, columns)) not in self._tables:
            self._tables[cache_key] = table_cls(
                self.spark, f"{self.folder}/{name}", columns
            )
        return self._tables[cache_key]
