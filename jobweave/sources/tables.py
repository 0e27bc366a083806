"""Versioned tables with atomic commits, stored as plain Parquet or CSV directories.

Spark cannot overwrite or merge into a directory atomically. Each write therefore goes to a new directory, called a
part, and is followed by a small commit file listing the parts that now make up the table:

    <table>/_commits/00000002.json
    <table>/00000001-<random>/part-*.parquet
    <table>/00000002-<random>/part-*.parquet

A job that fails midway leaves the previous version readable, and a rerun replaces the table's contents without
overwriting or deleting any files. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobweave.sources.filesystem import Folder, OwnedFolder
from jobweave.sources.schemas import create_empty_df, require_schema
from jobweave.sources.scratch import PARQUET_OPTIONS
from jobweave.sources.sheets import read_sheets, write_sheets

# Small parts are compacted once a table has more parts than this.
MAX_PARTS = 12
VERSION_DIGITS = 8

Check = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table.

    `parts` maps each part, oldest first, to its row count. `replaced_in` is the version of the last full
    overwrite. `note` is commit metadata supplied by the job, such as its last completed batch.
    """

    number: int
    replaced_in: int
    parts: dict[str, int]
    schema: dict[str, Any]
    note: Any


class Table:
    """A versioned table that supports full overwrites and appends."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.written: list[OwnedFolder] = []
        self._partition_by = partition_by
        self._commits = Folder(spark, f"{path}/_commits")

    def version(self) -> Version | None:
        """Return the latest committed version, or None if the table has never been written."""
        latest, step = 0, 1
        # Commit numbers are contiguous, so an exponential search finds the latest without a directory listing.
        while step:
            if self._commits.holds(_format_commit_filename(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return (
            Version(
                **json.loads(self._commits.read_text(_format_commit_filename(latest)))
            )
            if latest
            else None
        )

    def note(self) -> Any:
        """Return the metadata recorded with the latest commit, or None."""
        version = self.version()
        return version and version.note

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._combine(*self._contents())

    def read_or_empty(self, schema: StructType) -> DataFrame:
        return self.read() if self.version() else create_empty_df(self.spark, schema)

    def folders(self) -> list[str]:
        """List the current version's data directories, for tools that read the files directly."""
        version = self.version()
        return [f"{self.path}/{part}" for part in (version.parts if version else ())]

    def superseded_folders(self) -> list[str]:
        """List directories not referenced by the current version, for a retention policy to delete between runs."""
        current_paths = self.folders()
        all_paths = (
            f"{self.path}/{name}" for name in Folder(self.spark, self.path).names()
        )
        return [path for path in all_paths if path not in current_paths]

    def replace(
        self, df: DataFrame, note: Any = None, check: Check | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and return the written data.

        `check` validates the written data before the commit. If it raises, the table is unchanged.
        """
        version_number = _get_next_version_number(self.version())
        part = self._new_part(df, version_number)
        written_df = self._combine(list(part), df.schema)
        if check:
            check(written_df)
        self._commit(version_number, version_number, part, df.schema, note)
        return written_df

    def refresh(
        self,
        source_state: Any,
        build: Callable[[], DataFrame],
        check: Check | None = None,
    ) -> DataFrame:
        """Overwrite the table with `build()` unless it was already built from `source_state`, and return it."""
        return (
            self.read()
            if self.note() == source_state
            else self.replace(build(), source_state, check)
        )

    def add(self, df: DataFrame, note: Any = None) -> None:
        """Append `df`, which must match the table's schema. Existing data is only rewritten by compaction.

        `note` may be a callable, which is evaluated after the write so that it can report on the written rows.
        """
        previous = self.version()
        if previous is None:
            self.replace(df, note)
            return
        require_schema(
            f"the batch for {self.path}",
            df.schema,
            StructType.fromJson(previous.schema),
        )
        version_number = _get_next_version_number(previous)
        parts = previous.parts | {
            name: count
            for name, count in self._new_part(df, version_number).items()
            if count
        }
        if len(parts) > MAX_PARTS:
            parts = self._compact(parts, df.schema, version_number)
        self._commit(version_number, previous.replaced_in, parts, df.schema, note)

    def _contents(self) -> tuple[list[str], StructType]:
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        return list(version.parts), StructType.fromJson(version.schema)

    def _compact(
        self, parts: dict[str, int], schema: StructType, version_number: int
    ) -> dict[str, int]:
        """Compact the newest parts into one, skipping leading parts with more rows than all later parts combined."""
        names = list(parts)
        row_counts = list(parts.values())
        start = 0
        while start < len(names) - 2 and row_counts[start] > sum(
            row_counts[start + 1 :]
        ):
            start += 1
        compacted_part = self._new_part(
            self._combine(names[start:], schema).hint("rebalance"), version_number
        )
        return {name: parts[name] for name in names[:start]} | compacted_part

    def _new_part(self, df: DataFrame, version_number: int) -> dict[str, int]:
        part = OwnedFolder(
            self.spark, self.path, f"{version_number:0{VERSION_DIGITS}d}"
        )
        observation = Observation()
        self._write_files(
            df.observe(observation, F.count("*").alias("rows")), part.path
        )
        self.written.append(part)
        return {part.name: observation.get["rows"]}

    def _commit(
        self,
        version_number: int,
        replaced_in: int,
        parts: dict[str, int],
        schema: StructType,
        note: Any,
    ) -> None:
        version = Version(
            version_number,
            replaced_in,
            parts,
            schema.jsonValue(),
            note() if callable(note) else note,
        )
        self._commits.create_text(
            _format_commit_filename(version_number), json.dumps(asdict(version))
        )

    def _combine(self, parts: list[str], schema: StructType) -> DataFrame:
        return reduce(
            DataFrame.union,
            (self._read_files(f"{self.path}/{part}", schema) for part in parts),
        )

    def _write_files(self, df: DataFrame, path: str) -> None:
        df.write.options(**PARQUET_OPTIONS).partitionBy(*self._partition_by).parquet(
            path
        )

    def _read_files(self, path: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(path)
        return df.selectExpr(*schema.names) if self._partition_by else df


class KeyedTable(Table):
    """A table that upserts by key: added rows replace all existing rows with the same key.

    This provides MERGE semantics on plain Parquet while writing only the changed rows.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self._key = list(key)

    def read_with_superseded(self) -> DataFrame:
        """Scan the current parts without the deduplication done by `read`. The result may include superseded rows."""
        return self._scan(*self._contents())

    def _combine(self, parts: list[str], schema: StructType) -> DataFrame:
        if len(parts) == 1:
            return self._scan(parts, schema)
        part_version = F.expr(
            f"int(left(substring_index(_metadata.file_path, '/', -2), {VERSION_DIGITS}))"
        )
        upserted_keys_df = self._scan(parts[1:], schema).select(
            *self._key, part_version.alias("_version")
        )
        latest_versions_df = upserted_keys_df.groupBy(*self._key).agg(
            F.max("_version").alias("_newest")
        )
        return (
            self._scan(parts, schema)
            .withColumn("_version", part_version)
            .join(latest_versions_df, self._key, "left")
            .filter("_newest IS NULL OR _version = _newest")
            .selectExpr(*schema.names)
        )

    def _scan(self, parts: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{part}" for part in parts)
        )


class SheetTable(Table):
    """A table stored as spreadsheet-compatible CSV files."""

    def _write_files(self, df: DataFrame, path: str) -> None:
        write_sheets(df, path)

    def _read_files(self, path: str, schema: StructType) -> DataFrame:
        return read_sheets(self.spark, path, schema, line_end="\n")


def _format_commit_filename(version_number: int) -> str:
    return f"{version_number:0{VERSION_DIGITS}d}.json"


def _get_next_version_number(version: Version | None) -> int:
    return version.number + 1 if version else 1
