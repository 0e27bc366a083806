"""Purge blocked companies from the stored raw zone and its downstream tables."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from jobweave.functions.common import fill_null
from jobweave.operators.expectations import DataTestFailure
from jobweave.plans.intake.raw_zone import store_raw_zone
from jobweave.plans.load.full_run import load_raw_zone, publish_market
from jobweave.plans.resolve.incremental import recompute_stale_assignments
from jobweave.plans.standardize.canonical import CANONICAL_COLUMNS
from jobweave.plans.standardize.fields import derive_fields, get_source_columns
from jobweave.plans.standardize.records import (
    get_latest_records,
    invalid_records,
    valid_records,
)
from jobweave.session import run_concurrently
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.schemas import DATA_TABLES, LONG, TEXT, schema
from jobweave.sources.scratch import materialize, scratch_scope
from jobweave.sources.warehouse import Warehouse

LOGGED_TABLES = (
    "raw_zone",
    "quarantine",
    "canonical_postings",
    "position_records",
    "market_mart",
)
PURGE_LOG_SCHEMA = schema(table_name=TEXT, rows_before=LONG, rows_after=LONG)

# Broadcast up to this many blocked posting ids to avoid shuffling the raw zone.
MAX_BROADCAST_POSTINGS = 250_000

_RAW_ZONE_SCHEMA = StructType(
    [*DATA_TABLES["raw_postings"], StructField("folder", TEXT)]
)


def purge_blocked_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove blocked companies, under any spelling, from the raw zone and downstream tables, and log the row counts.

    If the output folder has no raw zone, it is loaded first. After the purge, every table matches a rebuild from
    the remaining rows: a posting whose current record is blocked falls back to its latest remaining record, or is
    deleted if there is none. A rerun completes an interrupted purge, and nothing is rewritten if no rows are blocked.

    Only superseded files written by this run are deleted. Those from earlier runs may still contain blocked rows
    and are listed in the `folders_to_erase` table.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.has_raw_zone():
        load_raw_zone(inputs, warehouse)
        store_raw_zone(inputs, warehouse)
    publish_market(warehouse)
    log = warehouse.table("purge_log").replace(Purge(warehouse, inputs.rules).run())
    warehouse.erase_own_superseded()
    remaining_folders = [(folder,) for folder in warehouse.superseded_folders()]
    warehouse.table("folders_to_erase").replace(
        spark.createDataFrame(remaining_folders, schema(folder=TEXT))
    )
    return log


class Purge:
    """A single purge pass over a warehouse. Only tables that contain blocked rows are rewritten."""

    def __init__(self, warehouse: Warehouse, rules: Rules):
        self._warehouse = warehouse
        self._rules = rules
        blocked_names = warehouse.spark.range(1).select(
            F.explode(F.lit(rules.blocked_names).cast("array<string>"))
        )
        blocked_keys = derive_fields(
            blocked_names.toDF("company_name"), rules, ["company_key"]
        ).dropna()
        self._is_blocked: Column = fill_null(
            F.col("company_key").isin([key for (key,) in blocked_keys.collect()]), False
        )

    def run(self) -> DataFrame:
        """Purge the tables, verify that no blocked rows remain, and return the before and after row counts."""
        warehouse = self._warehouse
        counts_before = self._census()
        rewrites = {
            "raw_zone": lambda: warehouse.replace_raw_zone(
                self._permitted(self._zone()), "folder"
            ),
            "quarantine": lambda: warehouse.quarantine.replace(
                self._permitted(self._quarantine()), warehouse.quarantine.note()
            ),
        }
        if counts_before["canonical_postings"].blocked:
            self._purge_postings(counts_before["canonical_postings"].blocked)
            self._purge_positions()
        pending_rewrites = (
            rewrite for name, rewrite in rewrites.items() if counts_before[name].blocked
        )
        run_concurrently(
            warehouse.spark, partial(publish_market, warehouse), *pending_rewrites
        )
        counts_after = self._census()
        if unpurged_tables := [
            name for name, counts in counts_after.items() if counts.blocked
        ]:
            raise DataTestFailure(
                f"blocked companies remain in {', '.join(unpurged_tables)}"
            )
        log = [
            (name, counts_before[name].rows, counts_after[name].rows)
            for name in LOGGED_TABLES
        ]
        return warehouse.spark.createDataFrame(log, PURGE_LOG_SCHEMA)

    def _purge_postings(self, blocked_count: int) -> None:
        """Purge the canonical table, re-standardizing only the postings whose current record is blocked."""
        table = self._warehouse.postings
        postings = table.read()
        allowed_records = valid_records(self._permitted(self._zone()), self._rules)
        blocked_ids = postings.filter(self._is_blocked).select("posting_id")
        candidates = allowed_records.join(
            (
                F.broadcast(blocked_ids)
                if blocked_count <= MAX_BROADCAST_POSTINGS
                else blocked_ids
            ),
            "posting_id",
            "left_semi",
        )
        fallbacks = get_latest_records(
            candidates, self._rules, get_source_columns(CANONICAL_COLUMNS)
        )
        unchanged = postings.filter(~self._is_blocked)
        table.rewrite(
            unchanged,
            derive_fields(fallbacks, self._rules, CANONICAL_COLUMNS),
            table.note(),
        )

    @scratch_scope()
    def _purge_positions(self) -> None:
        """Purge position assignments, rematching only the blocks that received fallback postings.

        A blocked company's matching blocks are dropped entirely, so they do not need to be rematched.
        """
        table = self._warehouse.positions
        allowed_assignments = table.read().filter(~self._is_blocked)
        recomputed = materialize(
            recompute_stale_assignments(
                self._warehouse.postings.read(), allowed_assignments
            )
        )
        unchanged = allowed_assignments.join(recomputed, "posting_id", "left_anti")
        table.rewrite(unchanged, recomputed, self._warehouse.canonical_state())

    def _census(self) -> dict[str, Row]:
        """Return each table's total (`rows`) and `blocked` row counts. Duplicate quarantine rows count once."""
        warehouse = self._warehouse
        tables = {
            "raw_zone": self._keyed(self._zone().select("company_name")),
            "quarantine": self._keyed(
                self._quarantine().select("record_id", "company_name").distinct()
            ),
            "canonical_postings": warehouse.postings.read(),
            "position_assignments": warehouse.positions.read(),
            "position_records": warehouse.table("position_records").read(),
            "market_mart": warehouse.table("market_mart")
            .read()
            .selectExpr("string(NULL) AS company_key"),
        }
        aggregates = (
            F.count("*").alias("rows"),
            F.count_if(self._is_blocked).alias("blocked"),
        )
        table_counts = (
            df.agg(F.lit(name).alias("name"), *aggregates)
            for name, df in tables.items()
        )
        return {
            row.name: row for row in reduce(DataFrame.union, table_counts).collect()
        }

    def _zone(self) -> DataFrame:
        return self._warehouse.read_raw_zone(_RAW_ZONE_SCHEMA)

    def _quarantine(self) -> DataFrame:
        quarantine_schema = invalid_records(
            self._zone().drop("folder"), self._rules
        ).schema
        return self._warehouse.quarantine.read_or_empty(quarantine_schema)

    def _permitted(self, raw: DataFrame) -> DataFrame:
        return self._keyed(raw).filter(~self._is_blocked).select("row.*")

    def _keyed(self, raw: DataFrame) -> DataFrame:
        """Return each raw record as an unmodified `row` struct, along with its derived `company_key`."""
        return derive_fields(
            raw.select(F.struct("*").alias("row"), "company_name"),
            self._rules,
            ["row", "company_key"],
        )
