"""End-to-end pipeline from the raw zone to the market mart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobweave.plans.load.merge import merge_raw_records
from jobweave.plans.marts.market import check_market_mart, market_mart
from jobweave.plans.resolve.incremental import refresh_positions
from jobweave.plans.resolve.survivorship import build_golden_records
from jobweave.plans.standardize.records import invalid_records
from jobweave.session import run_concurrently
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.schemas import CANONICAL_POSTINGS, create_empty_df
from jobweave.sources.warehouse import Warehouse
from jobweave.streaming.runtime import FILES_PER_BATCH, run_stream


def raw_to_marts_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the quarantine, upsert and position matching stages on the raw zone and publish a validated market mart.

    Each stage commits its table with metadata identifying its inputs. A rerun on the same output folder skips
    up-to-date stages, so the job resumes after an interruption and reads only new raw files.
    """
    warehouse = Warehouse(spark, output_dir)
    load_raw_zone(Inputs(spark, data_dir), warehouse)
    return publish_market(warehouse)


def load_raw_zone(
    inputs: Inputs,
    warehouse: Warehouse,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> None:
    """Incrementally load new raw files. Processed files are tracked only in Spark's file stream checkpoint."""
    raw_stream = inputs.stream("raw_postings", files_per_batch, complete=True)
    writer = raw_stream.writeStream.foreachBatch(
        partial(_load_batch, warehouse, inputs.rules)
    )
    run_stream(inputs.spark, writer, warehouse.checkpoint("canonical_postings"), every)
    if warehouse.postings.version() is None:
        warehouse.postings.replace(create_empty_df(inputs.spark, CANONICAL_POSTINGS))


def publish_market(warehouse: Warehouse) -> DataFrame:
    """Refresh positions, position records and the market mart from the stored canonical table."""
    records = refresh_position_records(warehouse)
    check = partial(
        check_market_mart, postings=warehouse.postings.read(), records=records
    )
    return warehouse.table("market_mart").refresh(
        warehouse.canonical_state(), lambda: market_mart(records), check
    )


def refresh_position_records(warehouse: Warehouse) -> DataFrame:
    """Refresh positions and position records from the stored canonical table and return the records.

    Positions are rewritten one block at a time, and each position_id is the id of a member posting. A record
    therefore stays valid unless that posting was reassigned, so only reassigned postings need to be merged.
    """
    assignments = refresh_positions(warehouse)
    table = warehouse.table("position_records")
    positions_version = warehouse.positions.version()
    merged_version = (table.note() or {}).get("positions_version", 0)

    def build_records_for(position_assignments: DataFrame) -> DataFrame:
        members = position_assignments.select("posting_id", "position_id")
        return build_golden_records(
            warehouse.postings.read().join(members, "posting_id")
        )

    def build_refreshed_records() -> DataFrame:
        if merged_version < positions_version.replaced_in:
            return build_records_for(assignments)
        reassigned = warehouse.positions.written_after(merged_version)
        unchanged = table.read().join(
            reassigned.selectExpr("posting_id AS position_id"),
            "position_id",
            "left_anti",
        )
        return unchanged.unionByName(build_records_for(reassigned))

    return table.refresh(
        {"positions_version": positions_version.number}, build_refreshed_records
    )


def _load_batch(
    warehouse: Warehouse, rules: Rules, raw: DataFrame, batch_id: int
) -> None:
    """Merge a micro-batch of raw rows and quarantine the invalid ones.

    Spark replays an incomplete batch after a restart. The merge then treats already merged rows as stale, and the
    quarantine detects the replay by batch id. The first batch overwrites the quarantine table.
    """
    invalid = invalid_records(raw, rules)
    commit_metadata = {"batch": batch_id}

    def write_quarantine() -> None:
        if warehouse.quarantine.note() != commit_metadata:
            (warehouse.quarantine.add if batch_id else warehouse.quarantine.replace)(
                invalid, commit_metadata
            )

    run_concurrently(
        warehouse.spark,
        partial(merge_raw_records, warehouse.postings, raw, rules),
        write_quarantine,
    )
