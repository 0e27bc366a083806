"""Backfill the canonical table from the raw zone, one load month at a time."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import typed_literal
from jobweave.functions.dates import to_utc_month
from jobweave.plans.load.merge import MergeCounts, merge_postings
from jobweave.plans.standardize.canonical import canonical_postings
from jobweave.plans.standardize.records import invalid_records, is_valid
from jobweave.session import run_concurrently
from jobweave.sources.inputs import Inputs
from jobweave.sources.warehouse import Warehouse

LOG_SCHEMA = (
    "load_month date, rows_read bigint, rows_quarantined bigint, "
    "inserted bigint, updated bigint, stale bigint, table_rows bigint"
)

LogEntry = dict[str, Any]


def backfill_monthly_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the raw zone into the canonical table month by month, oldest first, and return the load log.

    Each batch's log entry is committed atomically with its rows. A restarted run therefore skips exactly the
    committed batches and retries an incomplete batch against the same table state as the first attempt.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.postings
    batches, monthly_counts = _stage_batches(Inputs(spark, data_dir), warehouse)
    log = _read_completed_batches(warehouse, monthly_counts)
    for entry in monthly_counts[len(log) :]:
        batch = batches.filter(F.col("load_month") == entry["load_month"]).drop(
            "load_month"
        )
        merge_postings(table, batch, partial(_build_commit_metadata, log, entry))
        log = table.note()["load_log"]
    log_df = spark.range(0, 1, 1, 1).select(
        F.inline(typed_literal(log, f"array<struct<{LOG_SCHEMA}>>"))
    )
    return warehouse.table("load_log").replace(log_df)


def _stage_batches(
    inputs: Inputs, warehouse: Warehouse
) -> tuple[DataFrame, list[LogEntry]]:
    """Standardize, quarantine and count all months at once to avoid scanning the raw zone for each month."""
    rules = inputs.rules
    fingerprint = inputs.fingerprint("raw_postings")
    raw = inputs.complete_raw.withColumn("load_month", to_utc_month("loaded_at"))
    monthly_counts = inputs.raw.groupBy(
        to_utc_month("loaded_at").cast("string").alias("load_month")
    ).agg(
        F.count("*").alias("rows_read"),
        F.count_if(~is_valid(rules)).alias("rows_quarantined"),
    )
    staging_table, quarantine_table = (
        warehouse.table(name, "load_month")
        for name in ("monthly_batches", "monthly_quarantine")
    )
    batches, _, count_rows = run_concurrently(
        inputs.spark,
        lambda: staging_table.refresh(
            fingerprint, lambda: canonical_postings(raw, rules, per=["load_month"])
        ),
        lambda: quarantine_table.refresh(
            fingerprint, lambda: invalid_records(raw, rules)
        ),
        monthly_counts.collect,
    )
    return batches, [row.asDict() for row in sorted(count_rows)]


def _read_completed_batches(
    warehouse: Warehouse, monthly_counts: list[LogEntry]
) -> list[LogEntry]:
    """Return the previous run's load log, validating that it matches the earliest months now in the raw zone."""
    version = warehouse.postings.version()
    if version is None:
        return []
    log = (version.note or {}).get("load_log")
    if log is None:
        raise ValueError(
            f"another job has written the canonical table in {warehouse.folder}; backfill a new folder"
        )
    if len(log) > len(monthly_counts) or any(
        not entry.items() <= logged.items()
        for logged, entry in zip(log, monthly_counts)
    ):
        raise ValueError(
            f"months already loaded into {warehouse.folder} have changed since; backfill a new folder"
        )
    return log


def _build_commit_metadata(
    log: list[LogEntry], entry: LogEntry, counts: MergeCounts
) -> dict[str, list[LogEntry]]:
    table_rows = sum(logged["inserted"] for logged in log) + counts["inserted"]
    return {"load_log": [*log, {**entry, **counts, "table_rows": table_rows}]}
