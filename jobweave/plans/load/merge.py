"""Idempotent upserts into the canonical table that tolerate late-arriving rows."""

from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobweave.plans.standardize.canonical import CANONICAL_COLUMNS
from jobweave.plans.standardize.fields import derive_fields, get_source_columns
from jobweave.plans.standardize.records import (
    RECENCY_COLUMNS,
    get_latest_records,
    valid_records,
)
from jobweave.sources.buckets import BucketedTable
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.warehouse import Warehouse

BATCH_START = datetime(2026, 7, 1, tzinfo=UTC)
OUTCOMES = ("inserted", "updated", "stale")

MergeCounts = dict[str, int]


def with_merge_outcome(
    batch: DataFrame, batch_ids: DataFrame, table: BucketedTable
) -> DataFrame:
    """Add each row's merge `outcome`, one of `OUTCOMES`. The batch must have one row per posting_id.

    A new posting is inserted, and an existing one is updated only by a newer record. Only three table columns are
    scanned, and the rows are filtered to `batch_ids` before aggregation. Only the batch is shuffled.
    """
    batch = table.aligned(batch)
    if table.version() is None:
        return batch.withColumn("outcome", F.lit("inserted"))
    # Rows are only superseded by newer records, so a posting's latest record is its current version.
    existing = table.read_with_superseded().join(batch_ids, "posting_id", "left_semi")
    latest = existing.groupBy("posting_id").agg(
        F.max(F.struct(*RECENCY_COLUMNS)).alias("stored")
    )
    outcome = F.when(F.isnull("stored"), "inserted").when(
        F.struct(*RECENCY_COLUMNS) > F.col("stored"), "updated"
    )
    return (
        batch.join(latest, "posting_id", "left")
        .withColumn("outcome", outcome.otherwise("stale"))
        .drop("stored")
    )


def merge_raw_records(
    table: BucketedTable, raw: DataFrame, rules: Rules, note: Any = None
) -> None:
    """Deduplicate raw rows to the latest record per posting and upsert them, dropping stale records before parsing."""
    records = get_latest_records(raw, rules, get_source_columns(CANONICAL_COLUMNS))
    changes = with_merge_outcome(
        records, _get_valid_posting_ids(raw, rules), table
    ).filter("outcome != 'stale'")
    table.add(derive_fields(changes, rules, CANONICAL_COLUMNS), note)


def merge_postings(
    table: BucketedTable, batch: DataFrame, note: Callable[[MergeCounts], Any] = dict
) -> MergeCounts:
    """Upsert a standardized batch and return the row count for each of the `OUTCOMES`.

    `note` receives the counts and returns the metadata to commit with the rows.
    """
    observation = Observation()
    classified = with_merge_outcome(batch, batch.select("posting_id"), table).observe(
        observation,
        *(F.expr(f"count_if(outcome = '{name}') AS {name}") for name in OUTCOMES),
    )
    table.add(
        classified.filter("outcome != 'stale'").drop("outcome"),
        lambda: note(observation.get),
    )
    return observation.get


def split_by_load_time(
    raw: DataFrame, batch_start: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into those loaded before `batch_start` and those loaded at or after it."""
    is_historical = F.col("loaded_at") < batch_start
    return raw.filter(is_historical), raw.filter(~is_historical)


def upsert_canonical_postings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_start: datetime = BATCH_START,
) -> DataFrame:
    """Upsert the rows loaded since `batch_start` into the canonical table and return the action for each posting.

    If the table does not exist, it is first built from the rows loaded before `batch_start`.
    """
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, output_dir).postings
    historical, batch = split_by_load_time(inputs.complete_raw, batch_start)
    if table.version() is None:
        merge_raw_records(table, historical, inputs.rules)
    before_merge = table.read().selectExpr(
        "posting_id", "record_id AS earlier_record_id"
    )
    merge_raw_records(table, batch, inputs.rules)

    batch_ids = _get_valid_posting_ids(batch, inputs.rules).withColumn(
        "is_offered", F.lit(True)
    )
    action = (
        F.when(F.isnull("earlier_record_id"), "inserted")
        .when(F.col("earlier_record_id") != F.col("record_id"), "updated")
        .when(F.col("is_offered"), "stale")
        .otherwise("untouched")
    )
    return (
        table.read()
        .join(before_merge, "posting_id", "left")
        .join(batch_ids, "posting_id", "left")
        .select(
            "posting_id",
            "record_id",
            "fetched_at",
            "title",
            "salary_min",
            "salary_max",
            action.alias("action"),
        )
    )


def _get_valid_posting_ids(raw: DataFrame, rules: Rules) -> DataFrame:
    return valid_records(raw, rules).select("posting_id").distinct()
