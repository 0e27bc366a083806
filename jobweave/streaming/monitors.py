"""Streaming monitors for the raw zone: daily volume, data quality and salary changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.dates import to_utc_date
from jobweave.functions.text import is_blank
from jobweave.plans.standardize.fields import derive_fields
from jobweave.plans.standardize.records import (
    RECENCY_COLUMNS,
    is_valid,
    platform_or_unlisted,
    valid_records,
)
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.warehouse import Warehouse
from jobweave.streaming.runtime import FILES_PER_BATCH, deduplicate_stream, run_stream


def daily_intake(raw: DataFrame, rules: Rules) -> DataFrame:
    """Count records, invalid records and blank salaries per fetch date and platform."""
    records = raw.select(
        "record_id",
        to_utc_date("fetched_at").alias("fetch_day"),
        platform_or_unlisted(rules).alias("source_platform"),
        (~is_valid(rules)).alias("is_invalid"),
        is_blank("salary_text").alias("lacks_salary"),
    )
    return (
        deduplicate_stream(records, "record_id")
        .groupBy("fetch_day", "source_platform")
        .agg(
            F.count("*").alias("records"),
            F.count_if("is_invalid").alias("invalid_records"),
            F.count_if("lacks_salary").alias("blank_salaries"),
        )
    )


def stream_daily_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily volume and data quality metrics per platform. Late records count toward their fetch date."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("daily_intake")
    counts = daily_intake(inputs.stream("raw_postings", files_per_batch), inputs.rules)
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, batch_id: table.replace(batch_df)
    )
    run_stream(spark, writer, warehouse.checkpoint("daily_intake"), every)
    return table.read_or_empty(counts.schema)


def detect_salary_changes(raw: DataFrame, rules: Rules) -> DataFrame:
    """Return the first and last minimum salary of each posting where it ever changed; `direction` is null if equal.

    Min and max are unaffected by arrival order and duplicates, and need constant state per posting.
    """
    records = derive_fields(
        valid_records(raw, rules), rules, ["posting_id", *RECENCY_COLUMNS, "salary_min"]
    )
    salary_by_recency = F.struct(*RECENCY_COLUMNS, "salary_min")
    postings = (
        records.filter("salary_min IS NOT NULL")
        .groupBy("posting_id")
        .agg(
            F.min(salary_by_recency).alias("first"),
            F.max(salary_by_recency).alias("last"),
            (F.min("salary_min") < F.max("salary_min")).alias("has_moved"),
        )
    )
    salary_delta = F.col("last.salary_min") - F.col("first.salary_min")
    return postings.filter("has_moved").select(
        "posting_id",
        F.col("first.salary_min").alias("first_salary"),
        F.col("last.salary_min").alias("last_salary"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.when(salary_delta > 0, "raised")
        .when(salary_delta < 0, "lowered")
        .alias("direction"),
    )


def stream_salary_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of postings whose minimum salary has been raised or lowered since it was first seen.

    When a salary reverts to its original value, a row with a null `direction` replaces the revision as a tombstone.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.keyed_table("salary_revisions", "posting_id")
    changes = detect_salary_changes(
        inputs.stream("raw_postings", files_per_batch), inputs.rules
    )
    writer = changes.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.add(batch_df)
    )
    run_stream(spark, writer, warehouse.checkpoint("salary_revisions"), every)
    return table.read_or_empty(changes.schema).filter("direction IS NOT NULL")
