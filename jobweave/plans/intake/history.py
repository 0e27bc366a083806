"""Posting change history (SCD Type 2) and reporting on late-arriving records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY, to_utc_month
from jobweave.operators.ordered import (
    RunningAggregate,
    split_into_slices,
    with_running_aggregates,
)
from jobweave.plans.standardize.fields import derive_fields
from jobweave.plans.standardize.records import RECENCY_COLUMNS, valid_records
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.scratch import scratch_scope
from jobweave.sources.warehouse import Warehouse

TRACKED_FIELDS = ("title", "salary_min", "salary_max")
LATE_AFTER_SECONDS = SECONDS_PER_DAY

_POSTING_KEY = ["posting_id"]


def build_posting_versions(raw: DataFrame, rules: Rules) -> DataFrame:
    """Collapse a posting's consecutive records with identical `TRACKED_FIELDS` into one row per version."""
    records = derive_fields(
        valid_records(raw, rules),
        rules,
        ["posting_id", *RECENCY_COLUMNS, *TRACKED_FIELDS],
    ).distinct()
    sliced = split_into_slices(records, _POSTING_KEY, RECENCY_COLUMNS).withColumn(
        "state", F.struct(*TRACKED_FIELDS)
    )
    with_lag_lead = with_running_aggregates(
        sliced,
        _POSTING_KEY,
        RECENCY_COLUMNS,
        previous=RunningAggregate("max", F.struct(*RECENCY_COLUMNS, "state")),
        next_fetched_at=RunningAggregate("min", "fetched_at", side="after"),
    )
    with_edit_flag = with_lag_lead.withColumn(
        "is_edit", F.expr("int(NOT state <=> previous.state)")
    )
    with_edit_count = with_running_aggregates(
        with_edit_flag,
        _POSTING_KEY,
        RECENCY_COLUMNS,
        earlier_edits=RunningAggregate("sum", "is_edit"),
    )
    return with_edit_count.groupBy(
        "posting_id", F.expr("int(earlier_edits + is_edit) AS version"), *TRACKED_FIELDS
    ).agg(
        F.min("fetched_at").alias("valid_from"),
        F.when(
            F.count("next_fetched_at") == F.count("*"), F.max("next_fetched_at")
        ).alias("valid_to"),
        F.count("*").alias("records"),
    )


@scratch_scope()
def posting_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each posting's title and salary history as numbered versions with validity periods."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return warehouse.table("posting_history").replace(
        build_posting_versions(inputs.table_on_all_cores("raw_postings"), inputs.rules)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion delay and the number of late and outdated records per platform and load month.

    A record is outdated if a more recently fetched record of the same posting was loaded before it.
    """
    inputs = Inputs(spark, data_dir)
    # Break fetched_at ties by loaded_at, so a tied record that sorts later was never loaded earlier.
    sort_columns = ["fetched_at", "loaded_at", "record_id"]
    records = (
        valid_records(inputs.raw, inputs.rules)
        .select("posting_id", "source_platform", *sort_columns)
        .distinct()
    )
    with_superseded_time = with_running_aggregates(
        split_into_slices(records, _POSTING_KEY, sort_columns),
        _POSTING_KEY,
        sort_columns,
        overtaken_at=RunningAggregate("min", "loaded_at", side="after"),
    )
    delay_seconds = F.floor(
        (F.unix_micros("loaded_at") - F.unix_micros("fetched_at")) / MICROS_PER_SECOND
    )
    return with_superseded_time.groupBy(
        "source_platform", to_utc_month("loaded_at").alias("load_month")
    ).agg(
        F.count("*").alias("records"),
        F.count_if(delay_seconds > LATE_AFTER_SECONDS).alias("late_records"),
        F.max(delay_seconds).alias("max_delay_seconds"),
        F.count_if(F.col("overtaken_at") < F.col("loaded_at")).alias(
            "outdated_records"
        ),
    )
