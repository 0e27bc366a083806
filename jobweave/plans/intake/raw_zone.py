"""Write raw rows partitioned by platform, and quarantine those that fail validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import ALL, fill_null
from jobweave.plans.standardize.records import (
    invalid_records,
    is_valid,
    platform_or_unlisted,
)
from jobweave.session import run_concurrently
from jobweave.sources.inputs import Inputs
from jobweave.sources.warehouse import Warehouse


def write_raw_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every raw row unchanged to its platform's partition, and return per-partition statistics.

    Rows are routed without a shuffle, so a dominant platform is written with the same parallelism as it is read.
    """
    return summarize_folders(
        store_raw_zone(Inputs(spark, data_dir), Warehouse(spark, output_dir))
    )


def store_raw_zone(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw zone with the input rows, and return them with their `folder` partition column."""
    routed = inputs.complete_raw.withColumn(
        "folder", platform_or_unlisted(inputs.rules)
    )
    return warehouse.replace_raw_zone(routed, "folder")


def summarize_folders(raw_zone: DataFrame) -> DataFrame:
    """Return the row count, distinct record count and fetch time range per partition, plus a grand total row."""
    partition_stats = raw_zone.groupBy("folder").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("record_id").alias("records"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    # All duplicates of a record are in the same partition, so distinct counts are additive.
    totals = (fill_null(F.sum(name), 0) for name in ("row_count", "records"))
    return partition_stats.union(
        partition_stats.agg(
            F.lit(ALL), *totals, F.min("first_fetched_at"), F.max("last_fetched_at")
        )
    )


def quarantine_raw_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid raw rows to separate tables, and return each invalid record's rejection reasons."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    valid = inputs.raw.filter(is_valid(inputs.rules))
    invalid = invalid_records(inputs.raw, inputs.rules)
    quarantined, _ = run_concurrently(
        spark,
        lambda: warehouse.quarantine.replace(invalid),
        lambda: warehouse.table("valid_records").replace(valid),
    )
    return quarantined.groupBy("record_id", "source_platform", "reasons").agg(
        F.count("*").alias("copies")
    )
