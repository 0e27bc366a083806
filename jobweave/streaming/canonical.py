"""Streaming upserts into the canonical postings table."""

from pyspark.sql import DataFrame, SparkSession

from jobweave.plans.load.full_run import load_raw_zone
from jobweave.sources.inputs import Inputs
from jobweave.sources.warehouse import Warehouse
from jobweave.streaming.runtime import FILES_PER_BATCH

REPORTED_COLUMNS = (
    "posting_id",
    "record_id",
    "fetched_at",
    "company_key",
    "title",
    "job_family_group",
    "tier",
    "location",
    "salary_min",
    "salary_max",
)


def stream_canonical_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Standardize incoming raw records, upsert them into the canonical table and return its main columns."""
    warehouse = Warehouse(spark, output_dir)
    load_raw_zone(Inputs(spark, data_dir), warehouse, files_per_batch, every)
    return warehouse.postings.read().select(*REPORTED_COLUMNS)
