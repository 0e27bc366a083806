"""Load a zone of plain per-platform Parquet folders and reconcile its row counts."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.operators.expectations import expect_empty
from jobweave.plans.load.full_run import publish_market, refresh_position_records
from jobweave.plans.load.merge import merge_raw_records
from jobweave.plans.resolve.incremental import refresh_and_read_postings
from jobweave.plans.standardize.records import invalid_records, is_valid
from jobweave.session import run_concurrently
from jobweave.sources.platform_folders import read_zone_files, list_zone_files
from jobweave.sources.rules import Rules
from jobweave.sources.schemas import BOOLEAN, LONG, RAW_POSTINGS, TEXT, schema
from jobweave.sources.warehouse import Warehouse
from jobweave.streaming.runtime import FILES_PER_BATCH

# Collection metadata columns that are missing from advert-only zones, such as generated batches.
COLLECTION_COLUMNS = ("record_id", "fetched_at", "loaded_at")
LEDGER_SCHEMA = schema(
    file=TEXT, folder=TEXT, record_id=LONG, is_valid=BOOLEAN, copies=LONG
)


def fill_record_metadata(raw: DataFrame) -> DataFrame:
    """Fill a null record_id with a negative hash of the row, and a null loaded_at with fetched_at."""
    record_id = F.coalesce(
        "record_id", F.xxhash64(*RAW_POSTINGS.names).bitwiseOR(-(2**63))
    )
    return raw.withColumns(
        {"record_id": record_id, "loaded_at": F.coalesce("loaded_at", "fetched_at")}
    )


def load_zone_files(
    warehouse: Warehouse, rules: Rules, zone: str, optional_columns: Sequence[str] = ()
) -> DataFrame:
    """Load the zone files that are not yet in the ledger and return the ledger, which lists each file's records.

    Each batch is written to the ledger last. Retries are safe because the merge is idempotent and the quarantine
    is keyed by file.
    """
    spark = warehouse.spark
    ledger = warehouse.table("zone_ledger")
    all_files = spark.createDataFrame(
        pa.table({"file": pa.array(list_zone_files(spark, zone), pa.string())})
    )
    new_files = sorted(
        file
        for (file,) in all_files.subtract(
            ledger.read_or_empty(LEDGER_SCHEMA).select("file").distinct()
        ).collect()
    )
    batches = [
        new_files[start : start + FILES_PER_BATCH]
        for start in range(0, len(new_files), FILES_PER_BATCH)
    ]
    for files in batches or ([] if ledger.version() else [[]]):
        raw = fill_record_metadata(
            read_zone_files(spark, zone, files, RAW_POSTINGS, optional_columns)
        )
        run_concurrently(
            spark,
            partial(merge_raw_records, warehouse.postings, raw, rules),
            partial(
                warehouse.keyed_table("folder_quarantine", "file").add,
                invalid_records(raw, rules),
            ),
        )
        ledger.add(
            raw.groupBy("file", "folder", "record_id", is_valid(rules))
            .count()
            .toDF(*LEDGER_SCHEMA.names)
        )
    return ledger.read()


def load_platform_folders(
    spark: SparkSession, data_dir: str, zone: str, output_dir: str | None = None
) -> DataFrame:
    """Merge an advert-only zone of per-platform folders into the canonical table and publish the market mart.

    These folders, such as a generated batch, have no collection timestamps or record ids. The timestamps default
    to the file's timestamp, and the record id defaults to a negative hash of the row.
    """
    warehouse = Warehouse(spark, output_dir)
    load_zone_files(warehouse, Rules(spark, data_dir), zone, COLLECTION_COLUMNS)
    return publish_market(warehouse)


def zone_source_mart(
    spark: SparkSession, data_dir: str, zone: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw records from a zone's per-platform folders, reconcile row counts and report platform contributions.

    Column types may differ between files, but the job fails if a file is missing a raw column.
    """
    warehouse = Warehouse(spark, output_dir)
    ledger = load_zone_files(warehouse, Rules(spark, data_dir), zone)
    build_mart = partial(
        source_mart,
        ledger,
        refresh_position_records(warehouse),
        refresh_and_read_postings(warehouse),
    )
    return warehouse.table("source_mart").refresh(
        warehouse.canonical_state(), build_mart, check=_check_row_reconciliation
    )


def source_mart(
    ledger: DataFrame, records: DataFrame, postings: DataFrame
) -> DataFrame:
    """Count each folder's rows by load outcome, along with the positions and salaries its postings contribute."""
    postings = postings.withColumnRenamed("source_platform", "folder")
    distinct_records = ledger.groupBy("folder", "record_id", "is_valid").agg(
        F.sum("copies").alias("copies")
    )
    outcome_counts = (
        distinct_records.join(postings, ["folder", "record_id"], "left")
        .groupBy("folder")
        .agg(
            F.expr("sum(copies) AS raw_rows"),
            F.expr("sum(if(is_valid, 0, copies)) AS quarantined_rows"),
            F.expr("sum(if(is_valid, copies - 1, 0)) AS repeated_rows"),
            F.expr("count_if(is_valid AND posting_id IS NULL) AS superseded_rows"),
        )
    )
    salary_posting_ids = records.select("salary_posting_id").dropna()
    with_salary_source = postings.join(
        salary_posting_ids, F.expr("posting_id = salary_posting_id"), "left"
    )
    posting_counts = with_salary_source.groupBy("folder").agg(
        F.count("*").alias("postings"),
        F.count("salary_posting_id").alias("salaries_supplied"),
    )
    folders_by_position = postings.groupBy("position_id").agg(
        F.collect_set("folder").alias("folders")
    )
    position_counts = (
        folders_by_position.withColumn("folder", F.explode("folders"))
        .groupBy("folder")
        .agg(
            F.count("*").alias("positions"),
            F.count_if(F.size("folders") == 1).alias("exclusive_positions"),
        )
    )
    mart = (
        outcome_counts.join(posting_counts, "folder", "left")
        .join(position_counts, "folder", "left")
        .fillna(0)
    )
    return mart.select(
        *outcome_counts.columns,
        "postings",
        "positions",
        "exclusive_positions",
        "salaries_supplied"
    )


def _check_row_reconciliation(mart: DataFrame) -> None:
    mismatches = mart.filter(
        "raw_rows != quarantined_rows + repeated_rows + superseded_rows + postings"
    )
    expect_empty(mismatches, "a folder's rows are not all accounted for")
