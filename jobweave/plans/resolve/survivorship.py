"""Apply survivorship rules to build one golden record per position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import UNKNOWN, count_distinct_codes, fill_null
from jobweave.plans.resolve.positions import read_postings_with_positions
from jobweave.plans.resolve.profiles import BLOCKING_COLUMNS
from jobweave.sources.inputs import Inputs
from jobweave.sources.scratch import scratch_scope
from jobweave.sources.warehouse import Warehouse

_SOURCE_FIELDS = (
    "source_platform",
    "job_title",
    "location",
    "salary_min",
    "salary_max",
    "is_salary_estimated",
    "fetched_at",
    "posted_date",
)


def build_golden_records(resolved_postings: DataFrame) -> DataFrame:
    """Merge canonical postings into one golden record per position_id.

    Title, tier and location take the most frequent known value, with ties going to the smallest. Both salary bounds
    come from one posting, preferring stated over estimated, then a complete range, then the latest fetch. The mode
    buffers and platform set hold only rule-table values, so they stay small regardless of position size.
    """
    salary_priority = F.struct(
        "is_salary_estimated",
        F.isnull("salary_max"),
        -F.unix_micros("fetched_at"),
        "posting_id",
        "salary_min",
        "salary_max",
    )
    merged = resolved_postings.groupBy("position_id", *BLOCKING_COLUMNS).agg(
        F.count("*").alias("postings"),
        count_distinct_codes("source_platform").alias("platform_count"),
        F.mode("job_title", deterministic=True).alias("job_title"),
        fill_null(
            F.mode(F.when(F.col("tier") != UNKNOWN, F.col("tier")), deterministic=True),
            UNKNOWN,
        ).alias("tier"),
        F.mode("location", deterministic=True).alias("location"),
        F.min(F.when(F.isnotnull("salary_min"), salary_priority)).alias("salary"),
        F.min("posted_date").alias("first_posted_date"),
    )
    return merged.selectExpr(
        "position_id",
        "postings",
        "platform_count",
        *BLOCKING_COLUMNS,
        "job_title",
        "tier",
        "location",
        "salary.salary_min",
        "salary.salary_max",
        "salary.posting_id AS salary_posting_id",
        "first_posted_date",
    )


def read_golden_records(inputs: Inputs) -> DataFrame:
    return build_golden_records(read_postings_with_positions(inputs, *_SOURCE_FIELDS))


@scratch_scope()
def position_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one golden record per position, and write the records to the warehouse."""
    warehouse = Warehouse(spark, output_dir)
    return warehouse.table("position_records").replace(
        read_golden_records(Inputs(spark, data_dir))
    )
