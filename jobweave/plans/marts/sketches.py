"""Approximate dashboard metrics, computed from mergeable sketches to avoid shuffling every value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import ALL, UNKNOWN, fill_null
from jobweave.functions.dates import to_utc_date
from jobweave.functions.text import is_blank
from jobweave.plans.quality.coverage import MAX_THRESHOLDS
from jobweave.plans.standardize.canonical import read_postings
from jobweave.plans.standardize.fields import derive_fields
from jobweave.plans.standardize.records import is_valid
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.warehouse import Warehouse

# The theta sketch keeps the 2^14 smallest hashes. It is exact below that cardinality, with a 0.8% standard error above.
THETA_LG_ENTRIES = 14

QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}
QUANTILE_ACCURACY = 2_000

# A frequent-items sketch of this size has an error below 0.025% of the row count. A 0.45% threshold therefore
# includes every company with a share above 0.5% and none below 0.4%, so at most 250 companies qualify.
TRACKED_COMPANIES = 10_000
DOMINANT_SHARE = 0.0045
MAX_DOMINANT_COMPANIES = 250
MERGE_GROUPS = 1_024


def company_sketches(raw: DataFrame, rules: Rules) -> DataFrame:
    """Count valid rows and build a theta sketch of their companies per platform and month.

    The sketch is insensitive to row order and duplicates.
    """
    valid_rows = derive_fields(
        raw.filter(is_valid(rules)),
        rules,
        ["source_platform", "fetched_at", "company_key"],
    )
    month = F.substring(
        to_utc_date("fetched_at").cast("string"), 1, len("YYYY-MM")
    ).alias("fetch_month")
    sketch = F.theta_sketch_agg("company_key", THETA_LG_ENTRIES)
    return valid_rows.groupBy("source_platform", month).agg(
        F.count("*").alias("row_count"), sketch.alias("sketch")
    )


def estimate_distinct_companies(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches to estimate distinct companies per platform and month, with subtotals and a grand total."""
    aggregates = (
        fill_null(F.sum("row_count"), 0).alias("row_count"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", THETA_LG_ENTRIES)).alias(
            "companies"
        ),
    )
    dimensions = ["source_platform", "fetch_month"]
    estimates = (
        sketches.groupingSets([dimensions, *([dim] for dim in dimensions)], *dimensions)
        .agg(*aggregates)
        .fillna(ALL)
    )
    return estimates.union(sketches.agg(F.lit(ALL), F.lit(ALL), *aggregates))


def approx_distinct_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable company sketches and use them to estimate distinct companies per platform and month."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return estimate_distinct_companies(
        warehouse.table("company_sketches").replace(
            company_sketches(inputs.raw, inputs.rules)
        )
    )


def estimate_salary_quantiles(postings: DataFrame) -> DataFrame:
    """Estimate the `QUANTILES` of `salary_min` per location and job family, with a subtotal per location."""
    with_salary = postings.filter("salary_min IS NOT NULL").fillna(
        {"location": UNKNOWN}
    )
    estimates = with_salary.groupingSets(
        [["location", "job_family_group"], ["location"]], "location", "job_family_group"
    ).agg(
        F.count("*").alias("postings"),
        F.percentile_approx(
            "salary_min", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return estimates.fillna(ALL).withColumns(quantile_columns).drop("quantiles")


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate starting-salary quantiles by location and job family for a market dashboard."""
    return estimate_salary_quantiles(
        read_postings(
            Inputs(spark, data_dir), "location", "job_family_group", "salary_min"
        )
    )


def find_dominant_companies(df: DataFrame) -> DataFrame:
    """Find `company_key` values with about 0.5% of the rows or more. Per-task sketches are merged in two stages."""
    partial_sketches = df.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(company_key, {TRACKED_COMPANIES})").alias(
            "sketch"
        ),
    )
    # Spark cannot combine zero sketches. Group by a constant key so that tasks with no input skip the combine.
    merged = partial_sketches.groupBy(F.lit(ALL)).agg(
        F.sum("rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_COMPANIES})").alias("sketch"),
    )
    top_companies = merged.selectExpr(
        "total_rows",
        f"inline(approx_top_k_estimate(sketch, {MAX_DOMINANT_COMPANIES})) AS (company_key, estimated_rows)",
    )
    share = F.col("estimated_rows") / F.col("total_rows")
    over_cap = share > MAX_THRESHOLDS["top_company_share"]
    heavy_hitters = top_companies.filter(share > DOMINANT_SHARE)
    return heavy_hitters.select(
        "company_key", "total_rows", "estimated_rows", over_cap.alias("over_cap")
    )


def approx_dominant_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter companies in a single scan of the raw zone and flag those above the company share cap."""
    inputs = Inputs(spark, data_dir)
    return find_dominant_companies(
        derive_fields(
            inputs.raw.filter(~is_blank("company_name")), inputs.rules, ["company_key"]
        )
    )
