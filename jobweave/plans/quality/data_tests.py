"""Data quality tests for the mart inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import map_lookup, fill_null
from jobweave.functions.dates import to_utc_date
from jobweave.functions.salaries import PERMANENT_EMPLOYMENT, SALARY_FLOOR
from jobweave.operators.expectations import find_key_violations
from jobweave.operators.reports import listed
from jobweave.plans.standardize.canonical import read_postings
from jobweave.plans.standardize.fields import derive_fields
from jobweave.plans.standardize.record_views import count_company_spellings
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.scratch import materialize_and_measure, scratch_scope
from jobweave.sources.tables import Table
from jobweave.sources.warehouse import Warehouse

TESTED_COLUMNS = (
    "posting_id",
    "company_key",
    "location",
    "employment_type",
    "job_family_group",
    "tier",
    "salary_min",
    "posted_date",
    "fetched_at",
)


def run_posting_tests(
    postings: DataFrame, rules: Rules, failures_table: Table
) -> DataFrame:
    """Run all tests on canonical postings in one pass, write the failing rows, and return one row per test."""
    test_input, metrics = materialize_and_measure(
        postings.selectExpr(*TESTED_COLUMNS), rows=F.count("*")
    )
    key_violations = find_key_violations(test_input, ["posting_id"]).withColumnRenamed(
        "count", "id_count"
    )
    failure_conditions = _build_failure_conditions(rules)
    failed_tests = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    failures = failures_table.replace(
        test_input.join(key_violations, "posting_id", "left").select(
            F.explode(failed_tests).alias("test_name"), *TESTED_COLUMNS
        )
    )
    counts = failures.groupBy("test_name").agg(
        F.count("*").alias("failures"), F.min("posting_id").alias("example")
    )
    return (
        listed(postings.sparkSession, "test_name", failure_conditions)
        .join(counts, "test_name", "left")
        .select(
            "test_name",
            F.lit(metrics["rows"]).cast("long").alias("rows_tested"),
            fill_null("failures", 0).alias("failures"),
            F.isnull("failures").alias("passed"),
            F.col("example").alias("example_posting_id"),
        )
    )


@scratch_scope()
def mart_data_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run unique, not-null, accepted-value, relationship and range tests on the canonical postings."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    postings = read_postings(inputs, *TESTED_COLUMNS)
    return run_posting_tests(
        postings, inputs.rules, warehouse.table("data_test_failures")
    )


def blocklist_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each blocked company is absent from the raw zone, by exact name and by normalized company key."""
    inputs = Inputs(spark, data_dir)
    blocklist = inputs.rules.table("blocked_companies").withColumn(
        "blocked", F.col("company_name")
    )
    blocked_keys = derive_fields(blocklist, inputs.rules, ["blocked", "company_key"])
    matches = blocked_keys.join(
        count_company_spellings(inputs.raw, inputs.rules), "company_key"
    ).groupBy("blocked")
    counts = matches.agg(
        F.expr("sum(row_count) FILTER (WHERE written_company_name = blocked)").alias(
            "exact_rows"
        ),
        F.sum("row_count").alias("key_rows"),
        F.min("first_loaded_at").alias("first_loaded_at"),
    )
    return (
        blocklist.join(counts, "blocked", "left")
        .drop("blocked")
        .fillna(0)
        .withColumn("passed", F.col("key_rows") == 0)
    )


def salary_band_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advertised starting salaries below, within and above the band of the inferred tier."""
    inputs = Inputs(spark, data_dir)
    bands = {
        tier.tier: {"low": tier.band_min, "high": tier.band_max}
        for tier in inputs.rules.tiers
    }
    postings = read_postings(inputs, "tier", "job_family_group", "salary_min").filter(
        "salary_min IS NOT NULL"
    )
    with_band = postings.withColumn(
        "band", map_lookup(F.col("tier"), bands, "struct<low:int,high:int>")
    )
    counts = with_band.groupBy("tier", "job_family_group").agg(
        F.count("band").alias("postings"),
        F.expr("count_if(salary_min < band.low)").alias("below_band"),
        F.expr("count_if(salary_min BETWEEN band.low AND band.high)").alias(
            "within_band"
        ),
        F.expr("count_if(salary_min > band.high)").alias("above_band"),
    )
    return counts.filter("postings > 0").withColumn(
        "within_share", F.col("within_band") / F.col("postings")
    )


def _build_failure_conditions(rules: Rules) -> dict[str, Column]:
    """Return each test's failure condition. Comparisons with null yield null, so nulls fail only the not-null tests."""
    return {
        "unique_posting_id": F.col("id_count") > 1,
        "not_null_company_key": F.isnull("company_key"),
        "not_null_location": F.isnull("location"),
        "not_null_employment_type": F.isnull("employment_type"),
        "accepted_employment_type": F.col("employment_type") != PERMANENT_EMPLOYMENT,
        "known_job_family": ~F.col("job_family_group").isin(rules.families),
        "known_tier": ~F.col("tier").isin(rules.tier_names),
        "salary_floor": F.col("salary_min") < SALARY_FLOOR,
        "posted_before_fetched": F.col("posted_date") > to_utc_date("fetched_at"),
    }
