"""Coverage checks that verify a batch of test adverts is diverse enough to exercise standardization and matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import map_lookup, fill_null, safe_divide
from jobweave.functions.salaries import PAY_TYPES
from jobweave.functions.tiers import MISSING_TIER_VALUES
from jobweave.operators.reports import explode_report_rows
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.schemas import ADVERT_MANIFEST
from jobweave.sources.sheets import read_sheets
from jobweave.sources.warehouse import Warehouse

# Inclusive lower and upper bounds that a batch must satisfy, keyed by check name.
MIN_THRESHOLDS = {
    "row_count": 1,
    "distinct_companies": 20,
    "tier_exceptions": 1,
    "tier_blended": 5,
    "negative_controls": 10,
}
MAX_THRESHOLDS = {
    "top_company_share": 0.15,
    "missing_families": 0,
    "thin_families": 0,
    "missing_platforms": 0,
    "missing_tiers": 0,
    "missing_salary_types": 0,
}
MIN_TITLES_PER_FAMILY = 3

_AUDITED_COLUMNS = (
    "company",
    "job_family_group",
    "source_platform",
    "tier",
    "salary_type",
    "tier_blended",
    "is_negative_control",
)


def coverage_checks(manifest: DataFrame, rules: Rules) -> DataFrame:
    """Audit a manifest's string columns and return one row per check: check_name, observed, threshold and passed.

    The raw values are audited, since cleaning would remove the variation being checked. All checks are
    computed in a single scan, and one failure never masks another.
    """
    value, row_count = F.col("value"), F.col("rows")

    def restrict_to(column: str, measure: Column) -> Column:
        return F.when(F.col("column") == column, measure)

    def count_matching_rows(column: str, *values: str) -> Column:
        return fill_null(
            F.sum(restrict_to(column, F.when(value.isin(*values), row_count))), 0
        )

    def count_missing_values(column: str, expected: Sequence[str]) -> Column:
        return len(expected) - F.count_if(
            restrict_to(column, value.isin(list(expected)))
        )

    total_rows = fill_null(F.sum(restrict_to("company", row_count)), 0)
    checks = _build_threshold_checks(
        row_count=total_rows,
        distinct_companies=F.count(restrict_to("company", value)),
        top_company_share=fill_null(
            safe_divide(F.max(restrict_to("company", row_count)), total_rows), 0
        ),
        missing_families=count_missing_values("job_family_group", rules.families),
        thin_families=F.count_if(
            restrict_to("job_family_group", F.col("titles") < MIN_TITLES_PER_FAMILY)
        ),
        missing_platforms=count_missing_values("source_platform", rules.platform_codes),
        missing_tiers=count_missing_values("tier", rules.tier_names),
        missing_salary_types=count_missing_values("salary_type", PAY_TYPES),
        tier_exceptions=count_matching_rows("tier", *MISSING_TIER_VALUES),
        tier_blended=count_matching_rows("tier_blended", "True"),
        negative_controls=count_matching_rows("is_negative_control", "True"),
    )
    return _count_column_values(manifest).select(checks)


def summarize_checks(checks: DataFrame) -> DataFrame:
    """Return one row with the overall pass status, failed check names and observed values for `MIN_THRESHOLDS`."""
    check_name = F.col("check_name")
    totals = (
        F.max(F.when(check_name == metric, F.col("observed")))
        .cast("long")
        .alias(metric)
        for metric in MIN_THRESHOLDS
    )
    failed_checks = F.sort_array(F.collect_list(F.when(~F.col("passed"), check_name)))
    return checks.agg(
        F.bool_and("passed").alias("passed"),
        F.array_join(failed_checks, ",").alias("failed_checks"),
        *totals
    )


def store_audit(manifest: DataFrame, rules: Rules, warehouse: Warehouse) -> DataFrame:
    """Write a manifest's `coverage_checks` and `summarize_checks` results, and return the checks."""
    checks = warehouse.table("coverage_checks").replace(
        coverage_checks(manifest, rules)
    )
    warehouse.table("coverage_verdict").replace(summarize_checks(checks))
    return checks


def audit_manifest_sheets(
    spark: SparkSession, data_dir: str, sheets: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the coverage of the test adverts in a CSV manifest, and write the check results and a summary row."""
    manifest = read_sheets(spark, sheets, ADVERT_MANIFEST)
    return store_audit(manifest, Rules(spark, data_dir), Warehouse(spark, output_dir))


def coverage_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the advert manifest's coverage audit, with its pass status and batch totals."""
    inputs = Inputs(spark, data_dir)
    return summarize_checks(
        coverage_checks(inputs.table("advert_manifest"), inputs.rules)
    )


def family_title_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct titles and unused taxonomy titles for each job family in the advert manifest."""
    inputs = Inputs(spark, data_dir)
    taxonomy_titles = map_lookup(
        F.col("job_family_group"), inputs.rules.titles_by_family, "array<string>"
    )
    matched_title_count = F.count_if(F.array_contains(taxonomy_titles, F.col("title")))
    title_counts = (
        inputs.table("advert_manifest")
        .fillna("")
        .groupBy("job_family_group", "title")
        .count()
    )
    return title_counts.groupBy("job_family_group").agg(
        F.sum("count").alias("adverts"),
        F.count("*").alias("titles"),
        matched_title_count.alias("taxonomy_titles"),
        (fill_null(F.array_size(taxonomy_titles), 0) - matched_title_count).alias(
            "unused_titles"
        ),
        (F.count("*") < MIN_TITLES_PER_FAMILY).alias("is_thin"),
    )


def _count_column_values(manifest: DataFrame) -> DataFrame:
    """Unpivot the audited columns and count `rows` per (`column`, `value`), plus distinct `titles` per job family."""
    unpivot_expr = explode_report_rows(
        {
            "column": name,
            "value": F.col(name),
            "title": F.col("title") if name == "job_family_group" else "",
        }
        for name in _AUDITED_COLUMNS
    )
    grouped = manifest.fillna("").select(unpivot_expr).groupBy("column", "value")
    return grouped.agg(
        F.count("*").alias("rows"), F.count_distinct("title").alias("titles")
    )


def _build_threshold_checks(**metrics: Column) -> Column:
    return explode_report_rows(
        {
            "check_name": name,
            "observed": value.cast("double"),
            "threshold": float((MIN_THRESHOLDS | MAX_THRESHOLDS)[name]),
            "passed": (
                value >= MIN_THRESHOLDS[name]
                if name in MIN_THRESHOLDS
                else value <= MAX_THRESHOLDS[name]
            ),
        }
        for name, value in metrics.items()
    )
