"""Apply individual standardization rules to all raw records, including invalid ones.

These jobs preview a rule's effect before the data is loaded. Rows that share a record_id are duplicates, so
each job parses in the scan stage and deduplicates only the projected columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.skills import mentioned_skills
from jobweave.functions.text import clean, is_blank
from jobweave.operators.skew import with_group_aggregates
from jobweave.plans.standardize.fields import (
    SALARY_FIELDS,
    SKILL_TEXT_COLUMNS,
    derive_fields,
)
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules


def normalize_posting_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize character width, kana composition and whitespace in the main text columns."""
    source_columns = {
        "company_name": "company_name",
        "title": "raw_title",
        "salary_text": "salary_text",
        "employment_type": "employment_type",
        "description_text": "description_raw",
    }
    cleaned_columns = (
        clean(source).alias(name) for name, source in source_columns.items()
    )
    return (
        Inputs(spark, data_dir)
        .table_on_all_cores("raw_postings")
        .select("record_id", *cleaned_columns)
        .distinct()
    )


def split_field_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the location, description, requirements and preferred fields into platform label and value."""
    label_value_columns = (
        name for column in SKILL_TEXT_COLUMNS for name in (f"{column}_label", column)
    )
    return _derive_record_fields(
        spark, data_dir, "location_label", "location_text", *label_value_columns
    )


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip 【tags】, ◆suffixes and (qualifiers) from job titles and return them as tags."""
    return _derive_record_fields(spark, data_dir, "title_core", "tags")


def map_title_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each free-form title to the longest taxonomy title it contains and that title's job family."""
    return _derive_record_fields(
        spark, data_dir, "job_title", "job_family_group", "matched_in"
    )


def parse_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse annual, monthly, plain-yen and in-description salaries into an annual range in man-yen."""
    return _derive_record_fields(spark, data_dir, *SALARY_FIELDS, "salary_type")


def parse_posted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse posted dates, distinguish missing from invalid values, and compute each posting's age in days."""
    return _derive_record_fields(
        spark, data_dir, "posted_date", "date_status", "age_days"
    )


def infer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the seniority tier from the required years of experience and flag requirements spanning multiple tiers."""
    return _derive_record_fields(
        spark, data_dir, "required_years", "tier", "is_tier_blended"
    )


def parse_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first location (a prefecture or full remote) from the location text."""
    return _derive_record_fields(
        spark, data_dir, "location", "places_named", "is_full_remote"
    )


def canonical_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record's channel as direct, agency or company-owned, and extract the agency name if present."""
    return _derive_record_fields(spark, data_dir, "channel", "agency_name")


def extract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and canonical skill, with flags for the text columns that mention it."""
    inputs = Inputs(spark, data_dir)
    text_df = derive_fields(
        inputs.table_on_all_cores("raw_postings"),
        inputs.rules,
        ["record_id", *SKILL_TEXT_COLUMNS],
    )
    skills_df = text_df.withColumns(
        {
            name: mentioned_skills(F.col(name), inputs.rules.skill_aliases)
            for name in SKILL_TEXT_COLUMNS
        }
    )
    mentions_df = skills_df.distinct().withColumn(
        "skill", F.explode(F.array_distinct(F.concat(*SKILL_TEXT_COLUMNS)))
    )
    flags = (
        F.array_contains(name, F.col("skill")).alias(f"in_{name}")
        for name in SKILL_TEXT_COLUMNS
    )
    return mentions_df.select("record_id", "skill", *flags)


def count_company_spellings(raw_df: DataFrame, rules: Rules) -> DataFrame:
    """Return company_name, company_key, row_count and first_loaded_at for each non-blank written_company_name.

    Rows are aggregated first so that each spelling is normalized only once.
    """
    grouped_by_name = raw_df.filter(~is_blank("company_name")).groupBy("company_name")
    counts_df = grouped_by_name.agg(
        F.count("*").alias("row_count"), F.min("loaded_at").alias("first_loaded_at")
    )
    spellings_df = counts_df.withColumn("written_company_name", F.col("company_name"))
    return derive_fields(spellings_df, rules, [*spellings_df.columns, "company_key"])


def company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the matching key for each company name spelling and count the spellings per key."""
    inputs = Inputs(spark, data_dir)
    spellings_df = count_company_spellings(inputs.raw, inputs.rules)
    names_df = spellings_df.selectExpr(
        "written_company_name AS company_name", "company_key", "row_count"
    )
    return with_group_aggregates(
        names_df, ["company_key"], "company_name", spellings=F.count("*")
    )


def _derive_record_fields(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return derive_fields(
        inputs.table_on_all_cores("raw_postings"), inputs.rules, ["record_id", *fields]
    ).distinct()
