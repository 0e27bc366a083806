"""Build the canonical postings table, with one standardized row per posting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobweave.functions.salaries import prefilter_salary_text
from jobweave.operators.expectations import expect_key
from jobweave.plans.standardize.fields import (
    SALARY_FIELDS,
    derive_fields,
    get_source_columns,
)
from jobweave.plans.standardize.records import get_latest_records, invalid_records
from jobweave.session import run_concurrently
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.schemas import CANONICAL_POSTINGS, require_schema
from jobweave.sources.warehouse import Warehouse

CANONICAL_COLUMNS = tuple(CANONICAL_POSTINGS.names)


def canonical_postings(
    raw_df: DataFrame,
    rules: Rules,
    columns: Sequence[str] = CANONICAL_COLUMNS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Standardize the latest valid record for each posting. Records are deduplicated before any text is parsed.

    `columns` may include any standardized field, any raw column and first_fetched_at.
    """
    if "description_raw" not in get_source_columns(
        [name for name in columns if name not in SALARY_FIELDS]
    ):
        # Descriptions are most of the data. If only salary parsing needs them, prefilter them to reduce shuffle size.
        raw_df = raw_df.withColumn(
            "description_raw", prefilter_salary_text(raw_df["description_raw"])
        )
    return derive_fields(
        get_latest_records(raw_df, rules, get_source_columns(columns), per),
        rules,
        [*columns, *per],
    )


def read_postings(inputs: Inputs, *columns: str) -> DataFrame:
    """Return the requested canonical posting columns for the entire raw zone."""
    return canonical_postings(inputs.raw, inputs.rules, list(dict.fromkeys(columns)))


def validate_canonical(postings: DataFrame) -> None:
    require_schema("the canonical table", postings.schema, CANONICAL_POSTINGS)
    expect_key(postings, ["posting_id"])


def standardize_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a validated postings table from the raw zone and quarantine invalid records with rejection reasons.

    A posting with an unparseable salary, date, location or title is retained, with that value missing.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    postings = canonical_postings(inputs.complete_raw, inputs.rules)
    stored_df, _ = run_concurrently(
        spark,
        lambda: warehouse.postings.replace(postings, check=validate_canonical),
        lambda: warehouse.quarantine.replace(
            invalid_records(inputs.complete_raw, inputs.rules)
        ),
    )
    return stored_df
