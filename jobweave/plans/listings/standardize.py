"""Standardize manually collected comparison sheets with free-text cells and possibly spreadsheet-corrupted ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions import identifiers, salaries
from jobweave.functions.common import map_lookup
from jobweave.functions.text import clean, null_if_empty, parse_integer
from jobweave.operators.ordered import numbered
from jobweave.plans.standardize.fields import derive_fields
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.schemas import COLLECTED_LISTINGS, TEXT, require_columns, schema
from jobweave.sources.scratch import materialize
from jobweave.sources.sheets import read_sheets, read_sheet_columns
from jobweave.sources.warehouse import Warehouse

# Maps sheet columns to the raw zone columns that share their format and standardization rules.
_RAW_COLUMN_MAPPING = {
    "company": "company_name",
    "title": "raw_title",
    "required_experience_summary": "requirements_raw",
}


def with_platform(listings: DataFrame, rules: Rules) -> DataFrame:
    """Add the `platform_name` as entered and the corresponding `source_platform` code."""
    with_name = listings.withColumn(
        "platform_name", identifiers.platform_name(clean("platform"))
    )
    return with_name.withColumn(
        "source_platform",
        identifiers.lookup_platform_code(F.col("platform_name"), rules.platforms),
    )


def with_source_id(listings: DataFrame, rules: Rules) -> DataFrame:
    """Add the platform, the URL id, the stated id's corruption type (`damage`) and the repaired `source_posting_id`."""
    url, stated_id = F.col("url"), F.col("stated_id")
    prefixes = {
        platform.source_platform: platform.url_id_prefix for platform in rules.platforms
    }
    path_id = identifiers.remove_prefix(
        F.col("url_id"), map_lookup(F.col("source_platform"), prefixes)
    )
    return (
        with_platform(listings, rules)
        .withColumns(
            {
                "url": clean("url"),
                "stated_id": identifiers.stated_id(clean("posting_id")),
            }
        )
        .withColumn("url_id", identifiers.extract_url_last_segment(url))
        .withColumn(
            "url_id",
            F.coalesce(
                identifiers.extract_url_job_parameter(url), null_if_empty(path_id)
            ),
        )
        .withColumn(
            "damage", identifiers.classify_id_corruption(stated_id, F.col("url_id"))
        )
        .withColumn(
            "source_posting_id",
            F.when(F.col("damage") == "none", stated_id).otherwise(F.col("url_id")),
        )
    )


def standardized_listings(
    listings: DataFrame, rules: Rules, *extra_fields: str
) -> DataFrame:
    """Return one typed row per sheet row, applying the raw zone's rules to equivalent columns.

    `extra_fields` lists additional standard fields to derive.
    """
    salary_bounds = {
        "min_man_yen": _parse_man_yen("salary_min_man_yen"),
        "max_man_yen": _parse_man_yen("salary_max_man_yen"),
    }
    prepared = with_source_id(listings, rules).withColumns(
        {**salary_bounds, "pay_note": clean("salary_type")}
    )
    id_columns = (
        "listing_id",
        "case_id",
        "company_key",
        "source_platform",
        "source_posting_id",
        "title",
    )
    columns = [
        *id_columns,
        *salary_bounds,
        "pay_note",
        "channel",
        "tier",
        "notes",
        *extra_fields,
    ]
    derived = derive_fields(
        prepared.withColumnsRenamed(_RAW_COLUMN_MAPPING), rules, columns
    )
    return derived.withColumns(
        {name: null_if_empty(name) for name in ("case_id", "notes")}
    ).select(
        *id_columns,
        F.col("min_man_yen").alias("salary_min"),
        F.col("max_man_yen").alias("salary_max"),
        salaries.classify_pay_type(F.col("pay_note")).alias("salary_type"),
        "channel",
        "tier",
        "notes",
        *extra_fields,
    )


def read_listing_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read comparison sheets with the declared schema, ignoring column order and extra columns.

    If the sheets have no listing_id column, rows get sequential ids from 0, ordered by file and then by row.
    """
    declared_types = {field.name: field.dataType for field in COLLECTED_LISTINGS}
    file_schema = schema(
        **{
            name: declared_types.get(name, TEXT)
            for name in read_sheet_columns(spark, path) or declared_types
        }
    )
    listings = read_sheets(spark, path, file_schema)
    if "listing_id" not in file_schema.names:
        sort_columns = {
            "_file": F.col("_metadata.file_path"),
            "_line": F.monotonically_increasing_id(),
        }
        listings = numbered(
            materialize(listings.withColumns(sort_columns)),
            list(sort_columns),
            "listing_id",
        )
    require_columns(path, listings.schema, COLLECTED_LISTINGS)
    return listings.select(*declared_types)


def import_listing_sheets(
    spark: SparkSession, data_dir: str, sheets: str, output_dir: str | None = None
) -> DataFrame:
    """Read manually collected comparison sheets from CSV, with ids as strings, and write them to one typed table."""
    listings = standardized_listings(
        read_listing_sheets(spark, sheets), Rules(spark, data_dir)
    )
    return Warehouse(spark, output_dir).table("listings").replace(listings)


def listing_pay_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify free-text pay structure notes into three pay types and extract fixed overtime hours and bonus months."""
    listings = (
        Inputs(spark, data_dir)
        .table("collected_listings")
        .withColumn("note", clean("salary_type"))
    )
    return listings.select(
        "listing_id",
        salaries.classify_pay_type(F.col("note")).alias("salary_type"),
        salaries.overtime_hours(F.col("note")).alias("overtime_hours"),
        salaries.bonus_months(F.col("note")).alias("bonus_months"),
    )


def listing_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map manually entered platform names to platform codes. Rows with an unknown name are kept with a null code."""
    inputs = Inputs(spark, data_dir)
    listings = with_platform(inputs.table("collected_listings"), inputs.rules)
    return listings.select("listing_id", "platform_name", "source_platform")


def repair_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the URL to recover ids that a spreadsheet converted to scientific notation or stripped of zeros."""
    inputs = Inputs(spark, data_dir)
    listings = with_source_id(inputs.table("collected_listings"), inputs.rules)
    return listings.select("listing_id", "url_id", "damage", "source_posting_id")


def _parse_man_yen(column_name: str) -> Column:
    return parse_integer(F.translate(clean(column_name), ",", ""))
