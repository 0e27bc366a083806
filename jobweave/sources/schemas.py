"""Schema definitions for the input tables and the canonical postings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXTS = ArrayType(StringType())
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A posting's content, excluding metadata about where and when it was collected.
CONTENT_COLUMNS = (
    "company_name",
    "raw_title",
    "location_raw",
    "salary_text",
    "employment_type",
    "agency",
    "posted_at",
    "description_raw",
    "requirements_raw",
    "preferred_raw",
)

RAW_POSTINGS = schema(
    record_id=LONG,
    source_platform=TEXT,
    source_posting_id=TEXT,
    **dict.fromkeys(CONTENT_COLUMNS, TEXT),
    fetched_at=TIMESTAMP,
    loaded_at=TIMESTAMP,
)

COLLECTED_LISTINGS = schema(
    listing_id=LONG,
    case_id=TEXT,
    company=TEXT,
    platform=TEXT,
    agency=TEXT,
    url=TEXT,
    posting_id=TEXT,
    title=TEXT,
    salary_min_man_yen=TEXT,
    salary_max_man_yen=TEXT,
    salary_type=TEXT,
    employment_type=TEXT,
    required_experience_summary=TEXT,
    notes=TEXT,
)

# The fourteen columns of a manifest or answer key, in CSV column order.
ADVERT_MANIFEST = schema(
    role_id=TEXT,
    posting_id=TEXT,
    source_platform=TEXT,
    job_family_group=TEXT,
    title=TEXT,
    tier=TEXT,
    company=TEXT,
    location=TEXT,
    salary_min=TEXT,
    salary_max=TEXT,
    salary_type=TEXT,
    is_negative_control=TEXT,
    tier_blended=TEXT,
    coverage_gap_applied=TEXT,
)

CANONICAL_POSTINGS = schema(
    posting_id=TEXT,
    record_id=LONG,
    source_platform=TEXT,
    source_posting_id=TEXT,
    fetched_at=TIMESTAMP,
    company_name=TEXT,
    company_key=TEXT,
    title=TEXT,
    job_title=TEXT,
    job_family_group=TEXT,
    tier=TEXT,
    is_tier_blended=BOOLEAN,
    location=TEXT,
    salary_type=TEXT,
    salary_min=LONG,
    salary_max=LONG,
    is_salary_estimated=BOOLEAN,
    employment_type=TEXT,
    channel=TEXT,
    posted_date=DATE,
    description=TEXT,
)

DATA_TABLES = {
    "raw_postings": RAW_POSTINGS,
    "platform_feeds": schema(
        message_id=LONG, source_platform=TEXT, received_at=TIMESTAMP, payload=TEXT
    ),
    "collected_listings": COLLECTED_LISTINGS,
    "advert_manifest": ADVERT_MANIFEST,
    "posting_labels": schema(
        role_id=LONG,
        source_platform=TEXT,
        source_posting_id=TEXT,
        job_family_group=TEXT,
        tier=TEXT,
        is_negative_control=BOOLEAN,
    ),
    "role_specs": schema(
        role_id=LONG,
        job_family_group=TEXT,
        title=TEXT,
        tier=TEXT,
        company=TEXT,
        location=TEXT,
        salary_min=INT,
        salary_max=INT,
        is_negative_control=BOOLEAN,
        preferred_pool=TEXTS,
    ),
}

RULE_TABLES = {
    "platforms": schema(
        source_platform=TEXT,
        salary_blank_rate=DOUBLE,
        posted_at_rate=DOUBLE,
        agency_rate=DOUBLE,
        aliases=TEXTS,
        url_id_prefix=TEXT,
        feed_fields=ArrayType(schema(source_key=TEXT, field=TEXT)),
    ),
    "title_rules": schema(job_title=TEXT, job_family_group=TEXT),
    "tier_rules": schema(
        tier=TEXT,
        min_years=INT,
        band_min=INT,
        band_max=INT,
        neighbour_tier=TEXT,
        phrases=TEXTS,
    ),
    "skill_aliases": schema(spelling=TEXT, skill=TEXT),
    "places": schema(location=TEXT, weight=INT, aliases=TEXTS),
    "blocked_companies": schema(company_name=TEXT),
}


def create_empty_df(spark: SparkSession, target_schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(
            [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in target_schema
            ]
        )
        .limit(0)
    )


class SchemaError(ValueError):
    """Raised when a table is missing a required column or does not match the expected schema."""


def require_columns(table_name: str, actual: StructType, expected: StructType) -> None:
    missing = [name for name in expected.names if name not in actual.names]
    if missing:
        raise SchemaError(f"{table_name} lacks the column(s) {', '.join(missing)}")


def require_schema(table_name: str, actual: StructType, expected: StructType) -> None:
    require_columns(table_name, actual, expected)
    if actual.simpleString() != expected.simpleString():
        raise SchemaError(
            f"{table_name} has the schema {actual.simpleString()}, not {expected.simpleString()}"
        )
