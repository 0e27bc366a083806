"""Duplicate detection in the raw zone: postings fetched multiple times or reposted under a new id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import digest
from jobweave.operators.reports import listed
from jobweave.operators.skew import with_group_aggregates
from jobweave.plans.standardize.canonical import read_postings
from jobweave.plans.standardize.records import RECENCY_COLUMNS, valid_records
from jobweave.sources.inputs import Inputs
from jobweave.sources.schemas import CONTENT_COLUMNS
from jobweave.sources.scratch import materialize

# Cleaned fields that must all match for two postings to be duplicates.
_DUPLICATE_FIELDS = (
    "source_platform",
    "company_name",
    "title",
    "salary_note",
    "location_text",
    "description",
    "requirements",
    "preferred",
)


def latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record and the number of fetched records for each posting_id."""
    inputs = Inputs(spark, data_dir)
    by_posting = valid_records(inputs.raw, inputs.rules).groupBy("posting_id")
    return by_posting.agg(
        F.max(F.struct(*RECENCY_COLUMNS, "source_platform", "source_posting_id")).alias(
            "newest"
        ),
        F.min("fetched_at").alias("first_fetched_at"),
        F.count_distinct("record_id").alias("records"),
    ).select(
        "posting_id",
        "newest.source_platform",
        "newest.source_posting_id",
        "newest.record_id",
        "newest.fetched_at",
        "first_fetched_at",
        "records",
    )


def content_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings with identical content on the same platform, and mark the first one fetched as kept."""
    postings = read_postings(
        Inputs(spark, data_dir), "posting_id", "first_fetched_at", *_DUPLICATE_FIELDS
    )
    content_hash = digest(*_DUPLICATE_FIELDS)
    grouped = with_group_aggregates(
        materialize(
            postings.select(
                "posting_id", "first_fetched_at", content_hash.alias("content")
            )
        ),
        ["content"],
        "posting_id",
        kept_posting_id=F.min_by(
            "posting_id", F.struct("first_fetched_at", "posting_id")
        ),
        group_size=F.count("*"),
    )
    return grouped.filter("group_size > 1").selectExpr(
        "posting_id",
        "kept_posting_id",
        "group_size",
        "posting_id = kept_posting_id AS is_kept",
    )


def merge_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit posting_id uniqueness in the raw zone per platform, counting duplicate ids and content conflicts.

    Contents conflict if their minimum and maximum hashes differ, which requires only one aggregation.
    """
    inputs = Inputs(spark, data_dir)
    records = valid_records(inputs.raw, inputs.rules).select(
        "source_platform",
        "posting_id",
        F.unix_micros("fetched_at").alias("fetched"),
        digest(*CONTENT_COLUMNS).alias("content"),
    )
    posting_stats = records.groupBy("source_platform", "posting_id").agg(
        F.count("*").alias("copies"),
        F.expr("min(content) != max(content)").alias("is_conflicting"),
        F.expr(
            "min(struct(-fetched, content)).content != max(struct(fetched, content)).content"
        ).alias("is_tied"),
    )
    platform_stats = posting_stats.groupBy("source_platform").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("posting_ids"),
        F.count_if(F.col("copies") > 1).alias("repeated_ids"),
        F.count_if("is_conflicting").alias("conflicting_ids"),
        F.count_if("is_tied").alias("tied_ids"),
    )
    platforms = listed(spark, "source_platform", inputs.rules.platform_codes)
    report = platforms.join(platform_stats, "source_platform", "left").fillna(0)
    return report.withColumn("is_unique", F.col("repeated_ids") == 0)
