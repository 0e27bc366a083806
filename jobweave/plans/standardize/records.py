"""Validate raw records and select the latest record for each posting."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobweave.functions.identifiers import posting_id
from jobweave.functions.text import is_blank
from jobweave.sources.rules import Rules

UNLISTED = "unlisted"

# Sort key for a posting's records; the greatest value is the latest record.
RECENCY_COLUMNS = ("fetched_at", "record_id")


def is_listed_platform(rules: Rules) -> Column:
    return F.col("source_platform").isin(rules.platform_codes)


def platform_or_unlisted(rules: Rules) -> Column:
    return F.when(is_listed_platform(rules), F.col("source_platform")).otherwise(
        UNLISTED
    )


def is_valid(rules: Rules) -> Column:
    return ~reduce(or_, _build_rejection_conditions(rules).values())


def rejection_reasons(rules: Rules) -> Column:
    """Return a record's comma-separated rejection reasons, or an empty string if it is valid."""
    return F.concat_ws(
        ",",
        *(
            F.when(condition, reason)
            for reason, condition in _build_rejection_conditions(rules).items()
        )
    )


def valid_records(raw_df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass validation, including duplicates, with `posting_id` added."""
    return raw_df.filter(is_valid(rules)).withColumn(
        "posting_id", posting_id("source_platform", "source_posting_id")
    )


def invalid_records(raw_df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail validation, with all original columns and their rejection `reasons`."""
    return raw_df.filter(~is_valid(rules)).withColumn(
        "reasons", rejection_reasons(rules)
    )


def get_latest_records(
    raw_df: DataFrame,
    rules: Rules,
    columns: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the latest valid record per posting, with posting_id, first_fetched_at, `RECENCY_COLUMNS` and `columns`.

    Uses an aggregation instead of a window so that each task partially aggregates before the shuffle, and only
    the requested raw columns are shuffled. Any `extra_keys` are added to the grouping key.
    """
    payload_columns = [
        name
        for name in columns
        if name not in ("posting_id", "first_fetched_at", *RECENCY_COLUMNS, *extra_keys)
    ]
    return (
        valid_records(raw_df, rules)
        .groupBy("posting_id", *extra_keys)
        .agg(
            F.min("fetched_at").alias("first_fetched_at"),
            F.max(F.struct(*RECENCY_COLUMNS, *payload_columns)).alias("newest"),
        )
        .selectExpr("posting_id", *extra_keys, "first_fetched_at", "newest.*")
    )


def _build_rejection_conditions(rules: Rules) -> dict[str, Column]:
    return {
        "unknown_platform": ~is_listed_platform(rules),
        "missing_source_id": is_blank("source_posting_id"),
        "missing_company": is_blank("company_name"),
        "missing_title": is_blank("raw_title"),
    }
