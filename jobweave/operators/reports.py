"""Helpers for reshaping aggregates into reports with a fixed set of rows."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import string_array_literal


def explode_report_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column that emits one row per mapping. Values may be columns or literals."""
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def listed(spark: SparkSession, column_name: str, values: Iterable[str]) -> DataFrame:
    """Build a single-column DataFrame of rule values to join counts to, so missing values are reported as zero."""
    return spark.range(0, 1, 1, 1).select(
        F.explode(string_array_literal(values)).alias(column_name)
    )
