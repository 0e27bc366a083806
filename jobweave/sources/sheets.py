"""Spreadsheet-compatible CSV files, with a header, a byte-order mark (BOM) and quotes escaped by doubling."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_sheets(df: DataFrame, path: str) -> None:
    """Write one UTF-8 CSV file per task to a new directory.

    A BOM is prepended to the first column name because spreadsheets misread Japanese text without it.
    """
    first_col, *other_cols = df.columns
    df.toDF(BYTE_ORDER_MARK + first_col, *other_cols).write.options(
        **_CSV_OPTIONS, lineSep="\n", emptyValue=""
    ).csv(path)


def read_sheet_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the first CSV file's header, or an empty list if there are no files."""
    return next(
        csv.reader([_read_first_line(spark, path).removeprefix(BYTE_ORDER_MARK)])
    )


def read_sheets(
    spark: SparkSession, path: str, schema: StructType, line_end: str | None = None
) -> DataFrame:
    """Read CSV files, with or without a BOM, using an explicit schema. Empty fields become null.

    Commas, quotes and line breaks in quoted fields are preserved. This requires the line separator, which is
    inferred from the first header unless `line_end` is given. The read fails if a header does not match the schema
    or a row has the wrong number of fields. Large files are split across tasks unless an initial scan finds a
    multiline field.
    """
    if line_end is None:
        line_end = "\r\n" if _read_first_line(spark, path).endswith("\r") else "\n"
    options = {
        **_CSV_OPTIONS,
        "lineSep": line_end,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(schema)
        .options(**options)
        .csv(path, multiLine=_has_multiline_fields(spark, path))
    )


def _has_multiline_fields(spark: SparkSession, path: str) -> bool:
    """Check for line breaks in quoted fields, which a reader starting mid-file could mistake for row boundaries."""
    return (
        not spark.read.text(path)
        .filter(F.regexp_count("value", F.lit('"')) % 2 == 1)
        .isEmpty()
    )


def _read_first_line(spark: SparkSession, path: str) -> str:
    first_row = spark.read.text(path, lineSep="\n").first()
    return first_row.value if first_row else ""
