"""Data quality checks that fail a job before it publishes an invalid table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


class DataTestFailure(RuntimeError):
    """Raised when a table violates a constraint that downstream consumers rely on."""


def expect_empty(violations_df: DataFrame, message: str) -> None:
    """Raise `DataTestFailure` with an example row if `violations_df` is not empty."""
    if example := violations_df.first():
        raise DataTestFailure(
            f"{message}: {violations_df.count()} case(s), such as {example.asDict()}"
        )


def find_key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the values of `key` that are duplicated or contain a null, with their `count`."""
    return (
        rows.groupBy(*key)
        .count()
        .filter(" OR ".join(["count > 1", *(f"{name} IS NULL" for name in key)]))
    )


def expect_key(rows: DataFrame, key: Sequence[str]) -> None:
    expect_empty(
        find_key_violations(rows, key), f"{', '.join(key)} is repeated or null"
    )
