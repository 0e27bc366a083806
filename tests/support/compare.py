"""Helpers for collecting results and comparing them regardless of row order."""

from collections import Counter
from datetime import UTC, datetime
from math import sqrt

import duckdb
import pyarrow as pa
import pytest

from jobweave.sql_specs import build_specification_query
from tests.support.tables import SCHEMAS, read_arrow


def rows(result):
    """Collect a DataFrame or Arrow table into a list of dicts."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def values(result, *columns):
    """Return the values of one column, or tuples for multiple columns, sorted with nulls first."""
    selected = [tuple(row[name] for name in columns) for row in rows(result)]
    selected.sort(key=lambda row: [(value is not None, value) for value in row])
    return selected if len(columns) > 1 else [value for (value,) in selected]


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, read_arrow(data_dir, name))
        return connection.sql(query).to_arrow_table()


def run_specification(name, data_dir):
    """Run the SQL specification `name` against the tables in `data_dir`."""
    return run_sql(build_specification_query(name), data_dir)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""

    def collect_sorted(result):
        def sort_key(row):
            return [
                str(row[name])
                for name in sorted(row)
                if not isinstance(row[name], float)
            ]

        return sorted(map(_convert_timestamps_to_utc, rows(result)), key=sort_key)

    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        approx_floats = {
            name: pytest.approx(value, rel=1e-9)
            for name, value in expected_row.items()
            if isinstance(value, float)
        }
        assert row == expected_row | approx_floats, f"{row} instead of {expected_row}"


def assert_matches_distribution(outcomes, probabilities):
    """Assert that only listed outcomes occur, each within five standard deviations of its expected count."""
    counts = Counter(outcomes)
    assert set(counts) <= set(
        probabilities
    ), f"impossible outcomes {set(counts) - set(probabilities)}"
    for outcome, probability in probabilities.items():
        expected = counts.total() * probability
        stddev = sqrt(expected * (1 - probability))
        assert (
            abs(counts[outcome] - expected) <= 5 * stddev
        ), f"{outcome}: {counts[outcome]}, not about {expected}"


def make_uniform_distribution(outcomes):
    return {outcome: 1 / len(outcomes) for outcome in outcomes}


def _convert_timestamps_to_utc(row):
    return {
        name: value.astimezone(UTC) if isinstance(value, datetime) else value
        for name, value in row.items()
    }
