"""Column expression helpers shared across jobs."""

import json
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL = "all"
UNKNOWN = "unknown"


def column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a single literal of the given type from nested lists and dicts."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def string_array_literal(values: Iterable[str]) -> Column:
    return typed_literal(list(values), "array<string>")


def map_lookup(
    key: Column, mapping: Mapping[str, Any], value_type: str = "string"
) -> Column:
    """Return `mapping[key]`, or null if the key is missing."""
    return F.try_element_at(typed_literal(mapping, f"map<string,{value_type}>"), key)


def fill_null(value: Column | str, default: Any) -> Column:
    return F.coalesce(value, F.lit(default))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return F.try_divide(column(numerator).cast("double"), column(denominator))


def pair_count(group_size: Column | str) -> Column:
    """Return the number of unordered pairs in a group of the given size."""
    return F.shiftright(column(group_size) * (column(group_size) - 1), 1)


def count_distinct_codes(code: Column | str) -> Column:
    """Count distinct rule-table values. Their cardinality is low enough to avoid an extra shuffle."""
    return F.size(F.collect_set(code)).cast("long")


def digest(*values: Column | str) -> Column:
    """Hash the values into a 16-byte surrogate key for shuffles. Null matches only null."""
    fields = (column(value).alias(f"_{index}") for index, value in enumerate(values))
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256)), 1, 16)


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two arrays, or 0 if either is null or empty."""
    return fill_null(
        safe_divide(
            F.array_size(F.array_intersect(left, right)),
            F.array_size(F.array_union(left, right)),
        ),
        0.0,
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), body), 0)


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so the optimizer does not inline the `value` expression into downstream filters."""
    return F.explode(F.array(value))
