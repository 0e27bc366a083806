"""DataFrame helpers that the corpus operators use between kernel stages."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobweave.operators.ordered import (
    SLICE_COLUMN,
    RunningAggregate,
    split_into_slices,
    with_running_aggregates,
)
from jobweave.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch directory and have Spark delete its shuffle files immediately.

    Otherwise those files, which may be larger than the corpus, remain until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group of non-null `keys`, distributing large groups across tasks."""
    return with_running_aggregates(
        split_into_slices(df, keys, order_by),
        keys,
        order_by,
        **{output_col: RunningAggregate("sum", F.lit(1))}
    ).drop(SLICE_COLUMN)


def uniform_draw(seed: int, *cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on `seed` and the values of `cols`."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / 2**53


def hash_sample(df: DataFrame, max_rows: int, seed: int) -> pa.Table:
    """Collect up to `max_rows` rows, sampled and ordered by a hash of their values.

    Tasks prefilter to rows likely to be sampled, so the amount of data collected does not grow with the task count.
    """
    sample_key = uniform_draw(seed, *df.columns)
    return (
        df.filter(sample_key * df.count() < 2 * max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
        .toArrow()
    )
