"""Running aggregates and row numbers over ordered groups of any size.

An ordered window sends its whole group to one task. Here the rows are sorted and cut into slices of bounded
size instead, windows run inside the slices, and what a group holds in its other slices is carried over.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from jobweave.functions.common import fill_null
from jobweave.sources.scratch import materialize

SLICE_COLUMN = "_slice"
ROWS_PER_SLICE = 16_384

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINERS = {
    "sum": lambda near, far: fill_null(near, 0) + fill_null(far, 0),
    "min": F.least,
    "max": F.greatest,
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the rows of a group that come before, or after, the current row.

    Where there are no such rows, a sum is 0 and a minimum or maximum is null.
    """

    aggregate: Literal["sum", "min", "max"]
    value: Column | str
    side: Literal["before", "after"] = "before"


def split_into_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Cut rows, sorted by `keys` and `order`, into numbered slices, and store them so that the cuts stay put."""
    in_order = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    return materialize(
        in_order.withColumn(
            SLICE_COLUMN, F.expr(f"monotonically_increasing_id() div {ROWS_PER_SLICE}")
        )
    )


def with_running_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **totals: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to rows from `in_slices` with the same non-null `keys` and ascending `order`."""
    per_slice = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        *(
            _AGGREGATES[total.aggregate](total.value).alias(name)
            for name, total in totals.items()
        )
    )
    carried = per_slice.select(
        *keys,
        SLICE_COLUMN,
        *(
            _AGGREGATES[total.aggregate](name)
            .over(_build_running_window(keys, [SLICE_COLUMN], total.side))
            .alias(f"_carried_{name}")
            for name, total in totals.items()
        ),
    ).filter(" OR ".join(f"_carried_{name} IS NOT NULL" for name in totals))

    def running(name: str, total: RunningAggregate) -> Column:
        inside = _AGGREGATES[total.aggregate](total.value).over(
            _build_running_window([*keys, SLICE_COLUMN], order, total.side)
        )
        return _COMBINERS[total.aggregate](inside, F.col(f"_carried_{name}")).alias(
            name
        )

    # The join has the keys of the windows, so both share one shuffle of the rows.
    with_carried = sliced.join(carried, [*keys, SLICE_COLUMN], "left")
    return with_carried.select(
        *sliced.columns, *(running(name, total) for name, total in totals.items())
    )


def numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number all rows from 0 without gaps. The columns `order` must tell any two rows apart."""
    return with_running_aggregates(
        split_into_slices(rows, [], order),
        [],
        order,
        **{name: RunningAggregate("sum", F.lit(1))},
    ).drop(SLICE_COLUMN)


def _build_running_window(
    keys: Sequence[str], order: Sequence[str], side: str
) -> WindowSpec:
    # A frame that starts at the first row is aggregated incrementally; one that ends at the last row is not.
    direction = F.asc if side == "before" else F.desc
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
