"""Resolve postings into positions, the connected components of the match graph."""

from pyspark.sql import DataFrame, SparkSession

from jobweave.operators.similarity_groups import with_similarity_groups
from jobweave.plans.resolve.profiles import (
    MATCH_COLUMNS,
    MATCH_THRESHOLD_PERCENT,
    with_scope,
    with_tokens,
)
from jobweave.plans.standardize.canonical import read_postings
from jobweave.sources.inputs import Inputs
from jobweave.sources.scratch import scratch_scope
from jobweave.sources.warehouse import Warehouse

# The stored table includes record_id and the blocking columns for change detection.
ASSIGNMENT_COLUMNS = (
    "posting_id",
    "record_id",
    "company_key",
    "job_family_group",
    "position_id",
    "postings",
)


def with_positions(postings: DataFrame) -> DataFrame:
    """Add `position_id` and the position's `postings` count to canonical postings, and drop the description.

    The position id is the smallest posting_id in the position.
    """
    grouped = with_similarity_groups(
        with_scope(with_tokens(postings)), "posting_id", MATCH_THRESHOLD_PERCENT
    )
    return grouped.withColumnsRenamed({"group": "position_id", "members": "postings"})


def position_assignments(postings: DataFrame) -> DataFrame:
    """Build the position table rows for the given canonical postings."""
    return with_positions(postings.selectExpr("record_id", *MATCH_COLUMNS)).selectExpr(
        *ASSIGNMENT_COLUMNS
    )


def read_postings_with_positions(inputs: Inputs, *columns: str) -> DataFrame:
    """Read canonical postings with posting_id, company_key, job_family_group, tier, their position and `columns`."""
    return with_positions(read_postings(inputs, *MATCH_COLUMNS, *columns))


@scratch_scope()
def resolve_positions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group postings that advertise the same position, and write the position assignments."""
    postings = read_postings(Inputs(spark, data_dir), "record_id", *MATCH_COLUMNS)
    table = Warehouse(spark, output_dir).positions
    return table.replace(position_assignments(postings)).select(
        "posting_id", "position_id", "postings"
    )
