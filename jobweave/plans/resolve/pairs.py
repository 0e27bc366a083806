"""Count candidate pairs and find matching pairs of postings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import UNKNOWN, jaccard, pair_count, safe_divide
from jobweave.functions.titles import title_bigrams
from jobweave.operators.ordered import (
    RunningAggregate,
    split_into_slices,
    with_running_aggregates,
)
from jobweave.operators.set_similarity import (
    SetSimilarityJoin,
    get_distinct_sets,
    expand_to_member_pairs,
    with_set_id,
)
from jobweave.operators.skew import salted_join
from jobweave.plans.resolve.profiles import (
    BLOCKING_COLUMNS,
    MATCH_COLUMNS,
    MATCH_THRESHOLD_PERCENT,
    with_scope,
    with_tokens,
)
from jobweave.plans.standardize.canonical import read_postings
from jobweave.sources.inputs import Inputs
from jobweave.sources.scratch import materialize


def count_compatible_pairs(postings: DataFrame, *blocking_columns: str) -> DataFrame:
    """Count `postings` and `candidate_pairs` per block. A candidate pair is one whose tiers do not conflict."""
    known_tier_count = F.when(F.col("tier") != UNKNOWN, F.col("count")).otherwise(0)
    conflict_count = pair_count(F.sum(known_tier_count)) - F.sum(
        pair_count(known_tier_count)
    )
    return (
        postings.groupBy(*blocking_columns, "tier")
        .count()
        .groupBy(*blocking_columns)
        .agg(
            F.sum("count").alias("postings"),
            (pair_count(F.sum("count")) - conflict_count).alias("candidate_pairs"),
        )
    )


def blocking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank blocks by their number of candidate pairs, without enumerating the pairs."""
    postings = read_postings(Inputs(spark, data_dir), *BLOCKING_COLUMNS, "tier")
    blocks = materialize(
        count_compatible_pairs(postings, *BLOCKING_COLUMNS).filter("postings > 1")
    )
    sizes = split_into_slices(
        blocks.groupBy("candidate_pairs").count(), [], ["candidate_pairs"]
    )
    ranks = with_running_aggregates(
        sizes,
        [],
        ["candidate_pairs"],
        larger_blocks=RunningAggregate("sum", "count", side="after"),
    )
    total_pairs = sizes.agg(F.expr("sum(candidate_pairs * count)")).scalar()
    return salted_join(
        blocks, ranks, ["candidate_pairs"], spread_by="company_key"
    ).select(
        *blocks.columns,
        safe_divide("candidate_pairs", total_pairs).alias("pair_share"),
        (F.col("larger_blocks") + 1).alias("size_rank"),
    )


def find_matching_pairs(postings: DataFrame) -> DataFrame:
    """Return every matching pair of canonical postings, with text, title, location and salary comparisons.

    Each pair of distinct descriptions is matched once and then expanded to posting pairs. The output is
    quadratic in the size of a position; position resolution does not depend on it.
    """
    posting_sets = materialize(
        with_set_id(with_scope(with_tokens(postings)), "posting_id")
    )
    sets = materialize(get_distinct_sets(posting_sets))
    set_pairs = (
        SetSimilarityJoin(sets, MATCH_THRESHOLD_PERCENT)
        .pairs()
        .selectExpr("a", "b", "shared / either AS text_similarity")
    )
    bigrams = title_bigrams("title_core").alias("bigrams")
    features = F.struct("posting_id", bigrams, "location", "salary_min", "salary_max")
    members = posting_sets.select("set_id", features.alias("posting"))
    pairs = expand_to_member_pairs(
        set_pairs.union(sets.selectExpr("id", "id", "1D")), members, "set_id", "posting"
    )
    return pairs.select(
        F.least("a.posting_id", "b.posting_id").alias("posting_id_a"),
        F.greatest("a.posting_id", "b.posting_id").alias("posting_id_b"),
        "text_similarity",
        jaccard("a.bigrams", "b.bigrams").alias("title_similarity"),
        F.expr("a.location = b.location").alias("same_location"),
        salaries_overlap(F.col("a"), F.col("b")).alias("salary_overlap"),
    )


def salaries_overlap(a: Column, b: Column) -> Column:
    """Return whether the salary ranges of two posting structs overlap, or null if either has no salary."""
    upper_bounds = (
        F.coalesce(posting["salary_max"], posting["salary_min"]) for posting in (a, b)
    )
    both_have_salary = a["salary_min"].isNotNull() & b["salary_min"].isNotNull()
    return F.when(
        both_have_salary,
        F.greatest(a["salary_min"], b["salary_min"]) <= F.least(*upper_bounds),
    )


def match_posting_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and score every pair of postings that advertise the same position."""
    columns = (*MATCH_COLUMNS, "title_core", "location", "salary_min", "salary_max")
    return find_matching_pairs(read_postings(Inputs(spark, data_dir), *columns))
