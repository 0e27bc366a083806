"""Evaluate position matching and the classification rules against hand labels.

All pair counts are derived from group sizes; none of these jobs enumerates the pairs within a group.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobweave.functions.common import (
    UNKNOWN,
    digest,
    fill_null,
    pair_count,
    safe_divide,
)
from jobweave.functions.text import ascii_lower
from jobweave.functions.tiers import MISSING_TIER_VALUES
from jobweave.operators.reports import explode_report_rows
from jobweave.operators.set_similarity import (
    SetSimilarityJoin,
    get_distinct_sets,
    with_set_id,
)
from jobweave.operators.skew import salted_join, with_group_aggregates
from jobweave.plans.resolve.pairs import count_compatible_pairs
from jobweave.plans.resolve.positions import read_postings_with_positions
from jobweave.plans.resolve.profiles import (
    BLOCKING_COLUMNS,
    MATCH_COLUMNS,
    with_scope,
    with_tokens,
)
from jobweave.plans.standardize.canonical import read_postings
from jobweave.sources.inputs import Inputs
from jobweave.sources.scratch import materialize

ADVERT_KEY = ["source_platform", "source_posting_id"]
OFFER_KEY = ["job_title", "tier", "salary_min"]
ROLE_LABELS = ["role_id", "is_negative_control"]
SWEEP_PERCENTS = (50, 60, 70, 80, 90, 100)


def read_hand_labels(inputs: Inputs) -> DataFrame:
    """Read role_id, is_negative_control, family_label and tier_label, with at most one row per advert."""
    return inputs.table("posting_labels").withColumnsRenamed(
        {"job_family_group": "family_label", "tier": "tier_label"}
    )


def compute_pairwise_metrics(labelled_df: DataFrame, **methods: Column) -> DataFrame:
    """Compute pairwise precision, recall and F1 against `role_id`. `methods` maps each name to its grouping key."""
    groupings = {"labels": F.col("role_id"), **methods}
    memberships = explode_report_rows(
        {"method": name, "group": digest(group)} for name, group in groupings.items()
    )
    contingency = (
        labelled_df.select("role_id", memberships)
        .groupBy("method", "group", "role_id")
        .count()
    )
    groups = contingency.groupBy("method", "group").agg(
        F.sum("count").alias("size"), F.sum(pair_count("count")).alias("correct")
    )

    def sum_for_method(method: str, value: Column) -> Column:
        return fill_null(F.sum(F.when(F.col("method") == method, value)), 0)

    counts = explode_report_rows(
        {
            "method": method,
            "labelled_postings": sum_for_method("labels", F.col("size")),
            "true_pairs": sum_for_method("labels", F.col("correct")),
            "predicted_pairs": sum_for_method(method, pair_count("size")),
            "correct_pairs": sum_for_method(method, F.col("correct")),
        }
        for method in methods
    )
    f1 = safe_divide(
        F.col("correct_pairs") * 2, F.col("predicted_pairs") + F.col("true_pairs")
    )
    return _with_precision_and_recall(groups.select(counts)).withColumn("f1", f1)


def match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate position matching and two naive baselines against the hand labels."""
    inputs = Inputs(spark, data_dir)
    postings = read_postings_with_positions(
        inputs, *ADVERT_KEY, "title", "job_title", "salary_min", "salary_max"
    )
    return compute_pairwise_metrics(
        postings.join(read_hand_labels(inputs), ADVERT_KEY),
        resolved=F.col("position_id"),
        company_title=F.struct("company_key", ascii_lower("title")),
        title_salary=F.struct("job_title", "salary_min", "salary_max"),
    )


def sweep_thresholds(labelled_df: DataFrame) -> DataFrame:
    """Evaluate direct matches at each threshold in `SWEEP_PERCENTS`, using a single join at the lowest one.

    Correct pairs are the matches that remain when role_id is added to the blocking key, so each posting enters
    the join twice: once to count predicted pairs and once to count correct pairs.
    """
    postings = materialize(
        with_tokens(labelled_df.selectExpr(*MATCH_COLUMNS, "role_id"))
    )
    roles = {"predicted": F.lit(None).cast("long"), "correct": F.col("role_id")}
    tagged = postings.select(
        "*",
        explode_report_rows(
            {"tally": name, "role": role} for name, role in roles.items()
        ),
    )
    posting_sets = with_set_id(
        with_scope(tagged, (*BLOCKING_COLUMNS, "tally", "role")), "posting_id"
    )
    weights = (
        posting_sets.groupBy("set_id", "tally")
        .count()
        .selectExpr("set_id AS id", "count AS weight", "tally")
    )
    matches = SetSimilarityJoin(
        get_distinct_sets(posting_sets), min(SWEEP_PERCENTS)
    ).pair_counts(weights)

    # Treat threshold-independent pairs as exact matches so that they are counted at every threshold.
    def as_exact_matches(
        metric: str, counts_df: DataFrame, pairs: Column | str
    ) -> DataFrame:
        return counts_df.select(
            F.lit(metric), F.lit(1).alias("shared"), F.lit(1).alias("either"), pairs
        )

    ground_truth = as_exact_matches(
        "true", postings.groupBy("role_id").count(), pair_count("count")
    )
    reachable = as_exact_matches(
        "reachable",
        count_compatible_pairs(postings, *BLOCKING_COLUMNS, "role_id"),
        "candidate_pairs",
    )

    def count_pairs(metric: str, percent: int) -> Column:
        is_match = (F.col("tally") == metric) & (
            F.col("shared") * 100 >= F.col("either") * percent
        )
        return fill_null(F.sum(F.when(is_match, F.col("pairs"))), 0)

    counts = explode_report_rows(
        {"threshold_percent": percent}
        | {
            f"{metric}_pairs": count_pairs(metric, percent)
            for metric in ("true", "reachable", "predicted", "correct")
        }
        for percent in SWEEP_PERCENTS
    )
    return _with_precision_and_recall(
        matches.union(ground_truth).union(reachable).select(counts)
    )


def match_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision and recall per similarity threshold, and how many true pairs are lost to blocking."""
    inputs = Inputs(spark, data_dir)
    return sweep_thresholds(
        read_postings(inputs, *MATCH_COLUMNS, *ADVERT_KEY).join(
            read_hand_labels(inputs), ADVERT_KEY
        )
    )


def evaluate_negative_controls(postings: DataFrame) -> DataFrame:
    """Count lookalikes and false merges per negative control. `postings` must include position ids and labels."""
    postings = materialize(
        postings.select(
            "posting_id", "position_id", "company_key", *OFFER_KEY, *ROLE_LABELS
        )
    )
    by_company = postings.groupBy(*OFFER_KEY, "company_key").agg(
        F.count("*").alias("own_offers")
    )
    by_company = with_group_aggregates(
        by_company, OFFER_KEY, "company_key", all_offers=F.sum("own_offers")
    )
    labelled_df = postings.filter("role_id IS NOT NULL")
    by_role = labelled_df.groupBy("position_id", "role_id").agg(
        F.count("*").alias("own_role")
    )
    by_role = with_group_aggregates(
        by_role, ["position_id"], "role_id", all_roles=F.sum("own_role")
    )

    controls = postings.filter("is_negative_control")
    # Null join keys never match, so an offer with a null title or salary has no lookalikes.
    lookalikes = salted_join(
        controls, by_company, [*OFFER_KEY, "company_key"], "posting_id", how="left"
    ).selectExpr(
        "posting_id",
        "position_id",
        "coalesce(all_offers - own_offers, 0) AS lookalikes",
    )
    merges = salted_join(
        controls, by_role, ["position_id", "role_id"], "posting_id"
    ).selectExpr(
        "posting_id",
        "all_roles - own_role AS wrongly_merged",
        "all_roles = own_role AS passed",
    )
    return lookalikes.join(merges, "posting_id")


def negative_control_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for false merges among postings that only resemble another company's position."""
    inputs = Inputs(spark, data_dir)
    return evaluate_negative_controls(
        read_postings_with_positions(inputs, *ADVERT_KEY, *OFFER_KEY).join(
            read_hand_labels(inputs), ADVERT_KEY, "left"
        )
    )


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of the rule-based job family and tier against the hand labels."""
    inputs = Inputs(spark, data_dir)
    labelled_df = read_postings(inputs, *ADVERT_KEY, "job_family_group", "tier").join(
        read_hand_labels(inputs), ADVERT_KEY
    )
    tier_label = F.when(
        F.col("tier_label").isin(*MISSING_TIER_VALUES), UNKNOWN
    ).otherwise(F.col("tier_label"))
    comparisons = explode_report_rows(
        {"attribute": name, "label_value": value, "rule_value": F.col(name)}
        for name, value in {
            "job_family_group": F.col("family_label"),
            "tier": tier_label,
        }.items()
    )
    label_columns = ("attribute", "label_value")
    grouped = (
        labelled_df.select(comparisons)
        .filter("label_value IS NOT NULL")
        .groupBy(*label_columns, "rule_value")
    )
    return grouped.agg(F.count("*").alias("postings")).withColumns(
        {
            "label_share": F.col("postings")
            / F.sum("postings").over(Window.partitionBy(*label_columns)),
            "is_correct": F.col("label_value") == F.col("rule_value"),
        }
    )


def _with_precision_and_recall(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "pair_precision": safe_divide("correct_pairs", "predicted_pairs"),
            "pair_recall": safe_divide("correct_pairs", "true_pairs"),
        }
    )
