"""Reports on conflicting and missing values across the sources of a position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import UNKNOWN, safe_divide
from jobweave.functions.text import ITEM_SEPARATOR, split_list_items, null_if_empty
from jobweave.operators.reports import listed, explode_report_rows
from jobweave.operators.skew import salted_join
from jobweave.plans.resolve.positions import read_postings_with_positions
from jobweave.sources.inputs import Inputs
from jobweave.sources.scratch import materialize

SALARY_FIELDS = ("salary_min", "salary_max")
TEXT_FIELDS = ("salary_type", "tier", "location", "employment_type")
COMPARED_FIELDS = (*SALARY_FIELDS, *TEXT_FIELDS)


def nullify_unstated_fields(positioned: DataFrame) -> DataFrame:
    """Replace estimated salaries and unknown tiers with null so that comparisons treat them as missing."""
    salary_cols = {
        field: F.when(~F.col("is_salary_estimated"), F.col(field))
        for field in SALARY_FIELDS
    }
    return positioned.withColumns(
        {**salary_cols, "tier": F.nullif("tier", F.lit(UNKNOWN))}
    )


def conflicting_fields(positioned: DataFrame) -> DataFrame:
    """Return one row per position and compared field with more than one distinct stated value."""
    null_long = F.lit(None).cast("long")
    null_string = F.lit(None).cast("string")
    unpivot_expr = explode_report_rows(
        [
            {"field": field, "number": F.col(field), "text": null_string}
            for field in SALARY_FIELDS
        ]
        + [
            {"field": field, "number": null_long, "text": F.col(field)}
            for field in TEXT_FIELDS
        ]
    )
    value_counts = (
        nullify_unstated_fields(positioned.filter("postings > 1"))
        .select("position_id", unpivot_expr)
        .withColumn("value", F.coalesce("text", F.col("number").cast("string")))
        .filter("value IS NOT NULL")
        .groupBy("position_id", "field", "number", "value")
        .count()
    )
    field_stats = value_counts.groupBy("position_id", "field").agg(
        F.sum("count").alias("stating_postings"),
        F.count("*").alias("distinct_values"),
        F.expr(
            "array_join(sort_array(collect_list(struct(number, value))).value, '|')"
        ).alias("value_list"),
    )
    return field_stats.filter("distinct_values > 1")


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that conflict across each position's postings, along with the conflicting values."""
    return conflicting_fields(
        read_postings_with_positions(
            Inputs(spark, data_dir), *COMPARED_FIELDS, "is_salary_estimated"
        )
    )


def agreement_by_field(positioned: DataFrame) -> DataFrame:
    """Compute position counts and the agreement rate for each compared field.

    A position is comparable if at least two of its postings state the field, and agreeing if those values all match.
    `silent_positions` counts positions where the field is missing from every posting.
    """
    grouped_by_position = nullify_unstated_fields(positioned).groupBy("position_id")
    field_stats = grouped_by_position.agg(
        explode_report_rows(
            {
                "field": field,
                "stating": F.count(field),
                "agree": F.min(field) == F.max(field),
            }
            for field in COMPARED_FIELDS
        )
    )
    field_totals = field_stats.groupBy("field").agg(
        F.expr("count_if(stating > 1)").alias("comparable_positions"),
        F.expr("count_if(stating > 1 AND agree)").alias("agreeing_positions"),
        F.expr("count_if(stating = 0)").alias("silent_positions"),
    )
    return (
        listed(positioned.sparkSession, "field", COMPARED_FIELDS)
        .join(field_totals, "field", "left")
        .fillna(0)
        .withColumn(
            "agreement_rate", safe_divide("agreeing_positions", "comparable_positions")
        )
        .select(
            "field",
            "comparable_positions",
            "agreeing_positions",
            "agreement_rate",
            "silent_positions",
        )
    )


def field_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-field agreement rate among postings of the same position, ignoring missing values."""
    return agreement_by_field(
        read_postings_with_positions(
            Inputs(spark, data_dir), *COMPARED_FIELDS, "is_salary_estimated"
        )
    )


def preferred_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find preferred skills missing from a posting but listed by another source for the same position."""
    positioned = read_postings_with_positions(Inputs(spark, data_dir), "preferred")
    posting_skills = materialize(
        positioned.select(
            "position_id", "posting_id", split_list_items("preferred").alias("items")
        )
    )
    # The collected set is bounded in size by any one posting's items plus its missing items.
    position_skills = (
        posting_skills.withColumn("item", F.explode_outer("items"))
        .groupBy("position_id")
        .agg(F.sort_array(F.collect_set("item")).alias("position_items"))
    )
    missing_skills = F.array_join(
        F.array_except("position_items", "items"), ITEM_SEPARATOR
    )
    return salted_join(
        posting_skills, position_skills, ["position_id"], spread_by="posting_id"
    ).select(
        "posting_id",
        "position_id",
        F.size("items").cast("long").alias("item_count"),
        F.size("position_items").cast("long").alias("position_item_count"),
        null_if_empty(missing_skills).alias("missing_items"),
        (F.size("items") < F.size("position_items")).alias("has_gap"),
    )
