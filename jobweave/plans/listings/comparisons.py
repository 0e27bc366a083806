"""Cross-reference links and comparison case summaries for manually collected listings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobweave.functions import identifiers
from jobweave.functions.common import UNKNOWN, count_distinct_codes
from jobweave.functions.text import clean
from jobweave.operators.skew import salted_join
from jobweave.plans.listings.standardize import standardized_listings, with_source_id
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules


def link_listings_to_origins(listings: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per listing whose id references an origin, with that origin's lowest other listing_id, if any."""
    join_keys = ["origin_platform", "origin_id"]
    origin_platform_name = identifiers.platform_name(clean("agency"))
    cleaned = listings.select(
        "listing_id",
        clean("posting_id").alias("cell"),
        origin_platform_name.alias("via"),
    )
    copies = cleaned.select(
        "listing_id",
        identifiers.origin_id(F.col("cell")).alias("origin_id"),
        identifiers.extract_copy_date(F.col("cell")).alias("copied_on"),
        identifiers.lookup_platform_code(F.col("via"), rules.platforms).alias(
            "origin_platform"
        ),
    ).filter("copied_on IS NOT NULL")

    # Keep the first two listings per origin, since the first may be the copy itself. Each task drops the rest
    # before the shuffle.
    sources = with_source_id(listings, rules).selectExpr(
        "source_platform AS origin_platform",
        "source_posting_id AS origin_id",
        "listing_id AS source",
    )
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy("source"))
    candidates = sources.withColumn("place", row_number).filter("place <= 2")
    origins = candidates.groupBy(*join_keys).agg(
        F.collect_list("source").alias("sources")
    )
    linked = salted_join(copies, origins, join_keys, spread_by="listing_id", how="left")
    return linked.selectExpr(
        *copies.columns,
        "array_min(array_remove(sources, listing_id)) AS origin_listing_id"
    )


def crossref_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the origin ids that aggregators embed in their own ids, and link each copy to its original."""
    inputs = Inputs(spark, data_dir)
    return link_listings_to_origins(inputs.table("collected_listings"), inputs.rules)


def summarize_cases(listings: DataFrame) -> DataFrame:
    """Aggregate standardized listings by comparison case and classify each case by the fields that differ."""
    cases = (
        listings.filter("case_id IS NOT NULL")
        .groupBy("case_id")
        .agg(
            (F.regexp_count("case_id", F.lit("_")) + 1).alias("cases_counted"),
            F.count("*").alias("listings"),
            F.count_distinct("company_key").alias("companies"),
            count_distinct_codes("source_platform").alias("platform_count"),
            count_distinct_codes(F.when(F.col("tier") != UNKNOWN, F.col("tier"))).alias(
                "tiers"
            ),
            count_distinct_codes("salary_type").alias("salary_types"),
            F.count_distinct("salary_min", "salary_max").alias("salary_ranges"),
        )
    )
    case_type = (
        F.when(F.col("listings") == 1, "single")
        .when(F.col("companies") > 1, "negative_control")
        .when(F.col("tiers") > 1, "blended_tier")
        .when(
            F.greatest("salary_ranges", "salary_types") > 1,
            "coverage_gap_and_comp_structure",
        )
        .otherwise("exact_match_repost")
    )
    return cases.withColumn("case_type", case_type)


def listing_case_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each manually collected comparison case and classify its notation pattern."""
    inputs = Inputs(spark, data_dir)
    return summarize_cases(
        standardized_listings(inputs.table("collected_listings"), inputs.rules)
    )
