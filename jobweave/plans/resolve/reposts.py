"""Detect exact reposts, and distinct adverts that resemble duplicates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobweave.functions.common import UNKNOWN, digest
from jobweave.functions.text import ascii_lower, ascii_lower_prose
from jobweave.operators.near_duplicates import SHINGLE_LENGTH, near_duplicates
from jobweave.operators.set_similarity import expand_to_member_pairs
from jobweave.plans.standardize.canonical import read_postings
from jobweave.sources.inputs import Inputs
from jobweave.sources.scratch import materialize


def exact_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adverts that appear with the same company, title and salary on multiple platforms."""
    salary_columns = ("salary_min", "salary_max")
    postings = read_postings(
        Inputs(spark, data_dir),
        "posting_id",
        "source_platform",
        "company_key",
        "title",
        *salary_columns,
    )
    title_key = ascii_lower("title").alias("title_key")
    offers = postings.filter("salary_min IS NOT NULL").groupBy(
        "company_key", title_key, *salary_columns
    )
    return (
        offers.agg(
            F.min("posting_id").alias("first_posting_id"),
            F.count("*").alias("postings"),
            F.sort_array(F.collect_set("source_platform")).alias("platforms"),
        )
        .filter("size(platforms) > 1")
        .selectExpr(
            "first_posting_id",
            "company_key",
            "title_key",
            *salary_columns,
            "postings",
            "bigint(size(platforms)) AS platform_count",
            "array_join(platforms, ',') AS platform_list",
        )
    )


def tier_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job titles that a company advertises at multiple tiers, which count as different positions."""
    columns = (
        "company_key",
        "job_title",
        "tier",
        "is_tier_blended",
        "salary_min",
        "salary_max",
    )
    is_classified = F.isnotnull("job_title") & (F.col("tier") != UNKNOWN)
    postings = read_postings(Inputs(spark, data_dir), *columns).filter(is_classified)
    tier_stats = postings.groupBy("company_key", "job_title", "tier").agg(
        F.count("*")
        .over(Window.partitionBy("company_key", "job_title"))
        .alias("tier_count"),
        F.count("*").alias("postings"),
        F.count_if("is_tier_blended").alias("blended_postings"),
        F.min("salary_min").alias("lowest_salary"),
        F.max("salary_max").alias("highest_salary"),
    )
    return tier_stats.filter("tier_count > 1")


def find_copied_description_pairs(postings: DataFrame) -> DataFrame:
    """Return pairs of postings from different companies with identical or near-duplicate descriptions.

    Texts are deduplicated before comparison, and texts used only by the same company are never paired. Text pairs
    are expanded to companies first and then to postings, so a company's own reposts create no intermediate pairs.
    """
    normalized = postings.select(
        "posting_id", "company_key", ascii_lower_prose("description", " ").alias("text")
    )
    members = materialize(
        normalized.filter(F.length("text") >= SHINGLE_LENGTH).withColumn(
            "id", digest("text")
        )
    )
    sole_company = F.when(
        F.min("company_key") == F.max("company_key"),
        digest(F.min("company_key"), F.lit("company")),
    )
    texts = materialize(
        members.groupBy("id", "text").agg(F.coalesce(sole_company, "id").alias("party"))
    )
    exact_matches = texts.filter("party = id").selectExpr("id", "id", "1D")

    members = members.select(
        "id", F.struct("id", "company_key").alias("use"), "posting_id"
    )
    text_pairs = near_duplicates(texts).union(exact_matches)
    company_pairs = expand_to_member_pairs(
        text_pairs, members.select("id", "use").distinct(), "id", "use"
    )
    pairs = expand_to_member_pairs(
        company_pairs.filter("a.company_key != b.company_key"),
        members,
        "use",
        "posting_id",
    )
    return pairs.selectExpr(
        "least(a, b) AS posting_id_a", "greatest(a, b) AS posting_id_b", "similarity"
    )


def copied_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate descriptions across companies, which indicate reused agency text or misspelt names."""
    return find_copied_description_pairs(
        read_postings(
            Inputs(spark, data_dir), "posting_id", "company_key", "description"
        )
    )
