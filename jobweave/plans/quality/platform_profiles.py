"""Profile each platform's adverts before standardization, and report gaps in rule coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobweave.functions.common import (
    typed_literal,
    with_pushdown_barrier,
    jaccard,
    map_lookup,
    fill_null,
    safe_divide,
)
from jobweave.functions.labels import FIELD_LABELS, extract_candidate_label
from jobweave.functions.text import ascii_lower, is_blank, nfkc
from jobweave.functions.titles import (
    SUFFIX_DELIMITER,
    precompute_title_bigrams,
    title_bigrams,
)
from jobweave.operators.reports import explode_report_rows
from jobweave.plans.standardize.canonical import canonical_postings, read_postings
from jobweave.sources.inputs import Inputs


def platform_omission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each platform's observed and assumed rates of blank salaries, dated postings and agency postings."""
    inputs = Inputs(spark, data_dir)
    measures = {
        "salary_blank_rate": is_blank("salary_text"),
        "posted_at_rate": ~is_blank("posted_at"),
        "agency_rate": F.col("channel") == "agency",
    }
    postings = read_postings(
        inputs, "source_platform", "salary_text", "posted_at", "channel"
    )
    counts = postings.groupBy("source_platform").agg(
        F.count("*").alias("postings"),
        *(F.count_if(cond).alias(f"{name}_hits") for name, cond in measures.items()),
    )
    rates = explode_report_rows(
        {
            "measure": name,
            "postings": fill_null("postings", 0),
            "hits": fill_null(f"{name}_hits", 0),
            "observed_rate": safe_divide(f"{name}_hits", "postings"),
            "assumed_rate": F.col(name),
        }
        for name in measures
    )
    return (
        inputs.rules.table("platforms")
        .join(counts, "source_platform", "left")
        .select("source_platform", rates)
    )


def notation_pattern_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-platform rate of each notation pattern that standardization must handle."""
    patterns = {
        "title_brackets": F.col("title").contains("【"),
        "title_tail": F.col("title").contains(SUFFIX_DELIMITER),
        "company_width": F.col("has_odd_width"),
        "blended_tier": F.col("is_tier_blended"),
        "monthly_pay_only": F.col("salary_source") == "monthly",
        "pay_in_description": F.col("salary_source") == "description",
        "unlabelled_description": F.isnull("description_label")
        & F.isnotnull("description"),
    }
    inputs = Inputs(spark, data_dir)
    raw = inputs.raw.withColumn(
        "has_odd_width", nfkc("company_name") != F.col("company_name")
    )
    fields = (
        "title",
        "has_odd_width",
        "is_tier_blended",
        "salary_source",
        "description_label",
        "description",
    )
    postings = canonical_postings(
        raw, inputs.rules, ["source_platform", *fields]
    ).withColumns(patterns)
    rates = explode_report_rows(
        {
            "pattern": name,
            "postings": F.count("*"),
            "hits": F.count_if(name),
            "rate": F.count_if(name) / F.count("*"),
        }
        for name in patterns
    )
    return postings.groupBy("source_platform").agg(rates)


def field_label_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label prefixes per platform and text field, and flag whether standardization recognizes them.

    A run of letters before the first colon is treated as a label; texts without one are counted in the
    unlabelled row. Unrecognized labels are not stripped, which lowers the similarity between reposts.
    """
    postings = read_postings(
        Inputs(spark, data_dir),
        "source_platform",
        *(f"cleaned_{name}" for name in FIELD_LABELS),
    )
    texts = explode_report_rows(
        {"field": name, "text": F.col(f"cleaned_{name}")} for name in FIELD_LABELS
    )
    label_counts = (
        postings.select("source_platform", texts)
        .filter("text IS NOT NULL")
        .groupBy(
            "source_platform",
            "field",
            extract_candidate_label(F.col("text")).alias("label"),
        )
        .agg(F.count("*").alias("postings"))
    )
    return label_counts.withColumns(
        {
            "share": F.col("postings")
            / F.sum("postings").over(Window.partitionBy("source_platform", "field")),
            "is_known": F.array_contains(
                map_lookup(F.col("field"), FIELD_LABELS, "array<string>"),
                F.col("label"),
            ),
        }
    )


def unmapped_title_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest taxonomy title for each unmapped title, by Jaccard similarity of character bigrams."""
    inputs = Inputs(spark, data_dir)
    unmapped_core = F.when(F.isnull("job_title"), ascii_lower("title_core")).alias(
        "title_core"
    )
    postings = read_postings(inputs, "title_core", "job_title").select(unmapped_core)
    titles = (
        postings.groupBy("title_core")
        .agg(F.count("title_core").alias("postings"))
        .filter("postings > 0")
    )

    taxonomy = typed_literal(
        [
            {**rule.asDict(), "bigrams": precompute_title_bigrams(rule.job_title)}
            for rule in inputs.rules.titles
        ],
        "array<struct<job_title:string,job_family_group:string,bigrams:array<string>>>",
    )
    scored = F.transform(
        taxonomy,
        lambda rule: F.struct(-jaccard("bigrams", rule["bigrams"]), rule.alias("rule")),
    )
    best_matches = titles.withColumn(
        "bigrams", with_pushdown_barrier(title_bigrams("title_core"))
    )
    best_matches = best_matches.withColumn("rule", F.array_min(scored)["rule"])
    best_matches = best_matches.withColumn(
        "similarity", jaccard("bigrams", "rule.bigrams")
    )
    return best_matches.selectExpr(
        "title_core",
        "postings",
        "if(similarity > 0, rule.job_title, NULL) AS suggested_title",
        "if(similarity > 0, rule.job_family_group, NULL) AS suggested_family",
        "similarity",
    )
