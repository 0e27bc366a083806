"""Cluster company keys that differ only by typos."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobweave.operators.components import connected_components
from jobweave.operators.skew import with_group_aggregates
from jobweave.plans.standardize.canonical import read_postings
from jobweave.sources.inputs import Inputs
from jobweave.sources.scratch import materialize

MIN_KEY_LENGTH = 5


def find_typo_edges(keys: DataFrame) -> DataFrame:
    """Return edges (a, b) that connect company keys at edit distance 1 (one insertion, deletion or substitution).

    Each key is expanded into patterns with a wildcard replacing a character or inserted at any offset. Two keys
    are one edit apart if and only if they share a pattern, so linking each to the pattern's smallest key avoids
    enumerating pairs. A pattern matches at most one key per character of the alphabet.
    """
    patterns = (
        keys.filter(F.length("company_key") >= MIN_KEY_LENGTH)
        .selectExpr(
            "company_key", "explode(sequence(0, 2 * length(company_key))) AS hole"
        )
        .selectExpr("company_key", "int(hole div 2) AS place", "hole % 2 AS covered")
    )
    pattern_hash = F.expr(
        "unhex(md5(concat(left(company_key, place), substr(company_key, place + covered + 1))))"
    )
    min_key = F.min("company_key").over(Window.partitionBy("place", pattern_hash))
    return patterns.select(F.col("company_key").alias("a"), min_key.alias("b")).filter(
        "a != b"
    )


def cluster_company_keys(postings: DataFrame) -> DataFrame:
    """Return each company_key with its posting count, its cluster's most frequent key and the cluster size."""
    keys = materialize(
        postings.groupBy("company_key").agg(F.count("*").alias("postings"))
    )
    clusters = connected_components(find_typo_edges(keys)).toDF(
        "company_key", "cluster"
    )
    clustered = keys.join(clusters, "company_key", "left").withColumn(
        "cluster", F.coalesce("cluster", "company_key")
    )
    main_key = F.min_by("company_key", F.struct(-F.col("postings"), "company_key"))
    aggregates = {"main_key": main_key, "cluster_keys": F.count("*")}
    return with_group_aggregates(
        clustered, ["cluster"], "company_key", **aggregates
    ).drop("cluster")


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster company keys that differ only by typos, and suggest a canonical key for each cluster."""
    return cluster_company_keys(read_postings(Inputs(spark, data_dir), "company_key"))
