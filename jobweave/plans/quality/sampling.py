"""Stratified sampling of postings for manual review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobweave.plans.standardize.canonical import read_postings
from jobweave.sources.inputs import Inputs
from jobweave.sources.scratch import materialize
from jobweave.sources.warehouse import Warehouse

POSTINGS_PER_STRATUM = 10
STRATUM_COLUMNS = ["job_family_group", "source_platform"]


def stratified_sample(
    postings: DataFrame, per_stratum: int = POSTINGS_PER_STRATUM
) -> DataFrame:
    """Select the postings with the smallest ids in each stratum, and add sampling weights.

    Posting ids are hashes, so the sample is unbiased and deterministic. Spark applies the rank limit before the
    shuffle, so each task emits at most `per_stratum` rows per stratum.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*STRATUM_COLUMNS).orderBy("posting_id")
    )
    sample = postings.withColumn("place", row_number).filter(
        F.col("place") <= per_stratum
    )
    sizes = postings.groupBy(*STRATUM_COLUMNS).agg(
        F.count("*").alias("stratum_postings")
    )
    weight = F.col("stratum_postings") / F.least("stratum_postings", F.lit(per_stratum))
    return sample.join(sizes, STRATUM_COLUMNS).select(
        *postings.columns, "stratum_postings", weight.alias("weight")
    )


def review_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sample up to ten postings per job family and platform, and write them to CSV."""
    postings = read_postings(
        Inputs(spark, data_dir), "posting_id", *STRATUM_COLUMNS, "company_name", "title"
    )
    sheet = Warehouse(spark, output_dir).sheets("review_sample")
    # The rule tables bound the number of strata, so the sample fits in a single partition and CSV file.
    sample = stratified_sample(materialize(postings)).repartition(1)
    return sheet.replace(sample.sortWithinPartitions(*STRATUM_COLUMNS, "posting_id"))
