"""Salary marts: statistics by segment and gaps between channels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobweave.plans.resolve.positions import read_postings_with_positions
from jobweave.plans.resolve.survivorship import read_golden_records
from jobweave.sources.inputs import Inputs


def segment_salaries(records: DataFrame) -> DataFrame:
    """Compute exact salary statistics per job family and tier from a histogram of whole man-yen (JPY 10,000)."""
    histogram = (
        records.groupBy("job_family_group", "tier", "salary_min")
        .count()
        .filter("salary_min IS NOT NULL")
    )
    segment_stats = histogram.groupBy("job_family_group", "tier").agg(
        F.sum("count").alias("positions"),
        F.min("salary_min").alias("min_salary"),
        F.percentile("salary_min", 0.25, F.col("count")).alias("p25_salary"),
        F.percentile("salary_min", 0.5, F.col("count")).alias("median_salary"),
        F.percentile("salary_min", 0.75, F.col("count")).alias("p75_salary"),
        F.max("salary_min").alias("max_salary"),
        F.expr("sum(double(salary_min) * count) / sum(count)").alias("avg_salary"),
    )
    rank_window = Window.partitionBy("tier").orderBy(F.desc("median_salary"))
    return segment_stats.withColumn("rank_in_tier", F.rank().over(rank_window))


def salary_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize starting salaries by job family and tier, counting each position once."""
    return segment_salaries(read_golden_records(Inputs(spark, data_dir)))


def agency_salary_gaps(positioned: DataFrame) -> DataFrame:
    """Compare each position's maximum stated salary between agencies and other channels, aggregated by job family."""
    stated_salaries = positioned.filter(
        "salary_max IS NOT NULL AND NOT is_salary_estimated"
    )
    gap_sql = "max(salary_max) FILTER (WHERE channel = 'agency') - max(salary_max) FILTER (WHERE channel != 'agency')"
    gaps = (
        stated_salaries.groupBy("position_id", "job_family_group")
        .agg(F.expr(gap_sql).alias("gap"))
        .filter("gap IS NOT NULL")
    )
    return gaps.groupBy("job_family_group").agg(
        F.count("*").alias("positions"),
        F.expr("count_if(gap > 0)").alias("agency_higher"),
        F.expr("count_if(gap = 0)").alias("same_salary"),
        F.expr("count_if(gap < 0)").alias("agency_lower"),
        F.avg("gap").alias("avg_gap"),
    )


def channel_salary_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether agencies advertise higher salaries than other channels for the same position."""
    return agency_salary_gaps(
        read_postings_with_positions(
            Inputs(spark, data_dir), "channel", "salary_max", "is_salary_estimated"
        )
    )
