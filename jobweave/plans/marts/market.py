"""Market size marts: position and posting counts by segment, company, platform and day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobweave.functions.common import ALL, UNKNOWN, safe_divide, string_array_literal
from jobweave.functions.dates import to_utc_date
from jobweave.operators.expectations import expect_key, expect_empty
from jobweave.operators.reports import listed, explode_report_rows
from jobweave.plans.resolve.positions import read_postings_with_positions
from jobweave.plans.standardize.canonical import read_postings
from jobweave.sources.inputs import Inputs
from jobweave.sources.scratch import materialize

SEGMENT_COLUMNS = ("job_family_group", "tier", "location")
TOP_COMPANIES = 10


def market_mart(records: DataFrame, *extra_sum_columns: str) -> DataFrame:
    """Aggregate position, posting and company counts and mean starting salary by job family, tier and location.

    `extra_sum_columns` names additional count columns to sum.
    """
    return (
        records.fillna({"location": UNKNOWN})
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.count("*").alias("positions"),
            *(F.sum(name).alias(name) for name in ("postings", *extra_sum_columns)),
            F.count_distinct("company_key").alias("companies"),
            F.count("salary_min").alias("positions_with_salary"),
            F.avg("salary_min").alias("avg_salary_min"),
        )
    )


def check_market_mart(mart: DataFrame, postings: DataFrame, records: DataFrame) -> None:
    """Raise unless the mart has one row per segment and its totals reconcile with the posting and position counts."""
    expect_key(mart, SEGMENT_COLUMNS)
    totals = mart.selectExpr(
        "coalesce(sum(postings), 0) AS postings",
        "coalesce(sum(positions), 0) AS positions",
    )
    stored_counts = {
        "stored_postings": postings.groupBy().count().scalar(),
        "stored_positions": records.groupBy().count().scalar(),
    }
    mismatches = totals.withColumns(stored_counts).filter(
        "postings != stored_postings OR positions != stored_positions"
    )
    expect_empty(mismatches, "the market mart's totals differ from the stored tables")


def volume_cube(postings: DataFrame) -> DataFrame:
    """Count postings and distinct companies over a cube of platform, job family and tier."""
    dimensions = ("source_platform", "job_family_group", "tier")
    # Pre-aggregate by company so the cube's 8x row expansion applies to the aggregates instead of every posting.
    company_counts = postings.groupBy(*dimensions, "company_key").agg(
        F.count("*").alias("listed"), F.count("salary_min").alias("paid")
    )
    cube = company_counts.cube(*dimensions).agg(
        F.sum("listed").alias("postings"),
        F.count_distinct("company_key").alias("companies"),
        F.sum("paid").alias("with_salary"),
    )
    return cube.fillna(ALL, subset=dimensions)


def posting_volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by platform, job family and tier, with every subtotal."""
    columns = (
        "source_platform",
        "job_family_group",
        "tier",
        "company_key",
        "salary_min",
    )
    return volume_cube(read_postings(Inputs(spark, data_dir), *columns))


def leading_companies(positioned: DataFrame, top: int = TOP_COMPANIES) -> DataFrame:
    """Return the top companies by position count per job family. The rank limit is applied before the shuffle."""
    company_counts = materialize(
        positioned.groupBy("job_family_group", "company_key").agg(
            F.count_distinct("position_id").alias("positions"),
            F.count("*").alias("postings"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("job_family_group").orderBy(
            F.desc("positions"), "company_key"
        )
    )
    top_companies = company_counts.withColumn("company_rank", rank).filter(
        F.col("company_rank") <= top
    )
    family_totals = company_counts.groupBy("job_family_group").agg(
        F.sum("positions").alias("family_positions")
    )
    return top_companies.join(family_totals, "job_family_group").selectExpr(
        "job_family_group",
        "company_rank",
        "company_key",
        "positions",
        "postings",
        "postings / positions AS postings_per_position",
        "positions / family_positions AS family_share",
    )


def top_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten companies by position count in each job family, and show how reposts inflate their counts."""
    return leading_companies(read_postings_with_positions(Inputs(spark, data_dir)))


def compute_platform_overlap(
    positioned: DataFrame, platform_codes: list[str]
) -> DataFrame:
    """For each ordered pair of platforms, count the shared positions and those seen earlier on `platform_a`."""

    def build_platform_entry(code: str) -> Column:
        first_seen = F.min(
            F.when(F.col("source_platform") == code, F.col("first_fetched_at"))
        )
        return F.struct(F.lit(code), first_seen)

    # Each position has one entry per platform code regardless of its posting count, which bounds the pair fan-out.
    platform_entries = F.array(*map(build_platform_entry, platform_codes)).cast(
        "array<struct<code:string,since:timestamp>>"
    )
    positions = positioned.groupBy("position_id").agg(platform_entries.alias("all"))
    positions = positions.selectExpr(
        "filter(all, platform -> platform.since IS NOT NULL) AS carriers"
    )
    pair_counts = (
        positions.selectExpr("carriers", "explode(carriers) AS a")
        .selectExpr("a", "explode(carriers) AS b")
        .groupBy(
            F.col("a.code").alias("platform_a"), F.col("b.code").alias("platform_b")
        )
        .agg(
            F.count("*").alias("shared_positions"),
            F.expr("count_if(a.since < b.since)").alias("a_first"),
        )
    )
    all_pairs = listed(positioned.sparkSession, "platform_a", platform_codes)
    all_pairs = all_pairs.withColumn(
        "platform_b", F.explode(string_array_literal(platform_codes))
    )
    # A platform's self-pair counts all its positions, so the maximum over its pairs is its total.
    platform_total = F.max("shared_positions").over(Window.partitionBy("platform_a"))
    return (
        all_pairs.join(pair_counts, ["platform_a", "platform_b"], "left")
        .fillna(0)
        .select(
            "platform_a",
            "platform_b",
            platform_total.alias("positions_a"),
            "shared_positions",
            "a_first",
        )
        .withColumn("overlap_share", safe_divide("shared_positions", "positions_a"))
        .filter("platform_a != platform_b")
    )


def platform_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position overlap between platforms and where shared positions are seen first."""
    inputs = Inputs(spark, data_dir)
    positioned = read_postings_with_positions(
        inputs, "source_platform", "first_fetched_at"
    )
    return compute_platform_overlap(positioned, inputs.rules.platform_codes)


def count_daily_open_positions(positioned: DataFrame) -> DataFrame:
    """Count open positions per job family and day from a running total of open and close events."""
    events = positioned.groupBy("position_id", "job_family_group").agg(
        explode_report_rows(
            [
                {
                    "market_day": to_utc_date(F.min("first_fetched_at")),
                    "opened": 1,
                    "closed": 0,
                },
                {
                    "market_day": to_utc_date(F.max("fetched_at")),
                    "opened": 0,
                    "closed": 1,
                },
            ]
        )
    )
    keys = ["job_family_group", "market_day"]
    event_counts = materialize(
        events.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in ("opened", "closed"))
        )
    )
    date_range = F.sequence(F.min("market_day"), F.max("market_day"))
    date_spine = (
        event_counts.select(
            F.collect_set("job_family_group").alias("families"),
            date_range.alias("days"),
        )
        .selectExpr("explode(families) AS job_family_group", "days")
        .selectExpr("job_family_group", "explode(days) AS market_day")
    )
    cumulative_window = Window.partitionBy("job_family_group").orderBy("market_day")
    running_total = F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
    daily_counts = date_spine.join(event_counts, keys, "left").fillna(0)
    return daily_counts.select(
        *keys,
        (running_total + F.col("closed")).alias("open_positions"),
        "opened",
        "closed",
    )


def open_positions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily open positions per job family. A position is open from its first fetch date through its last."""
    return count_daily_open_positions(
        read_postings_with_positions(
            Inputs(spark, data_dir), "first_fetched_at", "fetched_at"
        )
    )
