"""The canonical postings as a star schema: one fact table and six dimensions."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import UNKNOWN, map_lookup, fill_null
from jobweave.operators.expectations import expect_key, expect_empty
from jobweave.operators.skew import salted_join
from jobweave.plans.standardize.canonical import read_postings
from jobweave.session import run_concurrently
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.scratch import materialize, scratch_scope
from jobweave.sources.warehouse import Warehouse

# Maps each dimension to the posting column that holds its natural key.
DIMENSIONS = {
    "company": "company_key",
    "platform": "source_platform",
    "job_family": "job_family_group",
    "tier": "tier",
    "location": "location",
    "date": "posted_date",
}
MEASURES = ("salary_min", "salary_max")
UNKNOWN_DATE_ID = 0


def store_star_schema(
    postings: DataFrame, rules: Rules, warehouse: Warehouse
) -> DataFrame:
    """Write and validate the dimensions, then the fact table, and return the facts joined to their dimensions.

    Surrogate keys are derived from natural keys, so facts need no key lookup and ids are stable across rebuilds.
    """
    source = postings.select(
        "posting_id", "company_name", *DIMENSIONS.values(), *MEASURES
    )
    source = source.fillna({"location": UNKNOWN})
    keyed = materialize(
        source.withColumns({f"{name}_id": _surrogate_key(name) for name in DIMENSIONS})
    )
    write_tasks = (
        partial(
            warehouse.table(f"dim_{name}").replace,
            dimension,
            check=partial(expect_key, key=[f"{name}_id"]),
        )
        for name, dimension in _dimensions(keyed, rules).items()
    )
    dimensions = dict(zip(DIMENSIONS, run_concurrently(warehouse.spark, *write_tasks)))

    def check_foreign_keys(facts: DataFrame) -> None:
        orphans = join_dimensions(facts, dimensions).filter(
            " OR ".join(f"has_{name} IS NULL" for name in DIMENSIONS)
        )
        expect_empty(
            orphans.select("posting_id"),
            "a fact refers to a member that its dimension lacks",
        )

    facts = keyed.selectExpr(
        "posting_id", *(f"{name}_id" for name in DIMENSIONS), *MEASURES
    )
    return join_dimensions(
        warehouse.table("fact_posting").replace(facts, check=check_foreign_keys),
        dimensions,
    )


def join_dimensions(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Left-join facts to each dimension. Only the company dimension can grow too large for Spark to broadcast."""
    for name, dimension in dimensions.items():
        flagged_dimension = dimension.withColumn(f"has_{name}", F.lit(True))
        join_keys = [f"{name}_id"]
        if name == "company":
            facts = salted_join(
                facts, flagged_dimension, join_keys, spread_by="posting_id", how="left"
            )
        else:
            facts = facts.join(flagged_dimension, join_keys, "left")
    return facts


@scratch_scope()
def build_posting_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Model the postings as a fact table with company, platform, job family, tier, location and date dimensions."""
    inputs = Inputs(spark, data_dir)
    postings = read_postings(
        inputs, "posting_id", "company_name", *DIMENSIONS.values(), *MEASURES
    )
    warehouse = Warehouse(spark, output_dir)
    return store_star_schema(postings, inputs.rules, warehouse).select(
        "posting_id",
        "company_key",
        "company_name",
        "source_platform",
        "job_family_group",
        "tier",
        "tier_min_years",
        "location",
        "posted_date",
        "posted_month",
        *MEASURES,
    )


def _surrogate_key(dimension: str) -> Column:
    if dimension == "company":
        # Use MD5 because company cardinality is high enough for 64-bit hashes to collide.
        return F.md5("company_key")
    if dimension == "date":
        date_key = F.expr(
            "year(posted_date) * 10000 + month(posted_date) * 100 + day(posted_date)"
        )
        return fill_null(date_key, UNKNOWN_DATE_ID)
    return F.xxhash64(DIMENSIONS[dimension])


def _dimensions(keyed: DataFrame, rules: Rules) -> dict[str, DataFrame]:
    dimensions = {
        name: keyed.select(f"{name}_id", natural_key).distinct()
        for name, natural_key in DIMENSIONS.items()
    }
    name_counts = keyed.groupBy("company_id", "company_key", "company_name").count()
    most_frequent_name = F.min_by(
        "company_name", F.struct(-F.col("count"), "company_name")
    )
    min_years = map_lookup(
        F.col("tier"), {tier.tier: tier.min_years for tier in rules.tiers}, "int"
    )
    return dimensions | {
        "company": name_counts.groupBy("company_id", "company_key").agg(
            most_frequent_name.alias("company_name")
        ),
        "tier": dimensions["tier"].withColumn("tier_min_years", min_years),
        "date": dimensions["date"].withColumn(
            "posted_month", F.trunc("posted_date", "month")
        ),
    }
