"""Entity resolution that groups manually collected listings into positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import UNKNOWN, count_distinct_codes
from jobweave.functions.text import ascii_lower
from jobweave.functions.titles import title_core
from jobweave.operators.components import connected_components
from jobweave.operators.skew import salted_join, with_group_aggregates
from jobweave.plans.listings.comparisons import link_listings_to_origins
from jobweave.plans.listings.standardize import standardized_listings
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.scratch import materialize, scratch_scope
from jobweave.sources.warehouse import Warehouse

ADVERT_KEY = ["source_platform", "source_posting_id"]
OFFER_KEY = ["company_key", "title_key", "salary_min", "salary_max"]


def listing_positions(raw_listings: DataFrame, rules: Rules) -> DataFrame:
    """Assign each listing to a position and add the position's listing, platform and case counts.

    A position is a connected component of listings, identified by its minimum listing_id. Edges connect a copy to
    its origin, listings with the same `ADVERT_KEY`, and listings with the same company, title and salary unless
    their tiers conflict.
    """
    title_key = ascii_lower(F.coalesce(title_core(F.col("title")), "title"))
    listings = standardized_listings(raw_listings, rules).withColumn(
        "title_key", title_key
    )
    listings = materialize(
        listings.select("listing_id", "case_id", "tier", *ADVERT_KEY, *OFFER_KEY)
    )
    offers = listings.dropna(subset=["company_key", "title_key", "salary_min"])
    # A listing with an unknown tier matches every listing with the same offer key, connecting them across tiers.
    offers = with_group_aggregates(
        offers, OFFER_KEY, "listing_id", is_bridged=F.max(F.col("tier") == UNKNOWN)
    )
    offers = offers.withColumn("tier", F.when(~F.col("is_bridged"), F.col("tier")))
    origin_edges = (
        link_listings_to_origins(raw_listings, rules)
        .selectExpr("listing_id AS a", "origin_listing_id AS b")
        .dropna()
    )
    edges = origin_edges.union(
        _link_to_first_listing(listings.dropna(subset=ADVERT_KEY), ADVERT_KEY)
    ).union(_link_to_first_listing(offers, [*OFFER_KEY, "tier"]))

    clustered = listings.join(
        connected_components(edges).toDF("listing_id", "group"), "listing_id", "left"
    )
    clustered = materialize(
        clustered.withColumn("group", F.coalesce("group", "listing_id"))
    )
    positions = clustered.groupBy("group").agg(
        F.min("listing_id").alias("position_id"),
        F.count("*").alias("listings"),
        count_distinct_codes("source_platform").alias("platform_count"),
        F.count_distinct("case_id").alias("case_count"),
    )
    return salted_join(
        clustered.select("listing_id", "group"),
        positions,
        ["group"],
        spread_by="listing_id",
    ).drop("group")


@scratch_scope()
def resolve_listing_positions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group manually collected listings into positions by cross-reference and matching company, title and salary."""
    inputs = Inputs(spark, data_dir)
    positions = listing_positions(inputs.table("collected_listings"), inputs.rules)
    return Warehouse(spark, output_dir).replace_result("listing_positions", positions)


def _link_to_first_listing(listings: DataFrame, keys: list[str]) -> DataFrame:
    """Return edges (a, b) from each listing to the minimum listing_id with the same `keys`, without self-loops."""
    edges = with_group_aggregates(
        listings.selectExpr("listing_id AS a", *keys), keys, "a", b=F.min("a")
    )
    return edges.filter("a != b").select("a", "b")
