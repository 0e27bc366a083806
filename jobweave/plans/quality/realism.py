"""Compare the distributions of synthetic and hand-collected adverts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobweave.functions.common import UNKNOWN, fill_null, safe_divide
from jobweave.functions.tiers import MISSING_TIER_VALUES
from jobweave.operators.reports import explode_report_rows
from jobweave.plans.listings.standardize import standardized_listings
from jobweave.plans.synthetic.manifest import cast_manifest_cells
from jobweave.sources.inputs import Inputs

ATTRIBUTES = (
    "source_platform",
    "job_family_group",
    "tier",
    "salary_type",
    "tier_blended",
)
SIDES = ("batch", "sheet")
MISSING_VALUE = "none"


def compare_distributions(batch_df: DataFrame, sheet_df: DataFrame) -> DataFrame:
    """Compute both datasets' row counts and shares per value, and the total variation distance, for `ATTRIBUTES`."""
    values = explode_report_rows(
        {
            "attribute": name,
            "value": fill_null(F.col(name).cast("string"), MISSING_VALUE),
        }
        for name in ATTRIBUTES
    )
    combined = batch_df.select(F.lit("batch").alias("side"), values).union(
        sheet_df.select(F.lit("sheet"), values)
    )
    counts = combined.groupBy("attribute", "value").agg(
        *(F.count_if(F.col("side") == side).alias(f"{side}_rows") for side in SIDES)
    )
    window = Window.partitionBy("attribute")
    shares = {
        f"{side}_share": safe_divide(f"{side}_rows", F.sum(f"{side}_rows").over(window))
        for side in SIDES
    }
    distance = (
        F.sum(F.abs(F.col("batch_share") - F.col("sheet_share"))).over(window) / 2
    )
    return counts.withColumns(shares).withColumns(
        {"is_uncovered": F.col("batch_rows") == 0, "distance": distance}
    )


def batch_realism_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the advert manifest's coverage gaps and distribution differences against the hand-collected listings."""
    inputs = Inputs(spark, data_dir)
    # Treat empty strings as null, consistent with the manifest's CSV form.
    manifest = inputs.table("advert_manifest").replace("", None)
    batch_df = cast_manifest_cells(manifest).replace(
        list(MISSING_TIER_VALUES), UNKNOWN, "tier"
    )
    listings = inputs.table("collected_listings")
    sheet_df = standardized_listings(
        listings, inputs.rules, "job_family_group", "is_tier_blended"
    )
    return compare_distributions(
        batch_df, sheet_df.withColumnRenamed("is_tier_blended", "tier_blended")
    )
