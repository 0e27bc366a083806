"""Build and parse the manifest (answer key) of a synthetic batch, stored as CSV with fourteen string columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import map_lookup
from jobweave.functions.text import parse_integer
from jobweave.sources.inputs import Inputs
from jobweave.sources.schemas import ADVERT_MANIFEST
from jobweave.sources.warehouse import Warehouse

SALARY_COLUMNS = ("salary_min", "salary_max")
FLAG_COLUMNS = ("is_negative_control", "tier_blended", "coverage_gap_applied")


def build_manifest_cells(adverts: DataFrame) -> DataFrame:
    """Select the ground-truth values of synthetic adverts as manifest columns, cast to strings."""
    flags = {
        flag: F.when(F.col(flag), "True").otherwise("False") for flag in FLAG_COLUMNS
    }
    manifest_df = adverts.withColumns(
        {"title": F.col("raw_title"), "company": F.col("company_name"), **flags}
    )
    return manifest_df.selectExpr(
        *(f"string({name}) AS {name}" for name in ADVERT_MANIFEST.names)
    )


def cast_manifest_cells(manifest_df: DataFrame) -> DataFrame:
    """Cast manifest salaries to integers and flags to booleans. Malformed values become null."""
    flags = {
        flag: map_lookup(F.col(flag), {"True": True, "False": False}, "boolean")
        for flag in FLAG_COLUMNS
    }
    return manifest_df.withColumns(
        {salary: parse_integer(salary) for salary in SALARY_COLUMNS} | flags
    )


def manifest_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the advert manifest to CSV and read it back with typed columns."""
    csv_table = Warehouse(spark, output_dir).sheets("advert_manifest")
    return cast_manifest_cells(
        csv_table.replace(Inputs(spark, data_dir).table("advert_manifest"))
    )
