"""Expand roles into advert variants and write them to a raw zone with an answer key."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import ALL, typed_literal
from jobweave.functions.companies import VIA_AGENCY
from jobweave.functions.draws import SEED, KeyedRandom
from jobweave.functions.identifiers import posting_id
from jobweave.functions.salaries import PERMANENT_EMPLOYMENT
from jobweave.plans.synthetic.manifest import build_manifest_cells
from jobweave.plans.synthetic.texts import (
    build_advert_texts,
    possible_pay_types,
    salary_text,
)
from jobweave.session import run_concurrently
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.warehouse import Warehouse

# Minimum and maximum adverts per non-control role, and the range of posted dates.
ADVERTS_PER_ROLE = (2, 5)
FIRST_DAY = date(2026, 1, 1)
LAST_DAY = date(2026, 8, 19)

_PLATFORM_RATES_SCHEMA = "source_platform string, salary_blank_rate double, posted_at_rate double, agency_rate double"


def expand_roles(roles: DataFrame, rules: Rules, seed: int = SEED) -> DataFrame:
    """Expand roles into one row per advert, with the published fields and the role's ground-truth values.

    A negative control gets a single advert. Each advert is assigned a random platform, whose configured rates
    determine how often salaries and dates are omitted and an agency is set.
    """
    sampled_count = KeyedRandom(seed, "role_id").between("adverts", *ADVERTS_PER_ROLE)
    advert_count = F.when(F.col("is_negative_control"), 1).otherwise(sampled_count)
    rng = KeyedRandom(seed, "role_id", "variant")
    platforms = typed_literal(
        [platform.asDict() for platform in rules.platforms],
        f"array<struct<{_PLATFORM_RATES_SCHEMA}>>",
    )
    adverts = (
        roles.withColumn("variant", F.explode(F.sequence(F.lit(0), advert_count - 1)))
        .withColumn("platform", rng.one_of("platform", platforms))
        .withColumn("salary_type", rng.one_of("pay type", possible_pay_types()))
        .withColumn(
            "source_posting_id",
            F.concat_ws("-", "platform.source_platform", "role_id", "variant"),
        )
    )
    posted_date = F.date_add(
        F.lit(FIRST_DAY), rng.between("day", 0, (LAST_DAY - FIRST_DAY).days)
    ).cast("string")
    is_salary_omitted = rng.chance("omits pay", F.col("platform.salary_blank_rate"))
    return adverts.select(
        "role_id",
        "variant",
        posting_id("platform.source_platform", "source_posting_id").alias("posting_id"),
        "platform.source_platform",
        "source_posting_id",
        F.col("company").alias("company_name"),
        F.col("title").alias("raw_title"),
        F.when(is_salary_omitted, "").otherwise(salary_text()).alias("salary_text"),
        F.when(
            rng.chance("has date", F.col("platform.posted_at_rate")), posted_date
        ).alias("posted_at"),
        F.when(
            rng.chance("via agency", F.col("platform.agency_rate")), VIA_AGENCY
        ).alias("agency"),
        F.lit(PERMANENT_EMPLOYMENT).alias("employment_type"),
        *(expr.alias(name) for name, expr in build_advert_texts(rng, rules).items()),
        *(
            "job_family_group",
            "tier",
            "location",
            "salary_min",
            "salary_max",
            "salary_type",
            "is_negative_control",
        ),
    )


def store_batch(
    adverts: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Write adverts partitioned by platform, a CSV answer key and a summary. Return the raw zone and the summary.

    Rows are repartitioned and sorted by posting_id. It is a hash, so row order does not leak role membership.
    """
    shuffled_df = adverts.repartition("posting_id").sortWithinPartitions(
        "source_platform", "posting_id"
    )
    raw_zone_df = warehouse.replace_raw_zone(shuffled_df, "source_platform")
    summary_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("batch_summary").replace(batch_summary(raw_zone_df)),
        lambda: warehouse.answer_key.replace(build_manifest_cells(raw_zone_df)),
    )
    return raw_zone_df, summary_df


def batch_summary(adverts: DataFrame) -> DataFrame:
    """Count non-control roles, negative controls and adverts, per platform and overall."""
    counts_df = adverts.rollup("source_platform").agg(
        F.count_distinct(F.when(~F.col("is_negative_control"), F.col("role_id"))).alias(
            "roles"
        ),
        F.count_if("is_negative_control").alias("negative_controls"),
        F.count("*").alias("adverts"),
    )
    return counts_df.fillna(ALL)


def expand_roles_to_raw_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Expand the role specifications into adverts, write them to a raw zone with an answer key, and return them."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    raw_zone_df, _ = store_batch(
        expand_roles(inputs.table_on_all_cores("role_specs"), inputs.rules, seed),
        warehouse,
    )
    id_columns = (
        "role_id",
        "variant",
        "posting_id",
        "source_platform",
        "source_posting_id",
    )
    return raw_zone_df.select(
        *id_columns, "company_name", "raw_title", "salary_text", "posted_at", "agency"
    )
