"""Generate synthetic roles, the ground-truth positions from which synthetic adverts are built."""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import typed_literal, map_lookup, string_array_literal
from jobweave.functions.draws import SEED, KeyedRandom
from jobweave.functions.salaries import SALARY_FLOOR
from jobweave.functions.tiers import MISSING_TIER_VALUES
from jobweave.operators.ordered import numbered
from jobweave.plans.standardize.fields import derive_fields
from jobweave.plans.standardize.record_views import count_company_spellings
from jobweave.session import run_concurrently
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules

# Ratios of tierless roles and negative controls to regular roles in a synthetic batch.
TIERLESS_RATE = Fraction(3, 100)
NEGATIVE_CONTROL_RATE = Fraction(15, 160)

# Bounds in man-yen for the offset of salary_min from the band minimum, and for the width of the salary range.
SALARY_JITTER = (-30, 30)
SALARY_SPREAD = (100, 250)

# role_id formats for tierless roles and negative controls.
TIERLESS_ID_FORMAT = "tierexc-%d"
NEGATIVE_CONTROL_ID_FORMAT = "neg-%d"

COPIED_FROM_TEMPLATE = ("job_family_group", "title", "tier", "salary_min", "salary_max")


def generate_random_roles(
    companies: DataFrame, rules: Rules, seed: int = SEED
) -> DataFrame:
    """Generate one role per distinct `company`, with a `role_id` such as '17', or 'tierexc-3' for a tierless role.

    Companies are ordered randomly and the first N get no tier, so the tierless count is exact, not probabilistic.
    """
    rng = KeyedRandom(seed, "company")
    roles = numbered(
        companies.withColumn("lot", rng.bits("role order")),
        ["lot", "company"],
        "number",
    )
    tierless_count = max(1, round(roles.count() * TIERLESS_RATE / (1 + TIERLESS_RATE)))
    row_index = F.col("number")
    has_tier = row_index >= tierless_count
    role_id = F.when(has_tier, (row_index - tierless_count).cast("string")).otherwise(
        F.format_string(TIERLESS_ID_FORMAT, row_index)
    )
    family = rng.one_of("family", string_array_literal(rules.families))
    tiers = typed_literal(
        [tier.asDict() for tier in rules.tiers],
        "array<struct<tier:string,band_min:int>>",
    )
    tier = rng.one_of("tier", tiers)
    jittered_min = tier["band_min"] + rng.between("jitter", *SALARY_JITTER)
    salary_min = F.when(has_tier, F.greatest(jittered_min, F.lit(SALARY_FLOOR)))
    return roles.select(
        role_id.alias("role_id"),
        "company",
        family.alias("job_family_group"),
        rng.one_of(
            "title", map_lookup(family, rules.titles_by_family, "array<string>")
        ).alias("title"),
        F.when(has_tier, tier["tier"])
        .otherwise(rng.one_of("no tier", string_array_literal(MISSING_TIER_VALUES)))
        .alias("tier"),
        _sample_location(rng, rules).alias("location"),
        salary_min.alias("salary_min"),
        (salary_min + rng.between("spread", *SALARY_SPREAD)).alias("salary_max"),
    )


def get_allowed_companies(inputs: Inputs) -> DataFrame:
    """Return the distinct companies in the role specifications that are not on the blocklist."""
    blocklist_df = inputs.rules.table("blocked_companies").toDF("company")
    return (
        inputs.table("role_specs")
        .select("company")
        .distinct()
        .join(blocklist_df, "company", "left_anti")
    )


def build_role_catalog(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate one role per allowed company, with a salary based on its tier. A few roles have no tier or salary."""
    inputs = Inputs(spark, data_dir)
    return generate_random_roles(
        get_allowed_companies(inputs), inputs.rules, seed
    ).drop("role_id")


def get_unused_companies(inputs: Inputs, used: DataFrame | None = None) -> DataFrame:
    """Return one `company` name per company key in the raw zone, excluding keys of blocked or `used` companies."""
    excluded_df = inputs.rules.table("blocked_companies")
    if used is not None:
        excluded_df = excluded_df.union(used.select("company").distinct())
    candidates_df = count_company_spellings(inputs.raw, inputs.rules).selectExpr(
        "company_key", "company_name", "false AS is_taken"
    )
    excluded_keys_df = derive_fields(
        excluded_df, inputs.rules, ["company_key", "company_name"]
    ).withColumn("is_taken", F.lit(True))
    companies = (
        candidates_df.union(excluded_keys_df)
        .groupBy("company_key")
        .agg(
            F.min("company_name").alias("company"), F.max("is_taken").alias("is_taken")
        )
    )
    return companies.filter("NOT is_taken").select("company")


def assign_unique_companies(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign a unique, non-blocked company to each role. If companies run out, the remaining roles get null."""
    inputs = Inputs(spark, data_dir)
    roles, companies = run_concurrently(
        spark,
        partial(_assign_random_index, inputs.table("role_specs"), "role_id", seed),
        partial(_assign_random_index, get_unused_companies(inputs), "company", seed),
    )
    return roles.join(companies, "number", "left").select("role_id", "company")


def sample_negative_controls(
    templates: DataFrame, companies: DataFrame, rules: Rules, seed: int = SEED
) -> DataFrame:
    """Generate roles that copy a random template's title, tier and salary, each with its own company from `companies`."""
    templates, companies = run_concurrently(
        templates.sparkSession,
        partial(
            numbered,
            templates.select("role_id", *COPIED_FROM_TEMPLATE),
            ["role_id"],
            "template_no",
        ),
        partial(_assign_random_index, companies, "company", seed),
    )
    template_count = templates.count()
    rng = KeyedRandom(seed, "number")
    controls = companies.filter(
        F.col("number") < int(template_count * NEGATIVE_CONTROL_RATE)
    )
    controls = controls.withColumn("template_no", rng.below("template", template_count))
    return controls.join(templates, "template_no").select(
        F.col("number").alias("control_no"),
        F.col("role_id").alias("template_role_id"),
        "company",
        "job_family_group",
        "title",
        "tier",
        _sample_location(rng, rules).alias("location"),
        "salary_min",
        "salary_max",
    )


def build_negative_controls(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Build hard negatives for matching: roles that resemble another role but belong to a different company."""
    inputs = Inputs(spark, data_dir)
    roles = inputs.table("role_specs")
    templates = roles.filter("NOT is_negative_control")
    return sample_negative_controls(
        templates, get_unused_companies(inputs, roles), inputs.rules, seed
    )


def _assign_random_index(rows: DataFrame, key: str, seed: int) -> DataFrame:
    """Return the unique `key` column with a zero-based index, `number`, determined only by the seed and the set of keys."""
    return numbered(
        rows.select(key, KeyedRandom(seed, key).bits("order").alias("lot")),
        ["lot", key],
        "number",
    ).drop("lot")


def _sample_location(rng: KeyedRandom, rules: Rules) -> Column:
    return rng.weighted(
        "location", {place.location: place.weight for place in rules.places}
    )
