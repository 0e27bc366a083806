"""Generate synthetic advert batches from company names and evaluate standardization against ground truth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import UNKNOWN, safe_divide, string_array_literal
from jobweave.functions.draws import SEED
from jobweave.functions.tiers import MISSING_TIER_VALUES
from jobweave.operators.reports import explode_report_rows
from jobweave.plans.quality.coverage import store_audit
from jobweave.plans.standardize.fields import derive_fields
from jobweave.plans.synthetic.adverts import expand_roles, store_batch
from jobweave.plans.synthetic.roles import (
    NEGATIVE_CONTROL_ID_FORMAT,
    sample_negative_controls,
    generate_random_roles,
    get_allowed_companies,
    get_unused_companies,
)
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.schemas import CONTENT_COLUMNS
from jobweave.sources.scratch import materialize, scratch_scope
from jobweave.sources.warehouse import Warehouse

# Preferred-skill lines to sample from when building adverts for generated roles.
PREFERRED_POOL = (
    "AWSまたはGCP実務経験",
    "Python実務経験",
    "チームでの開発経験",
    "上流工程（要件定義）経験",
    "SQL実務経験",
)

# Tolerance in man-yen for annualized salaries, since monthly pay is rounded to whole man-yen.
MONTHLY_ROUNDING = 6


def generate_batch_roles(
    companies: DataFrame, control_companies: DataFrame, rules: Rules, seed: int = SEED
) -> DataFrame:
    """Generate one role specification per company in `companies`, plus negative controls using `control_companies`."""
    roles = materialize(generate_random_roles(companies, rules, seed))
    controls = sample_negative_controls(roles, control_companies, rules, seed)
    controls = controls.withColumn(
        "role_id", F.format_string(NEGATIVE_CONTROL_ID_FORMAT, "control_no")
    ).select(roles.columns)
    return (
        roles.withColumn("is_negative_control", F.lit(False))
        .union(controls.withColumn("is_negative_control", F.lit(True)))
        .withColumn("preferred_pool", string_array_literal(PREFERRED_POOL))
    )


@scratch_scope()
def generate_advert_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate roles and negative controls, write their adverts and answer key, audit the batch and return its counts."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    control_companies = get_unused_companies(inputs, used=inputs.table("role_specs"))
    roles = generate_batch_roles(
        get_allowed_companies(inputs), control_companies, inputs.rules, seed
    )
    _, summary_df = store_batch(expand_roles(roles, inputs.rules, seed), warehouse)
    store_audit(warehouse.answer_key.read(), inputs.rules, warehouse)
    return summary_df


def score_field_recovery(adverts: DataFrame, rules: Rules) -> DataFrame:
    """Standardize synthetic adverts and report the correct, missing and incorrect counts and accuracy per field."""
    expected_tier = F.when(F.col("tier").isin(*MISSING_TIER_VALUES), UNKNOWN).otherwise(
        F.col("tier")
    )
    expected_fields = {
        "job_family_group": F.col("job_family_group"),
        "tier": expected_tier,
        "is_tier_blended": F.col("tier_blended"),
        "location": F.col("location"),
        "salary_type": F.col("salary_type"),
        "salary_min": F.col("salary_min"),
        "salary_max": F.col("salary_max"),
    }
    expected_struct = F.struct(
        *(value.alias(name) for name, value in expected_fields.items())
    ).alias("answer")
    comparison_df = derive_fields(
        adverts.select(*CONTENT_COLUMNS, expected_struct),
        rules,
        [*expected_fields, "is_salary_estimated", "answer"],
    )
    match_conditions = {
        name: F.col(name) == F.col(f"answer.{name}") for name in expected_fields
    }
    is_within_tolerance = (
        F.abs(F.col("salary_min") - F.col("answer.salary_min")) <= MONTHLY_ROUNDING
    )
    match_conditions["salary_min"] |= F.col("is_salary_estimated") & is_within_tolerance
    field_counts = explode_report_rows(
        {
            "field": name,
            "adverts": F.count("*"),
            "recovered": F.count_if(is_match),
            "unstated": F.count_if(F.isnull(name)),
            "wrong": F.count(name) - F.count_if(is_match),
        }
        for name, is_match in match_conditions.items()
    )
    return comparison_df.select(field_counts).withColumn(
        "accuracy", safe_divide("recovered", F.col("adverts") - F.col("unstated"))
    )


def answer_key_recovery(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate adverts from the role specifications, standardize them and score each field against ground truth."""
    inputs = Inputs(spark, data_dir)
    return score_field_recovery(
        expand_roles(inputs.table_on_all_cores("role_specs"), inputs.rules, seed),
        inputs.rules,
    )
