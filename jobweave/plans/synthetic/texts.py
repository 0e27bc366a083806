"""Render advert text for a role, with the platform-style variations that standardization must normalize."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import map_lookup, string_array_literal
from jobweave.functions.draws import SEED, KeyedRandom
from jobweave.functions.labels import FIELD_LABELS
from jobweave.functions.salaries import PAY_TYPES, format_salary
from jobweave.functions.text import ITEM_SEPARATOR
from jobweave.functions.width import narrowed, widened
from jobweave.operators.reports import explode_report_rows
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules

# Probabilities that requirements also include an adjacent tier, and that the preferred list is truncated.
TIER_BLEND_RATE = 0.15
COVERAGE_GAP_RATE = 0.3

# Ranges for the initial number of preferred lines and for the number dropped by a coverage gap.
PREFERRED_LINES = (2, 4)
DROPPED_LINES = (1, 2)

# Separators for field labels and blended requirements, and the description template (%s is the role's title).
LABEL_SEPARATOR = "："
BLEND_SEPARATOR = "／"
DESCRIPTION_TEMPLATE = "%sの業務全般をお任せします。"


def build_advert_texts(rng: KeyedRandom, rules: Rules) -> dict[str, Column]:
    """Build expressions for the four labelled text fields and the tier_blended and coverage_gap_applied flags."""
    phrases = {tier.tier: tier.phrases for tier in rules.tiers}
    neighbour_phrases = {
        tier.tier: phrases[tier.neighbour_tier] for tier in rules.tiers
    }
    tier_phrase = rng.one_of(
        "phrase", map_lookup(F.col("tier"), phrases, "array<string>")
    )
    neighbour_phrase = rng.one_of(
        "neighbour phrase",
        map_lookup(F.col("tier"), neighbour_phrases, "array<string>"),
    )
    is_blended = F.col("tier").isin(rules.tier_names) & rng.chance(
        "blend", TIER_BLEND_RATE
    )

    has_coverage_gap = rng.chance("gap", COVERAGE_GAP_RATE)
    dropped_count = F.when(
        has_coverage_gap, rng.between("dropped lines", *DROPPED_LINES)
    ).otherwise(0)
    line_count = rng.between("lines", *PREFERRED_LINES) - dropped_count
    preferred_lines = F.slice(
        rng.shuffled("line order", F.col("preferred_pool")),
        1,
        F.greatest(line_count, F.lit(1)),
    )

    field_values = {
        "location_raw": F.col("location"),
        "description_raw": F.format_string(DESCRIPTION_TEMPLATE, "title"),
        "requirements_raw": F.concat_ws(
            BLEND_SEPARATOR, tier_phrase, F.when(is_blended, neighbour_phrase)
        ),
        "preferred_raw": F.array_join(preferred_lines, ITEM_SEPARATOR),
    }
    text_exprs = {
        field: F.concat(
            rng.one_of(f"{field} label", string_array_literal(FIELD_LABELS[field])),
            F.lit(LABEL_SEPARATOR),
            value,
        )
        for field, value in field_values.items()
    }
    return text_exprs | {
        "tier_blended": is_blended,
        "coverage_gap_applied": has_coverage_gap,
    }


def possible_pay_types() -> Column:
    """Return an array of all pay types, or of just an empty string if the role has no salary."""
    has_salary = F.isnotnull("salary_min") & F.isnotnull("salary_max")
    return F.when(has_salary, string_array_literal(PAY_TYPES)).otherwise(
        string_array_literal([""])
    )


def salary_text() -> Column:
    return format_salary(F.col("salary_type"), F.col("salary_min"), F.col("salary_max"))


def render_advert_text(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Render each role's advert text with random labels, blended tier requirements and truncated preferred lists."""
    inputs = Inputs(spark, data_dir)
    text_exprs = build_advert_texts(KeyedRandom(seed, "role_id"), inputs.rules)
    return (
        inputs.table("role_specs")
        .withColumns(text_exprs)
        .select("role_id", *text_exprs)
    )


def render_salary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each role's salary in the three pay type formats that platforms use."""
    roles = (
        Inputs(spark, data_dir)
        .table("role_specs")
        .withColumn("salary_type", F.explode(possible_pay_types()))
    )
    return roles.select("role_id", "salary_type", salary_text().alias("salary_text"))


def inject_width_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate full-width and half-width variants of each role's company and title to test width normalization."""
    converters = {"wide": widened, "narrow": narrowed}
    variants = explode_report_rows(
        {"style": style, "company": convert("company"), "title": convert("title")}
        for style, convert in converters.items()
    )
    return Inputs(spark, data_dir).table("role_specs").select("role_id", variants)
