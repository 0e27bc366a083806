"""Derive standardized fields from raw record columns.

Each step is a row-wise projection, so it supports both batch and streaming DataFrames. Only the steps needed for
the requested columns are applied, and only the raw columns and rule tables those steps depend on are read.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from jobweave.functions import companies, places, salaries, tiers, titles
from jobweave.functions.common import UNKNOWN, fill_null
from jobweave.functions.dates import to_utc_date, parse_date
from jobweave.functions.labels import (
    FIELD_LABELS,
    extract_field_label,
    extract_field_value,
)
from jobweave.functions.skills import mentioned_skills
from jobweave.functions.text import ascii_lower, clean
from jobweave.sources.rules import Rules

SKILL_TEXT_COLUMNS = ("description", "requirements", "preferred")
SALARY_FIELDS = ("salary_source", "salary_min", "salary_max", "is_salary_estimated")

# Maps each cleaned text column used by the steps to its raw source column.
_CLEANED_COLUMN_SOURCES = {
    "company_name": "company_name",
    "title": "raw_title",
    "employment_type": "employment_type",
    "salary_note": "salary_text",
    "salary_prose": "description_raw",
    "agency_text": "agency",
    "posted_text": "posted_at",
    **{f"cleaned_{raw}": raw for raw in FIELD_LABELS},
}


def derive_fields(
    records: DataFrame, rules: Rules, columns: Sequence[str]
) -> DataFrame:
    """Select `columns` from raw records, deriving standardized fields as needed.

    Each text column is cleaned once in an initial projection, regardless of how many steps read it.
    """
    steps, input_columns = _resolve_steps_and_inputs(columns)
    text_exprs = {
        name: F.col(raw)
        for name, raw in _CLEANED_COLUMN_SOURCES.items()
        if name in input_columns
    }
    if "salary_prose" in text_exprs:
        text_exprs["salary_prose"] = salaries.prefilter_salary_text(
            text_exprs["salary_prose"]
        )
    records = records.withColumns(
        {name: clean(text) for name, text in text_exprs.items()}
    )
    for step in steps:
        records = step.apply(records, rules)
    derived_columns = [name for name in columns if name not in input_columns]
    if derived_columns:
        # The inline() generator stops the optimizer from duplicating the derived expressions in downstream filters.
        passthrough_columns = [name for name in columns if name in input_columns]
        records = records.selectExpr(
            *passthrough_columns, f"inline(array(struct({', '.join(derived_columns)})))"
        )
    return records.selectExpr(*columns)


def get_source_columns(columns: Sequence[str]) -> list[str]:
    """Return the source columns that `derive_fields` requires to produce `columns`."""
    _, input_columns = _resolve_steps_and_inputs(columns)
    return sorted({_CLEANED_COLUMN_SOURCES.get(name, name) for name in input_columns})


def extract_advert_skills(aliases: Sequence[Row]) -> Column:
    """Extract skills by matching `aliases` against all `SKILL_TEXT_COLUMNS`."""
    # Cleaned text contains no newlines, so an alias cannot match across column boundaries.
    return mentioned_skills(F.concat_ws("\n", *SKILL_TEXT_COLUMNS), aliases)


def _with_company_key(records: DataFrame, rules: Rules) -> DataFrame:
    return records.withColumn(
        "company_key", companies.company_key(F.col("company_name"))
    )


def _with_title_core(records: DataFrame, rules: Rules) -> DataFrame:
    return records.withColumn("title_core", titles.title_core(F.col("title")))


def _with_title_tags(records: DataFrame, rules: Rules) -> DataFrame:
    return records.withColumn("tags", titles.extract_title_tags(F.col("title")))


def _with_taxonomy(records: DataFrame, rules: Rules) -> DataFrame:
    """Match the core title first, then fall back to the full title, since the job name may be inside brackets."""
    core_match, full_match = (
        titles.match_longest_title(ascii_lower(name), rules.titles)
        for name in ("title_core", "title")
    )
    matched_df = records.withColumn("_in_core", core_match).withColumn(
        "_rule", F.coalesce("_in_core", full_match)
    )
    return matched_df.withColumns(
        {
            "job_title": F.col("_rule.job_title"),
            "job_family_group": fill_null("_rule.job_family_group", titles.UNMAPPED),
            "matched_in": F.when(F.isnotnull("_in_core"), "core").when(
                F.isnotnull("_rule"), "whole"
            ),
        }
    )


def _split_label_and_value(
    raw: str, label: str, value: str, records: DataFrame, rules: Rules
) -> DataFrame:
    text = F.col(f"cleaned_{raw}")
    labelled_df = records.withColumn(
        label, extract_field_label(text, FIELD_LABELS[raw])
    )
    return labelled_df.withColumn(value, extract_field_value(text, F.col(label)))


def _with_tier(records: DataFrame, rules: Rules) -> DataFrame:
    """Infer the tier from the first years of experience mentioned, as blended requirements list the position's own tier first."""
    required_years = F.get("mentioned_years", 0)
    return records.withColumn(
        "mentioned_years", tiers.mentioned_years(F.col("requirements"))
    ).withColumns(
        {
            "required_years": required_years,
            "tier": fill_null(
                tiers.tier_for_years(required_years, rules.tiers), UNKNOWN
            ),
        }
    )


def _with_tier_blend_flag(records: DataFrame, rules: Rules) -> DataFrame:
    return records.withColumn(
        "is_tier_blended",
        tiers.spans_multiple_tiers(F.col("mentioned_years"), rules.tiers),
    )


def _with_location(records: DataFrame, rules: Rules) -> DataFrame:
    return records.withColumn(
        "location", places.extract_first_location(F.col("location_text"), rules.places)
    )


def _with_location_details(records: DataFrame, rules: Rules) -> DataFrame:
    return records.withColumn(
        "_places", places.extract_locations(F.col("location_text"), rules.places)
    ).withColumns(
        {
            "places_named": F.size("_places"),
            "is_full_remote": F.array_contains("_places", places.FULL_REMOTE),
        }
    )


def _with_salary(records: DataFrame, rules: Rules) -> DataFrame:
    """Parse the salary from the most reliable source. Both bounds are null if the minimum exceeds the maximum."""
    salary_note = F.col("_note")
    quotes = {
        "annual": salaries.extract_first_quote(salary_note, salaries.PER_YEAR),
        "monthly": salaries.extract_first_quote(salary_note, salaries.PER_MONTH),
        "yen": salaries.parse_plain_yen_quote(salary_note),
        "description": salaries.extract_first_quote(
            salaries.normalize_salary_text("salary_prose"), salaries.PER_YEAR
        ),
    }
    source = F.coalesce(
        *(F.when(F.isnotnull(f"_{name}"), name) for name in quotes), F.lit("none")
    )
    is_monthly = F.col("salary_source") == "monthly"
    lower_bound, upper_bound = (
        salaries.to_annual_man_yen(F.col("_quote"), index, is_monthly)
        for index in (1, 2)
    )
    bounds = {"salary_min": "_low", "salary_max": "_high"}
    return (
        records.withColumn("_note", salaries.normalize_salary_text("salary_note"))
        .withColumns({f"_{name}": quote for name, quote in quotes.items()})
        .withColumns(
            {
                "salary_source": source,
                "_quote": F.coalesce(*(f"_{name}" for name in quotes)),
            }
        )
        .withColumns(
            {
                "_low": lower_bound,
                "_high": upper_bound,
                "is_salary_estimated": is_monthly,
            }
        )
        .withColumns(
            {
                name: F.expr(f"if(_low > _high, NULL, {amount})")
                for name, amount in bounds.items()
            }
        )
    )


def _with_salary_type(records: DataFrame, rules: Rules) -> DataFrame:
    return records.withColumn(
        "salary_type", salaries.classify_pay_type(F.col("salary_note"))
    )


def _with_channel(records: DataFrame, rules: Rules) -> DataFrame:
    agency = F.col("agency_text")
    return records.withColumns(
        {
            "channel": companies.channel(agency),
            "agency_name": companies.agency_name(agency),
        }
    )


def _with_posted_date(records: DataFrame, rules: Rules) -> DataFrame:
    return records.withColumn("posted_date", parse_date(F.col("posted_text")))


def _with_date_details(records: DataFrame, rules: Rules) -> DataFrame:
    status = (
        F.when(F.isnull("posted_text"), "missing")
        .when(F.isnull("posted_date"), "invalid")
        .otherwise("parsed")
    )
    return records.withColumns(
        {
            "date_status": status,
            "age_days": F.datediff(to_utc_date("fetched_at"), "posted_date"),
        }
    )


def _with_skills(records: DataFrame, rules: Rules) -> DataFrame:
    return records.withColumn("skills", extract_advert_skills(rules.skill_aliases))


class _DerivationStep(NamedTuple):
    apply: Callable[[DataFrame, Rules], DataFrame]
    reads: Sequence[str]
    gives: Sequence[str]


def _build_label_step(raw: str, label: str, value: str) -> _DerivationStep:
    return _DerivationStep(
        partial(_split_label_and_value, raw, label, value),
        [f"cleaned_{raw}"],
        [label, value],
    )


# Listed in dependency order: each step must follow the steps that produce its inputs.
_STEPS = (
    _DerivationStep(_with_company_key, ["company_name"], ["company_key"]),
    _DerivationStep(_with_title_core, ["title"], ["title_core"]),
    _DerivationStep(
        _with_taxonomy,
        ["title", "title_core"],
        ["job_title", "job_family_group", "matched_in"],
    ),
    _build_label_step("requirements_raw", "requirements_label", "requirements"),
    _DerivationStep(
        _with_tier, ["requirements"], ["mentioned_years", "required_years", "tier"]
    ),
    _DerivationStep(_with_tier_blend_flag, ["mentioned_years"], ["is_tier_blended"]),
    _build_label_step("location_raw", "location_label", "location_text"),
    _DerivationStep(_with_location, ["location_text"], ["location"]),
    _DerivationStep(_with_salary, ["salary_note", "salary_prose"], SALARY_FIELDS),
    _DerivationStep(_with_salary_type, ["salary_note"], ["salary_type"]),
    _DerivationStep(_with_channel, ["agency_text"], ["channel", "agency_name"]),
    _DerivationStep(_with_posted_date, ["posted_text"], ["posted_date"]),
    _DerivationStep(
        _with_date_details,
        ["posted_text", "posted_date", "fetched_at"],
        ["date_status", "age_days"],
    ),
    _build_label_step("description_raw", "description_label", "description"),
    _build_label_step("preferred_raw", "preferred_label", "preferred"),
    _DerivationStep(_with_title_tags, ["title"], ["tags"]),
    _DerivationStep(
        _with_location_details, ["location_text"], ["places_named", "is_full_remote"]
    ),
    _DerivationStep(_with_skills, SKILL_TEXT_COLUMNS, ["skills"]),
)


def _resolve_steps_and_inputs(
    columns: Sequence[str],
) -> tuple[list[_DerivationStep], set[str]]:
    steps, required_columns = [], set(columns)
    for step in reversed(_STEPS):
        if required_columns.intersection(step.gives):
            steps.insert(0, step)
            required_columns = required_columns.difference(step.gives).union(step.reads)
    return steps, required_columns
