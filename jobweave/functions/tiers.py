"""Seniority tiers derived from a posting's required years of experience."""

from collections.abc import Sequence

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from jobweave.functions.common import typed_literal, fill_null
from jobweave.functions.text import extract_all_matches

# Sentinel strings that roles and manual labels use for a position with no tier. They are not SQL nulls.
MISSING_TIER_VALUES = ("null", "unknown")

# Matches "3 years or more", "about 3 years" or "3 years as a guide". A range such as 2〜5 yields its lower bound.
_YEARS_MENTION = r"(?<![0-9.])([0-9]{1,2})(?:[〜~][0-9]{1,2})?年(?:以上|程度|目安)"


def mentioned_years(requirements: Column) -> Column:
    """Extract years of experience from cleaned requirements, in order of appearance."""
    return extract_all_matches(requirements, _YEARS_MENTION).cast("array<int>")


def tier_for_years(years: Column, tiers: Sequence[Row]) -> Column:
    """Return the highest tier whose minimum is met by `years`, or null if there is none."""
    return F.get(typed_literal(_build_tier_lookup(tiers), "array<string>"), years)


def spans_multiple_tiers(year_mentions: Column, tiers: Sequence[Row]) -> Column:
    """Check whether the mentioned years of experience map to at least two tiers."""
    untiered_years = [
        years for years, tier in enumerate(_build_tier_lookup(tiers)) if tier is None
    ]
    tiered_years = F.array_except(
        year_mentions, typed_literal(untiered_years, "array<int>")
    )
    return fill_null(
        tier_for_years(F.array_min(tiered_years), tiers)
        != tier_for_years(F.array_max(tiered_years), tiers),
        False,
    )


def _build_tier_lookup(tiers: Sequence[Row]) -> list[str | None]:
    """Build a list of tiers indexed by years of experience, covering every extractable value (0-99)."""
    tiers_desc = sorted(tiers, key=lambda tier: -tier.min_years)
    return [
        next((tier.tier for tier in tiers_desc if tier.min_years <= years), None)
        for years in range(100)
    ]
