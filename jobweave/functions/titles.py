"""Separate promotional text from job titles and match titles to the taxonomy."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from jobweave.functions.common import typed_literal, let
from jobweave.functions.text import (
    extract_all_matches,
    ascii_lower_str,
    char_ngrams,
    normalize_for_comparison,
    null_if_empty,
    single_spaced,
)

UNMAPPED = "unmapped"

# Promotional text, in removal order: 【tags】, a ◆suffix, then (qualifiers).
TAG_PATTERN = "【([^】]*)】"
SUFFIX_DELIMITER = "◆"
QUALIFIER_PATTERN = r"\(([^()]*)\)"


def title_core(title: Column) -> Column:
    """Strip tags, suffixes and qualifiers from a cleaned title, returning null if nothing remains."""
    return null_if_empty(
        single_spaced(
            F.regexp_replace(_strip_tags_and_suffix(title), QUALIFIER_PATTERN, " ")
        )
    )


def extract_title_tags(title: Column) -> Column:
    """Return the text removed by `title_core` as '|'-delimited tags, or null if there are none."""
    tags = F.concat(
        extract_all_matches(title, TAG_PATTERN),
        extract_all_matches(
            _strip_tags(title), f"{SUFFIX_DELIMITER}([^{SUFFIX_DELIMITER}]*)"
        ),
        extract_all_matches(_strip_tags_and_suffix(title), QUALIFIER_PATTERN),
    )
    return null_if_empty(
        F.array_join(F.array_remove(F.transform(tags, single_spaced), ""), "|")
    )


def match_longest_title(lower_text: Column, title_rules: Sequence[Row]) -> Column:
    """Return the rule (job_title, job_family_group) with the longest title found in the text.

    Ties go to the lexicographically smallest title.
    """
    ranked_rules = sorted(
        title_rules, key=lambda rule: (-len(rule.job_title), rule.job_title)
    )
    rules = typed_literal(
        [
            rule.asDict() | {"sought": ascii_lower_str(rule.job_title)}
            for rule in ranked_rules
        ],
        "array<struct<job_title:string,job_family_group:string,sought:string>>",
    )
    return let(
        lower_text,
        lambda text: F.get(
            F.filter(rules, lambda rule: text.contains(rule["sought"])), 0
        ),
    )


def title_bigrams(title: Column | str) -> Column:
    """Return the character bigrams used to compare titles."""
    return char_ngrams(normalize_for_comparison(title), 2)


def precompute_title_bigrams(title: str) -> list[str]:
    """Precompute `title_bigrams` for a rule's title to avoid per-row evaluation."""
    return sorted(
        {
            left + right
            for left, right in pairwise(ascii_lower_str(title).replace(" ", ""))
        }
    )


def _strip_tags(title: Column) -> Column:
    return F.regexp_replace(title, TAG_PATTERN, " ")


def _strip_tags_and_suffix(title: Column) -> Column:
    return F.substring_index(_strip_tags(title), SUFFIX_DELIMITER, 1)
