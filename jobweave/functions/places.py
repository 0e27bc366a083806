"""Work location extraction from location text."""

from collections.abc import Sequence

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from jobweave.functions.common import map_lookup, fill_null
from jobweave.functions.text import (
    extract_all_matches,
    ascii_lower,
    build_longest_match_pattern,
)

FULL_REMOTE = "フルリモート"


def extract_locations(text: Column, locations: Sequence[Row]) -> Column:
    """Extract the distinct locations from cleaned text, in order of appearance.

    Matches use the longest alias at each position and do not overlap, so 東京都 does not also match 京都.
    """
    location_by_alias = _build_location_lookup(locations)
    aliases = extract_all_matches(
        ascii_lower(fill_null(text, "")),
        f"({build_longest_match_pattern(location_by_alias)})",
    )
    return F.array_distinct(
        F.transform(aliases, lambda alias: map_lookup(alias, location_by_alias))
    )


def extract_first_location(text: Column, locations: Sequence[Row]) -> Column:
    """Return the first location that `extract_locations` would find, or null if there is none."""
    location_by_alias = _build_location_lookup(locations)
    return map_lookup(
        F.regexp_extract(
            ascii_lower(text), build_longest_match_pattern(location_by_alias), 0
        ),
        location_by_alias,
    )


def _build_location_lookup(locations: Sequence[Row]) -> dict[str, str]:
    return {alias: row.location for row in locations for alias in row.aliases}
