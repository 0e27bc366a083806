"""Posting and platform ID parsing, including embedded IDs and IDs corrupted by manual entry or spreadsheets."""

from collections.abc import Sequence

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from jobweave.functions.common import map_lookup
from jobweave.functions.text import ascii_lower, extract_first_match, null_if_empty

# Suffix that an aggregator appends to its own ID: `<origin id>_<date>` or `<letters>-<origin id><date>`.
_ORIGIN_SUFFIX_PATTERN = r"^[^/]*/ ?(?:([0-9]+)_|[A-Za-z]+-([0-9]+))20[0-9]{6}\z"


def posting_id(
    source_platform: Column | str, source_posting_id: Column | str
) -> Column:
    """Build a posting's merge key, which is deterministic across runs and machines."""
    return F.sha2(F.concat(source_platform, source_posting_id), 256)


def platform_name(text: Column) -> Column:
    """Lowercase a cleaned, manually entered platform name and strip any parenthesized note."""
    return null_if_empty(ascii_lower(F.trim(F.substring_index(text, "(", 1))))


def lookup_platform_code(name: Column, platforms: Sequence[Row]) -> Column:
    """Look up the platform code for the alias `name`, choosing the smallest code if several match."""
    platforms_desc = sorted(
        platforms, key=lambda platform: platform.source_platform, reverse=True
    )
    code_by_alias = {
        alias: platform.source_platform
        for platform in platforms_desc
        for alias in platform.aliases
    }
    return map_lookup(name, code_by_alias)


def stated_id(id_text: Column) -> Column:
    """Extract the source ID from a cleaned ID field, stripping any aggregator suffix."""
    return null_if_empty(F.trim(F.substring_index(id_text, "/", 1)))


def extract_url_job_parameter(url: Column) -> Column:
    """Extract the first non-empty `j` query parameter from a URL."""
    query = F.regexp_extract(url, r"^https?://[^?#]*\?([^#]*)", 1)
    return extract_first_match(query, "(?:^|&)j=([^&]+)")


def extract_url_last_segment(url: Column) -> Column:
    """Return the last non-empty path segment, or an empty string if there is none or `url` is not an HTTP(S) URL."""
    path = F.regexp_extract(url, "^https?://[^/?#]*([^?#]*)", 1)
    return F.substring_index(F.rtrim(path, F.lit("/")), "/", -1)


def remove_prefix(text: Column, prefix: Column) -> Column:
    return F.when(
        text.startswith(prefix), F.substr(text, F.length(prefix) + 1)
    ).otherwise(text)


def classify_id_corruption(source_id: Column, url_id: Column) -> Column:
    """Classify spreadsheet corruption of an ID as 'missing', 'scientific', 'lost_zeros' or 'none'."""
    lost_leading_zeros = (F.length(url_id) > F.length(source_id)) & (
        F.lpad(source_id, F.length(url_id), "0") == url_id
    )
    return (
        F.when(source_id.isNull(), "missing")
        .when(source_id.rlike(r"^[0-9](?:\.[0-9]+)?E\+[0-9]+\z"), "scientific")
        .when(lost_leading_zeros, "lost_zeros")
        .otherwise("none")
    )


def origin_id(id_text: Column) -> Column:
    """Extract the original posting's ID from an aggregator's cleaned ID field."""
    return null_if_empty(
        F.concat(
            F.regexp_extract(id_text, _ORIGIN_SUFFIX_PATTERN, 1),
            F.regexp_extract(id_text, _ORIGIN_SUFFIX_PATTERN, 2),
        )
    )


def extract_copy_date(id_text: Column) -> Column:
    """Extract the date an aggregator copied the posting, or null if there is no origin suffix with a valid date."""
    iso_date = F.regexp_replace(
        F.right(id_text, F.lit(8)), "(....)(..)(..)", "$1-$2-$3"
    )
    return F.when(id_text.rlike(_ORIGIN_SUFFIX_PATTERN), iso_date.try_cast("date"))
