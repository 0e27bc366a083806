"""Company name normalization and posting channel classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobweave.functions.text import (
    ascii_lower,
    build_longest_match_pattern,
    null_if_empty,
)

# Full and abbreviated legal forms. NFKC has already normalized ㈱ to (株).
LEGAL_FORMS = ("株式会社", "有限会社", "合同会社", "(株)", "(有)", "(同)")

CHANNELS = ("direct", "company", "agency")

# Placeholder values that platforms use in the agency field instead of an agency name.
DIRECT_MARKER = "(direct)"
COMPANY_MARKER = "(自社)"
VIA_AGENCY = "エージェント経由"
UNNAMED_AGENCY_MARKERS = (VIA_AGENCY, "(エージェント)")


def company_key(name: Column) -> Column:
    """Build a match key from a cleaned name by lowercasing ASCII and removing spaces, middle dots and legal forms."""
    normalized_name = F.regexp_replace(
        ascii_lower(name, deleting=" ・"), build_longest_match_pattern(LEGAL_FORMS), ""
    )
    return F.coalesce(null_if_empty(normalized_name), name)


def channel(agency: Column) -> Column:
    """Classify the cleaned agency field as 'direct', 'company' or 'agency'."""
    is_direct = agency.isNull() | (ascii_lower(agency) == DIRECT_MARKER)
    return (
        F.when(is_direct, "direct")
        .when(agency == COMPANY_MARKER, "company")
        .otherwise("agency")
    )


def agency_name(agency: Column) -> Column:
    """Return the cleaned agency field if it holds an agency name, otherwise null."""
    return F.when(
        (channel(agency) == "agency") & ~agency.isin(*UNNAMED_AGENCY_MARKERS), agency
    )
