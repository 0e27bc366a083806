"""Parsing of the label prefixes that platforms add to field values, such as `勤務地：東京都`."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobweave.functions.text import extract_first_match, null_if_empty

# Labels that platforms use for each raw field.
FIELD_LABELS = {
    "location_raw": ("勤務地", "勤務地・エリア"),
    "description_raw": ("職務内容", "仕事内容"),
    "requirements_raw": ("必須要件", "応募資格"),
    "preferred_raw": ("歓迎要件", "尚可条件", "求める経験・スキル"),
}


def extract_field_label(text: Column, labels: Sequence[str]) -> Column:
    """Return the prefix before the first colon in cleaned text if it is in `labels`, otherwise null."""
    prefix = F.rtrim(F.substring_index(text, ":", 1))
    return F.when(text.contains(":") & prefix.isin(*labels), prefix)


def extract_candidate_label(text: Column) -> Column:
    """Extract a label-like prefix from cleaned text, whether or not it is a known label."""
    return extract_first_match(text, r"^([\p{L}・]+) ?:")


def extract_field_value(text: Column, label: Column) -> Column:
    """Strip the detected label from cleaned text, returning null if nothing follows it."""
    value = F.ltrim(F.substr(text, F.instr(text, ":") + 1))
    return null_if_empty(F.when(label.isNull(), text).otherwise(value))
