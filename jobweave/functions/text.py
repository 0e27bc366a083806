"""Normalization and tokenization of Japanese text."""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobweave.functions.common import column, fill_null

# Spark has no Unicode normalization function, but it bundles ICU, where compose(text, true) applies NFKC.
ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"

# Spark also bundles Commons Lang. Its replaceChars is equivalent to translate but several times faster on long text.
COMMONS_STRINGS = "org.apache.commons.lang3.StringUtils"

# Characters treated as whitespace during cleaning, and characters that NFKC normalizes to a space.
WHITE_SPACE = r" \t\r\n"
COMPATIBILITY_SPACES = r"\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}"

SENTENCE_END = "。"
ITEM_SEPARATOR = "、"

_JAPANESE_WORD = "[一-鿿々]{2,}|[ァ-ヺー]{2,}"
_LATIN_WORD = "[a-z][a-z0-9+#]+"
_TO_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def nfkc(text: Column | str) -> Column:
    """Apply Unicode NFKC: convert full-width letters to ASCII, and half-width or decomposed kana to composed kana."""
    text = column(text)
    return F.when(
        text.isNotNull(),
        F.java_method(F.lit(ICU_NORMALIZER), F.lit("compose"), text, F.lit(True)),
    )


def single_spaced(text: Column | str) -> Column:
    return F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(column(text), F.lit(""))


def clean(text: Column | str) -> Column:
    """Apply NFKC, then collapse and trim whitespace. Return null if the result is empty.

    Spark does not reuse the result of a Java call across expressions, so project the cleaned text into its own
    column before referencing it more than once.
    """
    return null_if_empty(single_spaced(nfkc(text)))


def is_blank(text: Column | str) -> Column:
    """Check whether `clean` would return null. Skips normalization and stops at the first non-whitespace character."""
    return fill_null(
        ~column(text).rlike(f"[^{WHITE_SPACE}{COMPATIBILITY_SPACES}]"), True
    )


def ascii_lower(text: Column | str, deleting: str = "") -> Column:
    """Lowercase A-Z only and remove the characters in `deleting`."""
    return F.translate(text, string.ascii_uppercase + deleting, string.ascii_lowercase)


def translate_long_text(
    text: Column | str, search_chars: str, replacement_chars: str
) -> Column:
    """Replace characters like Spark's `translate`, for text long enough to justify the Java call overhead.

    Null input returns an empty string. The characters to replace must be below U+10000.
    """
    arguments = fill_null(text, ""), F.lit(search_chars), F.lit(replacement_chars)
    return F.java_method(F.lit(COMMONS_STRINGS), F.lit("replaceChars"), *arguments)


def ascii_lower_prose(text: Column | str, deleting: str = "") -> Column:
    """Lowercase like `ascii_lower`, optimized for long text. Null input returns an empty string."""
    return translate_long_text(
        text, string.ascii_uppercase + deleting, string.ascii_lowercase
    )


def ascii_lower_str(text: str) -> str:
    return text.translate(_TO_ASCII_LOWER)


def normalize_for_comparison(text: Column | str) -> Column:
    """Normalize cleaned text for comparison by lowercasing ASCII and removing spaces."""
    return ascii_lower(text, deleting=" ")


def sentences(text: Column | str) -> Column:
    """Split cleaned text into distinct sentences, normalized for comparison. Null input returns an empty array."""
    return F.array_distinct(
        F.array_remove(F.split(ascii_lower_prose(text, deleting=" "), SENTENCE_END), "")
    )


def split_list_items(text: Column | str) -> Column:
    """Split a cleaned, delimited list into distinct items. Null input returns an empty array."""
    return F.array_distinct(
        F.array_remove(F.split(fill_null(text, ""), f" ?{ITEM_SEPARATOR} ?"), "")
    )


def char_ngrams(text: Column | str, length: int) -> Column:
    """Return the distinct character n-grams of the given length."""
    return F.array_distinct(extract_all_matches(text, f"(?s)(?=(.{{{length}}}))."))


def extract_first_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if there is none."""
    return null_if_empty(F.regexp_extract(text, pattern, 1))


def extract_all_matches(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of every match, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def build_longest_match_pattern(literals: Iterable[str]) -> str:
    """Build a regex that matches the longest of `literals` at a position. It never matches if `literals` is empty."""
    return (
        "|".join(
            re.escape(literal)
            for literal in sorted(
                literals, key=lambda literal: (-len(literal), literal)
            )
        )
        or "(?!)"
    )


def parse_integer(text: Column | str) -> Column:
    """Parse text such as `350` or `350.0` as an integer, returning null for any other format."""
    return extract_first_match(text, r"^([0-9]{1,9})(?:\.0)?\z").cast("long")


def extract_words(text: Column | str) -> Column:
    """Extract distinct kanji, katakana and Latin runs as approximate words. Null input returns an empty array."""
    return F.array_distinct(
        extract_all_matches(
            ascii_lower_prose(text), f"({_JAPANESE_WORD}|{_LATIN_WORD})"
        )
    )


def extract_japanese_words(text: Column | str) -> Column:
    """Extract words like `extract_words`, excluding Latin-script words."""
    return F.array_distinct(
        extract_all_matches(fill_null(text, ""), f"({_JAPANESE_WORD})")
    )
