"""Full-width and half-width text conversions that NFKC normalization reverses."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobweave.functions.common import map_lookup

_VISIBLE_ASCII = range(0x21, 0x7F)
_FULL_WIDTH_OFFSET = 0xFEE0
_FULL_WIDTH_KATAKANA = range(0x30A1, 0x30FD)
_HALF_WIDTH_KATAKANA = range(0xFF65, 0xFF9E)
_HALF_WIDTH_VOICING_MARKS = ("", "ﾞ", "ﾟ")


def widened(text: Column | str) -> Column:
    """Convert visible ASCII characters and spaces to full-width."""
    ascii_chars = "".join(map(chr, _VISIBLE_ASCII))
    full_width_chars = "".join(
        chr(code + _FULL_WIDTH_OFFSET) for code in _VISIBLE_ASCII
    )
    return F.translate(
        text, ascii_chars + " ", full_width_chars + "\N{IDEOGRAPHIC SPACE}"
    )


def narrowed(text: Column | str) -> Column:
    """Convert katakana to half-width. Each voiced kana expands to two characters."""
    half_width_map = _build_half_width_map()
    characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    return F.array_join(
        F.transform(
            characters, lambda char: F.coalesce(map_lookup(char, half_width_map), char)
        ),
        "",
    )


def _build_half_width_map() -> dict[str, str]:
    half_width_forms = (
        chr(code) + mark
        for code in _HALF_WIDTH_KATAKANA
        for mark in _HALF_WIDTH_VOICING_MARKS
    )
    full_to_half = {
        unicodedata.normalize("NFKC", form): form for form in half_width_forms
    }
    return {
        kana: full_to_half[kana]
        for kana in map(chr, _FULL_WIDTH_KATAKANA)
        if kana in full_to_half
    }
