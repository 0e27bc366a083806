"""Skill extraction from lists and free text by alias matching."""

import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from jobweave.functions.common import map_lookup
from jobweave.functions.text import (
    extract_all_matches,
    build_longest_match_pattern,
    translate_long_text,
)

_WORD_CHARACTER = "[a-z0-9]"
_UPPER_LATIN_1 = [chr(code) for code in range(0xA1, 0x100)]


def mentioned_skills(text: Column, aliases: Sequence[Row]) -> Column:
    """Extract the distinct skills from cleaned text. Null input returns an empty array.

    Matches ignore ASCII case and must not be adjacent to an ASCII letter or digit. A single scan uses a lookahead
    to find the longest spelling at each position, so matches may overlap.
    """
    if not aliases:
        return F.array().cast("array<string>")
    translation = _build_search_translation(aliases)
    search_text = translate_long_text(
        text, "".join(translation), "".join(translation.values())
    )
    skill_by_spelling = {
        alias.spelling.translate(str.maketrans(translation)): alias.skill
        for alias in aliases
    }
    first_chars = re.escape(
        "".join(sorted({spelling[0] for spelling in skill_by_spelling}))
    )
    spelling_pattern = f"(?<!{_WORD_CHARACTER})(?=({build_longest_match_pattern(skill_by_spelling)})(?!{_WORD_CHARACTER}))"
    # Match a candidate first character before the lookbehind, so spellings are only tested at those positions.
    spellings = extract_all_matches(
        search_text, f"[{first_chars}](?<={spelling_pattern}[{first_chars}])"
    )
    prefix_skills = {
        spelling: _find_prefix_skills(spelling, skill_by_spelling)
        for spelling in skill_by_spelling
    }
    skills = F.transform(
        spellings, lambda spelling: map_lookup(spelling, prefix_skills, "array<string>")
    )
    return F.array_distinct(F.flatten(skills))


def _build_search_translation(aliases: Sequence[Row]) -> dict[str, str]:
    """Build the character mapping applied to both text and spellings before matching.

    It lowercases A-Z and swaps the first characters of Japanese spellings with Latin-1 characters. The swap speeds
    up matching without changing results, because Java uses table lookups only for Latin-1 character classes.
    """
    japanese_first_chars = sorted(
        {
            alias.spelling[0]
            for alias in aliases
            if 0xFF < ord(alias.spelling[0]) <= 0xFFFF
        }
    )
    japanese_to_latin = dict(zip(japanese_first_chars, _UPPER_LATIN_1))
    latin_to_japanese = {
        latin: japanese for japanese, latin in japanese_to_latin.items()
    }
    return (
        dict(zip(string.ascii_uppercase, string.ascii_lowercase))
        | japanese_to_latin
        | latin_to_japanese
    )


def _find_prefix_skills(
    spelling: str, skill_by_spelling: Mapping[str, str]
) -> list[str]:
    """Return the skills for a spelling and its prefixes that end at a word boundary, such as `vue` in `vue.js`."""
    end_offsets = (
        end
        for end in range(1, len(spelling) + 1)
        if not re.match(_WORD_CHARACTER, spelling[end:])
    )
    return sorted(
        {
            skill_by_spelling[spelling[:end]]
            for end in end_offsets
            if spelling[:end] in skill_by_spelling
        }
    )
