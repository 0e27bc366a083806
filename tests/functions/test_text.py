"""Test text functions against pure Python reference implementations, using deliberately malformed synthetic text."""

import random
import re
import sys
import unicodedata

import pyarrow as pa
from pyspark.sql import functions as F

from jobweave.functions import text
from jobweave.functions.common import digest
from jobweave.functions.salaries import PER_YEAR
from jobweave.functions.skills import mentioned_skills
from jobweave.functions.width import narrowed, widened
from tests.support.compare import rows, values

CHARACTERS = [
    char
    for char in map(chr, range(sys.maxunicode))
    if unicodedata.category(char) not in ("Cn", "Co", "Cs")
]


def reference_clean_text(raw_text):
    return (
        re.sub("[ \t\r\n]+", " ", unicodedata.normalize("NFKC", raw_text or "")).strip(
            " "
        )
        or None
    )


def apply_column_function(spark, function, texts):
    """Apply a column function to each text and return a dict of input to result."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return {
        row["text"]: row["result"]
        for row in rows(df.withColumn("result", function(F.col("text"))))
    }


def generate_texts(fragments, count=2000):
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(count)]


def test_clean_matches_stdlib_for_every_character(spark):
    assert apply_column_function(spark, text.clean, CHARACTERS) == {
        char: reference_clean_text(char) for char in CHARACTERS
    }


def test_clean_normalizes_unicode_and_whitespace_idempotently(spark):
    texts = [
        None,
        *generate_texts(
            [
                "ｶ",
                "ﾞ",
                "ハ",
                "゚",
                "Ａ",
                "e",
                "́",
                " ",
                "　",
                "\t",
                "\r\n",
                "\f",
                "～",
                "〜",
            ]
        ),
    ]
    expected = {raw_text: reference_clean_text(raw_text) for raw_text in texts}
    assert apply_column_function(spark, text.clean, texts) == expected
    assert (
        apply_column_function(
            spark, lambda column: text.clean(text.clean(column)), texts
        )
        == expected
    )


def test_is_blank_detects_text_that_is_empty_after_cleaning(spark):
    texts = [None, "", " 　\n", " a ", *CHARACTERS]
    assert apply_column_function(spark, text.is_blank, texts) == {
        raw_text: reference_clean_text(raw_text) is None for raw_text in texts
    }


def test_no_other_character_normalizes_to_annual_salary_marker():
    marker = PER_YEAR[-1]
    assert [
        char for char in CHARACTERS if marker in unicodedata.normalize("NFKC", char)
    ] == [marker]


def test_lowercases_only_ascii_letters(spark):
    for lower in (text.ascii_lower, text.ascii_lower_prose):
        assert apply_column_function(spark, lower, ["AÄΣＡZ𠮷"]) == {
            "AÄΣＡZ𠮷": "aÄΣＡz𠮷"
        }


def test_sentences_are_deduplicated_ignoring_case_and_spaces(spark):
    assert apply_column_function(spark, text.sentences, ["A b。ab。。c", None]) == {
        "A b。ab。。c": ["ab", "c"],
        None: [],
    }


def test_char_ngrams_count_code_points(spark):
    assert apply_column_function(
        spark, lambda column: text.char_ngrams(column, 2), ["𠮷🙂a", "𠮷"]
    ) == {"𠮷🙂a": ["𠮷🙂", "🙂a"], "𠮷": []}


def test_skill_extraction_matches_per_alias_regex_search(spark, rules):
    texts = generate_texts(
        [
            "Java",
            "script",
            "SQL",
            " ",
            "server",
            "C",
            "+",
            "3",
            "パ",
            "¡",
            "イソン",
            "python",
            "🙂",
        ]
    )

    def find_alias(raw_text, alias):
        return re.search(
            f"(?<![a-z0-9]){re.escape(alias)}(?![a-z0-9])", raw_text.lower()
        )

    actual = apply_column_function(
        spark,
        lambda column: F.sort_array(mentioned_skills(column, rules.skill_aliases)),
        texts,
    )
    assert actual == {
        raw_text: sorted(
            {
                skill
                for alias, skill in rules.skill_aliases
                if find_alias(raw_text, alias)
            }
        )
        for raw_text in texts
    }


def test_converts_to_fullwidth_and_halfwidth(spark):
    assert apply_column_function(spark, widened, ["Ab 1~デ"]) == {
        "Ab 1~デ": "Ａｂ　１～デ"
    }
    assert apply_column_function(spark, narrowed, ["ヴァパー・ヶ。A"]) == {
        "ヴァパー・ヶ。A": "ｳﾞｧﾊﾟｰ･ヶ。A"
    }


def test_clean_normalizes_both_width_variants(spark):
    texts = generate_texts(
        [*map(chr, range(0x20, 0x7F)), *map(chr, range(0x30A1, 0x30FD))]
    )
    for convert_width in (widened, narrowed):
        assert all(
            reference_clean_text(converted) == reference_clean_text(raw_text)
            for raw_text, converted in apply_column_function(
                spark, convert_width, texts
            ).items()
        )


def test_digest_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("null", None),
    ]
    digests = spark.createDataFrame(pairs, "x string, y string").select(
        digest("x", "y").alias("digest")
    )
    assert len(set(values(digests, "digest"))) == len(pairs)
