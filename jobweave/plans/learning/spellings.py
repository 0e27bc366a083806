"""Propose additions to the skill alias table based on word usage.

A word is a skill candidate if it appears in the same character contexts as known spellings. It is matched to a
skill by spelling or phonetic similarity, and by the other skills it co-occurs with.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import (
    typed_literal,
    with_pushdown_barrier,
    map_lookup,
    fill_null,
    safe_divide,
)
from jobweave.functions.text import extract_all_matches, ascii_lower_prose
from jobweave.operators.skew import with_group_aggregates
from jobweave.plans.standardize.fields import SKILL_TEXT_COLUMNS, derive_fields
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.scratch import materialize

MIN_MENTIONS = 3
MIN_SKILL_LIKENESS = 0.5
MIN_SPELLING_SIMILARITY = 0.65

# Matches Latin words, including spaces between them, or a run of katakana. The context pattern also captures one
# character before the word and two after it.
_WORD_PATTERN = r"[a-z][a-z0-9+#]*(?:[ .][a-z][a-z0-9+#]*)*|[ァ-ヺー]{2,}"
_WORD_IN_CONTEXT_PATTERN = rf"(?s)(?=(.(?>{_WORD_PATTERN})..)).(?>{_WORD_PATTERN})"

# Groups of consonants that Japanese transliteration does not distinguish.
_PHONETIC_CLASSES = ("bfhpv", "cgjkqsxz", "dt", "lr", "mn")


def count_word_contexts(texts: DataFrame, rules: Rules) -> DataFrame:
    """Count each `word` by character context (`frame`) and by co-occurring skill in the same advert (`companion`).

    Exactly one of the two is set per row. `skill` is the canonical skill for a known spelling, and null otherwise.
    """
    skill_by_spelling = {alias.spelling: alias.skill for alias in rules.skill_aliases}
    padded = F.concat_ws("\n\n", F.lit(""), *SKILL_TEXT_COLUMNS, F.lit(""))
    words_in_context = F.array_distinct(
        extract_all_matches(ascii_lower_prose(padded), _WORD_IN_CONTEXT_PATTERN)
    )
    skills = F.transform(
        "framed_words",
        lambda word_in_context: map_lookup(
            _strip_context(word_in_context), skill_by_spelling
        ),
    )
    # Append a null skill so that every word in an advert gets a row for counting its character context.
    cooccurring_skills = F.array_distinct(
        F.array_append(skills, F.lit(None).cast("string"))
    )
    occurrences = (
        texts.select(with_pushdown_barrier(words_in_context).alias("framed_words"))
        .select("framed_words", F.explode(cooccurring_skills).alias("companion"))
        .select("companion", F.explode("framed_words").alias("framed"))
    )
    context = F.expr(
        "if(companion IS NULL, concat(left(framed, 1), right(framed, 2)), NULL)"
    ).alias("frame")
    counts = occurrences.groupBy(
        _strip_context(F.col("framed")).alias("word"), context, "companion"
    ).count()
    return counts.withColumn("skill", map_lookup(F.col("word"), skill_by_spelling))


def find_skill_like_words(context_counts: DataFrame) -> DataFrame:
    """Return unknown words whose contexts otherwise contain mostly known spellings, scored by `skill_likeness`."""
    contexts = with_group_aggregates(
        context_counts.filter("frame IS NOT NULL"),
        ["frame"],
        "word",
        total=F.sum("count"),
        known=F.expr("sum(if(skill IS NULL, 0, count))"),
    )
    by_word = contexts.filter("skill IS NULL").groupBy("word")
    scored = by_word.agg(
        F.sum("count").alias("mentions"),
        F.expr(
            "sum(count * coalesce(try_divide(known, total - count), 0)) / sum(count)"
        ).alias("skill_likeness"),
    )
    return scored.filter(
        (F.col("mentions") >= MIN_MENTIONS)
        & (F.col("skill_likeness") >= MIN_SKILL_LIKENESS)
    )


def propose_spellings(texts: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per skill-like word. `skill` is null if it resembles no known spelling and may be a new skill."""
    context_counts = materialize(count_word_contexts(texts, rules))
    aliases = typed_literal(
        [alias.asDict() for alias in rules.skill_aliases],
        "array<struct<spelling:string,skill:string>>",
    )
    scored_aliases = F.transform(
        aliases,
        lambda alias: alias.withField(
            "resemblance", _spelling_similarity(F.col("word"), alias["spelling"])
        ),
    )
    similar_aliases = F.filter(
        scored_aliases, lambda alias: alias["resemblance"] >= MIN_SPELLING_SIMILARITY
    )
    candidates = materialize(find_skill_like_words(context_counts))
    matches = (
        candidates.select("*", F.inline_outer(similar_aliases))
        .join(
            _companions(context_counts.join(candidates, "word", "left_semi"), "word"),
            "word",
            "left",
        )
        .join(
            _companions(context_counts.filter("skill != companion"), "skill"),
            "skill",
            "left",
        )
        .withColumn(
            "usage_similarity",
            _cosine_similarity(F.col("word_companions"), F.col("skill_companions")),
        )
    )
    score = F.col("resemblance") + fill_null("usage_similarity", 0)
    match_fields = F.struct(
        "skill",
        F.col("spelling").alias("closest_spelling"),
        "resemblance",
        "usage_similarity",
    )
    by_word = matches.groupBy("word", "mentions", "skill_likeness")
    best_matches = by_word.agg(
        F.min_by(match_fields, F.struct(-score, "spelling")).alias("best")
    )
    return best_matches.selectExpr(
        "word AS spelling", "best.*", "mentions", "skill_likeness"
    )


def discover_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose katakana, spaced and misspelt skill variants for the alias table. Texts are deduplicated first."""
    inputs = Inputs(spark, data_dir)
    distinct_texts = inputs.raw.select(
        *(f"{text}_raw" for text in SKILL_TEXT_COLUMNS)
    ).distinct()
    return propose_spellings(
        derive_fields(distinct_texts, inputs.rules, SKILL_TEXT_COLUMNS), inputs.rules
    )


def _strip_context(word_in_context: Column) -> Column:
    return F.substr(word_in_context, F.lit(2), F.length(word_in_context) - 3)


def _companions(context_counts: DataFrame, group_key: str) -> DataFrame:
    """Return a map of skill co-occurrence counts for each word or skill."""
    pairs = context_counts.filter("companion IS NOT NULL").groupBy(
        group_key, "companion"
    )
    counts = pairs.agg(F.sum("count").cast("double").alias("count"))
    count_by_skill = F.map_from_entries(F.collect_list(F.struct("companion", "count")))
    return counts.groupBy(group_key).agg(
        count_by_skill.alias(f"{group_key}_companions")
    )


def _cosine_similarity(left: Column, right: Column) -> Column:
    def dot(a: Column, b: Column) -> Column:
        products = F.map_values(
            F.map_zip_with(a, b, lambda skill, x, y: fill_null(x * y, 0.0))
        )
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    return safe_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))


def _spelling_similarity(word: Column, spelling: Column) -> Column:
    """Return edit similarity ignoring spaces, using phonetic codes when one side is katakana and the other Latin."""
    char_similarity = _edit_similarity(
        F.translate(word, " ", ""), F.translate(spelling, " ", "")
    )
    phonetic_similarity = _edit_similarity(
        _phonetic_code(word), _phonetic_code(spelling)
    )
    return F.when(
        word.rlike("^[ァ-ー]") == spelling.rlike("^[ァ-ー]"), char_similarity
    ).otherwise(phonetic_similarity)


def _edit_similarity(left: Column, right: Column) -> Column:
    return 1 - safe_divide(
        F.levenshtein(left, right), F.greatest(F.length(left), F.length(right))
    )


def _phonetic_code(word: Column) -> Column:
    """Encode a word's consonant classes as digits.

    A kana's consonant is the first letter of the syllable in its Unicode name.
    """
    class_by_char = {
        letter: str(index)
        for index, letters in enumerate(_PHONETIC_CLASSES)
        for letter in letters
    }
    initials = {
        kana: unicodedata.name(kana).split()[-1][0].lower()
        for kana in map(chr, range(ord("ァ"), ord("ヺ") + 1))
    }
    class_by_char |= {
        kana: class_by_char[initial]
        for kana, initial in initials.items()
        if initial in class_by_char
    }
    digits = F.translate(
        F.regexp_replace(word, "[0-9]", ""),
        "".join(class_by_char),
        "".join(class_by_char.values()),
    )
    return F.regexp_replace(digits, r"[^0-9]|([0-9])(?=\1)", "")
