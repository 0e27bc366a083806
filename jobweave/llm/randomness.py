"""Statistical randomness tests for tokens, implemented as column expressions.

Each test statistic is chi-squared distributed if the token's characters are drawn independently and uniformly from
the alphabet of its encoding. For words, identifiers and counters, the sum of the statistics grows with token length.
"""

from collections.abc import Callable
from math import pi, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobweave.functions.common import typed_literal, let

# Encodings, ordered from the smallest alphabet to the largest.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
    # Fallback with every valid token character, so tokens that mix encodings, such as paths, are also tested.
    "mixed": "+-/_" + digits + ascii_uppercase + ascii_lowercase,
}
# The most frequent letters in Latin-script text.
FREQUENT_LETTERS = "etaoinsrlhd"
# Lower bound on how much each character of ordinary text adds to the combined test statistic.
ORDINARY_EXCESS = 0.9
DEGREES_OF_FREEDOM = 5


def infer_encoding(token: Column) -> Column:
    """Return the smallest encoding that covers the token, with its name, alphabet and character classes for the tests."""

    def describe_encoding(name: str, alphabet: str) -> dict:
        letters = "".join(filter(str.islower, alphabet)) or "".join(
            filter(str.isalpha, alphabet)
        )
        frequent = "".join(
            letter for letter in letters if letter.lower() in FREQUENT_LETTERS
        )
        rare = "".join(letter for letter in letters if letter not in frequent)
        classes = [frequent, rare, alphabet.removesuffix(letters)]
        return {
            "name": name,
            "alphabet": alphabet,
            "letters": letters,
            "classes": classes,
        }

    encodings = typed_literal(
        [describe_encoding(*encoding) for encoding in ALPHABETS.items()],
        "array<struct<name: string, alphabet: string, letters: string, classes: array<string>>>",
    )
    return F.get(
        F.filter(encodings, lambda encoding: F.btrim(token, encoding.alphabet) == ""), 0
    )


def randomness_statistics(token: Column, encoding: Column) -> Column:
    """The statistics (uniformity, runs, serial_correlation) of a token, with 3, 1 and 1 degrees of freedom."""
    return let(
        F.split(token, ""),
        lambda characters: F.struct(
            _uniformity(characters, encoding).alias("uniformity"),
            _runs(characters, encoding).alias("runs"),
            _serial_correlation(characters, encoding).alias("serial_correlation"),
        ),
    )


def equivalence_p_value(statistic: Column, length: Column) -> Column:
    """Return the equivalence test p-value: the probability that ordinary text of this length looks at least as random.

    For ordinary text the statistic is noncentral chi-squared, and its square root is approximately normal.
    """
    return let(
        F.sqrt(statistic) - F.sqrt(ORDINARY_EXCESS * length + DEGREES_OF_FREEDOM - 1),
        _normal_cdf,
    )


def _uniformity(characters: Column, encoding: Column) -> Column:
    """Sum Pearson's chi-squared over the three classes and the per-symbol statistic reduced to one degree of freedom."""
    length = F.size(characters)
    alphabet_size = F.length(encoding.alphabet)

    def chi_squared(categories: Column) -> Column:
        def category_term(category: Column) -> Column:
            expected = length * (F.length(category) / alphabet_size)
            return (
                F.size(
                    F.filter(characters, lambda character: category.contains(character))
                )
                - expected
            ) ** 2 / expected

        return _array_sum(F.transform(categories, category_term))

    # The Wilson-Hilferty transform makes the statistic approximately normal. Overly uniform counts are penalized too.
    variance = 2 / (9 * (alphabet_size - 1))
    symbol_statistic = (
        F.cbrt(chi_squared(F.split(encoding.alphabet, "")) / (alphabet_size - 1))
        - 1
        + variance
    ) ** 2 / variance
    return chi_squared(encoding.classes) + symbol_statistic


def _runs(characters: Column, encoding: Column) -> Column:
    """Return the squared z-score of the number of transitions between `encoding.letters` and other symbols."""
    letter_fraction = F.length(encoding.letters) / F.length(encoding.alphabet)
    num_pairs = F.size(characters) - 1
    is_letter = F.transform(
        characters, lambda character: encoding.letters.contains(character)
    )
    transitions = _array_sum(
        _map_adjacent_pairs(
            is_letter, lambda left, right: (left != right).cast("double")
        )
    )
    transition_prob = 2 * letter_fraction * (1 - letter_fraction)
    variance = num_pairs * transition_prob * (1 - transition_prob) + (
        num_pairs - 1
    ) * transition_prob * (1 - 2 * transition_prob)
    return (transitions - num_pairs * transition_prob) ** 2 / variance


def _serial_correlation(characters: Column, encoding: Column) -> Column:
    """Return the squared z-score of von Neumann's mean square successive difference over the symbols."""
    alphabet_size = F.length(encoding.alphabet)
    num_pairs = F.size(characters) - 1
    values = F.transform(
        characters, lambda character: F.position(character, encoding.alphabet)
    )
    sum_squared_diffs = _array_sum(
        _map_adjacent_pairs(values, lambda left, right: (left - right) ** 2)
    )
    correlation = 1 - sum_squared_diffs / (
        num_pairs * ((alphabet_size * alphabet_size - 1) / 6)
    )
    # For uniform values, this correlation estimate has variance 1.8 / num_pairs.
    return correlation**2 * num_pairs / 1.8


def _map_adjacent_pairs(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    def zip_adjacent(array: Column) -> Column:
        num_pairs = F.size(array) - 1
        return F.zip_with(
            F.slice(array, 1, num_pairs), F.slice(array, 2, num_pairs), func
        )

    return let(values, zip_adjacent)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF using Page's logistic formula."""
    return 1 / (1 + F.exp(-2 * sqrt(2 / pi) * (z + 0.044715 * z**3)))
