"""Finding credentials in texts, with built-in functions only.

Assignments to secret-sounding names, access key ids and long hex strings always count. Any other long token is put
to a battery of randomness tests, and the Benjamini-Hochberg procedure decides, over all such tokens of the corpus,
which are too random to be ordinary text. It runs per encoding and length class, since the tests can say far more
about a long token than about a short one. The texts are scanned once and never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobweave.functions.common import let, map_lookup, fill_null
from jobweave.llm.documents import select_texts
from jobweave.llm.randomness import (
    randomness_statistics,
    equivalence_p_value,
    infer_encoding,
)
from jobweave.sources.scratch import materialize

FORMATS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}+",
    "hex": r"[0-9a-f]{16,}+",
}
RANDOM = "random"
KINDS = (*FORMATS, RANDOM)
MIN_ASSIGNED_CHARACTERS = 12

_TOKEN = r"[A-Za-z0-9+/_-]{20,}+"
# Words and numbers are no candidates: a token needs a digit next to a letter, or a capital after a small letter.
_MIXED = r"[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]"
# P-values are rounded up to a geometric grid, so that the procedure needs their histogram instead of a global sort.
_LEVELS_PER_HALVING = 8
_MIN_P_VALUE = 1e-18


def find_secrets(documents: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """One row (doc_id, spans) per row of `documents`, repeated and null ids included.

    Spans (kind, start, end, p_value) count code points, with `end` exclusive, and are ordered by start and kind. A
    span of a fixed format is the whole match, an assignment's name included, and has no p-value. A token that
    a fixed format covers is not tested. A null text has no spans. Texts are taken whole; other columns are ignored.
    """
    texts = select_texts(documents).withColumn("text", fill_null("text", ""))
    found = materialize(
        texts.select("doc_id", _scan_text(F.col("text")).alias("spans"))
    )
    needed_levels = _compute_fdr_thresholds(found, false_discovery_rate)

    def counts(span: Column) -> Column:
        return (span.kind != RANDOM) | (
            _quantize_p_value(span.p_value)
            >= map_lookup(span.stratum, needed_levels, "long")
        )

    return found.withColumn(
        "spans",
        F.transform(F.filter("spans", counts), lambda span: span.dropFields("stratum")),
    )


def _scan_text(text: Column) -> Column:
    """The spans of all fixed formats and all tested tokens of a text."""

    def is_long_assignment(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.text, FORMATS["assign"], 2))
            >= MIN_ASSIGNED_CHARACTERS
        )

    matches = F.concat(
        F.filter(_find_matches(text, "assign", FORMATS["assign"]), is_long_assignment),
        _find_matches(text, "access", FORMATS["access"]),
        _find_matches(text, "hex", FORMATS["hex"]),
        F.filter(
            _find_matches(text, RANDOM, _TOKEN), lambda match: match.text.rlike(_MIXED)
        ),
    )
    return F.transform(let(F.sort_array(matches), _drop_covered_tokens), _score_match)


def _find_matches(text: Column, kind: str, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern as (start, rank, kind, end, text)."""

    def located(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        ends = let(
            F.zip_with(gaps, found, lambda gap, match: F.length(gap) + F.length(match)),
            _prefix_sums,
        )
        return F.when(F.size(found) > 0, F.zip_with(found, ends, described)).otherwise(
            F.array()
        )

    def described(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(match),
            "rank": F.lit(KINDS.index(kind)),
            "kind": F.lit(kind),
            "end": end,
        }
        return F.struct(
            *(value.alias(name) for name, value in fields.items()), match.alias("text")
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def _prefix_sums(values: Column) -> Column:
    """Prefix sums of a non-empty array. Appending copies an array, so they are built in blocks of its square root."""
    width = F.ceil(F.sqrt(F.size(values))).cast("int")

    def appended(totals: Column, value: Column) -> Column:
        return F.concat(totals, F.array(F.element_at(totals, -1) + value))

    def extended(totals: Column, first: Column) -> Column:
        block = F.aggregate(
            F.slice(values, first, width), F.slice(totals, -1, 1), appended
        )
        return F.concat(totals, F.slice(block, 2, width))

    from_zero = F.aggregate(
        F.sequence(F.lit(1), F.size(values), width),
        F.lit([0]).cast("array<long>"),
        extended,
    )
    return F.slice(from_zero, 2, F.size(values))


def _drop_covered_tokens(in_order: Column) -> Column:
    def stays(match: Column, place: Column) -> Column:
        earlier_ends = (
            F.get(in_order, place - back).end for back in range(1, len(FORMATS) + 1)
        )
        return (match.kind != RANDOM) | (
            match.end > F.greatest(F.lit(0), *earlier_ends)
        )

    return F.filter(in_order, stays)


def _score_match(match: Column) -> Column:
    """A match as (kind, start, end, p_value, stratum). The last two are null for a fixed format."""
    length = match.end - match.start

    def verdict(encoding: Column) -> Column:
        statistic = let(
            randomness_statistics(match.text, encoding),
            lambda of: of.uniformity + of.runs + of.serial_correlation,
        )
        return F.struct(
            *(match[name].alias(name) for name in ("kind", "start", "end")),
            F.when(encoding.isNotNull(), equivalence_p_value(statistic, length)).alias(
                "p_value"
            ),
            F.concat(
                encoding["name"], F.lit(" "), F.floor(F.log2(length)).cast("string")
            ).alias("stratum"),
        )

    return let(F.when(match.kind == RANDOM, infer_encoding(match.text)), verdict)


def _quantize_p_value(p_value: Column) -> Column:
    return F.floor(
        -F.log2(F.greatest(p_value, F.lit(_MIN_P_VALUE))) * _LEVELS_PER_HALVING
    )


def _compute_fdr_thresholds(found: DataFrame, rate: float) -> dict[str, int]:
    """Benjamini and Hochberg's threshold for each stratum that has one: at most one per encoding and power of two."""
    tested = found.select(F.inline("spans")).filter("p_value IS NOT NULL")
    histogram = tested.groupBy(
        "stratum", _quantize_p_value(F.col("p_value")).alias("level")
    ).count()
    stratum = Window.partitionBy("stratum")
    share = F.sum("count").over(stratum.orderBy(F.desc("level"))) / F.sum("count").over(
        stratum
    )
    passing = histogram.withColumn(
        "passes", F.pow(0.5, F.col("level") / _LEVELS_PER_HALVING) <= rate * share
    )
    return dict(
        passing.filter("passes").groupBy("stratum").agg(F.min("level")).collect()
    )
