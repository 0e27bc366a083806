"""All credentials in this module are synthetic test data."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from jobweave.llm.jobs import secret_report
from jobweave.llm.randomness import ALPHABETS, randomness_statistics, infer_encoding
from jobweave.llm.secret_scan import find_secrets
from tests.llm.support import documents, make_edge_case_texts, stored, collect_tuples

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
NON_SECRET_TOKENS = [
    "getElementsByTagNameAndNamespace",
    "AbstractSingletonProxyFactoryBean",
    "internationalization2024report",
    "convertUtf8StringToByteArray",
    "docs/api/v2/reference/index",
    "my-holiday-photos-2019x-summer",
    "0123456789ABCDEF0123456789ABCDEF",
    "AAAAAAAAAAAAAAAAAAAAAAAA1",
    "abcdefghijklmnopqrstuvwxyz0123",
    "a1a1a1a1a1a1z1a1a1a1a1z1a1",
]


def reference_secret_scan(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    counts = [
        sum(rank == kind for _, rank, _ in matches)
        for kind in range(len(SECRET_PATTERNS))
    ]
    return (
        *counts,
        sha256(
            ",".join(
                formatted_span for _, _, formatted_span in sorted(matches)
            ).encode()
        ).hexdigest(),
    )


def generate_tokens(encoding, length, count):
    rng = Random(encoding)
    return ["".join(rng.choices(ALPHABETS[encoding], k=length)) for _ in range(count)]


def find_flagged_tokens(spark, tokens):
    results = collect_tuples(
        find_secrets(documents(spark, enumerate(f"é {token} x" for token in tokens)))
    )
    return {
        tokens[doc_id]
        for doc_id, spans in results
        for span in spans
        if (span["kind"], span["start"]) == ("random", 2)
    }


@pytest.mark.parametrize("is_empty", [False, True])
def test_fixed_format_detection_matches_reference_regexes(
    spark, sample_dir, tmp_path, is_empty
):
    access_key = "AKIA" + "EXAMPLE0EXAMPLE0"
    adversarial_texts = [
        f"😀😀 PassWord = '{'0a' * 8}' é {access_key}",
        f'token=secret: "{"x" * 20}" apikey:{"y" * 11} API_KEY":{"y" * 12}',
        f"{access_key[:17]} {access_key[:18]} {'f' * 15} {'f' * 16} ſecret={'z' * 12}",
        f"{'ab' * 8} " * 20_000,
    ]
    sample = stored(sample_dir, "documents", "doc_id", "text")
    texts = (
        []
        if is_empty
        else [*sample, *enumerate(adversarial_texts, -9), *make_edge_case_texts()]
    )
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = collect_tuples(secret_report(spark, str(tmp_path)))
    assert Counter(row[:-1] for row in report) == Counter(
        (doc_id, *reference_secret_scan(text)) for doc_id, text in texts
    )
    assert all(
        sha256(spans.encode()).hexdigest() == digest for *_, digest, spans in report
    )


def test_mean_statistics_of_random_tokens_match_degrees_of_freedom(spark):
    tokens = [
        (name, token) for name in ALPHABETS for token in generate_tokens(name, 200, 300)
    ]
    encoding = infer_encoding(F.col("token"))
    stats_df = spark.createDataFrame(tokens, "name string, token string").withColumn(
        "encoding", encoding
    )
    stats_df = stats_df.withColumn(
        "of", randomness_statistics(F.col("token"), F.col("encoding"))
    )
    metric_cols = (
        F.expr("int(name = encoding.name)"),
        "of.uniformity",
        "of.runs",
        "of.serial_correlation",
    )
    means_df = stats_df.groupBy("name").agg(*map(F.avg, metric_cols))
    for _, *actual in collect_tuples(means_df):
        assert actual == pytest.approx([1, 3, 1, 1], rel=0.3)


def test_flags_random_tokens_and_ignores_non_secrets(spark):
    secrets = [
        token
        for name in list(ALPHABETS)[1:]
        for size in (24, 40)
        for token in generate_tokens(name, size, 30)
    ]
    flagged = find_flagged_tokens(spark, secrets + NON_SECRET_TOKENS)
    assert len(flagged & set(secrets)) >= 0.95 * len(secrets)
    assert flagged & set(NON_SECRET_TOKENS) == set()


def test_mixed_encoding_tokens_are_scored_but_not_counted_as_fixed_format(
    spark, tmp_path
):
    secret = "q7+Zk2_Xw9/Lm4-" + generate_tokens("base62", 33, 1)[0]
    texts = [
        "see https://example.com/docs/api-v2/getting-started",
        "in src/test_data/utf8_samples/readme",
        secret,
    ]
    df = documents(spark, enumerate(texts))
    spans_by_doc = dict(collect_tuples(find_secrets(df)))
    assert spans_by_doc[0] == spans_by_doc[1] == []
    assert [(span["kind"], span["p_value"] < 0.05) for span in spans_by_doc[2]] == [
        ("random", True)
    ]
    df.write.parquet(str(tmp_path / "documents.parquet"))
    report = sorted(
        row[:-1] for row in collect_tuples(secret_report(spark, str(tmp_path)))
    )
    assert report == [
        (doc_id, *reference_secret_scan(text)) for doc_id, text in enumerate(texts)
    ]


def test_threshold_follows_benjamini_hochberg(spark):
    tokens = generate_tokens("base62", 20, 60) + [
        f"{word}{number}" for word in NON_SECRET_TOKENS[3:4] for number in range(900)
    ]
    df = documents(spark, enumerate(tokens))
    p_values = sorted(
        span["p_value"]
        for _, spans in collect_tuples(find_secrets(df, 1.0))
        for span in spans
    )

    def count_discoveries(fdr):
        return max(
            rank
            for rank, p_value in enumerate(p_values, 1)
            if p_value <= fdr * rank / len(p_values)
        )

    assert len(p_values) == len(tokens)
    assert (
        count_discoveries(0.05 / 2 ** (1 / 8))
        <= len(find_flagged_tokens(spark, tokens))
        <= count_discoveries(0.05)
        < 60
    )
