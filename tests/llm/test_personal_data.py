"""All addresses and numbers in this module are synthetic test data."""

import re
from collections import Counter
from dataclasses import replace
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobweave.llm import personal_data
from jobweave.llm.jobs import personal_data_report
from jobweave.llm.kernels.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from jobweave.llm.kernels.personal_examples import generate_synthetic_examples
from jobweave.llm.kernels.personal_formats import find_strict_spans
from jobweave.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from tests.llm.support import (
    documents,
    make_edge_case_texts,
    generate_text,
    stored,
    collect_tuples,
)


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    reversed_digits = enumerate(digits(value)[::-1])
    luhn_sum = sum(
        digit if index % 2 == 0 else digit * 2 - 9 * (digit > 4)
        for index, digit in reversed_digits
    )
    return 16 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        documents(
            spark,
            [
                *((seed, generate_text(40, seed)) for seed in range(50)),
                *make_edge_case_texts(),
            ],
        )
    )


@settings(deadline=None, max_examples=2_000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@..+- (é10",
                "a@b.c",
                "256",
                "0007",
                "1.2.",
                "4111111111111111",
                "+1 555",
            ]
        )
    )
)
def test_strict_spans_match_reference_regexes(parts):
    assert find_strict_spans("".join(parts)) == reference_pii_spans("".join(parts))


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 64, (9_000, 4)).astype(np.uint8)
    true_probabilities = np.where(
        (features[:, 0] > 20) ^ (features[:, 2] > 40), 0.9, 0.1
    )
    labels = rng.random(len(features)) < true_probabilities
    margins = BoostedTrees.fit(features[:6_000], labels[:6_000], trees=15).margins(
        features[6_000:]
    )
    slope, intercept = fit_platt_scaling(margins, labels[6_000:])
    assert (
        np.abs(sigmoid(slope * margins + intercept) - true_probabilities[6_000:]).mean()
        < 0.04
    )


def test_model_precision_and_recall_on_held_out_examples(model):
    texts, labels = zip(
        *generate_synthetic_examples(
            [generate_text(30, "unseen", "bb")], 1_500, seed=99
        )
    )
    predicted = {
        (row, span)
        for row, spans in model.find(pa.array(texts)).items()
        for span, probability in spans
        if probability
    }
    expected = {(row, span) for row, spans in enumerate(labels) for span in spans}
    non_strict_spans = {
        (row, span)
        for row, span in expected
        if not any(
            other.start < span.end and span.start < other.end
            for other in find_strict_spans(texts[row])
        )
    }
    assert len(predicted & expected) >= 0.95 * len(predicted)
    assert len(predicted & non_strict_spans) >= 0.9 * len(non_strict_spans)


def test_prefilter_keeps_all_texts_with_candidates(model, monkeypatch):
    at_variants = [" at ", " At ", " AT ", "[at]", " (At) ", " @ "]
    dot_variants = [".", " dot ", " Dot ", " [dot] ", "{DOT}", "<dot> "]
    texts = [
        f"ann.lee{at}{domain}{dot}com"
        for at in at_variants
        for dot in dot_variants
        for domain in ("example", "bücher", "例")
    ]
    texts = pa.array([*texts, "host ab:cd:ef", "host fe::ab"])
    zero_threshold_model = replace(model, thresholds=dict.fromkeys(PII_PATTERNS, 0.0))
    prefiltered_spans = [
        detector.find(texts) for detector in (model, zero_threshold_model)
    ]
    monkeypatch.setattr(personal_data, "TRIGGER", "")
    assert prefiltered_spans == [
        detector.find(texts) for detector in (model, zero_threshold_model)
    ]
    assert all(prefiltered_spans[1][row] for row in range(len(texts)))


def test_redaction_replaces_pii_and_preserves_similar_non_pii(spark, model):
    cases = {
        "é😀 write to ann.lee@mail.example.org today": "é😀 write to <EMAIL> today",
        "or to ann [at] example [dot] org instead": "or to <EMAIL> instead",
        "Call (415) 555-0134.": "Call <PHONE>.",
        "so +1 (988) 555-0185 192.0.2.54 4111111111111111 on": "so <PHONE> <IP> <CARD> on",
        "paid with 3782 822463 10005 from 2001:db8::8a2e:7334": "paid with <CARD> from <IP>",
    }
    clean_texts = [
        "On 2024-03-15 at 12:30:45 we shipped version 10.0.19041.1288.",
        "Order 4155550134 cost 1.234.567 EUR; see ISBN 978-3-1614-8410-0, pages 1914-1918.",
        "Apache License, Version 2.0, commit 1beb58b8af68854f0e01b4ad40cdbb6a",
    ]
    unchanged_rows = [*enumerate(clean_texts, 100), *make_edge_case_texts()]
    df = documents(spark, [*enumerate(cases), *unchanged_rows])
    redacted_df = redact_personal_data(df, model)
    assert redacted_df.dtypes == df.dtypes
    assert Counter(collect_tuples(redacted_df, "doc_id", "text")) == Counter(
        [*enumerate(cases.values()), *unchanged_rows]
    )


def test_returns_spans_for_each_edge_case_row(spark, model):
    texts = [
        *make_edge_case_texts(),
        (1, "a" * 300_000 + " @ " + "7" * 300_000 + " 10.0.0.1"),
    ]
    actual = collect_tuples(find_personal_data(documents(spark, texts), model))
    assert Counter(doc_id for doc_id, _ in actual) == Counter(
        doc_id for doc_id, _ in texts
    )
    expected_span = {
        "kind": "ip",
        "start": 600_004,
        "end": 600_012,
        "probability": None,
    }
    assert [spans for _, spans in actual if spans] == [[expected_span]]
    assert find_personal_data(documents(spark, []), model).isEmpty()


def test_sample_report_includes_all_strict_spans_and_flags_no_clean_text(
    spark, sample_dir
):
    texts = dict(stored(sample_dir, "documents", "doc_id", "text"))
    report = collect_tuples(personal_data_report(spark, sample_dir))
    assert len(report) == len(texts)
    for doc_id, *counts, digest, spans in report:
        strict_spans = reference_pii_spans(texts[doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in strict_spans]
        assert counts == [
            sum(span[0] == kind for span in strict_spans) for kind in PII_PATTERNS
        ]
        assert digest == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(spans.split(","))
        assert strict_spans or len(digits(texts[doc_id])) >= 7 or not spans
