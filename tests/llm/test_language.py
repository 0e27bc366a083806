from collections import Counter
from dataclasses import astuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from jobweave.llm.jobs import document_languages, fit_language_model_with_holdout
from jobweave.llm.kernels.byte_network import ByteNetwork, iter_byte_windows
from jobweave.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.support import (
    SYLLABLES,
    documents,
    make_edge_case_texts,
    generate_text,
    stored,
    collect_tuples,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data whose held-out rows have a label that no training row has, to expose data leakage."""
    languages = list(SYLLABLES) * 50
    records = [
        (n, generate_text(30, n, lang), "leak" if is_held_out(n) else lang)
        for n, lang in enumerate(languages)
    ]
    edge_cases = [
        (1, None, "aa"),
        (1, "123", "digits"),
        (1, "unlabelled", None),
        (None, generate_text(9, 1), "aa"),
    ]
    return fit_language_model_with_holdout(
        spark.createDataFrame(records + edge_cases, LABELLED_SCHEMA)
    )


def test_gradients_match_finite_differences():
    windows, labels, _ = next(
        iter_byte_windows(
            pa.array([generate_text(9, 1, language) for language in SYLLABLES])
        )
    )
    weights = [
        weight.astype(np.float64)
        for weight in astuple(ByteNetwork.fit(windows, labels, steps=1, seed=0))
    ]
    network = ByteNetwork(*weights)

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[np.arange(len(labels)), labels]
        ).mean()

    for weight, gradient in zip(weights, network.gradients(windows, labels)):
        perturbation = (
            np.random.default_rng(0).standard_normal(weight.shape)
            * 1e-7
            * (weight != 0)
        )
        loss_before = compute_loss()
        weight += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    true_labels = dict(stored(sample_dir, "documents", "doc_id", "lang"))
    predictions = collect_tuples(document_languages(spark, sample_dir))
    assert sorted(row[:2] for row in predictions) == [
        (doc_id, is_held_out(doc_id)) for doc_id in sorted(true_labels)
    ]
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.98
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_learns_labels_only_from_training_rows_with_letters(model):
    assert model.languages == tuple(SYLLABLES)


def test_prediction_uses_full_text(model):
    (language,), (score,) = model.predict(
        pa.array(
            [f"{generate_text(3_000, 1, 'aa')} {generate_text(7_000, 2, 'cc').upper()}"]
        )
    )
    assert language == "cc" and 0.6 < score < 0.85


def test_edge_case_rows_are_undetermined_only_without_letters(spark, model):
    df = documents(spark, make_edge_case_texts(0))
    predictions = collect_tuples(identify_languages(df, model))
    assert Counter(row for row in predictions if row[1] == "und") == Counter(
        (n, "und", 0) for n in (0, 1, 2, 3, None)
    )
    assert Counter(
        doc_id for doc_id, lang, _ in predictions if lang == "aa" and doc_id != 4
    ) == {5: 1, 6: 3, None: 1}
    filtered_df = filter_by_language_score(df, model, min_score=0.3)
    assert filtered_df.dtypes == df.dtypes
    assert Counter(collect_tuples(filtered_df, "doc_id", "score")) == Counter(
        (doc_id, "extra") for doc_id in (4, 5, 6, 6, 6, None)
    )


def test_filters_out_mixed_language_text(spark, model):
    mixed_text = " ".join(
        generate_text(900, 1, language).encode()[:4_000].decode(errors="ignore")
        for language in SYLLABLES
    )
    assert collect_tuples(
        filter_by_language_score(
            documents(spark, [(1, mixed_text), (2, generate_text(5, 1, "bb"))]), model
        ),
        "doc_id",
    ) == [(2,)]


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    df = documents(spark, [(1, "some words"), (2, "42")], lang=None)
    model = fit_language_model(df)
    assert sorted(collect_tuples(identify_languages(df, model))) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert collect_tuples(filter_by_language_score(df, model), "doc_id") == [(1,)]
    assert identify_languages(
        documents(spark, []), fit_language_model(documents(spark, []))
    ).isEmpty()
