"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict format matches are always reported. In addition, high-recall generators produce overlapping candidates,
boosted trees score each one on its format and context, and thresholds calibrated on held-out examples filter them.
This catches national-format numbers, spelled-out addresses, and concatenated values that the strict formats miss.
Inference takes a single scan with no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobweave.llm.documents import transform_chunks, map_chunks, select_texts
from jobweave.llm.kernels.boosting import BINS, BoostedTrees, fit_platt_scaling, sigmoid
from jobweave.llm.kernels.personal_examples import generate_synthetic_examples
from jobweave.llm.kernels.personal_formats import (
    KINDS,
    TRIGGER,
    Span,
    find_candidate_spans,
    features,
    find_strict_spans,
)
from jobweave.llm.stages import hash_sample

Example = tuple[str, Sequence[Span]]

_PASSAGE_CHARACTERS = 200
_CANDIDATES_PER_BATCH = 20_000


@dataclass(frozen=True)
class SpanModel:
    """A boosted-tree span classifier with Platt calibration and a probability threshold for each PII kind."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: Sequence[Example], target_precision: float = 0.98
    ) -> "SpanModel":
        """Train on two thirds of the examples, then calibrate and tune thresholds for `target_precision` on the rest."""
        _, feature_matrix, labels = _label_candidates(
            example for i, example in enumerate(examples) if i % 3
        )
        trees = BoostedTrees.fit(feature_matrix, labels)
        kinds, feature_matrix, labels = _label_candidates(examples[::3])
        slope, intercept = fit_platt_scaling(trees.margins(feature_matrix), labels)
        probs = sigmoid(slope * trees.margins(feature_matrix) + intercept)
        thresholds = {
            kind: _find_precision_threshold(
                probs[kinds == kind], labels[kinds == kind], target_precision
            )
            for kind in KINDS
        }
        return cls(trees, (slope, intercept), thresholds)

    def find(self, texts: pa.Array) -> dict[int, list[tuple[Span, float | None]]]:
        """Return (span, probability) pairs by row index for the texts that match the `TRIGGER` prefilter.

        Spans are sorted by kind and start. The probability is None for strict format matches.
        """
        row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, TRIGGER))
        texts_by_row = dict(
            zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())
        )
        candidates_by_row: dict[int, list[tuple[Span, float]]] = {
            row: [] for row in texts_by_row
        }
        for row, span, prob in self._scored(texts_by_row):
            if prob >= self.thresholds[span.kind]:
                candidates_by_row[row].append((span, prob))
        return {
            row: _select_spans(text, candidates_by_row[row])
            for row, text in texts_by_row.items()
        }

    def _scored(self, texts: dict[int, str]) -> Iterator[tuple[int, Span, float]]:
        candidates = (
            (row, span)
            for row, text in texts.items()
            for span in find_candidate_spans(text)
        )
        slope, intercept = self.calibration
        while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            margins = self.trees.margins(
                _build_feature_matrix((texts[row], span) for row, span in batch)
            )
            yield from zip(*zip(*batch), sigmoid(slope * margins + intercept).tolist())


def fit_span_model(
    documents: DataFrame,
    max_passages: int = 1_000,
    examples: int = 6_000,
    seed: int = 0,
) -> SpanModel:
    """Fit a model on an unlabeled corpus, using `examples` synthetic examples built from up to `max_passages` texts."""
    excerpts_df = select_texts(documents).withColumn(
        "text", F.left("text", F.lit(_PASSAGE_CHARACTERS))
    )
    sample = hash_sample(excerpts_df, max_passages, seed)
    # Strip anything that could be real PII so it does not appear unlabeled in the training examples.
    sanitized_texts = pc.replace_substring_regex(
        sample["text"].drop_null(), rf"\S*({TRIGGER})\S*", " "
    )
    return SpanModel.fit(
        list(generate_synthetic_examples(sanitized_texts.to_pylist(), examples, seed))
    )


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Detect PII and return one row (doc_id, spans) per input row, including rows with duplicate or null ids.

    Spans are (kind, start, end, probability), sorted by kind and start. Offsets are in code points, with `end`
    exclusive. Strict format matches have a null probability; model-scored spans never overlap another span. Null
    text yields no spans. Texts are not truncated, and other columns are ignored.
    """

    def detect_batch(batch: pa.RecordBatch) -> list:
        spans_by_row = model.find(batch["text"])
        return [
            batch["doc_id"],
            [
                [(*span, prob) for span, prob in spans_by_row.get(row, ())]
                for row in range(len(batch))
            ],
        ]

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, probability: double>>"
    return map_chunks(select_texts(documents), detect_batch, schema)


def redact_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, e.g. <EMAIL>. Null texts and other columns are unchanged."""

    def redact_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].to_pylist()
        column_index = batch.schema.get_field_index("text")
        for row, scored_spans in model.find(batch["text"]).items():
            texts[row] = _redact_text(texts[row], [span for span, _ in scored_spans])
        return batch.set_column(
            column_index, batch.field(column_index), pa.array(texts, batch["text"].type)
        )

    return transform_chunks(documents, redact_batch)


def _select_spans(
    text: str, candidates: list[tuple[Span, float]]
) -> list[tuple[Span, float | None]]:
    """Select all strict matches, then greedily add non-overlapping candidates in descending order of probability."""
    selected = []
    is_covered = np.zeros(len(text), bool)
    ranked_candidates = sorted(
        candidates, key=lambda pair: (-pair[1], pair[0].start - pair[0].end)
    )
    for span, prob in [
        *((span, None) for span in find_strict_spans(text)),
        *ranked_candidates,
    ]:
        if prob is None or not is_covered[span.start : span.end].any():
            is_covered[span.start : span.end] = True
            selected.append((span, prob))
    return sorted(selected, key=lambda pair: (KINDS.index(pair[0].kind), pair[0].start))


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _build_feature_matrix(candidates: Iterable[tuple[str, Span]]) -> np.ndarray:
    return np.minimum(
        [features(text, span) for text, span in candidates], BINS - 1
    ).astype(np.uint8)


def _label_candidates(
    examples: Iterable[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the kinds, features and labels of all candidates. Only exact matches of a labeled span are positive."""
    candidates = [
        (text, span, span in spans)
        for text, spans in examples
        for span in find_candidate_spans(text)
    ]
    if not candidates:
        raise ValueError("the examples hold too few candidates to learn from")
    texts, spans, labels = zip(*candidates)
    return (
        np.array([span.kind for span in spans]),
        _build_feature_matrix(zip(texts, spans)),
        np.array(labels),
    )


def _find_precision_threshold(
    probs: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest threshold in [0.5, 0.99] that reaches `target_precision`, or 0.99 if none does."""
    for threshold in np.arange(50, 100) / 100:
        if labels[probs >= threshold].sum() >= target_precision * np.count_nonzero(
            probs >= threshold
        ):
            break
    return float(threshold)
