"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled texts. Inference covers each full text in fixed-length
windows, in a single scan with no shuffle. A text's score for a language is the mean probability over its bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobweave.functions.common import map_lookup
from jobweave.llm.documents import transform_chunks, map_chunks, select_texts
from jobweave.llm.kernels.byte_network import ByteNetwork, iter_byte_windows
from jobweave.llm.stages import uniform_draw

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_LETTER = r"\p{L}"
_EXCERPT_CHARACTERS = 384
_STEPS_PER_LANGUAGE = 150


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their classifier. With no training labels, `languages` is empty and `network` is None."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and score, or `UNDETERMINED` and 0 if it has no letters."""
        if self.network is None:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        totals = np.zeros((len(texts), len(self.languages)))
        for windows, rows, sizes in iter_byte_windows(texts):
            np.add.at(
                totals, rows, self.network.probabilities(windows) * sizes[:, None]
            )
        scores = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 0.5)
        has_letters = _has_letters(texts)
        return (
            np.where(
                has_letters,
                np.take(self.languages, totals.argmax(axis=1)),
                UNDETERMINED,
            ),
            scores * has_letters,
        )


def fit_language_model(
    labelled: DataFrame, sample_rows: int = 12_000, seed: int = 0
) -> LanguageModel:
    """Train on excerpts from at most `sample_rows` (text, lang) rows, sampled evenly across languages.

    Rows with a null lang or no letters are excluded, and the sample is deduplicated.
    """
    labelled = labelled.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    ).filter("lang IS NOT NULL")
    lang_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    # Approximate each text's random rank within its language, so the lowest ranks form a balanced stratified sample.
    rank = uniform_draw(seed, "text") * map_lookup(F.col("lang"), lang_counts, "long")
    start = uniform_draw(seed + 1, "text") * F.greatest(
        F.length("text") - _EXCERPT_CHARACTERS, F.lit(0)
    )
    excerpt = F.substring("text", start.cast("int") + 1, _EXCERPT_CHARACTERS)
    excerpts = labelled.filter(rank * len(lang_counts) < sample_rows).select(
        rank.alias("place"), "lang", excerpt.alias("text")
    )
    sample = (
        excerpts.filter(F.col("text").rlike(_LETTER))
        .distinct()
        .orderBy("place", "lang")
        .limit(sample_rows)
        .toArrow()
    )
    if not sample.num_rows:
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    windows, rows, _ = map(
        np.concatenate, zip(*iter_byte_windows(sample["text"].combine_chunks()))
    )
    network = ByteNetwork.fit(
        windows, labels[rows], _STEPS_PER_LANGUAGE * len(languages), seed
    )
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one (doc_id, lang_pred, score) row per input row, including rows with duplicate or null ids.

    Predictions depend only on the text. Null texts and texts with no letters get `UNDETERMINED` and a score of 0.
    Ties go to the language that sorts first. Other columns are ignored.
    """
    schema = "doc_id long, lang_pred string, score double"
    return map_chunks(
        select_texts(documents),
        lambda batch: [batch["doc_id"], *model.predict(batch["text"])],
        schema,
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep documents with a language score of at least `min_score`, preserving all columns.

    The default threshold keeps texts split evenly between two languages. A model with no languages only drops
    texts that have no letters.
    """

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        meets_threshold = (
            model.predict(batch["text"])[1] >= min_score if model.languages else True
        )
        return batch.filter(_has_letters(batch["text"]) & meets_threshold)

    return transform_chunks(documents, filter_batch)


def _has_letters(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, _LETTER)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
