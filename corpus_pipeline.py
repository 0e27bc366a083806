"""Pipeline that transforms a documents table into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
preserve their input columns. `sf_dir` is the directory containing the `documents` and `benchmark` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.llm.contamination import drop_contaminated
from jobweave.llm.jobs import (
    fit_language_model_with_holdout,
    build_packing_plan,
    read_table,
)
from jobweave.llm.language import filter_by_language_score
from jobweave.llm.near_duplicates import drop_near_duplicates
from jobweave.llm.personal_data import fit_span_model, redact_personal_data
from jobweave.llm.stages import settle


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on labelled rows; drop texts that are null, have no letters or no clear language."""
    return filter_by_language_score(docs, fit_language_model_with_holdout(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap of five-word shingles), keeping the lowest doc_id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item with at most 20% of its words edited. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. All rows are kept, and null texts remain null."""
    return redact_personal_data(docs, fit_span_model(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning one row per segment. Null text counts as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii_redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
