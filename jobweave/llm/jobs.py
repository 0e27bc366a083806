"""Jobs that run the corpus operators on the tables in a directory and return compact reports for comparing runs."""

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobweave.functions.common import fill_null
from jobweave.llm import secret_scan
from jobweave.llm.chat import (
    turns_to_events,
    format_chats,
    concat_ordered,
    extract_loss_text,
    parse_turns,
)
from jobweave.llm.contamination import find_leaks
from jobweave.llm.kernels import personal_formats
from jobweave.llm.language import LanguageModel, fit_language_model, identify_languages
from jobweave.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from jobweave.llm.packing import assign_sequences, tokenize_into_pieces
from jobweave.llm.personal_data import find_personal_data, fit_span_model
from jobweave.llm.repeats import remove_repeats
from jobweave.llm.shards import assign_shards
from jobweave.llm.similar_vectors import find_similar_vector_groups
from jobweave.sources.inputs import Inputs

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
# Storage overhead per document: an 8-byte id and an 8-byte length.
RECORD_OVERHEAD = 16
FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Inputs(spark, data_dir).path(name))


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the rendered text back, and hash each conversation's turns and loss text.

    SHA-256 needs the whole conversation in one partition, so the only shuffle is by conversation rather than by part.
    """
    parts = format_chats(turns_to_events(turns).repartition("conv_id")).select(
        "conv_id",
        "part",
        F.length("text").alias("characters"),
        parse_turns(F.col("text")).alias("turns"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("trained"),
    )
    lines = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        ),
        "",
    )
    return parts.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sha2(concat_ordered(lines, "part"), 256).alias("turns_sha256"),
        F.sum(F.length("trained")).alias("loss_chars"),
        F.sha2(concat_ordered("trained", "part"), 256).alias("loss_sha256"),
        F.sum("characters").alias("formatted_chars"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share 80% of their four-word shingles, and keep the first of each group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and report removed and kept content per document."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strict-format PII matches per document, and list them along with the model-detected spans."""
    documents = read_table(spark, data_dir, "documents")
    detections = find_personal_data(documents, fit_span_model(documents))
    return _build_span_report(
        detections, personal_formats.KINDS, lambda span: span.probability.isNull()
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known-format secrets per document, and list them along with any random-looking tokens."""
    detections = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        detections,
        list(secret_scan.FORMATS),
        lambda span: span.kind != secret_scan.RANDOM,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model_with_holdout(documents)
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def fit_language_model_with_holdout(documents: DataFrame) -> LanguageModel:
    """Fit a language classifier on 80% of the documents, holding out the rest for evaluation."""
    return fit_language_model(documents.filter(~_is_held_out()))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9, and keep the first of each group."""
    return find_similar_vector_groups(read_table(spark, data_dir, "embeddings"))


def document_shards(
    spark: SparkSession, data_dir: str, shard_count: int = 40, seed: int = 0
) -> DataFrame:
    """Assign documents to shards with equal row counts, stratified by source.

    Shards are balanced by row count, so changing `shard_count` changes every shard and `grown_shard` is null.
    """
    content = fill_null("text", "").cast("binary")
    size = F.length(content).cast("long") + RECORD_OVERHEAD
    documents = read_table(spark, data_dir, "documents")
    records = documents.select(
        "doc_id", size.alias("size"), F.crc32(content).alias("text_crc32"), "source"
    )
    return assign_shards(records, shard_count, seed=seed).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and minimum word-level edit distance."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    combined = documents.select("doc_id").unionByName(leaks, allowMissingColumns=True)
    return combined.groupBy("doc_id").agg(
        (F.count("edits") > 0).alias("contaminated"),
        F.array_join(
            F.sort_array(F.collect_set("item_id")).cast("array<string>"), ","
        ).alias("item_ids"),
        F.min("edits").alias("fewest_edits"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and report the position of each piece."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's sequence assignment and token id checksum. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer = Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    pieces = tokenize_into_pieces(documents, tokenizer, END_OF_DOCUMENT)
    return assign_sequences(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def _is_held_out() -> Column:
    return fill_null(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, False)


def _build_span_report(
    detections: DataFrame, kinds: Sequence[str], is_base: Callable[[Column], Column]
) -> DataFrame:
    """Report per-kind counts and a digest of the rule-based (base) spans, and list all spans as kind:start:end."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", is_base)
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *map(count_spans, kinds), digest, format_spans("spans").alias("spans")
    )
