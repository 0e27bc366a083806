"""Shared utilities for the learning jobs: train/test splitting, model persistence and a text classifier."""

import json
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobweave.functions.common import ALL, safe_divide, string_array_literal
from jobweave.operators.naive_bayes import compute_class_scores, count_terms_by_class
from jobweave.operators.reports import explode_report_rows
from jobweave.plans.quality.evaluation import ADVERT_KEY, read_hand_labels
from jobweave.sources.filesystem import Folder
from jobweave.sources.inputs import Inputs
from jobweave.sources.scratch import materialize, materialize_and_measure
from jobweave.sources.warehouse import Warehouse

# Every fifth role is held out. Splitting by role keeps all reposts of a position in the same split.
TEST_ROLE_STEP = 5

# The feature hashing space scales with the size of the training corpus. The model has one row per non-empty bucket.
HASH_BITS = (15, 22)
TERMS_PER_BUCKET = 16
SMOOTHING = 0.1

# Naive Bayes treats correlated terms as independent, so its scores are damped before conversion to a confidence.
CONFIDENCE_DAMPING = 20.0


def with_split(postings: DataFrame, inputs: Inputs) -> DataFrame:
    """Replace the `ADVERT_KEY` columns with any hand labels and a `split` of 'train', 'test' or 'unlabelled'.

    The join shuffles the postings, so reduce their text columns to features first.
    """
    labelled = postings.join(read_hand_labels(inputs), ADVERT_KEY, "left")
    split = F.when(F.isnull("role_id"), "unlabelled").when(
        F.col("role_id") % TEST_ROLE_STEP == 0, "test"
    )
    return labelled.drop(*ADVERT_KEY).withColumn("split", split.otherwise("train"))


def save_and_reload_model(
    model: Model | DataFrame,
    warehouse: Warehouse,
    name: str,
    metadata: Mapping[str, Any],
) -> Model | DataFrame:
    """Save a fitted model and its input/output metadata to a new folder under `models/<name>`, then reload it."""
    folder = f"{warehouse.folder}/models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    if isinstance(model, DataFrame):
        model.write.parquet(f"{folder}/data")
        reloaded = warehouse.spark.read.schema(model.schema).parquet(f"{folder}/data")
    else:
        model.save(folder)
        reloaded = type(model).load(folder)
    Folder(warehouse.spark, folder).create_text(
        "legend.json", json.dumps(metadata, ensure_ascii=False)
    )
    return reloaded


def hash_field_terms(field: str, terms: Column, weight: int = 1) -> Column:
    """Hash each term together with its field name, and repeat the hashes `weight` times."""
    hashes = F.transform(
        F.coalesce(terms, F.array()), lambda term: F.hash(F.lit(field), term)
    )
    return F.flatten(F.array_repeat(hashes, weight))


def train_and_classify(
    examples: DataFrame, warehouse: Warehouse, name: str
) -> DataFrame:
    """Fit a classifier from `terms` to `label` on the train split, and add `predicted` and `confidence` to every row.

    Multinomial naive Bayes trains in a single pass of integer sums, so the result does not depend on partitioning.
    Without training labels, both columns are null.
    """
    is_training = (F.col("split") == "train") & F.isnotnull("label")
    labels = F.when(is_training, F.col("label"))
    term_count = F.when(is_training, F.size("terms"))
    with_ids = examples.withColumn("id", F.monotonically_increasing_id())
    materialized, metrics = materialize_and_measure(
        with_ids, classes=F.collect_set(labels), terms=F.sum(term_count)
    )
    classes = sorted(metrics["classes"])
    output_columns = [name for name in examples.columns if name != "terms"]
    if not classes:
        return materialized.selectExpr(
            *output_columns, "string(NULL) AS predicted", "double(NULL) AS confidence"
        )

    bits = min(
        max((metrics["terms"] // TERMS_PER_BUCKET).bit_length(), HASH_BITS[0]),
        HASH_BITS[1],
    )
    hashed = materialized.withColumn(
        "terms", F.transform("terms", lambda term: F.pmod(F.hash(term), F.lit(2**bits)))
    )
    training = hashed.filter(is_training).withColumn(
        "class", F.array_position(string_array_literal(classes), F.col("label")) - 1
    )
    class_counts = [
        count for _, count in sorted(training.groupBy("class").count().collect())
    ]
    model_params = {
        "examples": class_counts,
        "vocabulary": 2**bits,
        "smoothing": SMOOTHING,
    }
    model = save_and_reload_model(
        count_terms_by_class(training, len(classes)),
        warehouse,
        name,
        {"classes": classes, **model_params},
    )
    scored = materialized.select("id", *output_columns).join(
        compute_class_scores(hashed, model, **model_params), "id"
    )
    softmax_denominator = f"aggregate(scores, 0D, (total, score) -> total + exp((score - array_max(scores)) / {CONFIDENCE_DAMPING}))"
    predicted = F.get(
        string_array_literal(classes),
        F.expr("int(array_position(scores, array_max(scores))) - 1"),
    )
    return materialize(
        scored.select(
            *output_columns,
            predicted.alias("predicted"),
            F.expr(f"1 / {softmax_denominator}").alias("confidence"),
        )
    )


def compute_test_accuracy(predictions: DataFrame, **subsets: Column) -> DataFrame:
    """Return the posting count and accuracy on the labelled test split, overall and for each named subset."""
    is_correct = F.col("predicted") == F.col("label")
    return predictions.filter("split = 'test' AND label IS NOT NULL").select(
        explode_report_rows(
            {
                "subset": name,
                "postings": F.count_if(in_subset),
                "accuracy": safe_divide(
                    F.count_if(in_subset & is_correct), F.count_if(in_subset)
                ),
            }
            for name, in_subset in {ALL: F.lit(True), **subsets}.items()
        )
    )
