"""Infer which raw field a payload key maps to, using only its values.

Each key is represented by feature counts over its values: character bigrams, with all digits treated as equal, and
length buckets. It is mapped to the field with the most similar feature vector on the other platforms.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import (
    with_pushdown_barrier,
    safe_divide,
    string_array_literal,
)
from jobweave.functions.text import char_ngrams, clean
from jobweave.operators.skew import salted_join, with_group_aggregates
from jobweave.plans.intake.feeds import MAPPED, known_field, with_payload_entries
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.scratch import materialize, scratch_scope
from jobweave.sources.warehouse import Warehouse

SOURCE_KEY_COLUMNS = ["source_platform", "source_key"]


def extract_key_values(messages: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per key of each distinct parseable message. `value` is null unless it is a string or integer."""
    parsed = with_payload_entries(messages.distinct(), rules).filter(
        F.col("status") == MAPPED
    )
    entries = F.explode(F.from_json("payload", "map<string,variant>")).alias(
        "source_key", "value"
    )
    is_supported_type = F.schema_of_variant("value").rlike(
        r"^(STRING|BIGINT|DECIMAL\(\d+,0\))$"
    )
    value = with_pushdown_barrier(
        clean(F.when(is_supported_type, F.col("value").cast("string")))
    )
    return parsed.select("source_platform", entries).select(
        *SOURCE_KEY_COLUMNS, value.alias("value")
    )


def suggest_fields(values: DataFrame, rules: Rules) -> DataFrame:
    """Return a `suggested_field`, learned from all other platforms, for each key with a non-null value.

    `confidence` is the cosine similarity between the key and the field.
    """
    features = values.filter("value IS NOT NULL").withColumn(
        "trait", F.explode(_extract_value_features(F.col("value")))
    )
    key_counts = materialize(features.groupBy(*SOURCE_KEY_COLUMNS, "trait").count())
    held_out = F.explode(
        F.array_remove(
            string_array_literal(rules.platform_codes), F.col("source_platform")
        )
    )
    training = key_counts.select(
        held_out.alias("held_out"), known_field(rules).alias("field"), "trait", "count"
    ).dropna()
    by_field_feature = training.groupBy(
        F.col("held_out").alias("source_platform"), "field", "trait"
    )
    field_counts = by_field_feature.agg(F.sum("count").alias("count"))
    field_weights = _normalize_feature_counts(
        materialize(field_counts), ["source_platform", "field"], "field_weight"
    )
    weight_pairs = salted_join(
        _normalize_feature_counts(key_counts, SOURCE_KEY_COLUMNS, "weight"),
        field_weights,
        ["source_platform", "trait"],
        "source_key",
    )
    similarities = weight_pairs.groupBy(*SOURCE_KEY_COLUMNS, "field").agg(
        F.expr("round(sum(weight * field_weight), 9) AS confidence")
    )
    best_matches = similarities.groupBy(*SOURCE_KEY_COLUMNS).agg(
        F.max(F.struct("confidence", "field")).alias("best")
    )
    return best_matches.selectExpr(
        *SOURCE_KEY_COLUMNS, "best.field AS suggested_field", "best.confidence"
    )


@scratch_scope()
def learn_feed_mapping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest the raw field for every payload key, holding out one platform at a time.

    Also saves the accuracy on each platform's known keys and the suggestions for unknown keys.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    values = materialize(
        extract_key_values(inputs.table("platform_feeds"), inputs.rules)
    )
    field = known_field(inputs.rules).alias("known_field")
    keys = values.groupBy(*SOURCE_KEY_COLUMNS).agg(
        field, F.count("value").alias("usable_values")
    )
    mapping = warehouse.replace_result(
        "feed_mapping",
        keys.join(suggest_fields(values, inputs.rules), SOURCE_KEY_COLUMNS, "left"),
    )
    is_correct = F.col("suggested_field") == F.col("known_field")
    metrics = F.count(is_correct).alias("keys"), safe_divide(
        F.count_if(is_correct), F.count(is_correct)
    ).alias("accuracy")
    warehouse.replace_result(
        "feed_mapping_quality", mapping.groupBy("source_platform").agg(*metrics)
    )
    warehouse.replace_result(
        "feed_key_suggestions", mapping.filter("known_field IS NULL")
    )
    return mapping


def _extract_value_features(value: Column) -> Column:
    """Return a value's bigrams and length bucket, plus an empty feature so that every key joins with every field."""
    normalized = F.concat(F.lit("^"), F.regexp_replace(value, "[0-9]", "9"), F.lit("$"))
    length_bucket = F.format_string("length %d", F.floor(F.log2(F.length(value))))
    return F.concat(char_ngrams(normalized, 2), F.array(length_bucket, F.lit("")))


def _normalize_feature_counts(
    counts: DataFrame, group_keys: list[str], output_column: str
) -> DataFrame:
    """Convert counts to unit vectors by taking the square root of each feature's share of its group total."""
    with_totals = with_group_aggregates(
        counts, group_keys, "trait", total=F.sum("count")
    )
    return with_totals.select(
        *group_keys,
        "trait",
        F.sqrt(F.col("count") / F.col("total")).alias(output_column)
    )
