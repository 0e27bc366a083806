"""Platform feeds: JSON messages whose field names differ by platform and change over time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import with_pushdown_barrier, map_lookup, fill_null
from jobweave.functions.text import null_if_empty
from jobweave.operators.skew import with_group_aggregates
from jobweave.plans.standardize.records import is_listed_platform, rejection_reasons
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.schemas import CONTENT_COLUMNS
from jobweave.sources.scratch import materialize
from jobweave.sources.warehouse import Warehouse

MAPPED = "mapped"
QUARANTINE = "quarantine"
FEED_FIELDS = ("source_posting_id", *CONTENT_COLUMNS)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_payload_entries(messages: DataFrame, rules: Rules) -> DataFrame:
    """Add `status` ('unknown_platform', 'malformed' or 'mapped') and a mapped message's top-level `entries`."""
    # from_json ignores trailing content after the first value. To detect it, the payload is parsed as the first
    # of two array elements; the second is a sentinel holding the payload's own hash, which a payload cannot forge.
    payload_hash = F.xxhash64("payload").cast("string")
    wrapped_payload = F.concat(
        F.lit("["), "payload", F.lit(',{"seal":"'), payload_hash, F.lit('"}]')
    )
    parsed = F.col("entries")
    is_valid_object = (
        (F.array_size(parsed) == 2)
        & F.get(parsed, 0).isNotNull()
        & (F.get(parsed, 1)["seal"] == payload_hash)
    )
    status = (
        F.when(~is_listed_platform(rules), "unknown_platform")
        .when(is_valid_object, MAPPED)
        .otherwise("malformed")
    )
    return (
        messages.withColumn(
            "entries",
            with_pushdown_barrier(
                F.from_json(wrapped_payload, "array<map<string,string>>", _STRICT_JSON)
            ),
        )
        .withColumn("status", status)
        .withColumn("entries", F.when(F.col("status") == MAPPED, F.get(parsed, 0)))
    )


def with_feed_fields(messages: DataFrame, rules: Rules) -> DataFrame:
    """Add `status` and the raw columns, extracted from the payload using each platform's field mapping."""
    return with_payload_entries(messages, rules).withColumns(
        {field: _extract_field_value(field, rules) for field in FEED_FIELDS}
    )


def with_rejection_reason(messages: DataFrame, rules: Rules) -> DataFrame:
    """Add the raw columns and a rejection `reason`, which is null for valid messages."""
    reason = F.when(
        F.col("status") == MAPPED, null_if_empty(rejection_reasons(rules))
    ).otherwise(F.col("status"))
    return with_feed_fields(messages, rules).withColumn("reason", reason)


def known_field(rules: Rules) -> Column:
    """Return the raw column name that `source_key` maps to for `source_platform`, or null if it is unmapped."""
    field_mappings = {
        platform.source_platform: {key: field for key, field in platform.feed_fields}
        for platform in rules.platforms
    }
    return F.try_element_at(
        map_lookup(F.col("source_platform"), field_mappings, "map<string,string>"),
        "source_key",
    )


def ingest_platform_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map platform feed messages to the raw schema, and quarantine unmappable ones with their payload.

    Each payload is parsed once. A single write routes mapped messages to their platform's `folder` partition and
    all others, with their `reason`, to the 'quarantine' partition, so both become visible together.
    """
    inputs = Inputs(spark, data_dir)
    is_mapped = F.col("status") == MAPPED
    routed = with_feed_fields(
        inputs.table("platform_feeds").distinct(), inputs.rules
    ).select(
        "message_id",
        "source_platform",
        "received_at",
        *FEED_FIELDS,
        F.when(~is_mapped, F.col("payload")).alias("payload"),
        F.when(~is_mapped, F.col("status")).alias("reason"),
        F.when(is_mapped, F.col("source_platform"))
        .otherwise(QUARANTINE)
        .alias("folder"),
    )
    feed_zone = (
        Warehouse(spark, output_dir).table("feed_zone", "folder").replace(routed)
    )
    return feed_zone.select(
        "message_id",
        "source_platform",
        fill_null("reason", MAPPED).alias("status"),
        *FEED_FIELDS,
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload keys each platform sends, when they were first and last seen, and which are unmapped."""
    inputs = Inputs(spark, data_dir)
    mapped = with_payload_entries(
        inputs.table_on_all_cores("platform_feeds"), inputs.rules
    ).filter(F.col("status") == MAPPED)
    messages = mapped.selectExpr(
        "message_id",
        "source_platform",
        "received_at",
        "array_distinct(map_keys(entries)) AS keys",
        "filter(map_entries(entries), entry -> entry.value IS NULL).key AS null_keys",
    ).distinct()
    # Append a null key to every message so the same aggregation also yields each platform's total.
    message_keys = messages.withColumn(
        "source_key", F.explode(F.array_append("keys", F.lit(None).cast("string")))
    )
    key_stats = message_keys.groupBy("source_platform", "source_key").agg(
        F.count("*").alias("messages"),
        F.count_if(F.array_contains("null_keys", F.col("source_key"))).alias(
            "null_values"
        ),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    key_stats = with_group_aggregates(
        materialize(key_stats),
        ["source_platform"],
        "source_key",
        total=F.max("messages"),
    )
    return key_stats.filter("source_key IS NOT NULL").select(
        "source_platform",
        "source_key",
        known_field(inputs.rules).alias("field"),
        "messages",
        "null_values",
        (F.col("messages") / F.col("total")).alias("share"),
        "first_seen",
        "last_seen",
    )


def _extract_field_value(field: str, rules: Rules) -> Column:
    """Return the first non-null value among the source keys mapped to `field` for the message's platform."""
    keys_by_platform = {
        platform.source_platform: [
            entry.source_key for entry in platform.feed_fields if entry.field == field
        ]
        for platform in rules.platforms
    }
    source_keys = map_lookup(
        F.col("source_platform"), keys_by_platform, "array<string>"
    )
    max_keys = max([1, *map(len, keys_by_platform.values())])
    return F.coalesce(
        *(
            F.try_element_at("entries", F.get(source_keys, index))
            for index in range(max_keys)
        )
    )
