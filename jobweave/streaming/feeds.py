"""Streaming ingestion of platform feed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.identifiers import posting_id
from jobweave.plans.intake.feeds import with_rejection_reason
from jobweave.plans.standardize.fields import derive_fields
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.warehouse import Warehouse
from jobweave.streaming.runtime import FILES_PER_BATCH, deduplicate_stream, run_stream

KEPT_COLUMNS = (
    "message_id",
    "source_platform",
    "received_at",
    "posting_id",
    "company_key",
    "title",
    "job_family_group",
    "salary_min",
    "salary_max",
)


def route_messages(messages: DataFrame, rules: Rules) -> DataFrame:
    """Standardize messages and set `outcome` to 'kept' or 'quarantined' (the latter with `reason` and `payload`)."""
    validated_df = with_rejection_reason(messages, rules)
    mapped_df = validated_df.withColumn(
        "posting_id", posting_id("source_platform", "source_posting_id")
    )
    is_valid = F.isnull("reason")
    return derive_fields(
        mapped_df, rules, [*KEPT_COLUMNS, "reason", "payload"]
    ).withColumns(
        {
            "payload": F.when(~is_valid, F.col("payload")),
            "outcome": F.when(is_valid, "kept").otherwise("quarantined"),
        }
    )


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Map and standardize incoming feed messages, write each exactly once and return the valid ones.

    Valid and quarantined messages are two partitions of one file sink, so each micro-batch commits both atomically.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    feed_stream = inputs.stream("platform_feeds", files_per_batch)
    routed_df = deduplicate_stream(
        route_messages(feed_stream, inputs.rules), "message_id"
    )
    sink_path = f"{warehouse.folder}/feed_messages"
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", sink_path)
    )
    run_stream(spark, writer, warehouse.checkpoint("feed_messages"), every)
    return (
        spark.read.schema(routed_df.schema)
        .parquet(sink_path)
        .filter("outcome = 'kept'")
        .select(*KEPT_COLUMNS)
    )
