"""Ingest platform feeds as a second source for the canonical table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.operators.expectations import expect_empty
from jobweave.plans.intake.feeds import with_rejection_reason
from jobweave.plans.load.full_run import load_raw_zone, refresh_position_records
from jobweave.plans.load.merge import merge_raw_records
from jobweave.plans.marts.market import check_market_mart, market_mart
from jobweave.plans.resolve.incremental import refresh_and_read_postings
from jobweave.session import run_concurrently
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.scratch import materialize, scratch_scope
from jobweave.sources.warehouse import Warehouse
from jobweave.streaming.runtime import FILES_PER_BATCH, run_stream

# A message's record_id is its message_id plus MESSAGE_RECORD_ID_OFFSET, which is above every collected record's id.
# As a result, ids never collide, messages win timestamp ties, and all other loaders can share the table.
MESSAGE_RECORD_ID_OFFSET = 3 << 61
MIN_MESSAGE_RECORD_ID = 2 << 61


def feeds_to_marts_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the raw zone and platform feeds into one canonical table and publish the combined market mart.

    `feed_postings` counts the postings whose latest record is a feed message. Reruns read only new files.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    is_message = F.col("record_id") >= MIN_MESSAGE_RECORD_ID
    expect_empty(
        inputs.raw.select("record_id").filter(is_message),
        "a record_id lies in the range kept for messages",
    )
    load_raw_zone(inputs, warehouse)
    feed_stream = inputs.stream("platform_feeds", FILES_PER_BATCH, complete=True)
    writer = feed_stream.writeStream.foreachBatch(
        lambda messages, _: load_messages(warehouse, inputs.rules, messages)
    )
    run_stream(spark, writer, warehouse.checkpoint("feed_postings"))

    records = refresh_position_records(warehouse)
    feed_counts = (
        refresh_and_read_postings(warehouse)
        .filter(is_message)
        .groupBy("position_id")
        .count()
    )
    enriched = records.join(feed_counts, "position_id", "left").withColumn(
        "feed_postings", F.zeroifnull("count")
    )
    return warehouse.table("market_mart_with_feeds").refresh(
        warehouse.canonical_state(),
        lambda: market_mart(enriched, "feed_postings"),
        check=partial(
            check_market_mart, postings=warehouse.postings.read(), records=records
        ),
    )


@scratch_scope()
def load_messages(warehouse: Warehouse, rules: Rules, messages: DataFrame) -> None:
    """Merge valid messages and quarantine invalid ones. Both tables are keyed, so the load is idempotent."""
    validated = with_rejection_reason(messages, rules).drop("entries")
    validated = materialize(
        validated.withColumn("payload", F.when(F.isnotnull("reason"), F.col("payload")))
    )
    is_out_of_range = (
        F.col("message_id") < MIN_MESSAGE_RECORD_ID - MESSAGE_RECORD_ID_OFFSET
    )
    offset_id = F.col("message_id") + MESSAGE_RECORD_ID_OFFSET
    record_id = F.when(
        is_out_of_range, F.raise_error("a message_id is out of range")
    ).otherwise(offset_id)
    records = validated.filter("reason IS NULL").withColumns(
        {"record_id": record_id, "fetched_at": F.col("received_at")}
    )
    rejected = (
        validated.filter("reason IS NOT NULL")
        .select(*messages.columns, "reason")
        .distinct()
    )
    run_concurrently(
        warehouse.spark,
        partial(merge_raw_records, warehouse.postings, records, rules),
        partial(warehouse.keyed_table("feed_quarantine", "message_id").add, rejected),
    )
