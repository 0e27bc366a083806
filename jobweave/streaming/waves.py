"""Sessionize sightings of each offer (company and title) into repost waves separated by inactivity gaps.

Time is bucketed into periods as long as the session gap. An offer's sightings in one period always share a wave,
so only each period's first and last timestamps matter, and sessionization runs over periods instead of records.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobweave.functions.common import count_distinct_codes
from jobweave.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY
from jobweave.functions.text import ascii_lower
from jobweave.operators.skew import salted_join
from jobweave.plans.standardize.fields import derive_fields
from jobweave.plans.standardize.records import valid_records
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.schemas import TIMESTAMP, LONG, TEXT, schema
from jobweave.sources.scratch import materialize, scratch_scope
from jobweave.sources.warehouse import Warehouse
from jobweave.streaming.runtime import FILES_PER_BATCH, run_stream

SESSION_GAP_SECONDS = 14 * SECONDS_PER_DAY
OFFER_KEY_COLUMNS = ("company_key", "title_key")
WAVES_SCHEMA = schema(
    **dict.fromkeys(OFFER_KEY_COLUMNS, TEXT),
    wave_start=TIMESTAMP,
    wave_end=TIMESTAMP,
    postings=LONG,
    platform_count=LONG,
)


def aggregate_sightings(raw: DataFrame, rules: Rules) -> DataFrame:
    """Return each posting's first and last fetch time per company, title and period."""
    posting_columns = ("posting_id", "source_platform")
    records = derive_fields(
        valid_records(raw, rules),
        rules,
        ["company_key", "title", *posting_columns, "fetched_at"],
    )
    period = _get_time_bucket("fetched_at").alias("period")
    grouped = records.groupBy(
        "company_key", ascii_lower("title").alias("title_key"), period, *posting_columns
    )
    return grouped.agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )


def sessionize_waves(sightings: DataFrame) -> DataFrame:
    """Return one row per wave, given all `aggregate_sightings` rows for its offer. Duplicates have no effect."""
    periods = sightings.groupBy(*OFFER_KEY_COLUMNS, "period").agg(
        F.min("first_seen").alias("opens"), F.max("last_seen").alias("closes")
    )
    offer_window = Window.partitionBy(*OFFER_KEY_COLUMNS).orderBy("period")
    gap_micros = F.unix_micros("opens") - F.unix_micros(
        F.lag("closes").over(offer_window)
    )
    is_same_wave = gap_micros <= SESSION_GAP_SECONDS * MICROS_PER_SECOND
    wave_starts = periods.withColumn(
        "start", F.when(is_same_wave, None).otherwise(F.col("opens"))
    )
    period_to_wave = wave_starts.select(
        *OFFER_KEY_COLUMNS,
        "period",
        F.max("start").over(offer_window).alias("wave_start"),
    )
    return (
        salted_join(
            sightings,
            period_to_wave,
            [*OFFER_KEY_COLUMNS, "period"],
            spread_by="posting_id",
        )
        .groupBy(*OFFER_KEY_COLUMNS, "wave_start")
        .agg(
            F.max("last_seen").alias("wave_end"),
            F.count_distinct("posting_id").alias("postings"),
            count_distinct_codes("source_platform").alias("platform_count"),
        )
    )


def update_waves(
    warehouse: Warehouse, rules: Rules, raw: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch's sightings, partitioned by period, and replace the waves of the affected offers.

    The waves table is bucketed by offer, so looking up a batch's waves does not shuffle the stored data.
    """
    history_table = warehouse.table("repost_sightings", "period")
    waves_table = warehouse.bucketed_table("repost_waves", *OFFER_KEY_COLUMNS)
    commit_metadata = {"batch": batch_id}
    with scratch_scope():
        new_sightings = materialize(aggregate_sightings(raw, rules))
        if history_table.note() != commit_metadata:
            history_table.add(new_sightings, commit_metadata)
        waves_table.add(
            (
                revised_waves(waves_table.read(), history_table.read(), new_sightings)
                if waves_table.version()
                else sessionize_waves(new_sightings)
            ),
            commit_metadata,
        )


def revised_waves(
    existing_waves: DataFrame, history: DataFrame, new_sightings: DataFrame
) -> DataFrame:
    """Return the full, updated set of waves for the offers in `new_sightings`, which `history` must already include.

    Only waves within the session gap of those sightings can be extended or merged, so only their periods are read.
    """
    gap = F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")
    affected_offers = new_sightings.groupBy(*OFFER_KEY_COLUMNS).agg(
        F.min("first_seen").alias("since"), F.max("last_seen").alias("until")
    )
    candidate_waves = materialize(
        existing_waves.join(affected_offers, list(OFFER_KEY_COLUMNS))
    )
    is_within_gap = (F.col("wave_end") >= F.col("since") - gap) & (
        F.col("wave_start") <= F.col("until") + gap
    )
    time_ranges = affected_offers.union(
        candidate_waves.filter(is_within_gap).select(
            *OFFER_KEY_COLUMNS, "wave_start", "wave_end"
        )
    )
    recompute_ranges = time_ranges.groupBy(*OFFER_KEY_COLUMNS).agg(
        F.min("since").alias("since"), F.max("until").alias("until")
    )
    periods = recompute_ranges.select(
        F.explode(F.sequence(_get_time_bucket("since"), _get_time_bucket("until")))
    ).distinct()
    pruned_history = history.filter(
        F.col("period").isin([period for (period,) in periods.collect()])
    )
    sightings = salted_join(
        pruned_history, recompute_ranges, OFFER_KEY_COLUMNS, spread_by="posting_id"
    ).filter("first_seen BETWEEN since AND until")
    return sessionize_waves(materialize(sightings)).union(
        candidate_waves.filter(~is_within_gap).select(*WAVES_SCHEMA.names)
    )


def stream_repost_waves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Sessionize incoming postings by company and title into waves that are more than 14 days apart."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    raw_stream = inputs.stream("raw_postings", files_per_batch)
    writer = raw_stream.writeStream.foreachBatch(
        partial(update_waves, warehouse, inputs.rules)
    )
    run_stream(spark, writer, warehouse.checkpoint("repost_waves"), every)
    return warehouse.bucketed_table("repost_waves", *OFFER_KEY_COLUMNS).read_or_empty(
        WAVES_SCHEMA
    )


def _get_time_bucket(timestamp_column: str) -> Column:
    return F.floor(F.unix_seconds(timestamp_column) / SESSION_GAP_SECONDS)
