"""Streaming output is independent of arrival order, micro-batch boundaries, duplicate delivery and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from jobweave.sources.schemas import DATA_TABLES
from jobweave.streaming.canonical import stream_canonical_upsert
from jobweave.streaming.feeds import stream_feed_ingest
from jobweave.streaming.monitors import stream_daily_intake, stream_salary_revisions
from jobweave.streaming.waves import stream_repost_waves
from tests.support import awkward
from tests.support.compare import assert_same_rows, run_specification, values
from tests.support.failures import stopped_at_commit
from tests.support.tables import RULES, add_file, day, make_record

TABLE_BY_STREAM = {
    stream_canonical_upsert: "canonical_postings",
    stream_daily_intake: "daily_intake",
    stream_salary_revisions: "salary_revisions",
    stream_repost_waves: "repost_waves",
}


def make_shuffled_batches(table, num_batches=3):
    """Shuffle a table's edge-case rows, including duplicates, and split them into batches."""
    shuffled = random.Random(4).sample(
        awkward.TABLES[table], len(awkward.TABLES[table])
    )
    return [shuffled[start::num_batches] for start in range(num_batches)]


@pytest.mark.parametrize("after_commit", [False, True])
@pytest.mark.parametrize("job", TABLE_BY_STREAM, ids=TABLE_BY_STREAM.get)
def test_restarted_stream_matches_batch_result(
    spark, data_dir_with, warehouse, job, after_commit
):
    first, second, third = make_shuffled_batches("raw_postings")
    data_dir = data_dir_with(raw_postings=first)
    add_file(data_dir, "raw_postings", second)
    with stopped_at_commit(TABLE_BY_STREAM[job], number=2, after=after_commit):
        job(spark, data_dir, warehouse.folder, files_per_batch=1)
    add_file(data_dir, "raw_postings", third)
    assert_same_rows(
        job(spark, data_dir, warehouse.folder, files_per_batch=1),
        run_specification(job.__name__, data_dir),
    )
    if job is stream_canonical_upsert:
        counts_df = (
            warehouse.quarantine.read()
            .groupBy("record_id", "source_platform", "reasons")
            .count()
        )
        assert_same_rows(
            counts_df.withColumnRenamed("count", "copies"),
            run_specification("quarantine_raw_postings", data_dir),
        )


def test_feed_ingest_deduplicates_messages_across_batches(
    spark, data_dir_with, warehouse
):
    data_dir = data_dir_with()
    for messages in make_shuffled_batches("platform_feeds"):
        add_file(data_dir, "platform_feeds", messages)
        result_df = stream_feed_ingest(spark, data_dir, warehouse.folder)
    assert_same_rows(result_df, run_specification("stream_feed_ingest", data_dir))
    written_df = spark.read.parquet(f"{warehouse.folder}/feed_messages")
    assert values(written_df, "message_id") == sorted(
        {row["message_id"] for row in awkward.TABLES["platform_feeds"]}
    )
    assert None not in values(written_df.filter("outcome = 'quarantined'"), "reason")


def test_revision_is_removed_when_salary_reverts_to_initial_value(
    spark, data_dir_with, warehouse
):
    data_dir = data_dir_with(
        raw_postings=[
            make_record(
                5, source_posting_id="1", fetched_at=day(5), salary_text="5000000"
            )
        ]
    )
    for fetched_day, salary, expected in [
        (6, "6000000", ["raised"]),
        (7, "5000000", []),
        (1, "7000000", ["lowered"]),
    ]:
        revision = make_record(
            fetched_day,
            source_posting_id="1",
            fetched_at=day(fetched_day),
            salary_text=salary,
        )
        add_file(data_dir, "raw_postings", [revision])
        assert (
            values(
                stream_salary_revisions(spark, data_dir, warehouse.folder), "direction"
            )
            == expected
        )


def test_late_record_merges_waves_without_scanning_unrelated_partitions(
    spark, data_dir_with, warehouse
):
    data_dir = data_dir_with(
        raw_postings=[
            make_record(offset, fetched_at=day(offset)) for offset in (0, 28, 42, 200)
        ]
    )
    assert values(
        stream_repost_waves(spark, data_dir, warehouse.folder), "postings"
    ) == [1, 1, 2]
    # Corrupt the latest period partition of repost_sightings so that scanning it would fail.
    max(
        Path(warehouse.folder).glob("repost_sightings/*/period=*/*.parquet")
    ).write_bytes(b"unreadable")
    add_file(data_dir, "raw_postings", [make_record(3, fetched_at=day(14))])
    merged_df = stream_repost_waves(spark, data_dir, warehouse.folder)
    assert values(merged_df, "wave_start", "wave_end", "postings") == [
        (day(0), day(42), 4),
        (day(200), day(200), 1),
    ]


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, data_dir_with, warehouse, tmp_path
):
    data_dir = data_dir_with(raw_postings=[make_record(1)])
    add_file(tmp_path, "raw_postings", [make_record(1), make_record(2)])
    (staged_file,) = tmp_path.glob("raw_postings.parquet/*")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_daily_intake, spark, data_dir, warehouse.folder, every="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                staged_file.rename(
                    Path(data_dir, "raw_postings.parquet", "later.parquet")
                )
                query.processAllAvailable()
            finally:
                query.stop()
    assert values(future.result(), "records") == [2]


@pytest.mark.parametrize(
    "job", [*TABLE_BY_STREAM, stream_feed_ingest], ids=lambda job: job.__name__
)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, job):
    for name, rules in RULES.items():
        add_file(tmp_path, name, rules)
    for name in DATA_TABLES:
        Path(tmp_path, f"{name}.parquet").mkdir()
    assert job(spark, str(tmp_path)).count() == 0
