"""Tests for the data written by the intake jobs."""

from collections import Counter

from jobweave.plans.intake.feeds import ingest_platform_feeds
from jobweave.plans.intake.history import posting_change_history
from jobweave.plans.intake.raw_zone import quarantine_raw_postings, write_raw_zone
from tests.support.compare import assert_same_rows, values
from tests.support.tables import day, read_arrow, make_record


def test_raw_zone_write_is_lossless_and_idempotent(spark, awkward_dir, warehouse):
    for _ in range(2):
        write_raw_zone(spark, awkward_dir, warehouse.folder)
    assert_same_rows(
        spark.read.parquet(warehouse.raw_zone).drop("folder"),
        read_arrow(awkward_dir, "raw_postings"),
    )
    unlisted = spark.read.parquet(f"{warehouse.raw_zone}/folder=unlisted")
    assert set(values(unlisted, "source_platform")) == {"ALPHA", "unlisted"}


def test_every_raw_row_is_either_valid_or_quarantined(spark, awkward_dir, warehouse):
    quarantine_report = quarantine_raw_postings(spark, awkward_dir, warehouse.folder)
    stored = (
        warehouse.table("valid_records")
        .read()
        .union(warehouse.quarantine.read().drop("reasons"))
    )
    assert_same_rows(stored, read_arrow(awkward_dir, "raw_postings"))
    assert "unknown_platform,missing_company,missing_title" in values(
        quarantine_report, "reasons"
    )


def test_unparseable_messages_are_quarantined_with_their_payload(
    spark, awkward_dir, warehouse
):
    messages = ingest_platform_feeds(spark, awkward_dir, warehouse.folder)
    assert Counter(values(messages, "status")) == {
        "mapped": 8,
        "malformed": 18,
        "unknown_platform": 13,
    }
    first_message = values(
        messages.filter("message_id = 0"),
        "source_posting_id",
        "raw_title",
        "salary_text",
    )
    assert first_message == [("12345678901234567890", "SRE", "4000000")]
    quarantined = values(
        warehouse.table("feed_zone").read().filter("folder = 'quarantine'"),
        "message_id",
        "payload",
    )
    assert len(quarantined) == 31
    assert set(quarantined) <= set(
        values(read_arrow(awkward_dir, "platform_feeds"), "message_id", "payload")
    )


def test_posting_versions_are_continuous_across_partitions(spark, data_dir_with):
    records = [
        make_record(
            i,
            source_posting_id="1",
            fetched_at=day(i),
            salary_text=f"年収{500 + i // 700 % 2}万円",
        )
        for i in range(2000)
    ]
    history = posting_change_history(spark, data_dir_with(raw_postings=records))
    assert values(
        history, "version", "salary_min", "valid_from", "valid_to", "records"
    ) == [
        (1, 500, day(0), day(700), 700),
        (2, 501, day(700), day(1400), 700),
        (3, 500, day(1400), None, 600),
    ]
