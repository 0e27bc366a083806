"""A purge matches a run on the permitted rows alone and deletes only files written by its own run."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from jobweave.plans.intake.raw_zone import write_raw_zone
from jobweave.plans.load.full_run import raw_to_marts_run
from jobweave.plans.load.purge import LOGGED_TABLES, purge_blocked_companies
from jobweave.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, values
from tests.support.failures import stopped_at_commit
from tests.support.tables import day, make_description, make_record, write_tables
from tests.support.usage import measured_usage

PERMITTED = [
    make_record(1, description_raw=make_description("abc")),
    make_record(
        2, source_posting_id="renamed", description_raw=make_description("abc")
    ),
    make_record(3, company_name=" "),
    make_record(4, company_name="キンシ商事", source_platform="beta"),
    make_record(
        5, source_posting_id="sold", company_name="株式会社ベツ", fetched_at=day(9)
    ),
]
BLOCKED = [
    make_record(
        6, source_posting_id="renamed", company_name="ｷﾝｼ㈱", fetched_at=day(5)
    ),
    make_record(7, company_name="株式会社キンシ"),
    make_record(7, company_name="株式会社キンシ"),
    make_record(8, company_name="ＵＮＳＥＥＮ", raw_title=None),
    make_record(9, source_posting_id="sold", company_name="キンシ"),
]


def get_derived_tables(warehouse):
    marts = map(warehouse.table, ["position_records", "market_mart"])
    return [warehouse.quarantine, warehouse.postings, warehouse.positions, *marts]


def find_files_with_blocked_rows(warehouse):
    def is_blocked(row):
        return (
            row.get("record_id") in {6, 7, 8, 9} or row.get("company_key") == "キンシ"
        )

    files = Path(warehouse.folder).rglob("*.parquet")
    return [
        str(file)
        for file in files
        if any(map(is_blocked, pq.ParquetFile(file).read().to_pylist()))
    ]


@pytest.fixture(scope="module")
def assert_purged(spark, tmp_path_factory):
    baseline = Warehouse(spark, str(tmp_path_factory.mktemp("clean")))
    data_dir = write_tables(
        tmp_path_factory.mktemp("permitted"), raw_postings=PERMITTED
    )
    write_raw_zone(spark, data_dir, baseline.folder)
    raw_to_marts_run(spark, data_dir, baseline.folder)

    def assert_matches_baseline(warehouse):
        assert_same_rows(
            spark.read.parquet(warehouse.raw_zone),
            spark.read.parquet(baseline.raw_zone),
        )
        for purged, expected in zip(
            get_derived_tables(warehouse), get_derived_tables(baseline)
        ):
            assert_same_rows(purged.read(), expected.read())

    return assert_matches_baseline


def test_purge_reverts_postings_and_removes_blocked_rows_from_all_files(
    spark, data_dir_with, warehouse, assert_purged
):
    data_dir = data_dir_with(raw_postings=PERMITTED + BLOCKED)
    log_df = purge_blocked_companies(spark, data_dir, warehouse.folder)
    row_counts = {name: (before, after) for name, before, after in log_df.collect()}
    assert [row_counts[name] for name in LOGGED_TABLES[:4]] == [
        (10, 5),
        (2, 1),
        (5, 4),
        (5, 3),
    ]
    assert_purged(warehouse)
    assert find_files_with_blocked_rows(warehouse) == []
    assert warehouse.table("folders_to_erase").read().isEmpty()

    versions = [table.version() for table in get_derived_tables(warehouse)]
    assert (
        purge_blocked_companies(spark, data_dir, warehouse.folder)
        .filter("rows_before != rows_after")
        .isEmpty()
    )
    assert [table.version() for table in get_derived_tables(warehouse)] == versions


def test_interrupted_purge_resumes_and_lists_old_files_without_deleting(
    spark, data_dir_with, warehouse, assert_purged
):
    data_dir = data_dir_with(raw_postings=PERMITTED + BLOCKED)
    write_raw_zone(spark, data_dir, warehouse.folder)
    raw_to_marts_run(spark, data_dir, warehouse.folder)
    existing_files = find_files_with_blocked_rows(warehouse)
    with stopped_at_commit("position_assignments"):
        purge_blocked_companies(spark, data_dir, warehouse.folder)
    purge_blocked_companies(spark, data_dir, warehouse.folder)
    assert_purged(warehouse)
    folders_to_erase = tuple(
        values(warehouse.table("folders_to_erase").read(), "folder")
    )
    remaining_files = find_files_with_blocked_rows(warehouse)
    assert len(remaining_files) == len(existing_files) > 0
    assert all(file.startswith(folders_to_erase) for file in remaining_files)


def test_empty_raw_zone_and_blocklist_log_zero_counts(spark, data_dir_with):
    log_df = purge_blocked_companies(spark, data_dir_with(blocked_companies=[]))
    assert sorted(map(tuple, log_df.collect())) == [
        (name, 0, 0) for name in sorted(LOGGED_TABLES)
    ]


def test_purge_does_not_shuffle_permitted_descriptions(
    spark, data_dir_with, warehouse, many_tasks
):
    # Use random hex descriptions so that shuffle compression cannot shrink them.
    permitted = [
        make_record(key, description_raw=Random(key).randbytes(5_000).hex())
        for key in range(100, 300)
    ]
    data_dir = data_dir_with(raw_postings=permitted + BLOCKED)
    write_raw_zone(spark, data_dir, warehouse.folder)
    raw_to_marts_run(spark, data_dir, warehouse.folder)
    with measured_usage(spark) as usage:
        purge_blocked_companies(spark, data_dir, warehouse.folder)
    description_bytes = sum(len(row["description_raw"]) for row in permitted)
    assert warehouse.postings.read().join(
        warehouse.positions.read(), "posting_id"
    ).count() == len(permitted)
    assert 0 < usage.shuffled < description_bytes / 4
