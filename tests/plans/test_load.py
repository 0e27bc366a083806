"""Test that loads can be rerun, interrupted and resumed without losing or duplicating rows."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobweave.operators.expectations import DataTestFailure
from jobweave.plans.load.backfill import backfill_monthly_loads
from jobweave.plans.load.feed_run import feeds_to_marts_run
from jobweave.plans.load.folder_run import load_platform_folders, zone_source_mart
from jobweave.plans.load.full_run import publish_market, raw_to_marts_run
from jobweave.plans.load.mart_refresh import refresh_stored_marts
from jobweave.plans.load.merge import merge_raw_records, upsert_canonical_postings
from jobweave.plans.load.taxonomy_change import apply_title_rules
from jobweave.plans.marts.market import check_market_mart
from jobweave.plans.resolve.incremental import refresh_positions
from jobweave.plans.standardize.canonical import standardize_postings
from jobweave.plans.synthetic.adverts import expand_roles_to_raw_zone
from jobweave.sources.schemas import SchemaError
from jobweave.streaming.canonical import stream_canonical_upsert
from tests.support.compare import assert_same_rows, run_specification, values
from tests.support.failures import losing_shuffle_output, stopped_at_commit
from tests.support.tables import (
    RULES,
    add_file,
    day,
    frame,
    make_description,
    read_arrow,
    make_record,
    write_tables,
)


def assert_loaded(warehouse, data_dir, quarantine):
    assert_same_rows(
        warehouse.postings.read(), run_specification("standardize_postings", data_dir)
    )
    assert quarantine.read().count() == sum(
        values(run_specification("quarantine_raw_postings", data_dir), "copies")
    )


def test_upsert_replaces_entire_posting_only_with_newer_record(spark, rules, warehouse):
    def upsert_and_read(record_id, fetch_day, **columns):
        record = make_record(
            record_id, source_posting_id="1", fetched_at=day(fetch_day), **columns
        )
        raw = frame(spark, "raw_postings", [record])
        merge_raw_records(warehouse.postings, raw, rules)
        return values(warehouse.postings.read(), "record_id", "salary_min")

    assert upsert_and_read(5, fetch_day=10, salary_text="年収500万円") == [(5, 500)]
    assert upsert_and_read(9, fetch_day=9, salary_text="年収400万円") == [(5, 500)]
    assert upsert_and_read(7, fetch_day=11, raw_title=" ") == [(5, 500)]
    assert upsert_and_read(6, fetch_day=10) == [(6, None)]


def test_upsert_is_atomic_and_rerun_writes_nothing(spark, awkward_dir, warehouse):
    expected = run_specification("upsert_canonical_postings", awkward_dir)
    with stopped_at_commit("canonical_postings", number=2):
        upsert_canonical_postings(spark, awkward_dir, warehouse.folder)
    existing_ids = [
        posting
        for posting, action in values(expected, "posting_id", "action")
        if action != "inserted"
    ]
    assert values(warehouse.postings.read(), "posting_id") == existing_ids

    assert_same_rows(
        upsert_canonical_postings(spark, awkward_dir, warehouse.folder), expected
    )
    folders = warehouse.postings.folders()
    rerun_result = upsert_canonical_postings(spark, awkward_dir, warehouse.folder)
    assert set(values(rerun_result, "action")) == {"stale", "untouched"}
    assert warehouse.postings.folders() == folders


def test_backfill_resumes_from_failures_before_and_after_batch_commit(
    spark, awkward_dir, warehouse
):
    for after_commit in (False, True):
        with stopped_at_commit("canonical_postings", number=3, after=after_commit):
            backfill_monthly_loads(spark, awkward_dir, warehouse.folder)
    log = backfill_monthly_loads(spark, awkward_dir, warehouse.folder)
    assert_same_rows(log, run_specification("backfill_monthly_loads", awkward_dir))
    assert_loaded(warehouse, awkward_dir, warehouse.table("monthly_quarantine"))
    assert warehouse.postings.version().number == log.count()


def test_stage_retries_are_not_double_counted_in_load_log(
    spark, awkward_dir, warehouse
):
    with losing_shuffle_output(spark):
        log = backfill_monthly_loads(spark, awkward_dir, warehouse.folder)
    assert_same_rows(log, run_specification("backfill_monthly_loads", awkward_dir))
    assert_loaded(warehouse, awkward_dir, warehouse.table("monthly_quarantine"))


def test_backfill_loads_new_months_and_rejects_changed_months(
    spark, data_dir_with, warehouse
):
    data_dir = data_dir_with(raw_postings=[make_record(1)])
    backfill_monthly_loads(spark, data_dir, warehouse.folder)
    add_file(data_dir, "raw_postings", [make_record(2, loaded_at=day(40))])
    assert values(
        backfill_monthly_loads(spark, data_dir, warehouse.folder), "table_rows"
    ) == [1, 2]
    add_file(data_dir, "raw_postings", [make_record(3)])
    with pytest.raises(ValueError, match="have changed"):
        backfill_monthly_loads(spark, data_dir, warehouse.folder)


def test_backfill_fails_if_any_file_is_missing_a_column(
    spark, data_dir_with, warehouse
):
    data_dir = data_dir_with(raw_postings=[make_record(1)])
    add_file(data_dir, "raw_postings", [make_record(2)])
    raw_dir = Path(data_dir, "raw_postings.parquet")
    pq.write_table(
        pq.read_table(raw_dir).drop_columns("salary_text"),
        raw_dir / "without_salary.parquet",
    )
    with pytest.raises(
        Exception, match="without_salary.parquet lacks the column.* salary_text"
    ):
        backfill_monthly_loads(spark, data_dir, warehouse.folder)
    assert warehouse.postings.version() is None


def test_pipeline_resumes_after_failure_in_each_stage(spark, awkward_dir, warehouse):
    stages = (
        "canonical_postings",
        "position_assignments",
        "position_records",
        "market_mart",
    )
    for stage in stages:
        with stopped_at_commit(stage):
            raw_to_marts_run(spark, awkward_dir, warehouse.folder)
    for _ in range(2):
        mart = raw_to_marts_run(spark, awkward_dir, warehouse.folder)
        assert_same_rows(mart, run_specification("raw_to_marts_run", awkward_dir))
    assert_loaded(warehouse, awkward_dir, warehouse.quarantine)
    assert {
        warehouse.table(stage).version().number for stage in (*stages, "quarantine")
    } == {1}


def test_mart_reflects_new_files_and_canonical_table_rebuild(
    spark, data_dir_with, empty_dir, warehouse
):
    unmatched = [
        make_record(1, description_raw=make_description("abcd")),
        make_record(2, description_raw=make_description("cdef")),
    ]
    data_dir = data_dir_with(raw_postings=unmatched)
    assert values(
        raw_to_marts_run(spark, data_dir, warehouse.folder), "positions", "postings"
    ) == [(2, 2)]
    add_file(
        data_dir,
        "raw_postings",
        [make_record(3, description_raw=make_description("bcde"))],
    )
    assert values(
        raw_to_marts_run(spark, data_dir, warehouse.folder), "positions", "postings"
    ) == [(1, 3)]
    standardize_postings(spark, empty_dir, warehouse.folder)
    assert publish_market(warehouse).count() == warehouse.positions.read().count() == 0


def test_position_records_are_recomputed_only_for_changed_blocks(
    spark, data_dir_with, tmp_path, warehouse
):
    def make_posting(record_id, source_posting_id, sentences, company, fetch_day=1):
        text_fields = {
            "company_name": company,
            "description_raw": make_description(sentences),
        }
        return make_record(
            record_id,
            source_posting_id=source_posting_id,
            fetched_at=day(fetch_day),
            **text_fields
        )

    initial_rows = [
        make_posting(1, "a", "abcd", "橋社"),
        make_posting(2, "b", "cdef", "橋社"),
    ]
    initial_rows += [
        make_posting(3, "mover", "abcd", "去社"),
        make_posting(4, "bystander", "abcd", "静社"),
    ]
    data_dir = data_dir_with(raw_postings=initial_rows)
    raw_to_marts_run(spark, data_dir, warehouse.folder)
    new_rows = [
        make_posting(5, "bridge", "bcde", "橋社", 200),
        make_posting(6, "mover", "abcd", "来社", 200),
    ]
    for row in new_rows:
        add_file(data_dir, "raw_postings", [row])
        stream_canonical_upsert(spark, data_dir, warehouse.folder)
        refresh_positions(warehouse)
    publish_market(warehouse)
    expected = run_specification(
        "position_records",
        write_tables(tmp_path / "whole", raw_postings=initial_rows + new_rows),
    )
    assert_same_rows(warehouse.table("position_records").read(), expected)
    assert len(expected) == 3 and warehouse.positions.written_after(1).count() == 4


def test_marts_from_stored_tables_match_marts_from_raw_zone(
    spark, awkward_dir, warehouse
):
    refresh_log = values(
        refresh_stored_marts(spark, awkward_dir, warehouse.folder),
        "mart",
        "row_count",
        "was_rebuilt",
    )
    assert len(refresh_log) == 6
    for mart, row_count, was_rebuilt in refresh_log:
        expected = run_specification(mart, awkward_dir)
        assert_same_rows(warehouse.table(mart).read(), expected)
        assert (row_count, was_rebuilt) == (len(expected), True)
    assert not any(
        values(
            refresh_stored_marts(spark, awkward_dir, warehouse.folder), "was_rebuilt"
        )
    )


def test_mart_with_missing_postings_fails_reconciliation(spark):
    mart = spark.sql(
        "SELECT 'data' job_family_group, 'mid' tier, '東京都' location, 2 positions, 4 postings"
    )
    check_market_mart(mart, postings=spark.range(4), records=spark.range(2))
    with pytest.raises(DataTestFailure, match="totals differ"):
        check_market_mart(mart, postings=spark.range(5), records=spark.range(2))


def test_generated_raw_zone_loads_from_platform_folders(spark, tiny_dir, warehouse):
    postings = expand_roles_to_raw_zone(spark, tiny_dir, warehouse.folder)
    mart = load_platform_folders(spark, tiny_dir, warehouse.raw_zone, warehouse.folder)
    assert values(warehouse.postings.read(), "posting_id") == values(
        postings, "posting_id"
    )
    assert sum(values(mart, "postings")) == postings.count()


def test_incremental_load_reads_only_new_files_and_quarantines_each_row_once(
    spark, data_dir_with, warehouse
):
    data_dir = data_dir_with(
        raw_postings=[make_record(1), make_record(2, raw_title=None)]
    )
    raw_to_marts_run(spark, data_dir, warehouse.folder)
    # Corrupt the already loaded file so that any attempt to reread it fails.
    Path(data_dir, "raw_postings.parquet", "part-000.parquet").write_bytes(
        b"unreadable"
    )
    add_file(
        data_dir, "raw_postings", [make_record(3), make_record(4, company_name="")]
    )
    assert values(
        stream_canonical_upsert(spark, data_dir, warehouse.folder), "record_id"
    ) == [1, 3]
    assert values(warehouse.quarantine.read(), "record_id") == [2, 4]


@pytest.mark.parametrize(
    "job", [standardize_postings, raw_to_marts_run], ids=lambda job: job.__name__
)
def test_load_fails_if_any_file_is_missing_columns(spark, data_dir_with, job):
    data_dir = data_dir_with(raw_postings=[make_record(1)])
    incomplete = read_arrow(data_dir, "raw_postings").drop_columns(
        ["record_id", "salary_text", "loaded_at"]
    )
    pq.write_table(incomplete, Path(data_dir, "raw_postings.parquet", "second.parquet"))
    with pytest.raises(
        Exception,
        match=r"second.parquet lacks the column\(s\) record_id, salary_text, loaded_at",
    ):
        job(spark, data_dir)


def test_format_variants_from_feeds_and_raw_zone_resolve_to_one_position(
    spark, data_dir_with, warehouse
):
    def make_message(message_id, **payload):
        envelope = {
            "message_id": message_id,
            "source_platform": "alpha",
            "received_at": day(0),
        }
        return envelope | {"payload": json.dumps(payload)}

    body = make_description("abcde")
    numeric_pay_msg = make_message(
        1,
        id="20",
        company="テスト(株)",
        title="ﾃﾞｰﾀｴﾝｼﾞﾆｱ",
        body=body,
        **{"pay.text": 4000000}
    )
    text_pay_msg = make_message(
        2,
        id=9,
        company="テスト",
        headline="【急募】データエンジニア",
        body=body + "年収400万円。",
    )
    raw = [
        make_record(1, salary_text="年収400万円〜600万円", description_raw=body),
        make_record(9, raw_title="SRE"),
    ]
    data_dir = data_dir_with(
        raw_postings=raw,
        platform_feeds=[
            numeric_pay_msg,
            numeric_pay_msg,
            text_pay_msg,
            make_message(3, id="30"),
        ]
        * 2,
    )
    with stopped_at_commit("feed_quarantine", after=True):
        feeds_to_marts_run(spark, data_dir, warehouse.folder)
    for _ in range(2):
        mart = feeds_to_marts_run(spark, data_dir, warehouse.folder)
        assert values(
            mart, "positions", "postings", "feed_postings", "avg_salary_min"
        ) == [(1, 3, 2, 400)]
    assert values(warehouse.postings.read(), "salary_min") == [400] * 3
    quarantine = warehouse.keyed_table("feed_quarantine", "message_id")
    assert values(quarantine.read(), "reason") == ["missing_company,missing_title"]
    assert warehouse.table("market_mart_with_feeds").version().number == 1


def test_source_mart_reconciles_incremental_loads_with_schema_drift(
    spark, empty_dir, tmp_path, warehouse
):
    def write_raw_file(path, records, transform=lambda table: table):
        (tmp_path / "zone" / path).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            transform(frame(spark, "raw_postings", records).toArrow()),
            tmp_path / "zone" / path,
        )

    def with_integer_agency(table):
        return table.drop_columns("agency").append_column(
            "agency", pa.nulls(len(table), pa.int32())
        )

    write_raw_file(
        "alpha/a 1+.parquet",
        [make_record(1), make_record(1), make_record(2), make_record(3, raw_title="")],
        with_integer_agency,
    )
    zone_source_mart(spark, empty_dir, str(tmp_path / "zone"), warehouse.folder)
    write_raw_file(
        "alpha/b.parquet",
        [
            make_record(2),
            make_record(
                4,
                source_posting_id="1",
                description_raw=make_description("ab"),
                agency="x",
            ),
        ],
    )
    write_raw_file(
        "beta/a.parquet",
        [
            make_record(
                5,
                source_platform="beta",
                description_raw=make_description("ab"),
                salary_text="年収500万円",
            )
        ],
    )
    write_raw_file("unlisted/a.parquet", [make_record(6, source_platform="gamma")] * 2)
    mart = zone_source_mart(spark, empty_dir, str(tmp_path / "zone"), warehouse.folder)
    assert values(mart, *mart.columns) == [
        ("alpha", 6, 1, 2, 1, 2, 2, 1, 0),
        ("beta", 1, 0, 0, 0, 1, 1, 0, 1),
        ("unlisted", 2, 2, 0, 0, 0, 0, 0, 0),
    ]
    write_raw_file(
        "beta/b.parquet", [make_record(7)], lambda table: table.drop_columns("agency")
    )
    with pytest.raises(SchemaError, match="beta/b.parquet lacks the column.* agency"):
        zone_source_mart(spark, empty_dir, str(tmp_path / "zone"), warehouse.folder)


def test_new_title_rule_reclassifies_stored_postings_and_logs_them_once(
    spark, tmp_path, warehouse
):
    titles = ["SRE", "AIエンジニア"]
    records = [
        make_record(key, raw_title=title, description_raw=make_description("ab"))
        for key, title in enumerate(titles)
    ]
    old_rules = [
        rule for rule in RULES["title_rules"] if rule["job_title"] != "AIエンジニア"
    ]
    data_dir = write_tables(
        tmp_path / "earlier", raw_postings=records, title_rules=old_rules
    )
    raw_to_marts_run(spark, data_dir, warehouse.folder)
    new_rule = {"job_title": "AIエンジニア", "job_family_group": "platform"}
    new_rules_dir = write_tables(tmp_path / "now", title_rules=[*old_rules, new_rule])
    with stopped_at_commit("position_records"):
        apply_title_rules(spark, new_rules_dir, warehouse.folder)
    for _ in range(2):
        log = apply_title_rules(spark, new_rules_dir, warehouse.folder).filter(
            "old_job_title IS NULL"
        )
        assert values(log, "old_job_family_group", "job_family_group") == [
            ("unmapped", "platform")
        ]
    mart = warehouse.table("market_mart").read()
    assert values(mart, "job_family_group", "positions", "postings") == [
        ("platform", 1, 2)
    ]
