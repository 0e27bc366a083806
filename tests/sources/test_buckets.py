import os
from pathlib import Path

import pytest

from jobweave.plans.load.merge import merge_postings, with_merge_outcome
from jobweave.sources.buckets import BucketedTable
from jobweave.sources.tables import MAX_PARTS
from tests.support.compare import values


def postings(spark, start, end, record_id):
    ts_expr = f"timestamp_seconds({record_id})"
    return spark.range(start, end).selectExpr(
        "string(id) AS posting_id",
        f"{ts_expr} AS fetched_at",
        f"{ts_expr} AS loaded_at",
        f"{record_id}L AS record_id",
    )


def count_exchanges(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count("Exchange")


def test_read_join_and_merge_do_not_shuffle_stored_rows(
    spark, warehouse, many_tasks, capsys
):
    merge_postings(warehouse.postings, postings(spark, 0, 60, 1))
    assert merge_postings(warehouse.postings, postings(spark, 50, 70, 3)) == {
        "inserted": 10,
        "updated": 10,
        "stale": 0,
    }
    warehouse.positions.replace(
        spark.range(70).selectExpr("string(id) AS posting_id", "id AS position_id")
    )
    joined_df = warehouse.postings.read().join(warehouse.positions.read(), "posting_id")
    assert count_exchanges(joined_df, capsys) == 0
    assert values(joined_df, "position_id", "record_id") == [
        (i, 1 if i < 50 else 3) for i in range(70)
    ]

    batch_df = postings(spark, 49, 71, 2)
    outcomes_df = with_merge_outcome(
        batch_df, batch_df.select("posting_id"), warehouse.postings
    )
    assert count_exchanges(outcomes_df, capsys) == 2, "the batch and its ids"
    assert values(outcomes_df, "outcome") == ["inserted", *["stale"] * 20, "updated"]


def test_no_op_merge_still_reports_counts(spark, warehouse):
    merge_postings(warehouse.postings, postings(spark, 0, 9, 2))
    assert merge_postings(warehouse.postings, postings(spark, 0, 5, 1)) == {
        "inserted": 0,
        "updated": 0,
        "stale": 5,
    }


def test_bucket_count_is_preserved_across_config_change_and_compaction(
    spark, warehouse
):
    warehouse.postings.add(postings(spark, 0, 200, 0))
    num_buckets = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for record_id in range(1, MAX_PARTS + 2):
            warehouse.postings.add(postings(spark, record_id, record_id + 2, record_id))
        stored = dict(values(warehouse.postings.read(), "posting_id", "record_id"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", num_buckets)
    assert stored == {
        str(i): min(i, MAX_PARTS + 1) * (i <= MAX_PARTS + 2) for i in range(200)
    }
    file_counts = [
        len(list(Path(folder).glob("*.parquet")))
        for folder in warehouse.postings.folders()
    ]
    assert len(file_counts) < MAX_PARTS and max(file_counts) == int(num_buckets)


def test_supports_arbitrary_paths_and_leaves_catalog_unchanged(spark, tmp_path):
    tables_before = spark.catalog.listTables()
    table = BucketedTable(
        spark, os.path.relpath(tmp_path / "today's 求人"), ["posting_id"]
    )
    table.add(postings(spark, 0, 3, 1))
    table.add(postings(spark, 2, 4, 2))
    assert values(table.read(), "record_id") == [1, 1, 2, 2]
    assert spark.read.parquet(*table.folders()).count() == 5
    assert spark.catalog.listTables() == tables_before


def test_rejects_unbucketed_table(spark, warehouse):
    warehouse.keyed_table("canonical_postings", "posting_id").add(
        postings(spark, 0, 3, 1)
    )
    with pytest.raises(ValueError, match="without buckets"):
        warehouse.postings.read()
