from pathlib import Path

import pytest

from jobweave.operators.expectations import DataTestFailure, expect_key
from jobweave.sources.schemas import SchemaError
from jobweave.sources.tables import MAX_PARTS
from tests.support.compare import values


def test_reading_unwritten_table_raises(spark, warehouse):
    table = warehouse.table("numbers")
    assert table.version() is None
    assert table.read_or_empty(spark.range(0).schema).count() == 0
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_preserves_previous_snapshot_and_files(spark, warehouse):
    table = warehouse.table("numbers")
    previous_df = table.replace(spark.range(3))
    previous_folders = table.folders()
    table.replace(spark.range(5, 7))
    assert (values(previous_df, "id"), values(table.read(), "id")) == (
        [0, 1, 2],
        [5, 6],
    )
    assert table.superseded_folders() == previous_folders
    assert Path(previous_folders[0]).is_dir()


def test_failed_write_or_check_commits_nothing(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2), note="first")
    with pytest.raises(Exception, match="broken row"):
        table.add(
            spark.range(50).selectExpr(
                "if(id = 49, raise_error('broken row'), id) AS id"
            )
        )
    with pytest.raises(DataTestFailure, match="id is repeated or null"):
        table.replace(
            spark.range(4).selectExpr("id % 2 AS id"),
            check=lambda df: expect_key(df, ["id"]),
        )
    assert (values(table.read(), "id"), table.note()) == ([0, 1], "first")


def test_add_rejects_mismatched_schema(spark, warehouse):
    table = warehouse.table("numbers")
    table.add(spark.range(2))
    with pytest.raises(SchemaError):
        table.add(spark.range(2).selectExpr("string(id) AS id"))


def test_refresh_rebuilds_only_when_source_changes(spark, warehouse):
    table = warehouse.table("numbers")
    assert table.refresh("monday", lambda: spark.range(1)).count() == 1
    assert table.refresh("monday", lambda: spark.range(2)).count() == 1
    assert table.refresh("tuesday", lambda: spark.range(3)).count() == 3


def test_add_upserts_by_key_across_compactions(spark, warehouse):
    table = warehouse.keyed_table("numbers", "id")
    expected = {}
    for batch_id, ids in enumerate(
        [
            range(200),
            *(range(start, start + 3) for start in range(190, 192 + MAX_PARTS)),
        ]
    ):
        table.add(
            spark.range(ids.start, ids.stop, numPartitions=1).selectExpr(
                "id", f"{batch_id} AS batch"
            )
        )
        expected |= dict.fromkeys(ids, batch_id)
    assert values(table.read(), "id", "batch") == sorted(expected.items())
    assert len(table.folders()) < MAX_PARTS
    assert Path(table.folders()[0]).name.startswith(
        "00000001-"
    ), "the large first part is not rewritten"
