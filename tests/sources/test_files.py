"""Tests for input tables, CSV files, platform folders and scratch storage."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobweave.sources.inputs import Inputs
from jobweave.sources.platform_folders import read_platform_folders
from jobweave.sources.rules import MAX_RULE_ROWS, Rules
from jobweave.sources.schemas import LONG, TEXT, SchemaError, schema
from jobweave.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from jobweave.sources.sheets import read_sheets, write_sheets
from tests.support.awkward import CSV_EDGE_CASES
from tests.support.compare import values
from tests.support.tables import add_file, read_arrow, make_record

SHEET_SCHEMA = schema(id=TEXT, note=TEXT)
ZONE_SCHEMA = schema(source_platform=TEXT, salary=LONG, agency=TEXT)


def write_platform(zone_dir, platform, **columns):
    (zone_dir / platform).mkdir()
    pq.write_table(pa.table(columns), zone_dir / platform / "adverts.parquet")


def test_schema_error_reports_missing_raw_column(spark, awkward_dir, tmp_path):
    pq.write_table(
        read_arrow(awkward_dir, "raw_postings").drop_columns("agency"),
        tmp_path / "raw_postings.parquet",
    )
    for read in (Inputs.table, Inputs.stream):
        with pytest.raises(SchemaError, match="lacks the column.* agency"):
            read(Inputs(spark, str(tmp_path)), "raw_postings")


def test_fingerprint_changes_when_file_is_added(spark, data_dir_with):
    inputs = Inputs(spark, data_dir_with(raw_postings=[make_record(1)]))
    initial_fingerprint = inputs.fingerprint("raw_postings")
    assert inputs.fingerprint("raw_postings") == initial_fingerprint
    add_file(inputs.folder, "raw_postings", [make_record(2)])
    assert inputs.fingerprint("raw_postings") != initial_fingerprint


def test_rejects_oversized_rule_table(spark, data_dir_with):
    aliases = [
        {"spelling": str(i), "skill": "Counting"} for i in range(MAX_RULE_ROWS + 1)
    ]
    with pytest.raises(ValueError, match="too many"):
        assert Rules(spark, data_dir_with(skill_aliases=aliases)).skills


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("last_note", "is_split"), [("one line", True), ("two\nlines", False)]
)
def test_large_csv_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, line_end, last_note, is_split
):
    rows = [
        *((f"{i:04d}", ' 年収, "応相談" ') for i in range(999)),
        ("0999", last_note),
    ]
    with open(
        tmp_path / "sheet.csv", "w", encoding="utf-8-sig", newline=""
    ) as csv_file:
        csv.writer(csv_file, lineterminator=line_end).writerows(
            [SHEET_SCHEMA.names, *rows]
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    actual_df = read_sheets(session, str(tmp_path / "sheet.csv"), SHEET_SCHEMA)
    assert (actual_df.rdd.getNumPartitions() > 1) == is_split
    assert values(actual_df, "id", "note") == rows


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    rows = sorted(
        (row_id, note)
        for row_id in [*CSV_EDGE_CASES, "007"]
        for note in [*CSV_EDGE_CASES, "日本語"]
    )
    write_sheets(spark.createDataFrame(rows, SHEET_SCHEMA), str(tmp_path / "sheets"))
    assert (
        values(read_sheets(spark, str(tmp_path / "sheets"), SHEET_SCHEMA), "id", "note")
        == rows
    )
    assert all(
        file.read_bytes().startswith(b"\xef\xbb\xbfid,note\n")
        for file in tmp_path.glob("sheets/*.csv")
    )


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_spreadsheet_export(spark, tmp_path, encoding, line_end):
    (tmp_path / "sheet.csv").write_bytes(
        line_end.join(["id,note", '007,"a,""b""\nc\r\nd"', "null,"]).encode(encoding)
    )
    actual_df = read_sheets(spark, str(tmp_path / "sheet.csv"), SHEET_SCHEMA)
    assert values(actual_df, "id", "note") == [("007", 'a,"b"\nc\r\nd'), ("null", None)]


@pytest.mark.parametrize("text", ["note,id\n1,2\n", "id,note\n1,2,3\n"])
def test_rejects_csv_with_mismatched_schema(spark, tmp_path, text):
    (tmp_path / "sheet.csv").write_text(text)
    with pytest.raises(Exception, match="sheet.csv"):
        read_sheets(spark, str(tmp_path / "sheet.csv"), SHEET_SCHEMA).collect()


def test_reads_folders_with_schema_drift_as_one_table(spark, tmp_path):
    write_platform(
        tmp_path, "alpha", salary=[350.0, float("nan"), None], agency=pa.nulls(3)
    )
    write_platform(
        tmp_path,
        "source_platform=beta",
        salary=[2**60 + 1],
        agency=["経由"],
        extra=[True],
    )
    write_platform(tmp_path, "folder=unlisted", source_platform=["ALPHA"], salary=["7"])
    (tmp_path / "quiet").mkdir()
    assert values(
        read_platform_folders(spark, str(tmp_path), ZONE_SCHEMA), *ZONE_SCHEMA.names
    ) == [
        ("ALPHA", 7, None),
        ("alpha", None, None),
        ("alpha", None, None),
        ("alpha", 350, None),
        ("beta", 2**60 + 1, "経由"),
    ]


def test_lossy_cast_fails_job(spark, tmp_path):
    write_platform(tmp_path, "alpha", salary=[350.5])
    with pytest.raises(Exception, match="salary does not fit bigint: 350.5"):
        read_platform_folders(spark, str(tmp_path), ZONE_SCHEMA).collect()


def test_scratch_scope_cleans_up_only_its_own_intermediate_results(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        materialize(spark.range(5))
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_spark)
