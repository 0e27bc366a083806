from pathlib import Path

import pytest

from jobweave import cli
from jobweave.plans.synthetic.manifest import manifest_csv_round_trip
from tests.support.compare import values
from tests.support.tables import day, make_record


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_and_readme_list_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in cli.jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_passes_options_to_job_and_saves_result(
    spark, data_dir_with, warehouse, tmp_path
):
    data_dir = data_dir_with(
        raw_postings=[
            make_record(1, loaded_at=day(0.9)),
            make_record(2, loaded_at=day(1)),
        ]
    )
    options = [
        "--output-dir",
        warehouse.folder,
        "--batch-start",
        "2026-01-02",
        "--save",
        str(tmp_path / "result"),
    ]
    assert cli.main(["upsert_canonical_postings", data_dir, *options]) == 0
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert values(saved_df, "record_id", "action") == [
        (1, "untouched"),
        (2, "inserted"),
    ]


@pytest.mark.parametrize(
    ("tables", "status", "verdict"),
    [("sample_dir", 0, "PASSED"), ("awkward_dir", 1, "FAILED")],
)
def test_audit_sets_exit_code_and_prints_result(
    spark, request, capsys, warehouse, tables, status, verdict
):
    data_dir = request.getfixturevalue(tables)
    manifest_csv_round_trip(spark, data_dir, warehouse.folder)
    (csv_dir,) = warehouse.sheets("advert_manifest").folders()
    assert cli.main(["audit_manifest_sheets", data_dir, csv_dir]) == status
    assert verdict in capsys.readouterr().out
