"""Tests for listing import and resolution, using synthetic sheets with deliberately corrupted IDs."""

import csv

import pytest

from jobweave.plans.listings.positions import resolve_listing_positions
from jobweave.plans.listings.standardize import import_listing_sheets
from jobweave.sources.schemas import COLLECTED_LISTINGS, SchemaError
from tests.support import awkward
from tests.support.compare import assert_same_rows, run_specification, values

LISTINGS = awkward.TABLES["collected_listings"]


def export_listings(path, columns, listings):
    with path.open("w", encoding="utf-8-sig", newline="") as csv_file:
        writer = csv.DictWriter(csv_file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(listings)
    return str(path)


def test_sheet_import_preserves_every_row(spark, awkward_dir, tmp_path):
    csv_path = export_listings(
        tmp_path / "sheet.csv", COLLECTED_LISTINGS.names, LISTINGS
    )
    assert_same_rows(
        import_listing_sheets(spark, awkward_dir, csv_path),
        run_specification("standardized_listings", awkward_dir),
    )


def test_sheet_import_generates_missing_ids_and_ignores_extra_columns(
    spark, awkward_dir, tmp_path
):
    columns = ["case_type", *reversed(COLLECTED_LISTINGS.names[1:])]
    export_listings(tmp_path / "a.csv", columns, LISTINGS[:40])
    export_listings(tmp_path / "b.csv", columns, LISTINGS[40:])
    imported = import_listing_sheets(spark, awkward_dir, str(tmp_path))
    assert_same_rows(imported, run_specification("standardized_listings", awkward_dir))


def test_schema_error_names_missing_column(spark, awkward_dir, tmp_path):
    with pytest.raises(SchemaError, match="notes"):
        import_listing_sheets(
            spark,
            awkward_dir,
            export_listings(tmp_path / "sheet.csv", COLLECTED_LISTINGS.names[:-1], []),
        )


def test_corrupted_ids_are_recovered_from_url(spark, awkward_dir, tmp_path):
    cases = [
        ("1.23E+17", "/no-123456789012345678/"),
        ("45", "/view?j=00045#top"),
        ("7 / 8_20260105", "/other"),
    ]
    listings = [
        {
            "listing_id": i,
            "platform": "Beta (転載)",
            "posting_id": raw_id,
            "url": f"https://jobs.example{path}",
        }
        for i, (raw_id, path) in enumerate(cases)
    ]
    csv_path = export_listings(
        tmp_path / "sheet.csv", COLLECTED_LISTINGS.names, listings
    )
    imported = import_listing_sheets(spark, awkward_dir, csv_path)
    assert values(imported, "listing_id", "source_posting_id") == [
        (0, "123456789012345678"),
        (1, "00045"),
        (2, "7"),
    ]


def test_resolution_merges_duplicates_and_identical_offers_but_not_near_matches(
    spark, data_dir_with
):
    offer = {"company": "株式会社テスト", "title": "SRE", "salary_min_man_yen": "600"}
    junior, senior = (
        {"required_experience_summary": f"経験{years}年以上"} for years in (1, 5)
    )
    listings = [
        offer | senior | {"platform": "alpha", "posting_id": "77", "case_id": "1"},
        {
            "platform": "beta",
            "agency": "Alpha",
            "posting_id": "5 / 77_20260105",
            "case_id": "1",
        },
        {
            "platform": "quiet",
            "agency": "アルファ",
            "posting_id": "6/al-7720260106",
            "case_id": "2",
        },
        offer | senior | {"company": "テスト(株)", "title": "【急募】sre"},
        {"platform": "Beta", "posting_id": "5"},
        offer | senior | {"company": "別社", "case_id": "1"},
        offer | junior,
        *(
            offer | tier | {"salary_max_man_yen": "900"}
            for tier in (junior, senior, {})
        ),
        {},
        {},
    ]
    data_dir = data_dir_with(
        collected_listings=[
            listing | {"listing_id": i} for i, listing in enumerate(listings)
        ]
    )
    result = resolve_listing_positions(spark, data_dir).toArrow()
    assert [
        position for _, position in values(result, "listing_id", "position_id")
    ] == [0] * 5 + [5, 6, 7, 7, 7, 10, 11]
    assert values(result, "listing_id", "listings", "platform_count", "case_count")[
        0
    ] == (0, 5, 3, 2)
