"""Check jobs against hand-computed results for synthetic adverts covering ties, nulls and boundary values."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from hashlib import sha256

import pytest

from jobweave.cli import jobs
from tests.support.compare import values
from tests.support.tables import day, make_description, make_record, write_tables

FIRST = make_description("あいうえ")
SECOND = make_description("かきくけ")
THIRD = make_description("さしすせ")
MID_TIER_REQUIREMENT = "経験3年以上"

# Records 1-3 share a position; 4, 5 and 6 are separate positions. Record 7 is a late-arriving older version of 6.
RECORDS = [
    make_record(
        1,
        description_raw=FIRST,
        requirements_raw=f"{MID_TIER_REQUIREMENT}、Python",
        salary_text="年収500万円〜700万円",
        location_raw="東京",
    ),
    make_record(
        2,
        description_raw=FIRST,
        preferred_raw="ｐｙｔｈｏｎ",
        salary_text="年収1000万円",
        location_raw="京都",
        fetched_at=day(2),
        loaded_at=day(3),
        posted_at="2025-12-30",
    ),
    make_record(
        3,
        description_raw=FIRST,
        salary_text="月給30万円",
        source_platform="beta",
        fetched_at=day(1),
    ),
    make_record(
        4,
        description_raw=FIRST,
        requirements_raw=MID_TIER_REQUIREMENT,
        salary_text="年収500万円〜700万円",
        company_name="別社",
    ),
    make_record(
        5,
        description_raw=SECOND + "パイソン。",
        requirements_raw=f"{MID_TIER_REQUIREMENT}、SQL",
        salary_text="年収900万円",
    ),
    make_record(
        6,
        description_raw=THIRD,
        requirements_raw=MID_TIER_REQUIREMENT,
        salary_text="年収500万円",
        raw_title="SRE",
        fetched_at=day(2),
    ),
    make_record(
        7,
        source_posting_id="6",
        fetched_at=day(1),
        loaded_at=day(2) + timedelta(seconds=1),
    ),
]
LABELS = [
    {
        "role_id": role,
        "source_platform": platform,
        "source_posting_id": source_id,
        "is_negative_control": is_control,
    }
    for role, platform, source_id, is_control in [
        (1, "alpha", "1", False),
        (1, "alpha", "2", False),
        (2, "beta", "3", True),
        (3, "alpha", "4", True),
        (1, "alpha", "5", False),
    ]
]
LISTINGS = [
    {
        "listing_id": 1,
        "platform": "alpha",
        "posting_id": "77",
        "salary_type": "年俸制（固定残業４５ｈ）",
    },
    {
        "listing_id": 2,
        "platform": "alpha",
        "posting_id": "77",
        "salary_type": "月給+賞与(2.5ヶ月)",
    },
    {
        "listing_id": 3,
        "agency": "Alpha",
        "posting_id": "5 / 77_20260105",
        "salary_type": "月給 みなし残業1000時間 3か月",
    },
    {
        "listing_id": 4,
        "agency": "unheard of",
        "posting_id": "6/al-7720260228",
        "salary_type": " ",
    },
    {"listing_id": 5, "agency": "Alpha", "posting_id": "7/77_20260230"},
]
MANIFEST = [
    {"source_platform": "alpha", "tier": "null", "salary_type": ""},
    {"source_platform": "beta", "tier": "mid"},
]


def posting(platform, source_id):
    return sha256(f"{platform}{source_id}".encode()).hexdigest()


# Maps each job name to the columns to compare, followed by all expected rows for those columns.
EXPECTED = {
    "position_records": (
        "postings platform_count tier location salary_min salary_max salary_posting_id first_posted_date",
        (3, 2, "mid", "京都府", 500, 700, posting("alpha", 1), date(2025, 12, 30)),
        (1, 1, "mid", None, 500, 700, posting("alpha", 4), None),
        (1, 1, "mid", None, 900, None, posting("alpha", 5), None),
        (1, 1, "mid", None, 500, None, posting("alpha", 6), None),
    ),
    "source_conflicts": (
        "field stating_postings distinct_values value_list",
        ("location", 2, 2, "京都府|東京都"),
        ("salary_min", 2, 2, "500|1000"),
    ),
    "match_quality": (
        "method labelled_postings true_pairs predicted_pairs correct_pairs f1",
        ("resolved", 5, 3, 3, 1, 1 / 3),
        ("company_title", 5, 3, 6, 3, 2 / 3),
        ("title_salary", 5, 3, 1, 0, 0.0),
    ),
    "negative_control_audit": (
        "posting_id lookalikes wrongly_merged passed",
        (posting("beta", 3), 0, 2, False),
        (posting("alpha", 4), 1, 0, True),
    ),
    "crossref_links": (
        "listing_id origin_id copied_on origin_platform origin_listing_id",
        (3, "77", date(2026, 1, 5), "alpha", 1),
        (4, "77", date(2026, 2, 28), None, None),
    ),
    "listing_pay_types": (
        "listing_id salary_type overtime_hours bonus_months",
        (1, "年俸制", 45, None),
        (2, "月給+賞与制", None, 2.5),
        (3, "月給制", None, None),
        (4, None, None, None),
        (5, None, None, None),
    ),
    "late_arrival_report": (
        "source_platform load_month records late_records max_delay_seconds outdated_records",
        ("alpha", date(2026, 1, 1), 6, 1, 86_401, 1),
        ("beta", date(2026, 1, 1), 1, 0, 0, 0),
    ),
    "salary_by_segment": (
        "job_family_group positions p25_salary median_salary p75_salary max_salary rank_in_tier",
        ("data", 3, 500.0, 500.0, 700.0, 900, 1),
        ("platform", 1, 500.0, 500.0, 500.0, 500, 1),
    ),
    "open_positions_daily": (
        "job_family_group market_day open_positions opened closed",
        ("data", date(2026, 1, 1), 3, 3, 2),
        ("data", date(2026, 1, 2), 1, 0, 0),
        ("data", date(2026, 1, 3), 1, 0, 1),
        ("platform", date(2026, 1, 1), 0, 0, 0),
        ("platform", date(2026, 1, 2), 1, 1, 0),
        ("platform", date(2026, 1, 3), 1, 0, 1),
    ),
    "skill_demand": (
        "skill exact_postings postings positions position_share demand_rank",
        ("Python", 1, 3, 2, 0.5, 1),
        ("SQL", 1, 1, 1, 0.25, 2),
        *((skill, 0, 0, 0, 0.0, 3) for skill in ("C", "C++", "Java", "JavaScript")),
        *((skill, 0, 0, 0, 0.0, 3) for skill in ("SQL Server", "Server", "Snowflake")),
    ),
    "position_skill_levels": (
        "skill required_postings preferred_postings described_postings silent_postings level is_disputed",
        ("Python", 1, 1, 0, 1, "required", True),
        ("Python", 0, 0, 1, 0, "described", False),
        ("SQL", 1, 0, 0, 0, "required", False),
    ),
    "batch_realism_check": (
        "attribute value batch_rows sheet_rows is_uncovered distance",
        ("source_platform", "alpha", 1, 2, False, 0.6),
        ("source_platform", "beta", 1, 0, False, 0.6),
        ("source_platform", "none", 0, 3, True, 0.6),
        ("job_family_group", "none", 2, 0, False, 1.0),
        ("job_family_group", "unmapped", 0, 5, True, 1.0),
        ("tier", "mid", 1, 0, False, 0.5),
        ("tier", "unknown", 1, 5, False, 0.5),
        ("salary_type", "none", 2, 2, False, 0.6),
        *(
            ("salary_type", pay_type, 0, 1, True, 0.6)
            for pay_type in ("年俸制", "月給+賞与制", "月給制")
        ),
        ("tier_blended", "none", 2, 0, False, 1.0),
        ("tier_blended", "false", 0, 5, True, 1.0),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tables = {
        "posting_labels": LABELS,
        "collected_listings": LISTINGS,
        "advert_manifest": MANIFEST,
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"), raw_postings=RECORDS + RECORDS[-1:], **tables
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), jobs()[name])
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_rows(results, name):
    columns, *expected = EXPECTED[name]
    actual = values(results[name].result(), *columns.split())
    assert actual == [pytest.approx(row) for row in sorted(expected, key=nulls_first)]


def nulls_first(row):
    return [(value is not None, value) for value in row]
