"""Tests for the field derivation rules. Inputs are synthetic, and many are deliberately malformed."""

import pytest

from jobweave.plans.standardize.fields import derive_fields, get_source_columns
from tests.support.compare import values
from tests.support.tables import frame, make_record

# Maps (raw column, *derived fields) to {raw value: expected field values}.
EXAMPLES = {
    ("company_name", "company_key"): {
        "株式会社 ＡＣＭＥ・Lab": ("acmelab",),
        "Acme Lab㈱": ("acmelab",),
        "株式会社": ("株式会社",),
        "株式(株)会社": ("株式会社",),
        "　": (None,),
    },
    ("raw_title", "title_core", "tags"): {
        "【急募】ＳＲＥ（基盤）◆在宅◆副業(可)": ("SRE", "急募|在宅|副業(可)|基盤"),
        "a(b(c)d)e": ("a(b d)e", "c"),
        "【未完 SRE": ("【未完 SRE", None),
        "【a】【 】【a】": (None, "a|a"),
    },
    ("raw_title", "job_title", "job_family_group", "matched_in"): {
        "データ基盤エンジニア": ("データ基盤エンジニア", "data", "core"),
        "【データエンジニア】sre": ("SRE", "platform", "core"),
        "【データエンジニア】急募": ("データエンジニア", "data", "whole"),
        "QAエンジニア兼AIエンジニア": ("AIエンジニア", "data", "core"),
        None: (None, "unmapped", None),
    },
    ("salary_text", "salary_source", "salary_min", "salary_max", "salary_type"): {
        "年収４００万～1,200万円（年俸制）": ("annual", 400, 1200, "年俸制"),
        "月給30万〜40万円+賞与年2回（予定年収420万〜560万円）": (
            "annual",
            420,
            560,
            "月給+賞与制",
        ),
        "月給285,000円": ("monthly", 342, None, "月給制"),
        "年収400.5万〜401.5万": ("annual", 400, 402, None),
        "4015000": ("yen", 402, None, None),
        "年収900万〜600万円": ("annual", None, None, None),
        "応相談": ("none", None, None, None),
    },
    ("description_raw", "description_label", "description", "salary_min"): {
        "仕事内容 ： 待遇：年収 500万円": ("仕事内容", "待遇:年収 500万円", 500),
        "勤務地：東京": (None, "勤務地:東京", None),
        "職務内容：": ("職務内容", None, None),
        "職務内容": (None, "職務内容", None),
    },
    ("posted_at", "date_status", "age_days"): {
        "2025-12-31": ("parsed", 1),
        "２０２６年１月５日": ("parsed", -4),
        "2026/2/29": ("invalid", None),
        "3日前": ("invalid", None),
        " ": ("missing", None),
    },
    ("requirements_raw", "required_years", "tier", "is_tier_blended"): {
        "必須要件：5年以上／3年以上": (5, "senior", True),
        "2〜5年程度": (2, "junior", False),
        "3年以上、4年目安": (3, "mid", False),
        "0年以上、3年以上": (0, "unknown", False),
        "リード経験、1.5年以上、2024年以上": (None, "unknown", False),
    },
    ("location_raw", "location", "places_named", "is_full_remote"): {
        "勤務地：東京都": ("東京都", 1, False),
        "京都／Tokyo／東京／FULL REMOTE": ("京都府", 3, True),
        None: (None, 0, False),
    },
    ("agency", "channel", "agency_name"): {
        None: ("direct", None),
        "（Direct）": ("direct", None),
        "（自社）": ("company", None),
        "エージェント経由": ("agency", None),
        " Beta Agent ": ("agency", "Beta Agent"),
    },
}


@pytest.mark.parametrize("columns", EXAMPLES, ids=lambda columns: columns[1])
def test_derives_expected_field_values(spark, rules, columns):
    source_column, *fields = columns
    records = [
        make_record(index, **{source_column: raw_value})
        for index, raw_value in enumerate(EXAMPLES[columns])
    ]
    derived_df = derive_fields(
        frame(spark, "raw_postings", records), rules, ["record_id", *fields]
    )
    assert [row[1:] for row in values(derived_df, "record_id", *fields)] == list(
        EXAMPLES[columns].values()
    )


def test_resolves_fields_to_source_columns():
    assert get_source_columns(["job_title", "tier", "record_id"]) == [
        "raw_title",
        "record_id",
        "requirements_raw",
    ]
