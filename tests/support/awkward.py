"""Synthetic test rows covering the edge cases of every rule. Much of the text is deliberately malformed."""

import json
from itertools import cycle

from tests.support.tables import day, make_description, make_record

BLANKS = [None, "", " \t\r\n　"]
CSV_EDGE_CASES = [
    'a,"b"',
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nends",
    " padded ",
    "#hash",
    "a\\b",
    '"',
    "null",
]

_ORIGIN_MARKERS = ["9 / 123_20260105", "9/ab-0012320260105", "9/123_20260230"]
_LABELLED_IDS = [*range(0, 78, 3), 300, 302, 304, 999]
_TEXT_VALUES_BY_COLUMN = {
    "source_platform": ["alpha", "beta", "beta"],
    "company_name": [
        "㈱ＡＣＭＥ",
        "acme 株式会社",
        "株式会社",
        "ｶﾞﾝﾏ・ラボ(有)",
        "キンシ(株)",
        "株式会社キンシ",
        "ÄCME",
        "𠮷田商事",
    ],
    "raw_title": [
        "【データエンジニア】急募",
        "【a【b】SRE】◆週休3日◆ ◆(在宅)",
        "ｓｒｅ（a(b)c）（）",
        "【未完 データ基盤エンジニア",
        "◆",
        "QAエンジニア兼AIエンジニア",
        "データエンジニア🙂",
        "データエンジア",
        "x",
    ],
    "location_raw": [
        *BLANKS,
        "勤務地 ： 東京都",
        "勤務地・エリア:京都、ＴＯＫＹＯ",
        "場所：Full Remote/東京",
        "勤務地：",
        "海外",
    ],
    "salary_text": [
        *BLANKS,
        "年収４００万～６００万円（年俸制）",
        "年収 1,200万 〜 900万円",
        "月給285,000円〜30.5万円+賞与",
        "月給30万+賞与（予定年収400.5万〜401.5万円）",
        "4005000",
        "年収1234567890万円",
        "年収0円",
        "応相談",
    ],
    "employment_type": [*BLANKS, "正社員", " 契約社員"],
    "agency": [
        *BLANKS,
        "（DIRECT）",
        "（自社）",
        "エージェント経由",
        "(エージェント)",
        "Beta Agent",
    ],
    "posted_at": [
        *BLANKS,
        "2026-2-30",
        "2024/2/29",
        "２０２６年１月５日",
        "1899-12-31",
        "2026-1/5",
        "3日前",
        "9999-12-31",
    ],
    "description_raw": [
        *BLANKS,
        "職務内容：",
        "。。",
        "仕事内容：Ｐｙｔｈｏｎと SQL Server:\nC++。想定年収 700万円です",
        "概要：JavaScript、MySQL、パイソン、snowflake。",
        make_description(range(3000)) + "年収800万〜900万円。Java",
    ],
    "requirements_raw": [
        *BLANKS,
        "必須要件：2~5年以上",
        "応募資格:5年程度／3年目安",
        "0年以上、3年以上",
        "2024年以上、1.5年以上",
    ],
    "preferred_raw": [
        *BLANKS,
        "歓迎要件：A 、 a、、A",
        "求める経験・スキル：Python、🙂、ｱ",
        "尚可条件：、",
    ],
}


def _make_mixed_text_records():
    columns = {name: cycle(texts) for name, texts in _TEXT_VALUES_BY_COLUMN.items()}
    return [
        make_record(
            index,
            fetched_at=day(index * 2.7),
            **{name: next(texts) for name, texts in columns.items()},
        )
        for index in range(90)
    ]


def _make_invalid_records():
    invalid_overrides = [
        {column: blank}
        for column in ("source_posting_id", "company_name", "raw_title")
        for blank in BLANKS
    ]
    invalid_overrides += [
        {"source_platform": "ALPHA"},
        {"source_platform": "unlisted", "company_name": None, "raw_title": ""},
    ]
    return [
        make_record(100 + index, **overrides)
        for index, overrides in enumerate(invalid_overrides)
    ]


def _make_advert_revisions():
    """Build revisions of one advert: tied and out-of-order fetch times spanning July 1, the last with a null title."""
    revisions = [
        (1, 1, 500),
        (15, 200, 600),
        (15, 15, 650),
        (29.00001, 29, 500),
        (190, 190, 700),
        (185, 230, 500),
    ]
    advert = {"source_posting_id": "007", "company_name": "編集社"}
    return [
        make_record(
            200 + index,
            fetched_at=day(fetched_day),
            loaded_at=day(loaded_day),
            salary_text=f"年収{salary}万円",
            **advert,
        )
        for index, (fetched_day, loaded_day, salary) in enumerate(revisions)
    ] + [make_record(210, fetched_at=day(240), raw_title=None, **advert)]


def _make_chained_reposts():
    """Build reposts with gradually changing descriptions, where only a posting with no tier links two tiers."""
    variants = [
        ("abcd", 1),
        ("bcde", 1),
        ("cdef", None),
        ("defg", 5),
        ("defg", 5),
        ("abcd", 3),
        ("wxyz", 1),
    ]
    return [
        make_record(
            300 + index,
            source_platform=("alpha", "beta")[index % 2],
            agency=(None, "エージェント経由")[index % 2],
            description_raw=make_description(sentences),
            requirements_raw=years and f"経験{years}年以上",
            salary_text=f"年収{900 + index // 2 * 100}万〜{1300 + index // 3}万円",
            preferred_raw="、".join(sentences[: index % 3]),
            fetched_at=day(175 + index * 2),
        )
        for index, (sentences, years) in enumerate(variants)
    ]


def _make_feed_messages():
    advert = {
        "id": 12345678901234567890,
        "company": "Acme",
        "title": None,
        "headline": "SRE",
        "pay.text": 4000000,
    }
    payloads = [
        json.dumps(advert),
        json.dumps(
            advert | {"id": "007", "title": 'デー"タ\n', "pay": {"text": "x"}, "": [1]},
            ensure_ascii=False,
        ),
        json.dumps(
            {"求人番号": "1", "title": "ベータ社", "職種": "QAエンジニア", "ID": "2"}
        ),
        json.dumps(advert)[:-1],
        json.dumps(advert) + "{}",
        json.dumps([advert]),
        " {} ",
        "null",
        "12",
        "{'id': 1}",
        *BLANKS,
    ]
    platform_payloads = [
        (platform, payload)
        for platform in ("alpha", "beta", "Alpha")
        for payload in payloads
    ]
    return [
        {
            "message_id": index,
            "source_platform": platform,
            "received_at": day(index),
            "payload": payload,
        }
        for index, (platform, payload) in enumerate(platform_payloads)
    ]


def _make_round_robin_rows(num_rows, key, **values_by_column):
    """Build rows by cycling through each column's values. Lists of different lengths produce varied combinations."""
    return [
        key(index)
        | {
            name: values[index % len(values)]
            for name, values in values_by_column.items()
        }
        for index in range(num_rows)
    ]


_RAW_POSTINGS = [
    *_make_mixed_text_records(),
    *_make_invalid_records(),
    *_make_advert_revisions(),
    *_make_chained_reposts(),
]
_FEEDS = _make_feed_messages()
_MANIFEST = _make_round_robin_rows(
    40,
    lambda index: {"posting_id": f"{index:064x}", "role_id": f"neg-{index}"},
    source_platform=["alpha", "beta", "other"],
    job_family_group=["data", "platform", None, "", "data"],
    title=["データエンジニア", "SRE", *CSV_EDGE_CASES],
    tier=["null", "unknown", None, "mid"],
    company=[*BLANKS, *CSV_EDGE_CASES],
    location=["東京都", None],
    salary_min=["350.0", "350", "350.5", " 350", "n/a", "1234567890", "", "350\n"],
    salary_max=["007", None],
    salary_type=["年俸制", "", None],
    is_negative_control=["True", "False", "true", None],
    tier_blended=["True", "TRUE", " True"],
    coverage_gap_applied=["False", ""],
)

TABLES = {
    "raw_postings": _RAW_POSTINGS + _RAW_POSTINGS[::5],
    "platform_feeds": _FEEDS + _FEEDS[::2],
    "advert_manifest": _MANIFEST + _MANIFEST[:2],
    "collected_listings": _make_round_robin_rows(
        150,
        lambda index: {"listing_id": index},
        case_id=["1", "8_9", None, "", "_", *map(str, range(10, 60))],
        company=[*BLANKS, "㈱ＡＣＭＥ", "acme"],
        platform=[
            "ＡＬＰＨＡ (自社)",
            "Beta Agent",
            "アルファ",
            "(なし)",
            "gamma",
            None,
            "beta",
        ],
        agency=["alpha", None, "(自社)", "BETA(転載)"],
        url=[
            "https://jobs.example/a/00123/",
            "https://jobs.example/no-123?x=1#j=9",
            "http://jobs.example/v?j=&aj=1&j=0456",
            "https://jobs.example",
            "https://jobs.example/no-",
            "jobs.example/123",
            *BLANKS,
        ],
        posting_id=[*BLANKS, "123", "4.56E+17", "/", "４５６", "0", *_ORIGIN_MARKERS],
        title=[*BLANKS, "ＳＲＥ"],
        salary_min_man_yen=["600", "1,200", "600.0", "６００", "応相談", None, "600.5"],
        salary_max_man_yen=["500", ""],
        salary_type=[
            "年俸制(固定残業45h)",
            "月給＋賞与2.5ヶ月 みなし残業1234時間",
            "月給(3か月試用)",
            *BLANKS,
        ],
        employment_type=["正社員"],
        required_experience_summary=["３年以上", "1〜3年程度", None],
        notes=[*BLANKS, *CSV_EDGE_CASES],
    ),
    "posting_labels": _make_round_robin_rows(
        len(_LABELLED_IDS),
        lambda index: {
            "source_posting_id": str(_LABELLED_IDS[index]),
            "role_id": index // 4,
        },
        source_platform=["alpha"],
        job_family_group=["data", None, "platform"],
        tier=["mid", "null", "unknown", None, "junior"],
        is_negative_control=[False, True],
    ),
    "role_specs": _make_round_robin_rows(
        24,
        lambda index: {"role_id": index - 2},
        job_family_group=["data"],
        title=["データエンジニア", "100% AIエンジニア", ""],
        tier=["junior", "senior", "null", "unknown", "mid"],
        company=["株式会社キンシ", "ヴァ・ポー Lab~", "ヵヶヮ🙂", "acme", ""],
        location=["東京都"],
        salary_min=[342, 354, None, 0],
        salary_max=[510, 500, 600, None, 700],
        is_negative_control=[False] * 7 + [True],
        preferred_pool=[list("abcde")],
    ),
}
