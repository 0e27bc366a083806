"""Generated roles and adverts follow the expected distributions and depend only on the seed and input rows."""

from collections import Counter
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from jobweave.functions.labels import FIELD_LABELS
from jobweave.functions.salaries import PAY_TYPES
from jobweave.plans.synthetic.adverts import expand_roles_to_raw_zone
from jobweave.plans.synthetic.batches import answer_key_recovery, generate_advert_batch
from jobweave.plans.synthetic.matching import answer_key_matching
from jobweave.plans.synthetic.roles import (
    assign_unique_companies,
    build_negative_controls,
    build_role_catalog,
)
from jobweave.plans.synthetic.texts import (
    inject_width_noise,
    render_advert_text,
    render_salary_text,
)
from jobweave.sources.schemas import ADVERT_MANIFEST
from tests.support.compare import (
    assert_matches_distribution,
    assert_same_rows,
    rows,
    make_uniform_distribution,
    values,
)
from tests.support.tables import RULES, add_file, make_record, write_tables

PLACE_SHARES = {place["location"]: place["weight"] / 100 for place in RULES["places"]}
TIERS = {tier["tier"]: tier for tier in RULES["tier_rules"]}


def role(role_id, **overrides):
    defaults = {
        "role_id": role_id,
        "job_family_group": "data",
        "title": "データエンジニア",
        "tier": "senior",
        "company": f"会社{role_id}",
        "location": "東京都",
        "salary_min": 342,
        "salary_max": 500 + role_id,
        "is_negative_control": role_id % 10 == 9,
        "preferred_pool": list("abcde"),
    }
    return defaults | overrides


ROLES = [role(i) for i in range(4000)]
RECORDS = [make_record(i, company_name=f"会社{i}(株)") for i in range(3900, 4500)]


@pytest.fixture(scope="module")
def roles_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("roles"), role_specs=ROLES, raw_postings=RECORDS
    )


@pytest.mark.parametrize(
    "job",
    [
        build_role_catalog,
        assign_unique_companies,
        build_negative_controls,
        expand_roles_to_raw_zone,
    ],
    ids=lambda job: job.__name__,
)
def test_output_depends_on_seed_not_row_order_or_duplicates(
    spark, roles_dir, data_dir_with, job
):
    baseline = job(spark, roles_dir).toArrow()
    assert_same_rows(
        job(
            spark, data_dir_with(role_specs=ROLES[::-1], raw_postings=RECORDS[::-1] * 2)
        ),
        baseline,
    )
    assert values(job(spark, roles_dir, seed=7), *baseline.column_names) != values(
        baseline, *baseline.column_names
    )


def test_catalog_matches_expected_distributions(spark, roles_dir, rules):
    catalog = rows(build_role_catalog(spark, roles_dir))
    tiered = [row for row in catalog if row["tier"] in TIERS]
    tierless = [
        row
        for row in catalog
        if row["salary_min"] is None and row["salary_max"] is None
    ]
    assert (len(tiered), len(tierless)) == (3883, 117)
    assert_matches_distribution(
        (row["tier"] for row in tierless),
        make_uniform_distribution(["null", "unknown"]),
    )
    assert_matches_distribution(
        (row["tier"] for row in tiered), make_uniform_distribution(TIERS)
    )
    assert_matches_distribution((row["location"] for row in catalog), PLACE_SHARES)
    assert_matches_distribution(
        (row["job_family_group"] for row in catalog),
        make_uniform_distribution(rules.families),
    )
    for family, titles in rules.titles_by_family.items():
        assert_matches_distribution(
            (row["title"] for row in catalog if row["job_family_group"] == family),
            make_uniform_distribution(titles),
        )
    assert_matches_distribution(
        (row["salary_max"] - row["salary_min"] for row in tiered),
        make_uniform_distribution(range(100, 251)),
    )
    assert_matches_distribution(
        (row["salary_min"] for row in tiered if row["tier"] == "mid"),
        make_uniform_distribution(range(470, 531)),
    )
    assert min(row["salary_min"] for row in tiered) == 300


def test_small_catalog_excludes_blocked_companies_and_has_one_tierless_role(
    spark, awkward_dir
):
    catalog_df = build_role_catalog(spark, awkward_dir)
    assert values(catalog_df, "company") == ["", "acme", "ヴァ・ポー Lab~", "ヵヶヮ🙂"]
    assert values(catalog_df, "salary_min").count(None) == 1


@pytest.mark.parametrize("role_count", [2, 5])
def test_assigns_unique_companies_until_pool_is_exhausted(
    spark, data_dir_with, role_count
):
    names = ["Ａ社", "a社 株式会社", "B社", "C社", "キンシ(株)", None, "　"]
    records = [make_record(i, company_name=name) for i, name in enumerate(names)]
    data_dir = data_dir_with(role_specs=ROLES[:role_count], raw_postings=records)
    companies = values(assign_unique_companies(spark, data_dir), "company")
    assert len(companies) == role_count
    assert (
        len(set(companies) & {"A社", "B社", "C社"})
        == role_count - companies.count(None)
        == min(role_count, 3)
    )


def test_negative_controls_copy_template_with_unused_company(spark, roles_dir):
    controls = rows(build_negative_controls(spark, roles_dir))
    assert sorted(row["control_no"] for row in controls) == list(
        range(3600 * 15 // 160)
    )
    unused_companies = {f"会社{i}(株)" for i in range(4000, 4500)}
    assert len({row["company"] for row in controls} & unused_companies) == len(controls)
    for row in controls:
        template = ROLES[row["template_role_id"]]
        assert not template["is_negative_control"]
        assert all(
            row[name] == template[name]
            for name in ("title", "tier", "salary_min", "salary_max")
        )
    assert_matches_distribution(
        (row["template_role_id"] // 1000 for row in controls),
        make_uniform_distribution(range(4)),
    )
    assert_matches_distribution((row["location"] for row in controls), PLACE_SHARES)


def test_advert_text_variants_occur_at_expected_rates(spark, roles_dir):
    adverts = rows(render_advert_text(spark, roles_dir))
    for field, labels in FIELD_LABELS.items():
        assert_matches_distribution(
            (row[field].split("：")[0] for row in adverts),
            make_uniform_distribution(labels),
        )
    senior_phrases = TIERS["senior"]["phrases"]
    mid_phrases = TIERS["mid"]["phrases"]
    phrase_rates = {(phrase, False): 0.85 / 2 for phrase in senior_phrases}
    phrase_rates |= {
        (f"{phrase}／{other}", True): 0.15 / 4
        for phrase in senior_phrases
        for other in mid_phrases
    }
    assert_matches_distribution(
        (
            (row["requirements_raw"].split("：")[1], row["tier_blended"])
            for row in adverts
        ),
        phrase_rates,
    )

    preferred_lists = [
        (row["preferred_raw"].split("：")[1].split("、"), row["coverage_gap_applied"])
        for row in adverts
    ]
    length_rates = {(count, False): 0.7 / 3 for count in (2, 3, 4)} | {
        (1, True): 0.15,
        (2, True): 0.1,
        (3, True): 0.05,
    }
    assert_matches_distribution(
        ((len(set(items)), has_gap) for items, has_gap in preferred_lists), length_rates
    )
    assert_matches_distribution(
        (items[0] for items, _ in preferred_lists), make_uniform_distribution("abcde")
    )


def test_tierless_role_has_empty_requirements(spark, data_dir_with):
    texts_df = render_advert_text(
        spark, data_dir_with(role_specs=[role(i, tier="null") for i in range(60)])
    )
    assert set(values(texts_df, "requirements_raw", "tier_blended")) == {
        ("必須要件：", False),
        ("応募資格：", False),
    }


def test_salary_formats_and_width_variants(spark, data_dir_with):
    data_dir = data_dir_with(role_specs=[role(10, company="A 1")])
    assert dict(
        values(render_salary_text(spark, data_dir), "salary_type", "salary_text")
    ) == {
        "年俸制": "年収342万〜510万円（年俸制）",
        "月給+賞与制": "月給28万〜42万円+賞与年2回（予定年収342万〜510万円）",
        "月給制": "月給28万円（賞与なし）",
    }
    variants = values(inject_width_noise(spark, data_dir), "style", "company", "title")
    assert variants == [
        ("narrow", "A 1", "ﾃﾞｰﾀｴﾝｼﾞﾆｱ"),
        ("wide", "Ａ　１", "データエンジニア"),
    ]


def test_adverts_match_platform_rules_and_answer_key(spark, roles_dir, warehouse):
    adverts = rows(expand_roles_to_raw_zone(spark, roles_dir, warehouse.folder))
    adverts_per_role = Counter(row["role_id"] for row in adverts)
    assert {
        adverts_per_role[row["role_id"]] for row in ROLES if row["is_negative_control"]
    } == {1}
    non_control_ids = [
        row["role_id"] for row in ROLES if not row["is_negative_control"]
    ]
    assert_matches_distribution(
        (adverts_per_role[role_id] for role_id in non_control_ids),
        make_uniform_distribution(range(2, 6)),
    )
    for row in adverts:
        assert (
            row["source_posting_id"]
            == f"{row['source_platform']}-{row['role_id']}-{row['variant']}"
        )
        assert (
            row["posting_id"]
            == sha256(
                (row["source_platform"] + row["source_posting_id"]).encode()
            ).hexdigest()
        )
    posted_dates = sorted(row["posted_at"] for row in adverts if row["posted_at"])
    assert (posted_dates[0], posted_dates[-1]) == ("2026-01-01", "2026-08-19")
    for platform in RULES["platforms"]:
        platform_adverts = [
            row
            for row in adverts
            if row["source_platform"] == platform["source_platform"]
        ]
        fill_rates = {
            name: platform[f"{name}_rate"] for name in ("posted_at", "agency")
        }
        for column, rate in (
            fill_rates | {"salary_text": 1 - platform["salary_blank_rate"]}
        ).items():
            assert_matches_distribution(
                (bool(row[column]) for row in platform_adverts),
                {True: rate, False: 1 - rate},
            )

    answer_key_df = warehouse.answer_key.read()
    assert answer_key_df.columns == ADVERT_MANIFEST.names
    assert values(answer_key_df, "posting_id", "role_id") == sorted(
        (row["posting_id"], str(row["role_id"])) for row in adverts
    )
    assert_matches_distribution(
        values(answer_key_df, "salary_type"), make_uniform_distribution(PAY_TYPES)
    )
    summary_df = warehouse.table("batch_summary").read()
    assert ("all", 3600, 400, len(adverts)) in values(summary_df, *summary_df.columns)
    file = next(Path(warehouse.raw_zone).glob("source_platform=alpha/*.parquet"))
    stored_order = pq.read_table(file)["role_id"].to_pylist()
    assert_matches_distribution(
        (a < b for a, b in pairwise(stored_order)),
        make_uniform_distribution([True, False]),
    )


def test_generated_batch_passes_coverage_audit(spark, sample_dir, warehouse):
    generate_advert_batch(spark, sample_dir, warehouse.folder)
    assert values(
        warehouse.table("coverage_verdict").read(), "passed", "failed_checks"
    ) == [(True, "")]


def test_batch_has_one_company_per_role_and_audit_flags_sparse_taxonomy(
    spark, roles_dir, warehouse
):
    summary_df = generate_advert_batch(spark, roles_dir, warehouse.folder)
    assert ("all", 4000, 375) in values(
        summary_df, "source_platform", "roles", "negative_controls"
    )
    assert values(
        warehouse.table("coverage_verdict").read(), "passed", "failed_checks"
    ) == [(False, "thin_families")]
    role_companies = set(values(warehouse.answer_key.read(), "role_id", "company"))
    assert len({company for _, company in role_companies}) == len(role_companies)
    assert Counter(role_id.rstrip("0123456789") for role_id, _ in role_companies) == {
        "": 3883,
        "tierexc-": 117,
        "neg-": 375,
    }


def test_standardization_recovers_all_stated_fields(spark, sample_dir):
    scores = {row["field"]: row for row in rows(answer_key_recovery(spark, sample_dir))}
    assert all(row["wrong"] == 0 and row["accuracy"] == 1 for row in scores.values())
    assert (
        0
        == scores["tier"]["unstated"]
        < scores["salary_min"]["unstated"]
        < scores["salary_max"]["unstated"]
    )


def test_recovery_flags_title_outside_taxonomy(spark, data_dir_with):
    scores_df = answer_key_recovery(
        spark, data_dir_with(role_specs=[role(9, title="庭師")])
    )
    assert values(scores_df.filter("wrong > 0"), "field", "wrong", "accuracy") == [
        ("job_family_group", 1, 0.0)
    ]


def test_noisy_adverts_are_matched_and_false_merge_lowers_precision(
    spark, data_dir_with, warehouse
):
    roles = [
        role(i, company=f"ギンガ{i}", title="データエンジニア", tier="mid")
        for i in range(1, 9)
    ]
    roles = [spec | {"is_negative_control": False} for spec in roles]
    control = roles[0] | {"role_id": 20, "company": "別社", "is_negative_control": True}
    data_dir = data_dir_with(role_specs=[*roles, control])
    variant_counts = Counter(
        values(expand_roles_to_raw_zone(spark, data_dir), "role_id")
    )
    (baseline,) = rows(
        answer_key_matching(spark, data_dir, warehouse.folder).filter(
            "job_family_group = 'all'"
        )
    )
    assert baseline["true_pairs"] == sum(
        count * (count - 1) // 2 for count in variant_counts.values()
    )
    assert baseline["verbatim_pairs"] == sum(
        max(count - 3, 0) for count in variant_counts.values()
    )
    assert [
        baseline[name]
        for name in ("positions", "f1", "negative_controls", "merged_controls")
    ] == [9, 1, 1, 0]

    add_file(
        data_dir,
        "role_specs",
        [roles[0] | {"role_id": 21, "is_negative_control": True}],
    )
    (merged,) = rows(
        answer_key_matching(spark, data_dir, warehouse.folder).filter(
            "job_family_group = 'all'"
        )
    )
    assert merged["pair_precision"] == baseline["true_pairs"] / (
        baseline["true_pairs"] + variant_counts[1]
    )
    assert [
        merged[name] for name in ("pair_recall", "merged_roles", "merged_controls")
    ] == [1, 2, 1]
    assert (
        spark.read.parquet(warehouse.raw_zone).count()
        == merged["postings"]
        == variant_counts.total() + 1
    )
