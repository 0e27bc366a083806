import csv
from collections import Counter
from pathlib import Path

from jobweave.plans.quality.coverage import coverage_checks
from jobweave.plans.quality.data_tests import TESTED_COLUMNS, run_posting_tests
from jobweave.plans.quality.sampling import review_sample
from jobweave.plans.standardize.canonical import canonical_postings
from jobweave.sources.inputs import Inputs
from tests.support.compare import assert_same_rows, run_specification, values
from tests.support.tables import frame, make_record


def test_coverage_checks_match_specification(spark, sample_dir, awkward_dir, empty_dir):
    for data_dir in (sample_dir, awkward_dir, empty_dir):
        inputs = Inputs(spark, data_dir)
        checks_df = coverage_checks(inputs.table("advert_manifest"), inputs.rules)
        assert_same_rows(checks_df, run_specification("coverage_checks", data_dir))


def test_top_company_share_threshold_is_inclusive(spark, rules):
    def passes_share_check(advert_count):
        manifest = [{"company": str(max(i, advert_count - 1))} for i in range(100)]
        checks_df = coverage_checks(frame(spark, "advert_manifest", manifest), rules)
        return dict(values(checks_df, "check_name", "passed"))["top_company_share"]

    assert passes_share_check(15)
    assert not passes_share_check(16)


def test_data_tests_store_failing_rows(spark, rules, warehouse):
    valid_fields = {
        "location_raw": "東京",
        "employment_type": "正社員",
        "requirements_raw": "3年以上",
    }
    records = [
        make_record(1, **valid_fields),
        make_record(
            2, **valid_fields, salary_text="年収299万円", posted_at="2026-01-02"
        ),
        make_record(3),
    ]
    postings_df = canonical_postings(
        frame(spark, "raw_postings", records), rules, TESTED_COLUMNS
    )
    failures_table = warehouse.table("failing")
    report_df = run_posting_tests(
        postings_df.union(postings_df.filter("salary_min = 299")), rules, failures_table
    )
    expected = {
        "unique_posting_id": 2,
        "salary_floor": 2,
        "posted_before_fetched": 2,
        "not_null_location": 1,
        "not_null_employment_type": 1,
        "known_tier": 1,
    }
    assert (
        dict(values(report_df.filter("NOT passed"), "test_name", "failures"))
        == expected
    )
    assert Counter(values(failures_table.read(), "test_name")) == expected


def test_review_sample_is_written_as_single_standard_csv(spark, tiny_dir, warehouse):
    sample_df = review_sample(spark, tiny_dir, warehouse.folder)
    (csv_path,) = Path(warehouse.sheets("review_sample").folders()[0]).glob("*.csv")
    with csv_path.open(encoding="utf-8-sig", newline="") as csv_file:
        titles = sorted(
            (row["posting_id"], row["title"]) for row in csv.DictReader(csv_file)
        )
    assert titles == values(sample_df, "posting_id", "title")
