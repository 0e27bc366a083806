from collections import Counter, defaultdict
from itertools import product
from unittest.mock import patch

import pytest

from jobweave.operators.expectations import DataTestFailure
from jobweave.plans.marts import sketches, star
from jobweave.plans.marts.skills import keyword_share_decision
from tests.support.compare import rows, run_specification, values
from tests.support.tables import read_table, make_record


def test_surrogate_keys_are_stable_across_star_schema_rebuilds(
    spark, awkward_dir, data_dir_with, warehouse
):
    def build_dimension_members(data_dir):
        star.build_posting_star(spark, data_dir, warehouse.folder)
        return {
            (name, *member)
            for name, column in star.DIMENSIONS.items()
            for member in values(
                warehouse.table(f"dim_{name}").read(), f"{name}_id", column
            )
        }

    initial_members = build_dimension_members(
        data_dir_with(raw_postings=[make_record(1)])
    )
    assert len(initial_members) == len(star.DIMENSIONS)
    assert ("date", star.UNKNOWN_DATE_ID, None) in initial_members
    assert initial_members < build_dimension_members(awkward_dir)


@pytest.mark.parametrize("emptied", ["company", "tier"])
def test_facts_with_orphaned_foreign_keys_are_not_published(
    spark, data_dir_with, warehouse, emptied
):
    build_dimensions = star._dimensions

    def with_empty_dimension(*args):
        dimensions = build_dimensions(*args)
        return dimensions | {emptied: dimensions[emptied].filter("false")}

    with patch.object(star, "_dimensions", with_empty_dimension), pytest.raises(
        DataTestFailure, match="dimension lacks"
    ):
        star.build_posting_star(
            spark, data_dir_with(raw_postings=[make_record(1)]), warehouse.folder
        )
    assert warehouse.table("fact_posting").version() is None


def test_keyword_share_threshold_is_inclusive(spark, data_dir_with):
    data_dir = data_dir_with(
        raw_postings=[
            make_record(key, preferred_raw="パイソン" if key < 2 else None)
            for key in range(5)
        ]
    )
    decision = keyword_share_decision(spark, data_dir, skill="Python")
    assert values(decision, "segment", "share", "meets_threshold") == [
        ("all", 0.4, True),
        ("data", 0.4, True),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_distinct_company_estimate_is_exact_at_low_cardinality(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    key_by_name = dict(
        values(
            run_specification("company_keys", data_dir), "company_name", "company_key"
        )
    )
    invalid_ids = set(
        values(run_specification("quarantine_raw_postings", data_dir), "record_id")
    )
    groups = defaultdict(list)
    for row in read_table(data_dir, "raw_postings"):
        if row["record_id"] not in invalid_ids:
            for group in product(
                [row["source_platform"], "all"], [f"{row['fetched_at']:%Y-%m}", "all"]
            ):
                groups[group].append(key_by_name[row["company_name"]])
    result = sketches.approx_distinct_companies(spark, data_dir)
    assert values(result, *result.columns) == sorted(
        (*group, len(keys), len(set(keys))) for group, keys in groups.items()
    )


def test_high_cardinality_company_estimate_is_accurate_and_ignores_duplicates(
    spark, rules
):
    def estimate(copies, partitions):
        raw = spark.range(100_000 * copies, numPartitions=partitions).selectExpr(
            "'alpha' AS source_platform",
            "'1' AS source_posting_id",
            "'SRE' AS raw_title",
            "string(id % 100000) AS company_name",
            "timestamp_seconds(id % 100000 * 100) AS fetched_at",
        )
        return max(
            values(
                sketches.estimate_distinct_companies(
                    sketches.company_sketches(raw, rules)
                ),
                "companies",
            )
        )

    assert (
        estimate(copies=1, partitions=2)
        == estimate(copies=3, partitions=7)
        == pytest.approx(100_000, rel=0.03)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approximate_quantiles_match_sorted_salaries(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for row in rows(run_specification("standardize_postings", data_dir)):
        if row["salary_min"] is not None:
            for family in (row["job_family_group"], "all"):
                groups[row["location"] or "unknown", family].append(row["salary_min"])
    result = rows(sketches.approx_salary_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for row, (name, quantile) in product(result, sketches.QUANTILES.items()):
        salaries = sorted(groups[row["location"], row["job_family_group"]])
        ranks = [
            rank for rank, salary in enumerate(salaries, start=1) if salary == row[name]
        ]
        assert row["postings"] == len(salaries)
        assert (
            min(abs(rank - quantile * len(salaries)) for rank in ranks)
            <= 0.005 * len(salaries) + 1
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_dominant_companies_match_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = Counter()
    for key, row_count in values(
        run_specification("company_keys", data_dir), "company_key", "row_count"
    ):
        counts[key] += row_count
    estimates = dict(
        values(
            sketches.approx_dominant_companies(spark, data_dir),
            "company_key",
            "estimated_rows",
        )
    )
    required, allowed = (
        {key for key in counts if counts[key] >= share * counts.total()}
        for share in (0.005, 0.004)
    )
    assert required <= set(estimates) <= allowed
    assert estimates == {key: counts[key] for key in estimates}


def test_approximate_quantiles_are_within_rank_error_tolerance(spark):
    count = 200_000
    postings = spark.range(count).selectExpr(
        "string(NULL) AS location",
        "'data' AS job_family_group",
        f"id * 7919 % {count} + 1 AS salary_min",
    )
    result = rows(sketches.estimate_salary_quantiles(postings))
    assert {(row["location"], row["job_family_group"]) for row in result} == {
        ("unknown", "data"),
        ("unknown", "all"),
    }
    for row, (name, quantile) in product(result, sketches.QUANTILES.items()):
        assert abs(row[name] - quantile * count) <= 0.005 * count


def test_dominant_companies_are_detected_in_long_tail_distribution(spark):
    row_counts = {"giant": 100_000, "over the line": 1_501, "under the line": 1_199}
    companies = spark.range(300_000 - sum(row_counts.values())).selectExpr(
        "string(id) AS company_key"
    )
    for name, row_count in row_counts.items():
        companies = companies.union(spark.range(row_count).selectExpr(f"'{name}'"))
    result = sketches.find_dominant_companies(companies.repartition(5))
    assert values(result, *result.columns) == [
        ("giant", 300_000, pytest.approx(100_000, abs=300), True),
        ("over the line", 300_000, pytest.approx(1_501, abs=300), False),
    ]
