"""Check physical plans for performance problems that small datasets would not reveal."""

import re

import pytest

from jobweave.plans.marts.skills import skill_cooccurrence
from jobweave.plans.quality.coverage import coverage_verdict
from jobweave.plans.resolve.pairs import blocking_report, match_posting_pairs
from jobweave.plans.resolve.reposts import copied_descriptions
from jobweave.plans.standardize.canonical import CANONICAL_COLUMNS, read_postings
from jobweave.plans.standardize.record_views import infer_tiers
from jobweave.plans.synthetic.adverts import expand_roles
from jobweave.sources.inputs import Inputs


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_standardization_uses_one_scan_one_shuffle_and_no_python_udfs(
    spark, tiny_dir, plan_of
):
    plan = plan_of(read_postings(Inputs(spark, tiny_dir), *CANONICAL_COLUMNS, "skills"))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_max" in plan
    assert not re.search(r"Join|EvalPython|Window\b", plan)


def test_rule_prunes_unused_columns(spark, tiny_dir, plan_of):
    assert "ReadSchema: struct<record_id:bigint,requirements_raw:string>" in plan_of(
        infer_tiers(spark, tiny_dir)
    )


def test_filter_on_parsed_field_does_not_duplicate_parsing(spark, tiny_dir, plan_of):
    postings = read_postings(Inputs(spark, tiny_dir), "salary_min", "tier")
    filtered = postings.filter("salary_min > 300 AND tier != 'unknown'")
    assert plan_of(filtered).count("regexp_") == plan_of(postings).count("regexp_")


def test_coverage_audit_scans_once(spark, tiny_dir, plan_of):
    assert plan_of(coverage_verdict(spark, tiny_dir)).count("FileScan") == 1


def test_postings_are_generated_without_a_shuffle(spark, tiny_dir, plan_of):
    inputs = Inputs(spark, tiny_dir)
    assert "Exchange" not in plan_of(
        expand_roles(inputs.table("role_specs"), inputs.rules)
    )


@pytest.mark.parametrize(
    "job",
    [match_posting_pairs, copied_descriptions, blocking_report, skill_cooccurrence],
    ids=lambda job: job.__name__,
)
def test_pairwise_jobs_use_equi_joins_and_do_not_cache_on_executors(
    spark, tiny_dir, plan_of, job
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|InMemoryRelation|ExistingRDD",
        plan_of(job(spark, tiny_dir)),
    )
