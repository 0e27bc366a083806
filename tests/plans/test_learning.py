"""Evaluate model predictions on held-out postings, independently of the quality reports the jobs write."""

from itertools import combinations
from math import hypot
from pathlib import Path
from random import Random
from statistics import mean, median

import pytest

from jobweave.functions.identifiers import posting_id
from jobweave.plans.learning.classifiers import learn_job_family, learn_tier
from jobweave.plans.learning.emerging_roles import (
    MIN_SIMILARITY,
    _cluster_titles,
    discover_emerging_roles,
)
from jobweave.plans.learning.feed_mapping import learn_feed_mapping
from jobweave.plans.learning.matcher import learn_position_matcher
from jobweave.plans.learning.salaries import estimate_missing_salaries
from jobweave.plans.learning.spellings import discover_spelling_variants
from jobweave.sources.inputs import Inputs
from tests.llm.support import compute_component_ids
from tests.support import awkward, brute_force
from tests.support.compare import assert_same_rows, rows, values
from tests.support.tables import SCHEMAS, make_description, read_table, make_record


def held_out(spark, data_dir, predictions):
    labels = Inputs(spark, data_dir).table("posting_labels")
    labels = labels.withColumn(
        "posting_id", posting_id("source_platform", "source_posting_id")
    )
    postings = rows(predictions.filter("split = 'test'").join(labels, "posting_id"))
    assert len(postings) > 100
    assert all(row["role_id"] % 5 == 0 for row in postings)
    return postings


def test_job_family_accuracy_on_held_out_roles(spark, large_dir, warehouse):
    predictions = learn_job_family(spark, large_dir, warehouse.folder)
    postings = [
        row
        for row in held_out(spark, large_dir, predictions)
        if row["job_family_group"]
    ]
    accuracy = mean(
        row["predicted_family"] == row["job_family_group"] for row in postings
    )
    assert accuracy >= 0.95
    assert all(0 <= confidence <= 1 for confidence in values(predictions, "confidence"))
    assert values(warehouse.table("job_family_quality").read(), "accuracy") == [
        pytest.approx(accuracy)
    ]
    assert (
        len(list(Path(warehouse.folder).glob("models/job_family/*/legend.json"))) == 1
    )


def test_tier_accuracy_on_held_out_roles_with_and_without_stated_experience(
    spark, large_dir
):
    postings = held_out(spark, large_dir, learn_tier(spark, large_dir))
    postings = [row for row in postings if row["tier"] not in (None, "null", "unknown")]
    assert mean(row["predicted_tier"] == row["tier"] for row in postings) >= 0.88
    assert (
        mean(
            row["predicted_tier"] == row["tier"]
            for row in postings
            if row["rule_tier"] == "unknown"
        )
        >= 0.55
    )


def test_position_matcher_pairwise_f1_on_held_out_roles(spark, large_dir, warehouse):
    postings = held_out(
        spark, large_dir, learn_position_matcher(spark, large_dir, warehouse.folder)
    )

    def get_pairs(column):
        groups = brute_force.group_by_label(
            (row["posting_id"], row[column]) for row in postings
        )
        return {pair for group in groups for pair in combinations(group, 2)}

    true_pairs = get_pairs("role_id")
    predicted_pairs = get_pairs("position_id")
    f1 = (
        2 * len(true_pairs & predicted_pairs) / (len(true_pairs) + len(predicted_pairs))
    )
    assert f1 >= 0.9
    report = warehouse.table("position_matcher_quality").read()
    assert values(report, "f1", "merged_negative_controls") == [(pytest.approx(f1), 0)]


def test_salary_estimates_halve_median_baseline_error(spark, sample_dir):
    postings = rows(estimate_missing_salaries(spark, sample_dir))
    baseline = median(row["salary_min"] for row in postings if row["split"] == "train")
    test_rows = [row for row in postings if row["split"] == "test"]
    error = median(
        abs(row["predicted_salary"] - row["salary_min"]) for row in test_rows
    )
    assert error <= median(abs(baseline - row["salary_min"]) for row in test_rows) / 2
    assert all(100 < row["predicted_salary"] < 5000 for row in postings)


@pytest.mark.parametrize(
    "job",
    [learn_job_family, learn_tier, learn_position_matcher],
    ids=lambda job: job.__name__,
)
def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, tiny_dir, data_dir_with, job
):
    tables = {name: read_table(tiny_dir, name)[::-1] for name in SCHEMAS}
    wrong_labels = {"role_id": 0, "job_family_group": "gardening", "tier": "junior"}
    tables["posting_labels"] = [
        row if row["role_id"] % 5 else row | wrong_labels
        for row in tables["posting_labels"]
    ]
    assert_same_rows(job(spark, data_dir_with(**tables)), job(spark, tiny_dir))


def test_unlabelled_data_yields_null_predictions_and_singleton_positions(
    spark, data_dir_with
):
    data_dir = data_dir_with(raw_postings=awkward.TABLES["raw_postings"])
    families = values(
        learn_job_family(spark, data_dir), "split", "predicted_family", "confidence"
    )
    assert set(families) == {("unlabelled", None, None)}
    positions = values(
        learn_position_matcher(spark, data_dir), "posting_id", "position_id"
    )
    assert len(positions) == len(families)
    assert all(posting == position for posting, position in positions)


def test_injected_spelling_variants_are_matched_to_skills(spark, data_dir_with):
    # Synthetic postings, some with a deliberately misspelt skill.
    words = ["Python", "Java", "Snowflake"] * 20 + [
        "Pyhton",
        "スノーフレイク",
        "Java Scripts",
        "Fortran",
    ] * 3
    texts = [
        f"チームは{i}名。開発には{word}を使います。" for i, word in enumerate(words)
    ]
    records = [
        make_record(key, description_raw=text)
        for key, text in enumerate([*texts, None])
    ]
    data_dir = data_dir_with(raw_postings=records)
    assert dict(
        values(discover_spelling_variants(spark, data_dir), "spelling", "skill")
    ) == {
        "pyhton": "Python",
        "スノーフレイク": "Snowflake",
        "java scripts": "JavaScript",
        "fortran": None,
    }


def test_injected_roles_are_proposed_with_nearest_family_by_description(
    spark, data_dir_with
):
    data_text = "集計と分析の基盤をSQLとPythonで構築。"
    garden_text = "植栽と剪定、庭園の散水。"
    descriptions = {
        "データエンジニア": data_text,
        "データエンジア": data_text,
        "集計職人 /中堅": data_text,
        "庭師": garden_text,
        "無言": None,
    }
    records = [
        make_record(
            i,
            raw_title=title,
            description_raw=descriptions[title],
            company_name=f"会社{i}",
        )
        for i, title in enumerate([*descriptions] * 6)
    ]
    proposals = discover_emerging_roles(spark, data_dir_with(raw_postings=records))
    assert values(proposals, "proposed_title", "postings", "needs_new_family") == [
        ("庭師", 6, True),
        ("集計職人", 6, False),
    ]
    assert values(proposals, "needs_new_family", "nearest_family") == [
        (False, "data"),
        (True, None),
    ]


def test_many_rare_roles_get_separate_clusters_and_duties(spark, data_dir_with):
    # Synthetic duties of two kanji each. The last two titles share the same duties.
    duties_by_title = {
        f"職{i}": [chr(0x4E00 + min(i, 60)) + suffix for suffix in "作査"]
        for i in range(62)
    }
    postings = [
        (title, "と".join(duties) + "を担当。")
        for title, duties in duties_by_title.items()
    ] * 10 + [("事務", "書類と電話を担当。")] * 1_000
    records = [
        make_record(
            i, raw_title=title, description_raw=description, company_name=f"会社{i}"
        )
        for i, (title, description) in enumerate(postings)
    ]
    result = rows(discover_emerging_roles(spark, data_dir_with(raw_postings=records)))
    proposals = {row["proposed_title"]: row for row in result}
    assert len({row["cluster"] for row in proposals.values()}) == 62
    assert proposals["職60"]["cluster"] == proposals["職61"]["cluster"]
    assert all(
        proposals[title]["typical_duties"].split(",")[:2] == duties
        for title, duties in duties_by_title.items()
    )


def test_title_clusters_match_brute_force_cosine_clustering(spark, many_tasks):
    rng = Random(0)
    vectors = [
        {f"duty{term}": rng.random() for term in rng.sample(range(60), 7)}
        for _ in range(80)
    ]
    # The last two vectors are similar even though they share none of their highest-weighted terms.
    shared_weights = {f"common{term}": 1.0 for term in range(20)}
    vectors += [
        shared_weights | {f"{prefix}{term}": 1.5 for term in range(5)}
        for prefix in ("first", "second")
    ]

    def cosine(a, b):
        return (
            sum(weight * b.get(term, 0) for term, weight in a.items())
            / hypot(*a.values())
            / hypot(*b.values())
        )

    indices = range(len(vectors))
    edges = [
        (a, b)
        for a, b in combinations(indices, 2)
        if cosine(vectors[a], vectors[b]) >= MIN_SIMILARITY
    ]
    component_ids = compute_component_ids(indices, edges)
    members = [
        [str(i) for i in indices if component_ids[i] == component_id]
        for component_id in component_ids
    ]
    titles = spark.createDataFrame(
        [(str(i), 1) for i in indices], "owner string, postings long"
    )
    weights = [(str(i), *entry) for i in indices for entry in vectors[i].items()]
    weights = spark.createDataFrame(weights, "owner string, term string, weight double")
    result = _cluster_titles(titles, weights.join(titles, "owner"))
    expected = sorted((str(i), max(members[i]), len(members[i])) for i in indices)
    assert members[-1] == ["80", "81"]
    assert values(result, "owner", "cluster", "cluster_postings") == expected


def test_matcher_trained_on_clean_labels_does_not_merge_unrelated_long_postings(
    spark, data_dir_with, warehouse
):
    texts = [make_description([key // 2, f"{key // 2}b"]) for key in range(40)]
    labelled = [
        make_record(key, company_name=f"会社{key // 2}", description_raw=text)
        for key, text in enumerate(texts)
    ]
    labels = [
        {
            "role_id": key // 2 * 5 + 1,
            "source_platform": "alpha",
            "source_posting_id": str(key),
        }
        for key in range(40)
    ]
    unrelated = [
        make_record(
            start, company_name=f"長文{size}", salary_text=f"年収{start // 9}万円"
        )
        | {"description_raw": make_description(range(start, start + size))}
        for size, start in [(30, 3_000), (30, 4_000), (300, 5_000), (300, 6_000)]
    ]
    data_dir = data_dir_with(raw_postings=labelled + unrelated, posting_labels=labels)
    positions = (
        learn_position_matcher(spark, data_dir, warehouse.folder)
        .groupBy("position_id", "split")
        .count()
    )
    assert (
        values(positions, "split", "count")
        == [("train", 2)] * 20 + [("unlabelled", 1)] * 4
    )
    assert (
        len(list(Path(warehouse.folder).glob("models/position_matcher/*/legend.json")))
        == 1
    )


def test_payload_key_mapping_is_inferred_from_values(spark, sample_dir):
    suggestions = rows(learn_feed_mapping(spark, sample_dir))
    assert all(
        (row["suggested_field"] is None) == (row["usable_values"] == 0)
        for row in suggestions
    )
    eval_rows = [
        row for row in suggestions if row["known_field"] and row["usable_values"] >= 20
    ]
    assert len(eval_rows) >= 40
    assert (
        mean(row["suggested_field"] == row["known_field"] for row in eval_rows) >= 0.9
    )
