import random
from collections import Counter
from functools import partial
from itertools import combinations
from math import ceil
from pathlib import Path

import pytest

from jobweave.functions.text import ascii_lower_str
from jobweave.plans.load.merge import BATCH_START
from jobweave.plans.resolve import positions as resolving
from jobweave.plans.resolve.companies import company_name_clusters
from jobweave.plans.resolve.incremental import incremental_position_update
from jobweave.plans.resolve.reposts import copied_descriptions
from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_specification, values
from tests.support.failures import stopped_at_commit
from tests.support.tables import (
    day,
    make_description,
    read_table,
    make_record,
    write_tables,
)


def test_incremental_update_merges_and_splits_positions_without_earlier_input(
    spark, tmp_path, warehouse
):
    def make_advert(record_id, source_id, sentences, company, fetched_day=0):
        text_fields = {
            "company_name": company,
            "description_raw": make_description(sentences),
        }
        return make_record(
            record_id,
            source_posting_id=source_id,
            fetched_at=day(fetched_day),
            **text_fields,
        )

    initial_records = [
        make_advert(1, "left", "abcd", "橋社"),
        make_advert(2, "right", "cdef", "橋社"),
        make_advert(3, "first", "abcd", "鎖社"),
        make_advert(4, "middle", "bcde", "鎖社"),
        make_advert(5, "last", "cdef", "鎖社"),
        make_advert(6, "bystander", "abcd", "静社"),
    ]
    batch = [
        make_advert(7, "bridge", "bcde", "橋社", fetched_day=200),
        make_advert(8, "middle", "bcde", "別社", fetched_day=200),
    ]
    incremental_position_update(
        spark,
        write_tables(tmp_path / "earlier", raw_postings=initial_records),
        warehouse.folder,
    )
    batch_dir = write_tables(tmp_path / "batch", raw_postings=batch)
    for table in (
        "positions_before_batch",
        "canonical_postings",
        "position_assignments",
        "position_id_changes",
    ):
        for after_commit in (False, True):
            with stopped_at_commit(table, after=after_commit):
                incremental_position_update(spark, batch_dir, warehouse.folder)
    changes_df = incremental_position_update(spark, batch_dir, warehouse.folder)

    joined_df = changes_df.join(warehouse.postings.read(), "posting_id")
    positions = brute_force.group_by_label(
        values(joined_df, "source_posting_id", "position_id")
    )
    assert positions == [
        ["bridge", "left", "right"],
        ["bystander"],
        ["first"],
        ["last"],
        ["middle"],
    ]
    assert Counter(values(changes_df, "outcome"))["new"] == 1
    assert list(warehouse.positions.version().parts.values()) == [
        6,
        6,
    ], "the bystander's block is not rewritten"

    folders = warehouse.positions.folders()
    assert_same_rows(
        incremental_position_update(spark, batch_dir, warehouse.folder), changes_df
    )
    assert warehouse.positions.folders() == folders


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_incremental_update_matches_full_run(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    rules = {
        name: read_table(data_dir, name)
        for name in ("platforms", "title_rules", "tier_rules")
    }
    initial_records = [
        row
        for row in read_table(data_dir, "raw_postings")
        if row["loaded_at"] < BATCH_START
    ]
    old, new = (
        dict(
            values(
                run_specification("resolve_positions", folder),
                "posting_id",
                "position_id",
            )
        )
        for folder in (
            write_tables(tmp_path, raw_postings=initial_records, **rules),
            data_dir,
        )
    )

    def classify_outcome(posting):
        return (
            "new"
            if posting not in old
            else "kept" if old[posting] == new[posting] else "moved"
        )

    changes_df = incremental_position_update(spark, data_dir)
    expected = [
        (posting, old.get(posting), position, classify_outcome(posting))
        for posting, position in new.items()
    ]
    assert (
        values(changes_df, "posting_id", "old_position_id", "position_id", "outcome")
        == expected
    )


def test_company_clusters_match_brute_force(spark, data_dir_with):
    rng = random.Random(5)
    names = ["".join(rng.choices("aカ𠮷b", k=rng.randint(4, 7))) for _ in range(500)]
    counts = Counter(names)
    eligible_names = [name for name in counts if len(name) >= 5]
    edges = [
        pair
        for pair in combinations(eligible_names, 2)
        if brute_force.is_one_edit_apart(*pair)
    ]
    clusters = brute_force.group_by_label(
        brute_force.find_connected_components(counts, edges).items()
    )
    expected = [
        (key, counts[key], max(keys, key=counts.get), len(keys))
        for keys in clusters
        for key in keys
    ]
    assert max(map(len, clusters)) > 3

    data_dir = data_dir_with(
        raw_postings=[make_record(i, company_name=name) for i, name in enumerate(names)]
    )
    actual_df = company_name_clusters(spark, data_dir)
    assert values(
        actual_df, "company_key", "postings", "main_key", "cluster_keys"
    ) == sorted(expected)


def test_copied_descriptions_match_brute_force(spark, data_dir_with):
    rng = random.Random(2)
    texts = [
        None,
        "abcd",
        "abcd",
        "ABCDE",
        "a bcde",
        make_description(range(2000)),
        make_description(range(1200)) + make_description(range(5000, 5800)),
    ]
    for _ in range(40):
        original = "".join(rng.choices("あいうえおかきくけこ𠮷Ab", k=120))
        texts += [original[: rng.randint(85, 125)] for _ in range(6)]
    records = [
        make_record(key, company_name=f"会社{key % 4}", description_raw=text)
        for key, text in enumerate(texts)
    ]
    data_dir = data_dir_with(raw_postings=records)

    def extract_shingles(description):
        text = ascii_lower_str(description or "").replace(" ", "")
        return {text[start : start + 5] for start in range(len(text) - 4)}

    canonical = values(
        run_specification("standardize_postings", data_dir),
        "posting_id",
        "company_key",
        "description",
    )
    postings = [
        (posting, company, extract_shingles(description))
        for posting, company, description in canonical
    ]
    cross_company_pairs = ((a, b) for a, b in combinations(postings, 2) if a[1] != b[1])
    scored_pairs = (
        (a[0], b[0], float(brute_force.jaccard_similarity(a[2], b[2])))
        for a, b in cross_company_pairs
    )
    expected = {pair for pair in scored_pairs if pair[2] >= 0.8}

    actual = values(
        copied_descriptions(spark, data_dir),
        "posting_id_a",
        "posting_id_b",
        "similarity",
    )
    false_negatives = expected - set(actual)
    assert len(actual) == len(expected) - len(false_negatives) > 300
    assert len(false_negatives) <= ceil(0.05 * len(expected))
    assert all(similarity < 1 for *_, similarity in false_negatives)


def test_large_blocks_match_specification_and_leave_no_intermediate_data(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(
        resolving,
        "with_similarity_groups",
        partial(resolving.with_similarity_groups, scope_rows=3),
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("intermediate-*"))
    assert_same_rows(
        resolving.resolve_positions(spark, sample_dir),
        run_specification("resolve_positions", sample_dir),
    )
    assert set(checkpoint_dir.glob("intermediate-*")) == paths_before
