from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from jobweave.llm.jobs import document_shards
from jobweave.llm.shards import assign_shards, write_shards
from tests.llm.support import (
    documents,
    make_edge_case_texts,
    stored,
    collect_tuples,
    with_conflicting_columns,
)

SOURCE_ROW_COUNTS = {"hot": 1_500, "middling": 700, None: 260, "rare": 23, "single": 1}


def assert_balanced_shards(assignments, shard_count):
    """Assert that (shard, slot, source) assignments have contiguous slots and are balanced by size and source."""
    shard_sizes = Counter(shard for shard, _, _ in assignments)
    source_counts = Counter(source for _, _, source in assignments)
    expected_slots = [
        (shard, slot)
        for shard in range(shard_count)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted(row[:2] for row in assignments) == expected_slots
    assert all(
        abs(shard_sizes[shard] - len(assignments) / shard_count) < 1
        for shard in range(shard_count)
    )
    shard_source_counts = Counter((shard, source) for shard, _, source in assignments)
    for source, size in source_counts.items():
        tolerance = 2 + len(source_counts) * size / len(assignments)
        assert all(
            abs(shard_source_counts[shard, source] - size / shard_count) < tolerance
            for shard in range(shard_count)
        )


def test_shards_are_stratified_and_independent_of_row_order(spark, many_tasks):
    table = [
        (number if number % 3 else None, source)
        for source, size in SOURCE_ROW_COUNTS.items()
        for number in range(size)
    ]
    table = with_conflicting_columns(
        spark.createDataFrame(table, "doc_id long, source string")
    )
    table = table.selectExpr("*", "-1 AS shard")

    def collect_assignments(df, seed):
        return sorted(
            collect_tuples(
                assign_shards(df, 7, seed=seed), "shard", "slot", "source", "doc_id"
            )
        )

    baseline = collect_assignments(table, 0)
    assert_balanced_shards([row[:3] for row in baseline], 7)
    assert Counter(row[2:] for row in baseline) == Counter(
        collect_tuples(table, "source", "doc_id")
    )
    assert (
        collect_assignments(table.repartition(3), 0)
        == baseline
        != collect_assignments(table, 1)
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    assignments = collect_tuples(
        assign_shards(documents(spark, [(n, "x") for n in range(count)]), 40),
        "shard",
        "slot",
        "source",
    )
    assert len(assignments) == count
    assert_balanced_shards(assignments, 40)


def test_sample_shards_include_sizes_and_checksums(spark, sample_dir):
    assignments = document_shards(spark, sample_dir).toArrow()
    texts = stored(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 16, crc32(text.encode()), "rows", None)
        for doc_id, text in texts
    ]
    assert sorted(
        collect_tuples(
            assignments, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
    ) == sorted(expected)
    assert_balanced_shards(collect_tuples(assignments, "shard", "slot", "source"), 40)


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    write_shards(documents(spark, make_edge_case_texts()), str(tmp_path / "shards"), 3)
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}") for shard in range(3)
    ]
    assert all(
        shard["slot"].to_pylist() == list(range(shard.num_rows)) for shard in shards
    )
    assert Counter(
        row for shard in shards for row in collect_tuples(shard, "doc_id", "text")
    ) == Counter(make_edge_case_texts())
