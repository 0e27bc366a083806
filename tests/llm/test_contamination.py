from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobweave.llm.contamination import MatchConfig, drop_contaminated, find_leaks
from jobweave.llm.jobs import benchmark_contamination
from jobweave.llm.kernels.edit_matching import ItemIndex, substring_edit_distance
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_texts,
    generate_text,
    stored,
    collect_tuples,
    with_conflicting_columns,
)

SENTENCES = st.lists(st.sampled_from("abc"), max_size=25)


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    min_distance = len(pattern)
    for word in text:
        prev_column, column = column, [0]
        for row, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_word != word),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(SENTENCES, max_size=4),
    st.lists(SENTENCES, min_size=1, max_size=4),
    st.sampled_from([0, 20, 45]),
)
def test_index_finds_all_matches_within_edit_threshold(items, texts, max_edit_percent):
    index = ItemIndex(
        pa.array(map(" ".join, items), pa.string()), max_edit_percent, min_words=3
    )
    expected = [
        (text_idx, item_idx, len(item), reference_edit_distance(item, text))
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if len(item) >= 3
        and reference_edit_distance(item, text) <= len(item) * max_edit_percent // 100
    ]
    assert sorted(index.leaks(pa.array(map(" ".join, texts)))) == expected


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(block_bytes=250)])
def test_detects_edited_and_reformatted_items_and_drops_contaminated_documents(
    spark, matching
):
    item = generate_text(30, "item")
    question = "日本で一番高い山はどれですか"
    items = benchmark(
        spark,
        [(1, item), (1, item), (None, question), (3, None), (4, ""), (5, "too short")],
    )
    contaminated_docs = [
        (1, f"{generate_text(50_000, 1)} {item}"),
        (
            2,
            f"{generate_text(9, 2)} {replace_random_words(item, 6, 2)} {generate_text(9, 3)}",
        ),
        (None, "“" + item.upper().replace(" ", ",\u00a0\n") + "”"),
        (4, f"問題：{question}。"),
    ]
    clean_docs = [
        (5, replace_random_words(item, 7, 2)),
        (6, item[:100]),
        (7, item[100:]),
        (8, "too short"),
        *make_edge_case_texts(),
    ]
    df = documents(spark, contaminated_docs + clean_docs)
    expected = [(1, 1, 30, 0), (2, 1, 30, 6), (None, 1, 30, 0), (4, None, 14, 0)]
    assert Counter(collect_tuples(find_leaks(df, items, matching))) == Counter(expected)
    clean_df = drop_contaminated(df, items, matching)
    assert clean_df.dtypes == df.dtypes
    assert Counter(collect_tuples(clean_df, "doc_id", "text")) == Counter(clean_docs)


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert find_leaks(
        documents(spark, []), benchmark(spark, [(1, generate_text(9, 1))])
    ).isEmpty()
    assert find_leaks(
        documents(spark, [(1, generate_text(9, 1))]), benchmark(spark, [])
    ).isEmpty()


def test_report_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = stored(sample_dir, "benchmark", "item_id", "text")
    texts = dict(stored(sample_dir, "documents", "doc_id", "text"))
    report = collect_tuples(benchmark_contamination(spark, sample_dir))
    assert sorted(row[0] for row in report) == sorted(texts)
    for doc_id, is_contaminated, item_ids, _ in report:
        assert {
            str(item_id) for item_id, item in items if item in texts[doc_id]
        } <= set(item_ids.split(","))
        assert is_contaminated == bool(item_ids)
    assert 0 < sum(row[1] for row in report) < 0.1 * len(report)
