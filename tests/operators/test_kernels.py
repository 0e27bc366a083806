"""Property-based tests for the executor-side kernels, run without Spark."""

from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from jobweave.operators import kernels
from tests.support import brute_force

property_test_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)

token_sets = st.tuples(
    st.integers(-1, 1),
    st.sampled_from([None, "x", "y"]),
    st.lists(st.integers(0, 7), unique=True),
)


@property_test_settings
@given(
    st.lists(token_sets, min_size=1, max_size=40),
    st.sampled_from([30, 50, 60, 100]),
    st.integers(1, 50),
)
def test_groups_within_scopes_match_brute_force_for_any_batch_size(
    sets, threshold_percent, batch_size
):
    keyed_rows = sorted(
        ((key, *columns) for key, columns in enumerate(sets)), key=lambda row: row[1]
    )
    schema = pa.schema(
        {
            "key": pa.int64(),
            "scope": pa.int64(),
            "kind": pa.string(),
            "tokens": pa.list_(pa.int64()),
        }
    )
    batches = pa.table(
        [list(column) for column in zip(*keyed_rows)], schema=schema
    ).to_batches(batch_size)
    with patch.object(kernels, "SETS_PER_CHUNK", 5):
        actual = pa.Table.from_batches(
            kernels.similar_within_scopes("key", threshold_percent, iter(batches))
        ).to_pylist()

    expected = brute_force.find_similarity_groups(keyed_rows, threshold_percent)
    assert {row["key"]: row["group"] for row in actual} == expected
    assert all(
        row["members"] == list(expected.values()).count(row["group"]) for row in actual
    )


@property_test_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_local_components_use_min_rank_node_as_root(edges):
    a, b = map(list, zip(*edges))
    (roots,) = kernels.local_components(
        iter([pa.record_batch({"a": a, "b": b, "rank_a": a, "rank_b": b})])
    )
    assert {
        row["node"]: row["root"] for row in roots.to_pylist()
    } == brute_force.find_connected_components(a + b, edges)


@property_test_settings
@given(
    st.lists(
        st.tuples(st.text("ab𠮷", min_size=3), st.text("ab𠮷", min_size=3)), max_size=8
    )
)
def test_ngram_similarities_match_brute_force_jaccard(pairs):
    def get_trigrams(text):
        return {text[start : start + 3] for start in range(len(text) - 2)}

    text_arrays = (
        pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
    )
    with patch.object(kernels, "CHARACTERS_PER_CHUNK", 16):
        actual = kernels.ngram_similarities(*text_arrays, 3).to_pylist()
    assert actual == [
        float(brute_force.jaccard_similarity(get_trigrams(a), get_trigrams(b)))
        for a, b in pairs
    ]


@property_test_settings
@given(st.lists(st.text("ab𠮷", min_size=5), min_size=1, max_size=8))
def test_minhash_signature_is_independent_of_other_texts_in_batch(texts):
    with patch.object(kernels, "CHARACTERS_PER_CHUNK", 16):
        batch_signatures = kernels.minhash_bands(pa.array(texts), 5, 3, 2).to_pylist()
    assert batch_signatures == [
        kernels.minhash_bands(pa.array([text]), 5, 3, 2)[0].as_py() for text in texts
    ]
