import os
from collections import Counter
from itertools import groupby
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobweave.llm.jobs import TOKENIZER_FILE, packed_documents
from jobweave.llm.packing import (
    build_packed_sequences,
    assign_sequences,
    shortest_pack_first,
    tokenize_into_pieces,
)
from tests.llm.support import (
    documents,
    make_edge_case_texts,
    generate_text,
    stored,
    collect_tuples,
)


def load(filename=TOKENIZER_FILE):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def encode_token_ids(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def get_sequence_lengths(assignments):
    """Return the length of each sequence, asserting that sequence IDs and offsets are contiguous."""
    lengths = []
    sorted_rows = sorted(collect_tuples(assignments, "sequence_id", "offset", "length"))
    for sequence_id, pieces in groupby(sorted_rows, key=lambda row: row[0]):
        assert sequence_id == len(lengths)
        lengths.append(0)
        for _, offset, length in pieces:
            assert offset == lengths[-1]
            lengths[-1] += length
    return lengths


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_packing_patterns_match_naive_greedy_packing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 32:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    patterns = shortest_pack_first(histogram, 32)
    packs = [
        Counter(dict(contents))
        for num_sequences, contents in patterns
        for _ in range(num_sequences)
    ]
    assert sum(packs, Counter()) == histogram
    assert sorted(sum(pack.elements()) for pack in packs) == sorted(pack_lengths)


def test_pattern_count_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // (length + 500) for length in range(1, 2049)}
    assert len(shortest_pack_first(histogram, 2048)) <= 2 * 2048


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, name):
    fragments = [
        *"a  \n\n\t\r'.1éà日あ😀\x85\xa0\u3000\u2028\x1c\0",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    texts = [
        "".join(
            fragments[n]
            for n in np.random.default_rng(seed).integers(0, len(fragments), 200)
        )
        for seed in range(300)
    ]
    tokenizer = load(name)
    actual = dict(
        collect_tuples(
            tokenize_into_pieces(documents(spark, enumerate(texts)), tokenizer, 1),
            "doc_id",
            "ids",
        )
    )
    assert actual == {
        doc_id: encode_token_ids(tokenizer, text).tobytes()
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [
            *make_edge_case_texts(),
            *((n, generate_text(n, n)) for n in range(40)),
            (99, "a" + " a" * 62),
        ],
    ],
)
def test_packed_sequences_contain_each_piece_exactly_once(spark, many_tasks, texts):
    tokenizer = load()
    assignments = assign_sequences(
        tokenize_into_pieces(documents(spark, texts), tokenizer, 1, capacity=64),
        capacity=64,
    )
    assert max(get_sequence_lengths(assignments), default=0) <= 64
    actual = Counter()
    for ids, doc_ids, lengths in collect_tuples(
        build_packed_sequences(assignments, pad_id=7, capacity=64),
        "ids",
        "doc_ids",
        "lengths",
    ):
        *pieces, padding = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths))
        assert padding.tolist() == [7] * (
            0 if sum(lengths).bit_count() == 1 else 64 - sum(lengths)
        )
        actual.update(zip(doc_ids, map(tuple, pieces)))
    encoded = [(doc_id, encode_token_ids(tokenizer, text)) for doc_id, text in texts]
    expected = (
        (doc_id, tuple(ids[start : start + 64]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )
    assert actual == Counter(expected)


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        assign_sequences(spark.createDataFrame([(9,)], "length long"), capacity=8)


def test_packs_entire_sample_with_minimal_padding(spark, sample_dir):
    assignments = packed_documents(spark, sample_dir).toArrow()
    tokenizer = load()
    encoded = [
        (doc_id, encode_token_ids(tokenizer, text))
        for doc_id, text in stored(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 2048]),
            crc32(ids[start : start + 2048]),
            len(ids),
        )
        for doc_id, ids in encoded
        for start in range(0, len(ids), 2048)
    ]
    assert sorted(
        collect_tuples(
            assignments, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
        )
    ) == sorted(expected)
    lengths = get_sequence_lengths(assignments)
    assert max(lengths) == 2048 and np.mean(lengths) > 0.98 * 2048
