"""Benchmark decontamination using edit distance matching with a pigeonhole filter.

A document is contaminated if it contains a span within a small word-level edit distance (insertions, deletions and
substitutions) of a benchmark item. Exact matches on item segments generate candidates and Myers' algorithm verifies
them, so no match within the edit budget is missed. The corpus is scanned without a shuffle. Items are broadcast in
size-bounded blocks, and each block requires one corpus scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobweave.llm.documents import transform_chunks, map_chunks, select_texts
from jobweave.llm.kernels.edit_matching import ItemIndex
from jobweave.sources.scratch import materialize


@dataclass(frozen=True)
class MatchConfig:
    """Benchmark matching settings.

    A match allows edits to at most `error_percent` percent of an item's words. Items with fewer than `min_words`
    words are too short to indicate leakage.
    """

    error_percent: int = 20
    min_words: int = 5
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if not 0 <= self.error_percent < 100:
            raise ValueError("error_percent must be from 0 to 99")


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return one row (doc_id, item_id, item_words, edits) per document row and matching benchmark item (item_id, text).

    Matching ignores case, character width, punctuation and whitespace. Null and empty texts on either side never
    match. Null and duplicate IDs are passed through. Texts are not truncated, and extra columns are ignored.
    """
    schema = "doc_id long, item_id long, item_words long, edits long"
    leak_dfs = (
        map_chunks(select_texts(documents_df), block.leaks, schema)
        for block in _blocks(benchmark_df, config)
    )
    return reduce(DataFrame.union, leak_dfs)


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop the documents that `find_leaks` would flag, preserving all columns."""
    for block_index, block in enumerate(_blocks(benchmark_df, config)):
        documents_df = transform_chunks(
            materialize(documents_df) if block_index else documents_df, block.clean_rows
        )
    return documents_df


class _BenchmarkBlock:
    """A broadcast block of benchmark items. Each task builds its own index over the items."""

    def __init__(self, items: Broadcast, config: MatchConfig):
        self._items = items
        self._matching = config

    @cached_property
    def _index(self) -> ItemIndex:
        texts = self._items.value["text"].combine_chunks()
        return ItemIndex(texts, self._matching.error_percent, self._matching.min_words)

    def leaks(self, batch: pa.RecordBatch) -> list:
        row_indices, item_indices, item_words, edits = (
            np.array(self._index.leaks(batch["text"]), np.int64).reshape(-1, 4).T
        )
        item_ids = self._items.value["item_id"].combine_chunks()
        return [
            batch["doc_id"].take(row_indices),
            item_ids.take(item_indices),
            item_words,
            edits,
        ]

    def clean_rows(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        is_clean = np.ones(len(batch), bool)
        is_clean[[leak.row for leak in self._index.leaks(batch["text"])]] = False
        return batch.filter(is_clean)


def _blocks(benchmark_df: DataFrame, config: MatchConfig) -> Iterator[_BenchmarkBlock]:
    items_df = (
        benchmark_df.selectExpr("bigint(item_id) AS item_id", "string(text) AS text")
        .dropna(subset="text")
        .distinct()
    )
    (total_bytes,) = items_df.agg(F.sum(F.octet_length("text") + 16)).first()
    block_count = ceil((total_bytes or 1) / config.block_bytes)
    for block_index in range(block_count):
        block = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), block_count) == block_index
        ).toArrow()
        yield _BenchmarkBlock(
            benchmark_df.sparkSession.sparkContext.broadcast(block), config
        )
