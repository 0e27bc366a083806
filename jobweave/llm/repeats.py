"""Exact substring deduplication: remove passages seen in an earlier document, using a distributed suffix merge sort.

Each task sorts the suffixes of its texts and shuffles them as front-coded runs to the partitions of the suffix array.
Each partition merges its runs with a loser tree, and the resulting longest common prefix (LCP) lengths identify
duplicate windows. Comparisons use raw bytes, never hashes. See `kernels/suffixes.py` for why a sparse suffix array
is sufficient.

Each task writes to at most `fan_out` others, which keeps runs long at any scale, so a large corpus needs several
levels of shuffle and merge. Its partitions are then sorted in as many sequential passes, one subset per pass, so the
shuffle files of all levels combined never exceed those of a single full shuffle. Identical suffixes are deduplicated
at every level, so duplicates cannot skew a partition. A skewed anchor (one with many distinct contexts, such as
boilerplate) has its windows distributed across all partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from jobweave.llm.documents import map_chunks, ordinal, split_batches, select_texts
from jobweave.llm.kernels.arrays import (
    counts_to_offsets,
    flatten_strings,
    hash_rows,
    find_run_offsets,
)
from jobweave.llm.kernels.suffixes import (
    ANCHOR_BYTES,
    MARK_DTYPE,
    POSITION_DTYPE,
    REPEATED,
    Suffixes,
    SuffixWindows,
    deduplicate_suffixes,
    common_prefix_lengths,
    concat_suffixes,
    argsort_keys,
)
from jobweave.llm.stages import settle

# Caps the broadcast list of skewed anchors at 8 MB. The list only affects partition balance, never the result.
MAX_SKEWED_ANCHORS = 1 << 20
_SKEW_SAMPLE_THRESHOLD = 16
_ENCODE_BATCH_SIZE = 8_192

_RUNS_SCHEMA = "task int, run array<binary>, marks binary"
_MARKS_SCHEMA = "ordinal long, variant long, start int, windows int, like int"


class SortLayout(NamedTuple):
    """The sort plan: each of `passes` sorts a subset of the suffixes through `levels` `fan_out`-way shuffles."""

    passes: int
    levels: int
    fan_out: int

    @property
    def parts(self) -> int:
        return self.fan_out**self.levels


@dataclass(frozen=True)
class SortSizes:
    """Per-task sizing for the sort, including text bytes per partition and suffixes sorted per batch."""

    part_bytes: int = 4 << 20
    sorted_suffixes: int = 300_000
    crowded_anchor_suffixes: int = 32_768
    fan_out: int = 2_048

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    def layout(self, total_bytes: int) -> SortLayout:
        num_partitions = max(ceil(total_bytes / self.part_bytes), 1)
        passes = self._levels(num_partitions)
        num_partitions = ceil(num_partitions / passes)
        levels = self._levels(num_partitions)
        return SortLayout(passes, levels, ceil(num_partitions ** (1 / levels)))

    def _levels(self, num_partitions: int) -> int:
        return next(
            levels for levels in count(1) if self.fan_out**levels >= num_partitions
        )


def remove_repeats(
    documents: DataFrame, min_bytes: int = 50, sizes: SortSizes = SortSizes()
) -> DataFrame:
    """Remove duplicate passages and return one row (doc_id, n_bytes, removed, kept) per input row.

    A byte is removed if it lies in a substring of `min_bytes` bytes that also occurs in a document with a smaller
    doc_id. `removed` lists the maximal spans (start, end exclusive) of those bytes. `kept` holds the remaining bytes
    and is binary because a span may end inside a multi-byte character.

    Null text is treated as empty, and a null doc_id sorts last. Rows that share a doc_id are not deduplicated against
    each other, nor is a text against itself. Texts are never truncated, and other columns are ignored.
    """
    windows = SuffixWindows(min_bytes)
    texts_df = select_texts(documents).withColumn("ordinal", ordinal())
    total_bytes, has_duplicate_ids = texts_df.selectExpr(
        "sum(octet_length(text))", "count(DISTINCT ordinal) < count(*)"
    ).first()
    # Every suffix carries its document key, so only add a text hash to the key when ids are not unique.
    texts_df = texts_df.withColumn(
        "variant", F.xxhash64("text") if has_duplicate_ids else F.lit(0).cast("long")
    )
    marks_df = _compute_marks(texts_df.drop("doc_id"), windows, total_bytes or 0, sizes)
    doc_marks_df = marks_df.groupBy("ordinal", "variant").agg(
        F.collect_list(F.struct("start", "windows", "like")).alias("marks"),
        F.min("like").alias("least_like"),
    )
    marked_df = texts_df.join(
        doc_marks_df.filter(F.col("least_like") == REPEATED),
        ["ordinal", "variant"],
        "left",
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_chunks(
        marked_df.select("doc_id", "text", "marks"),
        lambda batch: _remove_marked_spans(batch, windows),
        schema,
    )


@dataclass(frozen=True)
class _Exchange:
    """The sort and merge steps of one pass.

    `share` is the pass index and `crowded` holds the skewed anchor hashes. At each level, a group of `stride`
    consecutive tasks handles the suffixes of `stride` partitions.
    """

    windows: SuffixWindows
    layout: SortLayout
    crowded: Broadcast
    share: int

    def sort(
        self, batches: Iterator[pa.RecordBatch], batch_size: int, stride: int
    ) -> Iterator[pa.RecordBatch]:
        split_suffixes = map(self._spread, _iter_suffixes(batches, self.windows))
        for suffixes in _rebatch_suffixes(
            map(self._own_share, split_suffixes), batch_size
        ):
            sender_id = int(hash_rows(suffixes.places[:1].view(np.uint8)[None])[0])
            suffixes = suffixes.take(argsort_keys(suffixes.keys))
            suffixes, _, marks = deduplicate_suffixes(
                suffixes, common_prefix_lengths(suffixes.keys)
            )
            yield self._runs(suffixes, marks, sender_id, stride)
            del suffixes, marks

    def forward(self, runs: pa.Table, stride: int) -> pa.Table:
        suffixes, _, marks = self._merged(runs)
        return pa.table(self._runs(suffixes, marks, runs["task"][0].as_py(), stride))

    def finish(self, runs: pa.Table) -> pa.Table:
        suffixes, lcp_lengths, marks = self._merged(runs)
        marks = np.concatenate([marks, self.windows.repeats(suffixes, lcp_lengths)])
        return pa.table({name: marks[name] for name in MARK_DTYPE.names}).sort_by(
            "ordinal"
        )

    def _merged(self, runs: pa.Table) -> tuple[Suffixes, np.ndarray, np.ndarray]:
        suffixes, lcp_lengths, marks = deduplicate_suffixes(
            *self.windows.merged(runs["run"].to_pylist())
        )
        upstream_marks = np.frombuffer(b"".join(runs["marks"].to_pylist()), MARK_DTYPE)
        return suffixes, lcp_lengths, np.concatenate([upstream_marks, marks])

    def _runs(
        self, suffixes: Suffixes, marks: np.ndarray, sender_id: int, stride: int
    ) -> pa.RecordBatch:
        """Partition a sorted run across the next level's tasks, forwarding the accumulated marks with it."""
        task_ids = (
            self._routes(suffixes) % self.layout.parts // stride * stride
            + sender_id % stride
        ).astype(np.int32)
        order = np.argsort(task_ids, kind="stable")
        offsets, runs = find_run_offsets(task_ids[order]), []
        for start, end in pairwise(
            offsets[find_run_offsets(offsets[:-1] // _ENCODE_BATCH_SIZE)]
        ):
            runs += self.windows.front_coded(
                suffixes.take(order[start:end]),
                find_run_offsets(task_ids[order[start:end]]),
            )
        mark_chunks = [chunk.tobytes() for chunk in np.array_split(marks, len(runs))]
        return pa.record_batch(
            {"task": task_ids[order[offsets[:-1]]], "run": runs, "marks": mark_chunks}
        )

    def _spread(self, suffixes: Suffixes) -> Suffixes:
        """Split suffixes with a skewed anchor into one suffix per window, so they can be partitioned by full key."""
        _, is_skewed = self._anchor_hashes(suffixes)
        skewed = suffixes.take(np.flatnonzero(is_skewed))
        non_skewed = suffixes.take(np.flatnonzero(~is_skewed))
        return concat_suffixes([non_skewed, self.windows.split(skewed)])

    def _own_share(self, suffixes: Suffixes) -> Suffixes:
        if self.layout.passes == 1:
            return suffixes
        pass_indices = self._routes(suffixes) // self.layout.parts % self.layout.passes
        return suffixes.take(np.flatnonzero(pass_indices == self.share))

    def _routes(self, suffixes: Suffixes) -> np.ndarray:
        """Return partitioning hashes that co-locate all suffixes that must be compared."""
        partition_hashes, is_skewed = self._anchor_hashes(suffixes)
        partition_hashes[is_skewed] = hash_rows(suffixes.keys[is_skewed])
        return partition_hashes

    def _anchor_hashes(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        hashes = hash_rows(suffixes.keys[:, :ANCHOR_BYTES])
        skewed_hashes = self.crowded.value
        return hashes, np.searchsorted(skewed_hashes, hashes) < np.searchsorted(
            skewed_hashes, hashes, side="right"
        )


def _compute_marks(
    texts_df: DataFrame, windows: SuffixWindows, total_bytes: int, sizes: SortSizes
) -> DataFrame:
    """Materialize and union the marks from all passes. Each pass deletes its shuffle files before the next starts."""
    layout = sizes.layout(total_bytes)
    skewed_anchors = texts_df.sparkSession.sparkContext.broadcast(
        _find_skewed_anchors(texts_df, windows, sizes)
    )
    exchanges = (
        _Exchange(windows, layout, skewed_anchors, pass_index)
        for pass_index in range(layout.passes)
    )
    return reduce(
        DataFrame.union,
        (
            settle(_compute_pass_marks(texts_df, exchange, sizes))
            for exchange in exchanges
        ),
    )


def _compute_pass_marks(
    texts_df: DataFrame, exchange: _Exchange, sizes: SortSizes
) -> DataFrame:
    first_stride, *strides = (
        exchange.layout.fan_out**level
        for level in reversed(range(exchange.layout.levels))
    )

    def merge_and_forward(runs_df: DataFrame, stride: int) -> DataFrame:
        return _group_by_task(runs_df).applyInArrow(
            lambda runs: exchange.forward(runs, stride), _RUNS_SCHEMA
        )

    runs_df = texts_df.mapInArrow(
        lambda batches: exchange.sort(batches, sizes.sorted_suffixes, first_stride),
        _RUNS_SCHEMA,
    )
    for stride in strides:
        runs_df = merge_and_forward(runs_df, stride)
    return _group_by_task(runs_df).applyInArrow(
        lambda runs: exchange.finish(runs), _MARKS_SCHEMA
    )


def _group_by_task(runs_df: DataFrame) -> GroupedData:
    """Group runs by task, assigning the equally sized tasks to partitions round-robin. Hashing would cause skew."""
    num_partitions = int(runs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs_df.repartitionById(num_partitions, "task").groupBy("task")


def _find_skewed_anchors(
    texts_df: DataFrame, windows: SuffixWindows, sizes: SortSizes
) -> np.ndarray:
    """Return the sorted hashes of anchors with many distinct suffixes, estimated from a hash sample of all suffixes."""
    sample_modulus = max(sizes.crowded_anchor_suffixes // _SKEW_SAMPLE_THRESHOLD, 1)

    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _rebatch_suffixes(
            _iter_suffixes(batches, windows), sizes.crowded_anchor_suffixes
        ):
            key_hashes = hash_rows(suffixes.keys).view(np.int64)
            sample_indices = np.flatnonzero(key_hashes % sample_modulus == 0)
            anchor_hashes = hash_rows(
                suffixes.keys[sample_indices, :ANCHOR_BYTES]
            ).view(np.int64)
            yield pa.record_batch(
                {"anchor": anchor_hashes, "key": key_hashes[sample_indices]}
            )

    anchor_counts_df = (
        texts_df.mapInArrow(sample_suffixes, "anchor long, key long")
        .distinct()
        .groupBy("anchor")
        .count()
    )
    skewed_df = anchor_counts_df.filter(
        F.col("count") >= _SKEW_SAMPLE_THRESHOLD
    ).orderBy(F.desc("count"), "anchor")
    return np.sort(
        skewed_df.limit(MAX_SKEWED_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
        .view(np.uint64)
    )


def _iter_suffixes(
    batches: Iterator[pa.RecordBatch], windows: SuffixWindows
) -> Iterator[Suffixes]:
    for batch in split_batches(batches):
        doc_positions = np.zeros(len(batch), POSITION_DTYPE)
        doc_positions["ordinal"], doc_positions["variant"] = (
            batch["ordinal"],
            batch["variant"],
        )
        yield from windows.sample(*flatten_strings(batch["text"]), doc_positions)


def _rebatch_suffixes(
    suffix_batches: Iterator[Suffixes], batch_size: int
) -> Iterator[Suffixes]:
    """Regroup suffixes into non-empty batches of roughly `batch_size`."""
    buffer, num_buffered = [], 0
    for suffixes in suffix_batches:
        buffer.append(suffixes)
        num_buffered += len(suffixes)
        if num_buffered >= batch_size:
            buffer = [concat_suffixes(buffer)]
            num_buffered = 0
            yield buffer.pop()
    if num_buffered:
        yield concat_suffixes(buffer)


def _remove_marked_spans(batch: pa.RecordBatch, windows: SuffixWindows) -> list:
    texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
    mark_fields = [field.to_numpy() for field in batch["marks"].flatten().flatten()]
    offsets = counts_to_offsets(batch["marks"].value_lengths().fill_null(0).to_numpy())
    removed_spans, deduplicated_texts = [], []
    for text, (start, end) in zip(texts, pairwise(offsets)):
        spans = (
            windows.removed_spans(
                len(text), *(field[start:end] for field in mark_fields)
            ).tolist()
            if end > start
            else []
        )
        removed_spans.append([tuple(span) for span in spans])
        deduplicated_texts.append(
            b"".join(
                text[a:b]
                for (_, a), (b, _) in pairwise([(0, 0), *spans, (len(text), 0)])
            )
        )
    return [
        batch["doc_id"],
        [len(text) for text in texts],
        removed_spans,
        deduplicated_texts,
    ]
