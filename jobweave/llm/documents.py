"""Helpers for applying kernels to a documents DataFrame with at least the columns `doc_id` and `text`."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobweave.llm.kernels.arrays import find_run_offsets

# Approximate amount of text per kernel call. Documents are never split, so a long one can exceed it.
CHUNK_BYTES = 2 << 20
_ROW_OVERHEAD = 256
_MAX_ID = 2**63 - 1


def ordinal() -> Column:
    """Return a sort key that orders documents by doc_id, nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only doc_id and text, so other columns are pruned and cannot collide with an operator's columns."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by text size, so kernel memory usage does not depend on the session config."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD
        )
        for start, end in pairwise(
            find_run_offsets(np.cumsum(row_sizes) // CHUNK_BYTES)
        ):
            yield batch[start:end]


def map_chunks(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply `kernel` to each chunk of rows. It must return the output columns in `schema` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield pa.record_batch(list(kernel(chunk)), schema=arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def transform_chunks(
    documents: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Filter or rewrite documents chunk by chunk, preserving all columns regardless of their names."""
    renamed = documents.toDF(
        *(
            name if name == "text" else f"_{index}"
            for index, name in enumerate(documents.columns)
        )
    )
    return renamed.mapInArrow(
        lambda batches: map(func, split_batches(batches)), renamed.schema
    ).toDF(*documents.columns)
