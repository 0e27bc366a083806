"""Express the matching rule as a set similarity join.

Two postings match if they have the same company and job family, their tiers do not conflict, and the sentence
sets of their descriptions have a Jaccard similarity of at least 60%.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobweave.functions.common import UNKNOWN
from jobweave.functions.text import sentences

MATCH_THRESHOLD_PERCENT = 60
BLOCKING_COLUMNS = ("company_key", "job_family_group")
MATCH_COLUMNS = ("posting_id", *BLOCKING_COLUMNS, "tier", "description")


def hash_sentences(description: str) -> Column:
    """Return sorted 64-bit hashes of a description's distinct sentences. They are a tenth of the size of the text."""
    return F.sort_array(
        F.transform(sentences(description), lambda sentence: F.xxhash64(sentence))
    )


def with_tokens(postings: DataFrame) -> DataFrame:
    """Replace the description with a `tokens` column of sentence hashes."""
    return postings.withColumn("tokens", hash_sentences("description")).drop(
        "description"
    )


def with_scope(
    postings: DataFrame, blocking_columns: Sequence[str] = BLOCKING_COLUMNS
) -> DataFrame:
    """Add the `scope` (hashed blocking key) and `kind` (tier, if known) that restrict similarity join candidates."""
    return postings.withColumns(
        {
            "scope": F.xxhash64(*blocking_columns),
            "kind": F.nullif("tier", F.lit(UNKNOWN)),
        }
    )
