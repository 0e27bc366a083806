"""Near-duplicate text detection using MinHash LSH banding (Broder, 1997) with exact verification."""

from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobweave.functions.common import with_pushdown_barrier
from jobweave.functions.text import char_ngrams
from jobweave.operators.bucket_pairs import add_cross_group_scopes
from jobweave.operators.kernels import (
    minhash_bands,
    promising_pairs,
    compute_shingle_masks,
    ngram_similarities,
)
from jobweave.operators.skew import (
    HOT_GROUP_ROWS,
    MAX_HOT_GROUPS,
    join_pair_endpoints,
    with_group_aggregates,
)
from jobweave.sources.scratch import materialize, materialize_and_measure

SHINGLE_LENGTH = 5
MIN_SIMILARITY = 0.8

# Texts collide if they match in any of 80 bands. This misses 0.3% of the pairs exactly at the threshold, while only
# one in 750 pairs with a similarity of 0.4 (typical of shared boilerplate) collides.
BANDS = 80
BAND_SIZE = 12

# Each shingle flips one bit of a text's mask, so the Hamming distance is a lower bound on the differing shingles.
MASK_WORDS = 32

# Each task sorts about this many bucket entries. One in PROBE_STEP texts is sampled up front to detect hot buckets
# that should be spread across tasks; the choice of buckets does not affect the result.
ENTRIES_PER_TASK = 2_000_000
PROBE_STEP = 64

_PERCENT = round(100 * MIN_SIMILARITY)


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """Return the id pairs (a, b) of texts that share an LSH bucket and pass all similarity upper-bound filters."""
    return _find_candidates(texts).select("a", "b")


def near_duplicates(texts: DataFrame) -> DataFrame:
    """Return pairs (a, b, similarity) of texts from different parties that share at least 80% of their shingles.

    `texts` (id, party, text) has one row per distinct text of at least `SHINGLE_LENGTH` characters. Texts are
    shingled over their full length, and similarities are exact rather than estimated.
    """

    @F.arrow_udf("double")
    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return ngram_similarities(left, right, SHINGLE_LENGTH)

    scored = _find_candidates(texts).select(
        "a",
        "b",
        with_pushdown_barrier(compute_similarity("text_a", "text_b")).alias(
            "similarity"
        ),
    )
    return scored.filter(F.col("similarity") >= MIN_SIMILARITY)


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return the distinct `candidate_pairs` with both texts, whose order may not match that of the ids.

    Every text lands in many buckets, so a compact surrogate key replaces its id until the pairs are known.
    """
    keyed = texts.selectExpr(
        "monotonically_increasing_id() AS id",
        "hash(party) AS party",
        "id AS name",
        "text",
    )
    indexed_texts, metrics = materialize_and_measure(keyed, texts=F.count("*"))
    entries = _find_cross_party_entries(indexed_texts, metrics["texts"])
    candidate_texts = materialize(
        indexed_texts.join(entries.select("id").distinct(), "id", "left_semi")
    )
    sides = (
        candidate_texts.selectExpr(
            f"id AS {side}", f"name AS name_{side}", f"text AS text_{side}"
        )
        for side in "ab"
    )
    pairs = join_pair_endpoints(
        materialize(_promising(entries, candidate_texts)), *sides
    )
    return pairs.selectExpr(
        "least(name_a, name_b) AS a",
        "greatest(name_a, name_b) AS b",
        "text_a",
        "text_b",
    )


def _explode_lsh_buckets(texts: DataFrame) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def compute_band_hashes(text: pa.Array) -> pa.Array:
        return minhash_bands(text, SHINGLE_LENGTH, BANDS, BAND_SIZE)

    return texts.select(
        F.explode(compute_band_hashes("text")).alias("bucket"), "party", "id"
    )


def _find_cross_party_entries(texts: DataFrame, num_texts: int) -> DataFrame:
    """Return (bucket, party, id) for multi-party buckets, with each bucket's size (`entries`) and a `host` party.

    Nearly all entries are in singleton buckets. Those are shuffled once and never materialized.
    """
    sample_counts = (
        _explode_lsh_buckets(texts.filter(f"pmod(xxhash64(id), {PROBE_STEP}) = 0"))
        .groupBy("bucket")
        .count()
    )
    hot_buckets = (
        sample_counts.filter(F.col("count") * PROBE_STEP >= HOT_GROUP_ROWS)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_GROUPS)
    )
    flagged = _explode_lsh_buckets(texts).join(
        F.broadcast(materialize(hot_buckets)), "bucket", "left"
    )
    salted = flagged.selectExpr(
        "bucket", "party", "id", "if(count > 0, id, NULL) AS share"
    )
    partitioned = salted.repartition(
        _estimate_num_partitions(texts, num_texts * BANDS), "bucket", "share"
    )
    bucket_window = Window.partitionBy("bucket", "share")
    is_hot_or_cross_party = F.isnotnull("share") | (
        F.min("party").over(bucket_window) < F.max("party").over(bucket_window)
    )
    filtered = materialize(
        partitioned.withColumn("is_kept", is_hot_or_cross_party)
        .filter("is_kept")
        .select("bucket", "party", "id")
    )
    aggregates = {
        "host": F.min_by("party", F.xxhash64("id")),
        "least": F.min("party"),
        "greatest": F.max("party"),
    }
    with_bucket_stats = with_group_aggregates(
        filtered, ["bucket"], "id", entries=F.count("*"), **aggregates
    )
    return materialize(
        with_bucket_stats.filter("least < greatest").drop("least", "greatest")
    )


def _promising(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the within-bucket pairs (a, b) that pass all bounds. Each mask is shuffled once per bucket or block."""

    @F.arrow_udf("shingles bigint, mask array<bigint>")
    def summarize_shingles(text: pa.Array) -> pa.Array:
        return compute_shingle_masks(text, SHINGLE_LENGTH, MASK_WORDS)

    is_hot_bucket = F.col("entries") >= HOT_GROUP_ROWS
    hot_text_ids = materialize(entries.filter(is_hot_bucket).select("id").distinct())
    summaries = texts.select("id", summarize_shingles("text").alias("summary")).select(
        "id", "summary.*"
    )
    summaries = summaries.join(
        _count_shareable_shingles(texts.join(hot_text_ids, "id", "left_semi")),
        "id",
        "left",
    )
    max_overlap = F.when(is_hot_bucket, F.col("shareable")).otherwise(F.col("shingles"))
    eligible_entries = (
        add_cross_group_scopes(entries)
        .join(summaries, "id")
        .filter(max_overlap.isNotNull())
    )
    scoped_entries = eligible_entries.select(
        F.inline("scopes"),
        "id",
        "party",
        "shingles",
        max_overlap.alias("shareable"),
        "mask",
    )
    # A row with a mask is about eight times as wide as a plain bucket entry.
    by_scope = scoped_entries.repartition(
        _estimate_num_partitions(texts, 8 * entries.count()), "scope"
    ).sortWithinPartitions("scope", "side")
    pairs = by_scope.mapInArrow(
        partial(promising_pairs, _PERCENT), "a bigint, b bigint"
    )
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _count_shareable_shingles(texts: DataFrame) -> DataFrame:
    """Return (id, shareable) for texts that share enough shingles with other parties to reach the threshold.

    This prunes texts that add unique wording to a common template, no matter how many such texts there are.
    """
    shingles = texts.select(
        "id", "party", F.explode(char_ngrams("text", SHINGLE_LENGTH)).alias("run")
    )
    hashed = materialize(shingles.withColumn("run", F.xxhash64("run")))
    with_party_range = with_group_aggregates(
        hashed, ["run"], "id", least=F.min("party"), greatest=F.max("party")
    )
    counts = with_party_range.groupBy("id").agg(
        F.count("*").alias("shingles"),
        F.expr("count_if(least < greatest) AS shareable"),
    )
    return counts.filter(f"shareable * 100 >= shingles * {_PERCENT}").drop("shingles")


def _estimate_num_partitions(texts: DataFrame, num_entries: int) -> int:
    return max(
        texts.sparkSession.sparkContext.defaultParallelism,
        ceil(num_entries / ENTRIES_PER_TASK),
    )
