"""Multinomial naive Bayes with the model stored as a DataFrame, so it need not fit in a single process or row."""

from collections.abc import Sequence
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobweave.operators.skew import salted_join
from jobweave.sources.scratch import materialize

# Broadcast at most this many counts, for the most frequent terms. All other terms use a shuffle join.
BROADCAST_COUNTS = 600_000


def count_terms_by_class(examples: DataFrame, classes: int) -> DataFrame:
    """Fit the model on examples (class, terms), returning each `term` with its `counts` by zero-based class index."""
    counts = F.array(
        *(F.count_if(F.col("class") == class_idx) for class_idx in range(classes))
    )
    return (
        examples.select("class", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(counts.alias("counts"))
    )


def compute_class_scores(
    rows: DataFrame,
    model: DataFrame,
    examples: Sequence[int],
    vocabulary: int,
    smoothing: float,
) -> DataFrame:
    """Return (id, scores) for rows (id, terms), where `scores` holds the joint log-likelihood for each class.

    `examples` is the number of training rows per class, and `vocabulary` is the vocabulary size. Both DataFrames are
    read several times.
    """
    classes = range(len(examples))
    class_totals = model.agg(
        *(F.expr(f"coalesce(sum(counts[{class_idx}]), 0)") for class_idx in classes)
    ).first()
    frequency = F.aggregate(
        "counts", F.lit(0).cast("long"), lambda total, count: total + count
    )
    frequent_terms_df = F.broadcast(
        materialize(
            model.orderBy(frequency.desc(), "term").limit(
                BROADCAST_COUNTS // len(classes)
            )
        )
    )

    # A row without terms is kept with a null term, so its scores are just the log priors.
    terms_df = rows.select("id", F.explode_outer("terms").alias("term"))
    rare_terms_df = salted_join(
        terms_df.join(frequent_terms_df, "term", "left_anti"),
        model,
        ["term"],
        spread_by="id",
        how="left",
    )
    term_counts_df = terms_df.join(frequent_terms_df, "term").unionByName(rare_terms_df)
    scores = (
        log(
            (examples[class_idx] + smoothing)
            / (sum(examples) + smoothing * len(classes))
        )
        + F.count("term")
        * log(smoothing / (class_totals[class_idx] + smoothing * vocabulary))
        + F.sum(F.log(1 + F.expr(f"coalesce(counts[{class_idx}], 0)") / smoothing))
        for class_idx in classes
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    return term_counts_df.groupBy("id").agg(
        F.array(*(F.round(score, 9) for score in scores)).alias("scores")
    )
