"""Job family and tier classifiers for adverts that the title and experience rules cannot classify."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import UNKNOWN
from jobweave.functions.text import sentences, extract_words
from jobweave.functions.titles import title_bigrams
from jobweave.plans.learning.models import (
    train_and_classify,
    hash_field_terms,
    compute_test_accuracy,
    with_split,
)
from jobweave.plans.quality.evaluation import ADVERT_KEY
from jobweave.plans.standardize.canonical import read_postings
from jobweave.plans.standardize.fields import SKILL_TEXT_COLUMNS
from jobweave.sources.inputs import Inputs
from jobweave.sources.warehouse import Warehouse

# Widths of the overlapping buckets used as salary features, in man-yen (10,000 JPY).
SALARY_STEPS = (50, 100, 200)


def learn_job_family(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a job family classifier on hand labels, so that titles outside the taxonomy also get a family.

    Title character bigrams tolerate misspellings, and words from the text fields provide signal for unseen titles.
    Saves the model and its accuracy on held-out roles.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    postings = read_postings(
        inputs, "posting_id", *ADVERT_KEY, "title", "title_core", *SKILL_TEXT_COLUMNS
    )
    terms = F.concat(
        hash_field_terms(
            "title", title_bigrams(F.coalesce("title_core", "title")), weight=3
        ),
        hash_field_terms("title word", extract_words("title"), weight=3),
        hash_field_terms("text", extract_words(F.concat_ws(" ", *SKILL_TEXT_COLUMNS))),
    )
    labelled = with_split(
        postings.select("posting_id", *ADVERT_KEY, terms.alias("terms")), inputs
    )
    examples = labelled.select(
        "posting_id", "split", F.col("family_label").alias("label"), "terms"
    )
    predictions = train_and_classify(examples, warehouse, "job_family")
    warehouse.table("job_family_quality").replace(compute_test_accuracy(predictions))
    return predictions.selectExpr(
        "posting_id", "split", "predicted AS predicted_family", "confidence"
    )


def learn_tier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a seniority tier classifier on hand labels, so that adverts without years of experience also get a tier.

    Stated years are the strongest feature; without them, the prediction relies on salary and text. Saves the model
    and its accuracy on held-out roles, both overall and for postings whose rule-based tier is unknown.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    fields = ("tier", "salary_min", "title", "description", "requirements")
    postings = read_postings(inputs, "posting_id", *ADVERT_KEY, *fields)
    salary_buckets = F.array(
        *(
            F.struct(F.lit(width), F.floor(F.col("salary_min") / width))
            for width in SALARY_STEPS
        )
    )
    terms = F.concat(
        hash_field_terms(
            "years", F.when(F.col("tier") != UNKNOWN, F.array("tier")), weight=12
        ),
        hash_field_terms(
            "pay", F.when(F.isnotnull("salary_min"), salary_buckets), weight=2
        ),
        hash_field_terms("title", extract_words("title")),
        hash_field_terms("requirements", extract_words("requirements")),
        hash_field_terms("description", sentences("description")),
    )
    label = F.when(
        F.col("tier_label").isin(inputs.rules.tier_names), F.col("tier_label")
    )
    labelled = with_split(
        postings.select("posting_id", *ADVERT_KEY, "tier", terms.alias("terms")), inputs
    )
    examples = labelled.select(
        "posting_id", "split", "tier", label.alias("label"), "terms"
    )
    predictions = train_and_classify(examples, warehouse, "tier")
    warehouse.table("tier_quality").replace(
        compute_test_accuracy(predictions, without_years=F.col("tier") == UNKNOWN)
    )
    return predictions.selectExpr(
        "posting_id", "split", "tier AS rule_tier", "predicted AS predicted_tier"
    )
