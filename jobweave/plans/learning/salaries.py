"""Estimate starting salaries for adverts that do not state one."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.companies import CHANNELS
from jobweave.plans.learning.models import save_and_reload_model
from jobweave.plans.standardize.canonical import read_postings
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.scratch import materialize_and_measure
from jobweave.sources.warehouse import Warehouse

# Postings whose id ends in one of these hex digits are held out.
TEST_DIGITS = ("0", "1", "2")

# Just enough regularization for a unique solution, since the title and family features are collinear.
RIDGE_PENALTY = 1e-3

_CATEGORICAL_FEATURES = ("job_title", "job_family_group", "tier", "location", "channel")


def predict_salaries(
    postings: DataFrame, rules: Rules, warehouse: Warehouse
) -> DataFrame:
    """Fit a linear regression on log-transformed stated salaries, and predict a salary for every posting.

    The log transform keeps salaries that are ten times too high from dominating the fit. The features come from the
    rule tables and are few enough to compute the normal equations in a single pass.
    """
    is_stated = F.isnotnull("salary_min") & ~F.col("is_salary_estimated")
    split = F.when(~is_stated, "unstated").when(
        F.substring("posting_id", -1, 1).isin(*TEST_DIGITS), "test"
    )
    feature_tokens = F.concat(
        F.array_compact(
            F.array(
                *(F.concat(F.lit(f"{name}="), name) for name in _CATEGORICAL_FEATURES)
            )
        ),
        F.transform("skills", lambda skill: F.concat(F.lit("skill="), skill)),
    )
    examples, metrics = materialize_and_measure(
        postings.select(
            "posting_id",
            split.otherwise("train").alias("split"),
            "salary_min",
            feature_tokens.alias("traits"),
        ),
        train_median=F.expr(
            "percentile_approx(if(split = 'train', salary_min, NULL), 0.5)"
        ),
    )
    if metrics["train_median"] is None:
        return examples.selectExpr(
            "posting_id", "split", "salary_min", "double(NULL) AS predicted_salary"
        )

    vocabulary = _build_vocabulary(rules)
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="traits", outputCol="features"
    )
    features = vectorizer.transform(examples)
    training = features.filter("split = 'train'").select(
        "features", F.log1p("salary_min").alias("label")
    )
    fitted = LinearRegression(regParam=RIDGE_PENALTY).fit(training)
    model = save_and_reload_model(
        fitted,
        warehouse,
        "salary",
        {"features": vocabulary, "label": "log1p(salary_min)"},
    )
    estimates = model.transform(features).selectExpr(
        "posting_id", "split", "salary_min", "expm1(prediction) AS predicted_salary"
    )
    warehouse.table("salary_quality").replace(
        estimates.filter("split = 'test'").selectExpr(
            "count(*) AS postings",
            "percentile_approx(abs(predicted_salary - salary_min), 0.5) AS median_error",
            f"percentile_approx(abs({metrics['train_median']}D - salary_min), 0.5) AS median_error_of_constant",
        )
    )
    return estimates


def estimate_missing_salaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on adverts with a stated starting salary, and estimate the missing salaries."""
    inputs = Inputs(spark, data_dir)
    postings = read_postings(
        inputs,
        "posting_id",
        "salary_min",
        "is_salary_estimated",
        "skills",
        *_CATEGORICAL_FEATURES,
    )
    return predict_salaries(postings, inputs.rules, Warehouse(spark, output_dir))


def _build_vocabulary(rules: Rules) -> list[str]:
    categories = {
        "job_title": [rule.job_title for rule in rules.titles],
        "job_family_group": rules.families,
        "tier": rules.tier_names,
        "location": [place.location for place in rules.places],
        "channel": CHANNELS,
        "skill": rules.skills,
    }
    return [
        f"{feature}={value}" for feature in categories for value in categories[feature]
    ]
