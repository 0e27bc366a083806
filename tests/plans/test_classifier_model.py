from math import exp
from pathlib import Path
from random import Random

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF

from jobweave.operators import naive_bayes
from jobweave.plans.learning import models
from tests.support.compare import values


@pytest.fixture
def examples(spark):
    rng = Random(0)
    terms = [
        [rng.randrange(key % 3 * 20, 90 + key) for _ in range(key % 11)]
        for key in range(100)
    ]
    rows = [
        (key, "train" if key < 70 else "test", str(key % 3), terms[key])
        for key in range(100)
    ]
    return spark.createDataFrame(
        rows, "key int, split string, label string, terms array<int>"
    )


def test_model_stores_only_training_terms_regardless_of_hash_space_size(
    spark, examples, warehouse, monkeypatch
):
    monkeypatch.setattr(models, "HASH_BITS", (22, 22))
    assert (
        models.train_and_classify(examples, warehouse, "wide")
        .filter("predicted IS NOT NULL")
        .count()
        == 100
    )
    (model_path,) = Path(warehouse.folder).glob("models/wide/*/data")
    training_terms = (
        examples.filter("split = 'train'").selectExpr("explode(terms)").distinct()
    )
    assert spark.read.parquet(str(model_path)).count() == training_terms.count()


def test_broadcast_and_shuffle_scoring_matches_dense_model(
    examples, warehouse, many_tasks, monkeypatch
):
    monkeypatch.setattr(naive_bayes, "BROADCAST_COUNTS", 60)
    hashing_tf = HashingTF(
        numFeatures=2 ** models.HASH_BITS[0], inputCol="terms", outputCol="features"
    )
    features = hashing_tf.transform(examples).selectExpr(
        "key", "split", "features", "double(label) AS label"
    )
    dense_model = NaiveBayes(smoothing=models.SMOOTHING).fit(
        features.filter("split = 'train'")
    )
    expected = []
    for row in dense_model.transform(features).orderBy("key").collect():
        exp_sum = sum(
            exp((score - max(row.rawPrediction)) / models.CONFIDENCE_DAMPING)
            for score in row.rawPrediction
        )
        expected.append((row.key, str(int(row.prediction)), pytest.approx(1 / exp_sum)))
    assert (
        values(
            models.train_and_classify(examples, warehouse, "small"),
            "key",
            "predicted",
            "confidence",
        )
        == expected
    )
