"""A learned alternative to rule-based matching that also handles misspelt company names and missing descriptions.

Postings that share a blocking key, such as a sentence or a company and title, form a candidate group. A model uses
their agreement on other attributes to predict whether the whole group is one position, and overlapping accepted
groups are merged. All model features are aggregates, so the cost of a group is linear in its size.
"""

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobweave.functions.common import UNKNOWN
from jobweave.functions.text import normalize_for_comparison, split_list_items
from jobweave.operators.components import connected_components
from jobweave.operators.reports import explode_report_rows
from jobweave.operators.skew import with_group_aggregates
from jobweave.plans.learning.models import save_and_reload_model, with_split
from jobweave.plans.quality.evaluation import (
    ADVERT_KEY,
    ROLE_LABELS,
    compute_pairwise_metrics,
)
from jobweave.plans.resolve.profiles import hash_sentences
from jobweave.plans.standardize.canonical import read_postings
from jobweave.sources.inputs import Inputs
from jobweave.sources.scratch import materialize, materialize_and_measure, scratch_scope
from jobweave.sources.warehouse import Warehouse

# Attribute combinations used as blocking keys, in addition to each sentence. All fields of a key must be non-null.
BLOCKING_KEY_FIELDS = (
    ("company", "title"),
    ("company", "requirements"),
    ("company", "title", "requirements", "location"),
    ("company", "job", "tier", "location"),
    ("company", "job", "salary"),
)

# Agreement on an attribute is checked using the group's min and max. Company names, sentences and preferred items
# are compared exactly between each posting and the first in its group, and the worst result is used.
COMPARED_ATTRIBUTES = ("company", "title", "job", "requirements", "tier", "location")
_COMPARISON_COLUMNS = (
    *COMPARED_ATTRIBUTES,
    "salary",
    "first_seen",
    "name",
    "sentences",
    "items",
)
_OVERLAP_EXPRESSIONS = {
    "company_edits": "levenshtein(a.name, b.name)",
    **{
        f"shared_{name}": f"size(array_intersect(a.{name}, b.{name}))"
        for name in ("sentences", "items")
    },
    **{
        f"fewer_{name}": f"least(size(a.{name}), size(b.{name}))"
        for name in ("sentences", "items")
    },
    "more_sentences": "greatest(size(a.sentences), size(b.sentences))",
}
_AGREEMENT_FEATURES = {
    **{
        f"same_{attr}": f"count({attr}) = count(*) AND min({attr}) = max({attr})"
        for attr in COMPARED_ATTRIBUTES
    },
    "similar_company": "max(company_edits) <= 2",
    "sentences_of_either": "min(shared_sentences / greatest(more_sentences + fewer_sentences - shared_sentences, 1))",
    "sentences_of_shorter": "min(shared_sentences / greatest(fewer_sentences, 1))",
    "sentences_of_longer": "min(try_divide(more_sentences, more_sentences + fewer_sentences - shared_sentences))",
    "shared_items": "min(shared_items)",
    "close_salary": "count(salary) > 1 AND max(salary) - min(salary) <= 6",
}
_DISAGREEMENT_FEATURES = {
    **{
        f"other_{attr}": f"min({attr}) != max({attr})"
        for attr in ("job", "tier", "location")
    },
    "unshared_sentences": "ln(1 + max(fewer_sentences - shared_sentences))",
    "unshared_items": "ln(1 + max(fewer_items - shared_items))",
    "distant_salary": "max(salary) - min(salary) > 50",
    "days_apart": "ln(1 + (max(first_seen) - min(first_seen)) / 86400)",
}
GROUP_FEATURES = _AGREEMENT_FEATURES | _DISAGREEMENT_FEATURES

# Synthetic examples that allow training even when the hand labels contain only one class: exact duplicates,
# unrelated adverts, a matching advert from another company, and different roles with the same company and title.
_SEED_EXAMPLES = (
    (set(_AGREEMENT_FEATURES), 1),
    (set(_DISAGREEMENT_FEATURES), 0),
    (set(_AGREEMENT_FEATURES) - {"same_company", "similar_company"}, 0),
    (
        {
            "same_company",
            "similar_company",
            "same_title",
            "same_job",
            "unshared_sentences",
            "distant_salary",
        },
        0,
    ),
)

# A false positive merges positions permanently, while a false negative is usually recovered by other blocking keys.
MIN_MATCH_PROBABILITY = 0.8
RIDGE_PENALTY = 1e-3
MAX_ITERATIONS = 25

# A blocking key is common if at least this many postings share it and it is among the MAX_COMMON_BLOCKING_KEYS most
# frequent. This only selects the join strategy for its group and never affects the result.
COMMON_CLUE_POSTINGS = 32
MAX_COMMON_BLOCKING_KEYS = 32_768

_SOURCE_FIELDS = (
    "company_key",
    "title_core",
    "job_title",
    "tier",
    "location",
    "salary_min",
    "description",
    "requirements",
    "preferred",
    "first_fetched_at",
)


def extract_posting_attributes(postings: DataFrame) -> DataFrame:
    """Extract each posting's matching attributes: company name, text hashes, salary and first-seen time.

    `id` is a surrogate key for shuffles: the first 64 bits of the posting_id digest, with the same sort order.
    """
    text_columns = {
        "company": "company_key",
        "title": "title_core",
        "job": "job_title",
        "requirements": "requirements",
        "tier": F.nullif("tier", F.lit(UNKNOWN)),
        "location": "location",
    }
    return postings.withColumn("sentences", hash_sentences("description")).select(
        "posting_id",
        F.conv(F.substring("posting_id", 1, 16), 16, -10)
        .cast("long")
        .bitwiseXOR(-(2**63))
        .alias("id"),
        *ADVERT_KEY,
        "sentences",
        *(
            F.when(F.isnotnull(text), F.xxhash64(normalize_for_comparison(text))).alias(
                attr
            )
            for attr, text in text_columns.items()
        ),
        F.transform(
            split_list_items(normalize_for_comparison("preferred")),
            lambda item: F.xxhash64(item),
        ).alias("items"),
        F.col("company_key").alias("name"),
        F.col("salary_min").alias("salary"),
        F.unix_seconds("first_fetched_at").alias("first_seen"),
    )


class CandidateGroups:
    """Groups of postings that share a blocking key (`clue`). Each member is compared with its group's `first` posting.

    For a common key, such as a boilerplate sentence, the first posting is broadcast to avoid shuffling the members.
    For all other keys, a posting is shuffled to the first posting only once, however many keys the two share.
    """

    def __init__(self, attributes: DataFrame, *extra_columns: str):
        field_keys = (
            F.when(
                F.expr(" AND ".join(f"{name} IS NOT NULL" for name in names)),
                F.xxhash64(F.lit(index), *names),
            )
            for index, names in enumerate(BLOCKING_KEY_FIELDS)
        )
        blocking_key = F.explode(
            F.concat("sentences", F.array_compact(F.array(*field_keys)))
        )
        posting = F.struct(*_COMPARISON_COLUMNS, *extra_columns).alias("a")
        postings = attributes.select("id", posting)
        posting_keys = attributes.select("id", posting, blocking_key.alias("clue"))
        first_postings = postings.toDF("first", "b")

        key_counts = (
            posting_keys.groupBy("clue")
            .count()
            .filter(F.col("count") >= COMMON_CLUE_POSTINGS)
        )
        common_keys = F.broadcast(
            materialize(
                key_counts.orderBy(F.desc("count"), "clue").limit(
                    MAX_COMMON_BLOCKING_KEYS
                )
            )
        )
        first_ids = (
            posting_keys.join(common_keys, "clue", "left_semi")
            .groupBy("clue")
            .agg(F.min("id").alias("first"))
        )
        self._of_common = posting_keys.join(
            F.broadcast(
                materialize(first_postings.join(F.broadcast(first_ids), "first"))
            ),
            "clue",
        )

        key_window = Window.partitionBy("clue")
        other_keys = posting_keys.join(common_keys, "clue", "left_anti").select(
            "id",
            "clue",
            F.min("id").over(key_window).alias("first"),
            F.count("*").over(key_window).alias("size"),
        )
        shared_keys = other_keys.filter("size > 1").repartition("id")
        pairs = shared_keys.groupBy("id", "first").agg(
            F.collect_list("clue").alias("clues")
        )
        pairs_with_member = pairs.join(postings, "id").withColumn(
            "a", F.when(F.col("id") != F.col("first"), F.col("a"))
        )
        joined_pairs = pairs_with_member.join(first_postings, "first").withColumn(
            "a", F.coalesce("a", "b")
        )
        self._of_others = self._compared(joined_pairs).withColumn(
            "clue", F.explode("clues")
        )

    def described(self, *aggregates: Column) -> DataFrame:
        """Return one row per group, with the `GROUP_FEATURES` vector as `features` and any extra `aggregates`."""
        members = self._compared(self._of_common), self._of_others
        common_groups, other_groups = (self._groups(df, *aggregates) for df in members)
        return common_groups.union(other_groups).drop("first", "clue", "near")

    def links(self, model: Model) -> DataFrame:
        """Return edges (a, b, company) from each member to the first posting, for the groups the model accepts."""
        accepted = model.transform(
            self._groups(self._compared(self._of_common))
        ).filter("prediction = 1")
        common_members = self._of_common.join(
            F.broadcast(materialize(accepted.select("clue"))), "clue"
        )
        other_predictions = model.transform(
            self._groups(self._of_others, F.collect_list("id").alias("ids"))
        )
        edges = (
            other_predictions.filter("prediction = 1")
            .selectExpr("explode(ids) AS id", "first", "near")
            .distinct()
        )
        return (
            edges.union(common_members.select("id", "first", "b.company"))
            .toDF("a", "b", "company")
            .filter("a != b")
        )

    @staticmethod
    def _compared(pairs: DataFrame) -> DataFrame:
        overlaps = (
            F.expr(f"if(id != first, {expr}, NULL)").alias(name)
            for name, expr in _OVERLAP_EXPRESSIONS.items()
        )
        return pairs.select(
            "*", "a.*", F.col("b.company").alias("near"), *overlaps
        ).drop("a", "b")

    @staticmethod
    def _groups(members: DataFrame, *aggregates: Column) -> DataFrame:
        features = F.array(
            *(
                F.expr(f"coalesce(double({feature}), 0)")
                for feature in GROUP_FEATURES.values()
            )
        )
        return members.groupBy("first", "clue", "near").agg(
            array_to_vector(features).alias("features"), *aggregates
        )


def predict_match_edges(
    attributes: DataFrame, train_fraction: float | None, warehouse: Warehouse
) -> DataFrame:
    """Fit a logistic regression on the train split and return edges (a, b, company) for the groups it accepts."""
    if not train_fraction:
        return attributes.selectExpr("id AS a", "id AS b", "company").limit(0)
    is_same_role = F.expr("int(min(role_id) = max(role_id)) AS label")
    labelled = CandidateGroups(
        attributes.filter("split = 'train'"), "role_id"
    ).described(is_same_role)
    seed_examples = explode_report_rows(
        {
            "features": array_to_vector(
                F.lit([float(name in active_features) for name in GROUP_FEATURES])
            ),
            "label": label,
        }
        for active_features, label in _SEED_EXAMPLES
    )
    examples = materialize(
        labelled.union(attributes.sparkSession.range(0, 1, 1, 1).select(seed_examples))
    )

    # Up-weight negatives: chance collisions between positions are rarer in the train split than in the full dataset.
    weighted = examples.withColumn(
        "weight", F.when(F.col("label") == 1, 1.0).otherwise(1 / train_fraction)
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=RIDGE_PENALTY,
        maxIter=MAX_ITERATIONS,
        threshold=MIN_MATCH_PROBABILITY,
    )
    metadata = {"features": list(GROUP_FEATURES), "label": "the group is one position"}
    model = save_and_reload_model(
        regression.fit(weighted), warehouse, "position_matcher", metadata
    )
    return CandidateGroups(attributes).links(model)


def learned_positions(attributes: DataFrame, links: DataFrame) -> DataFrame:
    """Return every posting with its split, labels, `position_id` and the number of `postings` in that position."""
    components = connected_components(links, near="company").toDF("id", "group")
    clustered = attributes.select("id", "posting_id", "split", *ROLE_LABELS).join(
        components, "id", "left"
    )
    clustered = clustered.withColumn("group", F.coalesce("group", "id")).drop("id")
    aggregates = {"position_id": F.min("posting_id"), "postings": F.count("*")}
    return with_group_aggregates(clustered, ["group"], "posting_id", **aggregates).drop(
        "group"
    )


def learn_position_matcher(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a matcher on hand labels and use it to group all postings into positions.

    Saves the model, its pairwise metrics on held-out roles and the number of held-out negative controls it merged.
    Without training labels, each posting is its own position.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    postings = with_split(
        extract_posting_attributes(
            read_postings(inputs, "posting_id", *ADVERT_KEY, *_SOURCE_FIELDS)
        ),
        inputs,
    )
    with scratch_scope():
        attributes, metrics = materialize_and_measure(
            postings, share=F.expr("avg(int(split = 'train'))")
        )
        links = predict_match_edges(attributes, metrics["share"], warehouse)
        positions = warehouse.table("learned_positions").replace(
            learned_positions(attributes, links)
        )
    held_out = positions.filter("split = 'test'")
    merged_controls = held_out.selectExpr(
        "count_if(is_negative_control AND postings > 1)"
    ).scalar()
    warehouse.table("position_matcher_quality").replace(
        compute_pairwise_metrics(held_out, learned=F.col("position_id")).withColumn(
            "merged_negative_controls", merged_controls
        )
    )
    return positions.select("posting_id", "split", "position_id")
