"""Propose additions to the title taxonomy from postings with unmapped titles.

Each title or job family has a term profile: for every duty and skill, how much more often its postings mention the
term than postings overall, weighted by inverse document frequency. Profiles are stored as (owner, term, weight)
rows, so even the rarest terms are kept. Titles are clustered by profile similarity, with no fixed number of clusters.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobweave.functions.common import fill_null, string_array_literal
from jobweave.functions.text import (
    ascii_lower,
    ascii_lower_str,
    extract_japanese_words,
    null_if_empty,
)
from jobweave.functions.titles import UNMAPPED
from jobweave.operators.components import connected_components
from jobweave.operators.cosine_links import VectorBlocks
from jobweave.operators.skew import salted_join, with_group_aggregates
from jobweave.plans.standardize.canonical import read_postings
from jobweave.sources.inputs import Inputs
from jobweave.sources.rules import Rules
from jobweave.sources.scratch import materialize, materialize_and_measure

TOP_TERM_COUNT = 5

# Minimum number of companies using a title to propose it, and minimum cosine similarity for two profiles to match.
MIN_COMPANIES = 2
MIN_SIMILARITY = 0.5

# Target number of term mentions per task, regardless of the number of postings.
MENTIONS_PER_TASK = 1_000_000

_SKILL_PREFIX = "skill:"
# The tolerance keeps rounding errors from pruning a pair exactly at the threshold before it is verified.
_MIN_SQUARED_SIMILARITY = MIN_SIMILARITY**2 - 1e-6


def propose_roles(postings: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per recurring unmapped title with its cluster, which is named after its most common title.

    Any suffix after a slash is stripped from the title, and typos of known titles are excluded.
    """
    title = null_if_empty(F.trim(F.substring_index(ascii_lower("title_core"), "/", 1)))
    skills = F.transform("skills", lambda skill: F.concat(F.lit(_SKILL_PREFIX), skill))
    terms = F.concat(extract_japanese_words("description"), skills)
    is_family = F.col("job_family_group") != UNMAPPED
    owner = F.when(is_family, F.col("job_family_group")).otherwise(title)
    posting_terms = postings.select(
        "company_key",
        is_family.alias("is_family"),
        owner.alias("owner"),
        terms.alias("terms"),
    )
    totals = {
        "postings": F.count("*"),
        "mentions": fill_null(F.sum(F.size("terms")), 0),
    }
    posting_terms, metrics = materialize_and_measure(
        posting_terms.filter("size(terms) > 0"), **totals
    )
    owners = posting_terms.groupBy("is_family", "owner").agg(
        F.count("*").alias("postings"),
        F.count_distinct("company_key").alias("companies"),
    )
    is_proposed = (F.col("companies") >= MIN_COMPANIES) & ~_is_typo_of_known_title(
        F.col("owner"), rules
    )
    owners = materialize(
        owners.filter(F.isnotnull("owner") & (F.col("is_family") | is_proposed))
    )
    profiles = materialize(
        _build_term_profiles(
            posting_terms, owners, metrics["postings"], metrics["mentions"]
        )
    )

    titles = materialize(
        _cluster_titles(
            owners.filter("NOT is_family"), profiles.filter("NOT is_family")
        )
    )
    members = profiles.filter("NOT is_family").join(
        titles.select("owner", "cluster"), "owner"
    )
    cluster_profiles = members.groupBy(F.col("cluster").alias("owner"), "term").agg(
        F.expr("sum(weight * postings) AS weight")
    )
    summaries = _describe_clusters(
        _l2_normalize(materialize(cluster_profiles)),
        _l2_normalize(profiles.filter("is_family")),
    )
    return titles.join(
        summaries.withColumnRenamed("owner", "cluster"), "cluster", "left"
    ).select(
        F.col("owner").alias("proposed_title"),
        "postings",
        "companies",
        "cluster",
        "cluster_postings",
        "typical_duties",
        "typical_skills",
        "nearest_family",
        fill_null("family_similarity", 0.0).alias("family_similarity"),
        fill_null(F.col("family_similarity") < MIN_SIMILARITY, True).alias(
            "needs_new_family"
        ),
    )


def discover_emerging_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new titles for the taxonomy, each with its typical duties and skills and the most similar job family."""
    inputs = Inputs(spark, data_dir)
    postings = read_postings(
        inputs, "company_key", "job_family_group", "title_core", "description", "skills"
    )
    return propose_roles(postings, inputs.rules)


def _build_term_profiles(
    posting_terms: DataFrame,
    owners: DataFrame,
    total_postings: int,
    total_mentions: int,
) -> DataFrame:
    # Few mentions repeat within a company, so map-side aggregation would hold a whole input split in memory.
    num_partitions = max(
        posting_terms.sparkSession.sparkContext.defaultParallelism,
        ceil(total_mentions / MENTIONS_PER_TASK),
    )
    group_keys = ("is_family", "owner", "term")
    mentions = posting_terms.withColumn("term", F.explode("terms")).repartition(
        num_partitions, *group_keys, "company_key"
    )
    by_term = mentions.groupBy(*group_keys, "company_key").count().groupBy(*group_keys)
    term_counts = materialize(
        by_term.agg(
            F.sum("count").alias("count"), F.count("company_key").alias("users")
        )
    )
    base_rate = F.col("everywhere") / (total_postings + 1)
    # Down-weight terms that only one company uses for a title, such as product names; they say little about the role.
    company_support = 1 - 0.95 / F.col("users")
    weight = (
        (F.col("count") / F.col("postings") - base_rate)
        * -F.ln(base_rate)
        * company_support
    )
    return (
        with_group_aggregates(term_counts, ["term"], "owner", everywhere=F.sum("count"))
        .join(owners, ["is_family", "owner"])
        .select("is_family", "owner", "postings", "term", weight.alias("weight"))
        .filter("weight > 0")
    )


def _cluster_titles(titles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `cluster` and `cluster_postings`. A cluster is a connected component of titles with similar profiles."""
    components = _find_similar_components(_l2_normalize(profiles)).toDF(
        "owner", "group"
    )
    clustered = titles.join(components, "owner", "left").withColumn(
        "group", F.coalesce("group", "owner")
    )
    return with_group_aggregates(
        clustered,
        ["group"],
        "owner",
        cluster=_most_common_title(),
        cluster_postings=F.sum("postings"),
    )


def _find_similar_components(profiles: DataFrame) -> DataFrame:
    """Return (node, component) for each L2-normalized profile similar to another, using an exact prefix-filtered join.

    Many titles for the same role would produce a quadratic number of pairs. Each is therefore first compared with one
    anchor title per term, which connects most of them. Titles still in different components are compared exhaustively.
    """
    with_owner_counts = with_group_aggregates(
        profiles, ["term"], "owner", owners=F.count("*")
    )
    shared_terms = materialize(
        with_owner_counts.filter("owners > 1").select(
            "owner", "term", "weight", "owners"
        )
    )
    blocks = VectorBlocks(shared_terms)
    prefixes = materialize(_prefixes(shared_terms))
    with_anchors = with_group_aggregates(
        prefixes, ["term"], "id", anchor=F.max(F.struct("rest", "id"))
    )
    directions = ("id", "anchor.id"), ("anchor.id", "id")
    probes = (
        F.struct(F.col(src).alias("owner"), blocks.block_of(dst).alias("block"))
        for src, dst in directions
    )
    anchor_candidates = with_anchors.filter("id != anchor.id").select(
        F.inline(F.array(*probes))
    )
    initial_components = materialize(
        connected_components(blocks.links(anchor_candidates, MIN_SIMILARITY))
    )

    with_components = prefixes.join(
        initial_components.toDF("id", "party"), "id", "left"
    ).withColumn("party", F.coalesce("party", "id"))
    block_bounds = with_components.groupBy(
        "term", blocks.block_of("id").alias("block")
    ).agg(
        F.max("rest").alias("best_rest"),
        F.min("party").alias("least_party"),
        F.max("party").alias("greatest_party"),
    )
    is_candidate = f"rest * best_rest >= {_MIN_SQUARED_SIMILARITY} AND (party != least_party OR party != greatest_party)"
    candidates = (
        salted_join(with_components, block_bounds, ["term"], spread_by="id")
        .filter(is_candidate)
        .selectExpr("id AS owner", "block")
    )
    return connected_components(
        initial_components.toDF("a", "b").union(
            blocks.links(candidates, MIN_SIMILARITY)
        )
    )


def _prefixes(shared_terms: DataFrame) -> DataFrame:
    """Return (id, term, rest) for each term that could be the rarest one a profile shares with a similar profile.

    `rest` is the suffix sum of squared weights, with terms ordered from rare to common. By the Cauchy-Schwarz
    inequality, the squared cosine similarity is at most the product of both suffix sums at the first shared term.
    """
    most_common_first = Window.partitionBy("owner").orderBy(F.desc("owners"), "term")
    suffix_sum = F.sum(F.col("weight") ** 2).over(most_common_first)
    return shared_terms.select(
        F.col("owner").alias("id"), "term", suffix_sum.alias("rest")
    ).filter(F.col("rest") >= _MIN_SQUARED_SIMILARITY)


def _describe_clusters(clusters: DataFrame, families: DataFrame) -> DataFrame:
    """Return each cluster's typical duties and skills, and its nearest family if any shares a term with it."""

    def join_terms(condition: Column) -> Column:
        entry = F.struct("place", F.replace("term", F.lit(_SKILL_PREFIX)).alias("term"))
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, entry)))["term"], ","
        )

    top_terms = _select_top_terms(clusters).groupBy("owner")
    is_skill = F.col("is_skill")
    summaries = top_terms.agg(
        join_terms(~is_skill).alias("typical_duties"),
        join_terms(is_skill).alias("typical_skills"),
    )
    family_weights = families.selectExpr(
        "owner AS family", "term", "weight AS other_weight"
    )
    nearest = _find_most_similar(
        salted_join(clusters, family_weights, ["term"], spread_by="owner"), "family"
    )
    return summaries.join(
        nearest.toDF("owner", "family_similarity", "nearest_family"), "owner", "left"
    )


def _l2_normalize(profiles: DataFrame) -> DataFrame:
    with_squared_norms = with_group_aggregates(
        profiles, ["owner"], "term", squares=F.sum(F.col("weight") ** 2)
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    return materialize(
        with_squared_norms.withColumn(
            "weight", F.expr("round(weight / sqrt(squares), 12)")
        ).drop("squares")
    )


def _select_top_terms(profiles: DataFrame) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("owner", "is_skill").orderBy(F.desc("weight"), "term")
    )
    ranked = profiles.withColumn(
        "is_skill", F.col("term").startswith(_SKILL_PREFIX)
    ).withColumn("place", rank)
    return ranked.filter(F.col("place") <= TOP_TERM_COUNT)


def _find_most_similar(weight_pairs: DataFrame, match_column: str) -> DataFrame:
    """Return each owner's highest cosine similarity and its `match_column` value, from the weights of shared terms."""
    similarities = weight_pairs.groupBy("owner", match_column).agg(
        F.expr("round(sum(weight * other_weight), 9) AS similarity")
    )
    return (
        similarities.groupBy("owner")
        .agg(F.max(F.struct("similarity", match_column)).alias("best"))
        .select("owner", "best.*")
    )


def _most_common_title() -> Column:
    return F.max_by("owner", F.struct("postings", "owner"))


def _is_typo_of_known_title(title: Column, rules: Rules) -> Column:
    known_titles = string_array_literal(
        ascii_lower_str(rule.job_title) for rule in rules.titles
    )
    return F.exists(
        known_titles, lambda known_title: F.levenshtein(title, known_title, 1) >= 0
    )
