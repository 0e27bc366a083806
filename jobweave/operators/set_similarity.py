"""Exact Jaccard self-join of token sets using prefix filtering (Xiao et al., WWW 2008).

The input has one row per distinct set:

    id      binary, unique
    scope   bigint; blocking key, only sets in the same scope are compared
    kind    string, low cardinality; two sets are compared if their kinds are equal or either is null
    tokens  array<bigint>, distinct and non-empty

Tokens are ordered by ascending frequency within their scope. Two similar sets must share a token in their
prefixes, and the first shared token determines how the pair is found:

* A rare token occurs in at most `RARE_TOKEN_SETS` sets, so joining on it is cheap.
* Otherwise the sets share only frequent tokens, and their similarity depends only on their sizes and frequent
  tokens. Sets that match on both form a template, and templates are compared instead of sets. Any number of
  texts that add unique sentences to the same boilerplate therefore count as one.

Each set also has a 64-bit mask of its tokens. Every bit in which two masks differ implies a token that is not
shared (Sandes et al., 2020), which prunes nearly all dissimilar candidates before they are shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobweave.functions.common import digest, pair_count, string_array_literal
from jobweave.operators.bucket_pairs import generate_cross_group_pairs
from jobweave.operators.components import connected_components
from jobweave.operators.skew import (
    HOT_GROUP_ROWS,
    salted_join,
    salt_bucket_count,
    join_pair_endpoints,
    with_group_aggregates,
)
from jobweave.sources.scratch import materialize, materialize_and_measure

SET_COLUMNS = ("scope", "kind", "tokens")
RARE_TOKEN_SETS = 100


def with_set_id(rows: DataFrame, key: str) -> DataFrame:
    """Add a `set_id` shared by rows with equal `SET_COLUMNS`. Tokens must be sorted.

    Only distinct sets are compared, so exact duplicates add no comparison cost. A row without tokens
    matches nothing and gets its own id, derived from the unique column `key`.
    """
    empty_set_key = F.when(F.array_size("tokens") > 0, None).otherwise(F.col(key))
    return rows.withColumn("set_id", digest(*SET_COLUMNS, empty_set_key))


def get_distinct_sets(rows: DataFrame) -> DataFrame:
    """Return the distinct non-empty sets in the output of `with_set_id`, as input for `SetSimilarityJoin`."""
    return (
        rows.filter("array_size(tokens) > 0")
        .selectExpr("set_id AS id", *SET_COLUMNS)
        .distinct()
    )


class SetSimilarityJoin:
    """Find sets with a Jaccard similarity of at least `percent` / 100, as pairs, groups or counts."""

    def __init__(
        self, sets: DataFrame, percent: int, max_rare_frequency: int = RARE_TOKEN_SETS
    ):
        if not 0 < percent <= 100:
            raise ValueError("percent must lie between 1 and 100")
        self._percent = percent
        self._has_template = f"frequent * 100 >= size * {percent}"
        self._ranked, metrics = materialize_and_measure(
            self._rank_tokens(sets, max_rare_frequency),
            templated=F.expr(f"count_if({self._has_template})"),
            kinds=F.collect_set("kind"),
        )
        self._uses_templates = metrics["templated"] > 0
        self._kinds = sorted(metrics["kinds"])

    def pairs(self) -> DataFrame:
        """Return each similar pair once: ids `a` and `b`, intersection size `shared` and union size `either`."""
        candidates = self._rare_candidates()
        if self._uses_templates:
            members = self._template_members()
            templates = self._templates(members)
            template_pairs = (
                self._template_pairs(templates)
                .union(self._self_similar(templates))
                .select("a", "b")
            )
            candidates = candidates.union(
                expand_to_member_pairs(
                    template_pairs, members.select("template", "id"), "template", "id"
                )
            )
        return self._verified(candidates, self._ranked).select(
            "a", "b", "shared", "either"
        )

    def groups(self) -> DataFrame:
        """Return (id, group), where each group is a connected component of the similarity graph.

        Unmatched sets may be omitted. Pairs are not enumerated where fewer edges connect the same sets.
        """
        edges = self._verified(self._rare_candidates(), self._ranked).select(
            "scope", "a", "b"
        )
        if self._uses_templates:
            members = self._template_members()
            template_groups = self._template_groups(self._templates(members)).toDF(
                "template", "b"
            )
            member_edges = salted_join(
                members.select("template", "scope", "id"),
                template_groups,
                ["template"],
                "id",
            )
            edges = edges.union(member_edges.select("scope", "id", "b"))
        return connected_components(edges, near="scope").toDF("id", "group")

    def pair_counts(self, weights: DataFrame) -> DataFrame:
        """Count similar item pairs, where `weights` (id, weight, tally) gives the number of items per set.

        Returns (tally, shared, either, pairs). `tally` is the grouping key for the counts and is constant
        within a scope. Pairs within and between templates are counted arithmetically, not enumerated.
        """
        rare_pairs = self._verified(self._rare_candidates(), self._ranked)
        rare_pairs = rare_pairs.join(weights.toDF("a", "weight_a", "tally"), "a")
        rare_pairs = rare_pairs.join(
            weights.selectExpr("id AS b", "weight AS weight_b"), "b"
        )
        counts = rare_pairs.selectExpr(
            "tally", "shared", "either", "weight_a * weight_b AS pairs"
        )
        counts = counts.union(
            weights.select("tally", F.lit(1), F.lit(1), pair_count("weight"))
        )
        if self._uses_templates:
            # Templates also count the pairs found above, at too low a similarity; subtract to avoid double counting.
            corrections = rare_pairs.selectExpr(
                "tally",
                "shared_frequent",
                "either + shared - shared_frequent",
                "-weight_a * weight_b",
            )
            counts = counts.union(corrections).union(
                self._template_pair_counts(weights)
            )
        similar = counts.filter(f"shared * 100 >= either * {self._percent}")
        return similar.groupBy("tally", "shared", "either").agg(
            F.sum("pairs").alias("pairs")
        )

    def _rank_tokens(self, sets: DataFrame, max_rare_frequency: int) -> DataFrame:
        """Return the sets that could have a match, with their `size` and shared `tokens` by ascending frequency.

        `frequent` counts the frequent tokens at the end of the array. Tokens unique to a set count only in `size`.
        """
        token_bit = "shiftleft(1L, int(token & 63))"
        occurrences = sets.selectExpr(
            "id", "scope", "kind", "size(tokens) AS size", "explode(tokens) AS token"
        )
        shared_tokens = with_group_aggregates(
            occurrences, ["scope", "token"], "id", sets=F.count("*")
        ).filter("sets > 1")
        ranked = shared_tokens.groupBy("id", "scope", "kind", "size").agg(
            F.expr("sort_array(collect_list(struct(sets, token))).token").alias(
                "tokens"
            ),
            F.expr(f"int(count_if(sets > {max_rare_frequency}))").alias("frequent"),
            F.expr(f"bit_or({token_bit})").alias("mask"),
            F.expr(f"bit_or(if(sets > {max_rare_frequency}, {token_bit}, 0))").alias(
                "frequent_mask"
            ),
        )
        return ranked.filter(f"size(tokens) * 100 >= size * {self._percent}")

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Return one row per prefix token of each set; `rest` counts that token and all that follow it."""
        tokens = sets.selectExpr(
            "*", "size(tokens) AS listed", "posexplode(tokens) AS (place, token)"
        )
        entries = tokens.withColumn("rest", F.col("listed") - F.col("place")).drop(
            "tokens", "frequent_mask", "place"
        )
        return entries.filter(f"rest * 100 >= size * {self._percent}")

    def _promising(self, entry_pairs: DataFrame) -> DataFrame:
        """Return the ids of the prefix entry pairs whose overlap upper bound reaches the threshold."""
        max_overlap = "least(a.rest, b.rest, (a.listed + b.listed - bit_count(a.mask ^ b.mask)) div 2)"
        can_reach_threshold = f"{max_overlap} * {100 + self._percent} >= (a.size + b.size) * {self._percent}"
        return entry_pairs.filter(
            f"coalesce(a.kind = b.kind, true) AND {can_reach_threshold}"
        ).selectExpr("a.id AS a", "b.id AS b")

    def _rare_candidates(self) -> DataFrame:
        entries = self._prefixes(self._ranked).filter("rest > frequent")
        entries = entries.selectExpr(
            "scope", "token", "struct(id, kind, size, listed, mask, rest)"
        )
        pairs = entries.toDF("scope", "token", "a").join(
            entries.toDF("scope", "token", "b"), ["scope", "token"]
        )
        return self._promising(pairs.filter("a.id < b.id"))

    def _verified(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Deduplicate the candidates (a, b) and keep those whose exact similarity meets the threshold."""

        def select_side(side: str) -> DataFrame:
            return sets.selectExpr(
                f"id AS {side}", f"struct(scope, size, tokens, frequent) AS set_{side}"
            )

        distinct_pairs = materialize(
            candidates.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        joined = join_pair_endpoints(distinct_pairs, select_side("a"), select_side("b"))
        frequent_tokens = "slice(set_a.tokens, size(set_a.tokens) - set_a.frequent + 1, set_a.frequent)"
        return joined.selectExpr(
            "a",
            "b",
            "set_a.scope",
            "size(array_intersect(set_a.tokens, set_b.tokens)) AS shared",
            "set_a.size + set_b.size - shared AS either",
            f"size(array_intersect({frequent_tokens}, set_b.tokens)) AS shared_frequent",
        ).filter(f"shared * 100 >= either * {self._percent}")

    def _template_members(self) -> DataFrame:
        """Return the sets that could match on frequent tokens alone, keeping only those tokens."""
        frequent_columns = {
            "tokens": F.expr("slice(tokens, -frequent, frequent)"),
            "mask": F.col("frequent_mask"),
        }
        members = self._ranked.filter(self._has_template).withColumns(frequent_columns)
        return members.withColumn("template", digest("scope", "kind", "size", "tokens"))

    def _templates(self, members: DataFrame) -> DataFrame:
        return materialize(
            members.drop("id").withColumnRenamed("template", "id").distinct()
        )

    def _self_similar(self, templates: DataFrame) -> DataFrame:
        """Return a self-pair for each template whose members are similar to each other."""
        pairs = templates.selectExpr(
            "id AS a",
            "id AS b",
            "scope",
            "frequent AS shared",
            "2 * size - frequent AS either",
        )
        return pairs.filter(f"shared * 100 >= either * {self._percent}")

    def _template_pairs(self, templates: DataFrame) -> DataFrame:
        candidates = self._promising(
            generate_cross_group_pairs(
                self._prefixes(templates), ["scope", "token"], party="id"
            )
        )
        return self._verified(candidates, templates).drop("shared_frequent")

    def _template_groups(self, templates: DataFrame) -> DataFrame:
        """Return (node, component) for the templates that are similar to any template, including themselves.

        A large cluster of similar templates would produce a quadratic number of pairs. Each template is therefore
        first compared with just two others per bucket, which connects nearly all of such a cluster. The exhaustive
        comparison then only has to cover templates that are still in different components.
        """
        bucket_keys = ["scope", "token", "lane"]
        compatible_kinds = F.when(
            F.col("kind").isNull(), string_array_literal(self._kinds or [""])
        ).otherwise(F.array("kind"))
        entries = self._prefixes(templates).withColumn(
            "lane", F.explode(compatible_kinds)
        )

        with_bucket_stats = with_group_aggregates(
            entries,
            bucket_keys,
            "id",
            entries=F.count("*"),
            anchor=F.expr("max(struct(rest / size AS fit, rest, id))"),
        )
        salt = F.pmod(
            F.xxhash64("id"),
            salt_bucket_count(entries, F.col("entries"), HOT_GROUP_ROWS),
        )
        previous_id = F.lag("id").over(
            Window.partitionBy(*bucket_keys, salt).orderBy(
                "size", F.xxhash64("id", "token")
            )
        )
        seed_pairs = with_bucket_stats.select(
            "id", F.array("anchor.id", previous_id).alias("partners")
        )
        seed_pairs = seed_pairs.selectExpr("id AS a", "explode(partners) AS b").filter(
            "a != b"
        )
        edges = (
            self._verified(seed_pairs, templates)
            .drop("shared_frequent")
            .union(self._self_similar(templates))
        )
        initial_components = materialize(connected_components(edges, near="scope"))

        labeled_entries = entries.join(
            initial_components.toDF("id", "party"), "id", "left"
        ).withColumn("party", F.coalesce("party", "id"))
        remaining_edges = self._verified(
            self._promising(
                generate_cross_group_pairs(labeled_entries, bucket_keys, "party")
            ),
            templates,
        )
        return connected_components(
            initial_components.toDF("a", "b").union(remaining_edges.select("a", "b"))
        )

    def _template_pair_counts(self, weights: DataFrame) -> DataFrame:
        """Count item pairs from different sets by the similarity of the sets' templates."""
        members = self._template_members()
        templates = self._templates(members)
        template_weights = (
            members.join(weights, "id")
            .groupBy("template", "tally")
            .agg(
                F.sum("weight").alias("weight"),
                F.sum(pair_count("weight")).alias("within_sets"),
            )
        )
        weights_a = template_weights.withColumnRenamed("template", "a")
        weights_b = template_weights.selectExpr(
            "template AS b", "weight AS other_weight"
        )
        within_template = self._self_similar(templates).join(weights_a, "a")
        cross_template = (
            self._template_pairs(templates).join(weights_a, "a").join(weights_b, "b")
        )
        return within_template.select(
            "tally", "shared", "either", pair_count("weight") - F.col("within_sets")
        ).union(
            cross_template.selectExpr(
                "tally", "shared", "either", "weight * other_weight"
            )
        )


def expand_to_member_pairs(
    class_pairs: DataFrame, members: DataFrame, class_column: str, member_column: str
) -> DataFrame:
    """Expand each pair of classes `a` and `b` into pairs of their members, keeping the other columns.

    A class paired with itself yields each pair of its members once. Intended for outputs that list these pairs:
    both joins are salted, so the pairs of one large class are generated across many tasks.
    """

    def select_side(side: str) -> DataFrame:
        return members.selectExpr(
            f"{class_column} AS class_{side}", f"{member_column} AS {side}"
        )

    pairs = class_pairs.withColumnsRenamed({"a": "class_a", "b": "class_b"})
    pairs = salted_join(select_side("a"), pairs, ["class_a"], spread_by="a")
    pairs = salted_join(select_side("b"), pairs, ["class_b"], spread_by="b")
    return pairs.filter("class_a != class_b OR a < b").select(*class_pairs.columns)
