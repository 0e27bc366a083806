"""Evaluate entity resolution end to end, from platform folders to positions, on adverts with known roles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.common import ALL, pair_count, safe_divide
from jobweave.functions.draws import SEED
from jobweave.functions.width import narrowed, widened
from jobweave.operators.reports import listed
from jobweave.operators.skew import with_group_aggregates
from jobweave.plans.load.folder_run import COLLECTION_COLUMNS, fill_record_metadata
from jobweave.plans.resolve.incremental import refresh_positions
from jobweave.plans.standardize.canonical import canonical_postings
from jobweave.plans.synthetic.adverts import expand_roles
from jobweave.plans.synthetic.manifest import build_manifest_cells, cast_manifest_cells
from jobweave.sources.inputs import Inputs
from jobweave.sources.platform_folders import read_zone_files, list_zone_files
from jobweave.sources.schemas import CONTENT_COLUMNS, RAW_POSTINGS
from jobweave.sources.scratch import materialize, scratch_scope
from jobweave.sources.warehouse import Warehouse

FAMILY_COLUMN = "job_family_group"


def with_width_noise(adverts: DataFrame) -> DataFrame:
    """Cycle each role's advert variants through unchanged text, full-width characters and half-width kana."""

    def apply_width_style(column: str) -> Column:
        style = F.col("variant") % 3
        return (
            F.when(style == 1, widened(column))
            .when(style == 2, narrowed(column))
            .otherwise(F.col(column))
        )

    return adverts.withColumns(
        {column: apply_width_style(column) for column in CONTENT_COLUMNS}
    )


def matching_scores(positions: DataFrame, ground_truth_df: DataFrame) -> DataFrame:
    """Compute pairwise precision, recall and F1 of positions against ground-truth roles, per job family and overall."""
    labelled_df = materialize(
        positions.select("posting_id", FAMILY_COLUMN, "position_id").join(
            ground_truth_df.drop(FAMILY_COLUMN), "posting_id"
        )
    )
    role_id_bounds = {"least_role": F.min("role_id"), "greatest_role": F.max("role_id")}
    labelled_df = with_group_aggregates(
        labelled_df, ["position_id"], "posting_id", **role_id_bounds
    )
    labelled_df = materialize(labelled_df).withColumn(
        FAMILY_COLUMN, F.explode(F.array(FAMILY_COLUMN, F.lit(ALL)))
    )

    def aggregate_pair_counts(
        group_keys: list[str], pair_count_alias: str, *extra_aggs: str
    ) -> DataFrame:
        groups_df = labelled_df.groupBy(FAMILY_COLUMN, *group_keys).agg(
            F.count("*").alias("size"),
            F.expr("bool_or(least_role < greatest_role) AS is_merged"),
            F.bool_or("is_negative_control").alias("is_control"),
        )
        return groups_df.groupBy(FAMILY_COLUMN).agg(
            F.sum(pair_count("size")).alias(pair_count_alias), *map(F.expr, extra_aggs)
        )

    merge_conditions = {
        "merged_roles": "is_merged",
        "negative_controls": "is_control",
        "merged_controls": "is_merged AND is_control",
    }
    merge_counts = (
        f"count_if({condition}) AS {name}"
        for name, condition in merge_conditions.items()
    )
    counts_df = listed(positions.sparkSession, FAMILY_COLUMN, [ALL])
    for pair_counts_df in (
        aggregate_pair_counts(
            ["role_id"],
            "true_pairs",
            "sum(size) AS postings",
            "count(*) AS roles",
            *merge_counts,
        ),
        aggregate_pair_counts(["role_id", "company", "title"], "verbatim_pairs"),
        aggregate_pair_counts(
            ["position_id"], "predicted_pairs", "count(*) AS positions"
        ),
        aggregate_pair_counts(["position_id", "role_id"], "correct_pairs"),
    ):
        counts_df = counts_df.join(pair_counts_df, FAMILY_COLUMN, "full")
    return counts_df.fillna(0).select(
        FAMILY_COLUMN,
        *(
            "postings",
            "roles",
            "positions",
            "true_pairs",
            "verbatim_pairs",
            "predicted_pairs",
            "correct_pairs",
        ),
        safe_divide("correct_pairs", "predicted_pairs").alias("pair_precision"),
        safe_divide("correct_pairs", "true_pairs").alias("pair_recall"),
        safe_divide(
            F.col("correct_pairs") * 2, F.col("predicted_pairs") + F.col("true_pairs")
        ).alias("f1"),
        *merge_conditions,
    )


@scratch_scope()
def answer_key_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate noisy adverts, load their platform folders, resolve positions and score them against the answer key.

    The folders contain only the fields a platform would publish, so ground truth cannot leak into matching.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    adverts = materialize(
        with_width_noise(
            expand_roles(inputs.table_on_all_cores("role_specs"), inputs.rules, seed)
        )
    )
    shuffled_df = adverts.repartition("posting_id").sortWithinPartitions(
        "source_platform", "posting_id"
    )
    published_df = shuffled_df.select(
        "source_platform", "source_posting_id", *CONTENT_COLUMNS
    )
    warehouse.replace_raw_zone(published_df, "source_platform")
    ground_truth_df = cast_manifest_cells(
        warehouse.answer_key.replace(build_manifest_cells(adverts))
    )

    files = list_zone_files(spark, warehouse.raw_zone)
    raw_df = fill_record_metadata(
        read_zone_files(
            spark, warehouse.raw_zone, files, RAW_POSTINGS, COLLECTION_COLUMNS
        )
    )
    warehouse.postings.replace(canonical_postings(raw_df, inputs.rules))
    return warehouse.replace_result(
        "matching_scores",
        matching_scores(refresh_positions(warehouse), ground_truth_df),
    )
