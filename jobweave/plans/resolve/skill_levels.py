"""Resolve the requirement level of each skill across the postings of a position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.functions.skills import mentioned_skills
from jobweave.plans.resolve.positions import with_positions
from jobweave.plans.resolve.profiles import MATCH_COLUMNS
from jobweave.plans.standardize.canonical import read_postings
from jobweave.sources.inputs import Inputs

# Requirement levels in priority order, each mapped to the text column its skills are extracted from.
LEVELS = {
    "required": "requirements",
    "preferred": "preferred",
    "described": "description",
}


def position_skill_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each skill of a position its most frequent level, and flag skills that are both required and preferred.

    Each posting counts once, at the highest level at which it mentions the skill. Ties go to the higher level.
    """
    inputs = Inputs(spark, data_dir)
    mentions = {
        level: mentioned_skills(F.col(column), inputs.rules.skill_aliases)
        for level, column in LEVELS.items()
    }
    postings = read_postings(inputs, *MATCH_COLUMNS, *LEVELS.values()).withColumns(
        mentions
    )
    resolved_postings = with_positions(postings.select(*MATCH_COLUMNS, *LEVELS))
    posting_skills = resolved_postings.withColumn(
        "skill", F.explode(F.array_distinct(F.concat(*LEVELS)))
    )
    posting_level = F.coalesce(
        *(F.when(F.array_contains(level, F.col("skill")), level) for level in LEVELS)
    )
    count_columns = {level: f"{level}_postings" for level in LEVELS}
    level_counts = posting_skills.groupBy("position_id", "skill").agg(
        *(
            F.count_if(posting_level == level).alias(column)
            for level, column in count_columns.items()
        ),
        (F.max("postings") - F.count("*")).alias("silent_postings"),
    )
    max_count = F.greatest(*count_columns.values())
    modal_level = F.coalesce(
        *(
            F.when(F.col(column) == max_count, level)
            for level, column in count_columns.items()
        )
    )
    return level_counts.withColumns(
        {
            "level": modal_level,
            "is_disputed": F.least(
                count_columns["required"], count_columns["preferred"]
            )
            > 0,
        }
    )
