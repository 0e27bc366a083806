"""Skill demand marts. Each posting's skills are held in one small array column, bounded by the alias table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobweave.functions.common import ALL, fill_null, safe_divide, string_array_literal
from jobweave.functions.dates import to_utc_date
from jobweave.operators.reports import listed
from jobweave.plans.resolve.positions import with_positions
from jobweave.plans.resolve.profiles import MATCH_COLUMNS
from jobweave.plans.standardize.canonical import read_postings
from jobweave.plans.standardize.fields import SKILL_TEXT_COLUMNS, extract_advert_skills
from jobweave.sources.inputs import Inputs
from jobweave.sources.scratch import materialize

KEYWORD = "Snowflake"
KEYWORD_THRESHOLD = 0.40

# Added to every posting's skills so the same aggregation also yields totals. No real skill has an empty name.
ALL_POSTINGS_SENTINEL = ""

_RAW_TEXT_COLUMNS = ("description_raw", "requirements_raw", "preferred_raw")


def compute_skill_demand(positioned: DataFrame, skills: list[str]) -> DataFrame:
    """Count postings and positions per skill. Requires the `position_id`, `skills` and `exact_skills` columns."""
    counts = (
        positioned.withColumn("skill", _explode_skills_with_sentinel())
        .groupBy("skill")
        .agg(
            F.expr("count_if(array_contains(exact_skills, skill))").alias(
                "exact_postings"
            ),
            F.count("*").alias("postings"),
            F.count_distinct("position_id").alias("positions"),
        )
    )
    skill_names = listed(
        positioned.sparkSession, "skill", [ALL_POSTINGS_SENTINEL, *skills]
    )
    all_skill_counts = skill_names.join(counts, "skill", "left").fillna(0)
    # The alias table bounds the number of skills, so it is safe to collect them into one row for ranking.
    collected_counts = all_skill_counts.agg(
        F.max("positions").alias("all_positions"),
        F.collect_list(
            F.when(
                F.col("skill") != ALL_POSTINGS_SENTINEL,
                F.struct(*all_skill_counts.columns),
            )
        ).alias("skills"),
    )
    return collected_counts.selectExpr(
        "inline(skills)", "all_positions", "skills.positions AS rivals"
    ).select(
        *all_skill_counts.columns,
        safe_divide("positions", "all_positions").alias("position_share"),
        F.expr("size(filter(rivals, rival -> rival > positions)) + 1").alias(
            "demand_rank"
        ),
    )


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each skill's postings by exact name and by any alias, along with its distinct positions.

    The differences show how much ignoring aliases understates demand, and how much reposts overstate it.
    """
    inputs = Inputs(spark, data_dir)
    postings = read_postings(inputs, *MATCH_COLUMNS, "skills", *_RAW_TEXT_COLUMNS)
    exact_match_sql = " OR ".join(
        f"contains({column}, skill)" for column in _RAW_TEXT_COLUMNS
    )
    postings = postings.withColumn(
        "exact_skills", F.expr(f"filter(skills, skill -> {exact_match_sql})")
    ).drop(*_RAW_TEXT_COLUMNS)
    return compute_skill_demand(with_positions(postings), inputs.rules.skills)


def compute_keyword_shares(
    postings: DataFrame, skill: str, threshold: float
) -> DataFrame:
    """Compute the share of postings mentioning `skill`, per job family and overall, and compare it with `threshold`."""
    family_counts = postings.groupBy(F.col("job_family_group").alias("segment")).agg(
        F.count("*").alias("postings"),
        F.count_if(F.array_contains("skills", skill)).alias("mentioning"),
    )
    totals = family_counts.agg(
        F.lit(ALL), fill_null(F.sum("postings"), 0), fill_null(F.sum("mentioning"), 0)
    )
    share = safe_divide("mentioning", "postings")
    return family_counts.union(totals).withColumns(
        {"share": share, "meets_threshold": fill_null(share >= threshold, False)}
    )


def keyword_share_decision(
    spark: SparkSession,
    data_dir: str,
    skill: str = KEYWORD,
    threshold: float = KEYWORD_THRESHOLD,
) -> DataFrame:
    """Check whether enough postings mention a skill (40% and Snowflake by default), overall and per job family."""
    inputs = Inputs(spark, data_dir)
    aliases = [alias for alias in inputs.rules.skill_aliases if alias.skill == skill]
    postings = read_postings(
        inputs, "job_family_group", *SKILL_TEXT_COLUMNS
    ).withColumn("skills", extract_advert_skills(aliases))
    return compute_keyword_shares(postings, skill, threshold)


def compute_monthly_skill_shares(postings: DataFrame, skills: list[str]) -> DataFrame:
    """Compute each skill's monthly share of postings by posted date, falling back to the first fetch date."""
    month = F.trunc(
        F.coalesce("posted_date", to_utc_date("first_fetched_at")), "month"
    ).alias("month_start")
    counts = (
        postings.select(month, _explode_skills_with_sentinel().alias("skill"))
        .groupBy("month_start", "skill")
        .count()
    )
    counts_by_skill = F.map_from_entries(F.collect_list(F.struct("skill", "count")))
    monthly_counts = counts.groupBy("month_start").agg(counts_by_skill.alias("counts"))
    shares = monthly_counts.withColumn(
        "skill", F.explode(string_array_literal(skills))
    ).select(
        "skill",
        "month_start",
        fill_null(F.try_element_at("counts", "skill"), 0).alias("postings"),
        F.col("counts")[ALL_POSTINGS_SENTINEL].alias("month_postings"),
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    previous_month_window = (
        Window.partitionBy("skill").orderBy(month_index).rangeBetween(-1, -1)
    )
    shares = shares.withColumn("share", safe_divide("postings", "month_postings"))
    return shares.withColumn(
        "previous_share", F.first("share").over(previous_month_window)
    )


def skill_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each skill's share of new postings month over month."""
    inputs = Inputs(spark, data_dir)
    return compute_monthly_skill_shares(
        read_postings(inputs, "posted_date", "first_fetched_at", "skills"),
        inputs.rules.skills,
    )


def compute_skill_cooccurrence(postings: DataFrame) -> DataFrame:
    """Compute the posting count and lift for each skill pair, pre-aggregating by skill set before generating pairs."""
    skills_with_sentinel = F.array_prepend(
        F.sort_array("skills"), ALL_POSTINGS_SENTINEL
    )
    skill_set_counts = postings.groupBy(skills_with_sentinel.alias("skills")).count()
    # Include self-pairs, which give each skill's own posting count.
    pair_counts = materialize(
        skill_set_counts.selectExpr("*", "posexplode(skills) AS (place, skill_a)")
        .selectExpr(
            "skill_a",
            "explode(slice(skills, place + 1, size(skills))) AS skill_b",
            "count",
        )
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("count").alias("postings_both"))
    )
    skill_counts = pair_counts.filter("skill_a = skill_b")
    total_postings = skill_counts.agg(F.max("postings_both")).scalar()
    lift = (
        F.col("postings_both").cast("double")
        * total_postings
        / F.expr("double(postings_a) * postings_b")
    )
    return (
        pair_counts.filter(
            (F.col("skill_a") != ALL_POSTINGS_SENTINEL)
            & (F.col("skill_a") < F.col("skill_b"))
        )
        .join(
            skill_counts.selectExpr("skill_a", "postings_both AS postings_a"), "skill_a"
        )
        .join(
            skill_counts.selectExpr("skill_b", "postings_both AS postings_b"), "skill_b"
        )
        .select(*pair_counts.columns, "postings_a", "postings_b", lift.alias("lift"))
    )


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which skills co-occur in postings, and how much more often than expected by chance."""
    return compute_skill_cooccurrence(read_postings(Inputs(spark, data_dir), "skills"))


def compute_skill_premiums(postings: DataFrame) -> DataFrame:
    """Compare each skill's mean stated salary with the baseline mean for the same mix of job families and tiers."""
    stated_salaries = postings.filter(
        "salary_min IS NOT NULL AND NOT is_salary_estimated"
    )
    segment_keys = ("job_family_group", "tier")
    mentions = stated_salaries.withColumn("skill", _explode_skills_with_sentinel())
    stats = mentions.groupBy(*segment_keys, "skill").agg(
        F.count("*").alias("size"), F.avg("salary_min").alias("mean")
    )
    baseline = F.max(
        F.when(F.col("skill") == ALL_POSTINGS_SENTINEL, F.col("mean"))
    ).over(Window.partitionBy(*segment_keys))
    by_skill = (
        stats.withColumn("usual", baseline)
        .filter(F.col("skill") != ALL_POSTINGS_SENTINEL)
        .groupBy("skill")
    )
    return by_skill.agg(
        F.sum("size").alias("postings"),
        F.expr("sum(mean * size) / sum(size)").alias("avg_salary"),
        F.expr("sum(usual * size) / sum(size)").alias("avg_usual_salary"),
    ).withColumn("premium_ratio", safe_divide("avg_salary", "avg_usual_salary"))


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the salaries of postings that mention a skill with the average for their job family and tier."""
    columns = (
        "job_family_group",
        "tier",
        "salary_min",
        "is_salary_estimated",
        "skills",
    )
    return compute_skill_premiums(read_postings(Inputs(spark, data_dir), *columns))


def _explode_skills_with_sentinel() -> Column:
    return F.explode(F.array_append("skills", ALL_POSTINGS_SENTINEL))
