"""Manually maintained rule tables: platforms, titles, tiers, skills, places and blocked companies."""

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from jobweave.sources.schemas import RULE_TABLES

MAX_RULE_ROWS = 20_000


class Rules:
    """Lazily loaded rule tables.

    Rule tables do not grow with the data and are limited to `MAX_RULE_ROWS`. Their rows are inlined into column
    expressions as literals and patterns, so applying them to postings requires no join or shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def table(self, name: str) -> DataFrame:
        return self._spark.read.schema(RULE_TABLES[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    @cached_property
    def platforms(self) -> list[Row]:
        return self._rows("platforms", "source_platform")

    @cached_property
    def titles(self) -> list[Row]:
        return self._rows("title_rules", "job_title")

    @cached_property
    def tiers(self) -> list[Row]:
        return self._rows("tier_rules", "min_years")

    @cached_property
    def skill_aliases(self) -> list[Row]:
        return self._rows("skill_aliases", "spelling")

    @cached_property
    def places(self) -> list[Row]:
        return self._rows("places", "location")

    @cached_property
    def blocked_names(self) -> list[str]:
        return [
            company.company_name
            for company in self._rows("blocked_companies", "company_name")
        ]

    @property
    def platform_codes(self) -> list[str]:
        return [platform.source_platform for platform in self.platforms]

    @property
    def families(self) -> list[str]:
        return sorted({title.job_family_group for title in self.titles})

    @property
    def titles_by_family(self) -> dict[str, list[str]]:
        return {
            family: [
                rule.job_title
                for rule in self.titles
                if rule.job_family_group == family
            ]
            for family in self.families
        }

    @property
    def tier_names(self) -> list[str]:
        return [tier.tier for tier in self.tiers]

    @property
    def skills(self) -> list[str]:
        return sorted({alias.skill for alias in self.skill_aliases})

    def _rows(self, name: str, sort_column: str) -> list[Row]:
        rows = self.table(name).take(MAX_RULE_ROWS + 1)
        if len(rows) > MAX_RULE_ROWS:
            raise ValueError(
                f"{name} has more than {MAX_RULE_ROWS} rows, too many for a hand-kept rule table"
            )
        return sorted(rows, key=lambda row: row[sort_column])
