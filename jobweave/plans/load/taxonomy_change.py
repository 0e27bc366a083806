"""Apply title taxonomy changes to existing warehouse tables."""

import json
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.plans.load.full_run import publish_market
from jobweave.plans.resolve.incremental import refresh_and_read_postings
from jobweave.plans.standardize.fields import derive_fields
from jobweave.sources.rules import Rules
from jobweave.sources.warehouse import Warehouse

CLASSIFICATION_COLUMNS = ("job_title", "job_family_group")
LOGGED_COLUMNS = (*CLASSIFICATION_COLUMNS, "position_id")


def get_reclassified_postings(postings: DataFrame, rules: Rules) -> DataFrame:
    """Return the canonical postings whose job title or family changes under `rules`, with the new values."""
    stored = postings.select(
        F.struct("*").alias("stored"), F.col("title").alias("raw_title")
    )
    classified = derive_fields(stored, rules, ["stored", *CLASSIFICATION_COLUMNS])
    changed = classified.filter(
        " OR ".join(f"NOT {name} <=> stored.{name}" for name in CLASSIFICATION_COLUMNS)
    )
    return changed.select(
        [
            name if name in CLASSIFICATION_COLUMNS else f"stored.{name}"
            for name in postings.columns
        ]
    )


def apply_title_rules(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Apply the title rules to the stored postings, positions and mart, and log the postings that changed.

    The raw zone is not read, and only changed postings and their blocks are rewritten. The previous values are
    snapshotted first, tagged with a hash of the rules, so a repeated or resumed run produces the same log as a
    single uninterrupted run.
    """
    rules = Rules(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    rules_fingerprint = {
        "title_rules": sha256(json.dumps(rules.titles).encode()).hexdigest()
    }
    snapshot = warehouse.table("postings_before_title_rules").refresh(
        rules_fingerprint,
        lambda: refresh_and_read_postings(warehouse).selectExpr(
            "posting_id", *(f"{name} AS old_{name}" for name in LOGGED_COLUMNS)
        ),
    )
    if warehouse.postings.note() != rules_fingerprint:
        warehouse.postings.add(
            get_reclassified_postings(warehouse.postings.read(), rules),
            rules_fingerprint,
        )
    publish_market(warehouse)
    joined = refresh_and_read_postings(warehouse).join(snapshot, "posting_id")
    changed = joined.filter(
        " OR ".join(f"NOT {name} <=> old_{name}" for name in LOGGED_COLUMNS)
    )
    log = changed.select(
        "posting_id",
        *(f"{prefix}{name}" for name in LOGGED_COLUMNS for prefix in ("old_", "")),
    )
    return warehouse.table("title_rule_changes").refresh(rules_fingerprint, lambda: log)
