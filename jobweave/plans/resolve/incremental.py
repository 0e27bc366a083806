"""Incrementally update stored positions as postings are inserted and updated."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobweave.operators.skew import salted_join
from jobweave.plans.load.merge import BATCH_START, merge_raw_records, split_by_load_time
from jobweave.plans.resolve.positions import position_assignments
from jobweave.plans.resolve.profiles import BLOCKING_COLUMNS
from jobweave.sources.inputs import Inputs
from jobweave.sources.scratch import materialize, scratch_scope
from jobweave.sources.warehouse import Warehouse

BROADCAST_BLOCKS = 250_000


def refresh_positions(warehouse: Warehouse) -> DataFrame:
    """Sync the stored positions with the canonical table, and return them.

    A position never spans multiple (company, job family) blocks. After a merge, only blocks with an added,
    removed or updated posting are therefore recomputed, which handles both merged and split positions.
    """
    postings = warehouse.postings.read()
    canonical_version = warehouse.postings.version()
    table = warehouse.positions
    resolved_version = (table.note() or {}).get("canonical_version", 0)
    source_state = warehouse.canonical_state()
    with scratch_scope():
        if resolved_version < canonical_version.replaced_in:
            table.replace(position_assignments(postings), source_state)
        elif resolved_version < canonical_version.number:
            table.add(recompute_stale_assignments(postings, table.read()), source_state)
    return table.read()


def recompute_stale_assignments(
    postings: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Recompute position assignments for all canonical postings in blocks where `assignments` are stale.

    Affected postings are selected by id, which avoids shuffling the descriptions of a bucketed table.
    """
    keys = postings.select("posting_id", "record_id", *BLOCKING_COLUMNS)
    blocks = materialize(find_changed_blocks(keys, assignments))
    if blocks.count() <= BROADCAST_BLOCKS:
        return position_assignments(
            postings.join(F.broadcast(blocks), list(BLOCKING_COLUMNS), "left_semi")
        )
    affected_keys = salted_join(
        materialize(keys.drop("record_id")),
        blocks,
        BLOCKING_COLUMNS,
        spread_by="posting_id",
    )
    return position_assignments(postings.join(affected_keys, "posting_id", "left_semi"))


def refresh_and_read_postings(warehouse: Warehouse) -> DataFrame:
    """Refresh the stored positions, and return the canonical postings with their `position_id`."""
    positions = refresh_positions(warehouse).select("posting_id", "position_id")
    return warehouse.postings.read().join(positions, "posting_id")


def find_changed_blocks(postings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the current and previous blocks of postings that are new or whose record or block has changed."""
    block = F.struct(*BLOCKING_COLUMNS)
    previous = assignments.select(
        "posting_id",
        F.col("record_id").alias("former_record"),
        block.alias("former_block"),
    )
    is_unchanged = F.expr("record_id <=> former_record") & block.eqNullSafe(
        F.col("former_block")
    )
    changed = postings.join(previous, "posting_id", "left").filter(~is_unchanged)
    return changed.select(
        F.inline(F.array_compact(F.array(block, "former_block")))
    ).distinct()


def position_id_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each posting in `after` with its old and current position id and an outcome: 'new', 'kept' or 'moved'."""
    joined = after.join(
        before.selectExpr("posting_id", "position_id AS old_position_id"),
        "posting_id",
        "left",
    )
    outcome = F.when(F.isnull("old_position_id"), "new").when(
        F.expr("old_position_id = position_id"), "kept"
    )
    return joined.select(
        "posting_id",
        "old_position_id",
        "position_id",
        outcome.otherwise("moved").alias("outcome"),
    )


def incremental_position_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_start: datetime = BATCH_START,
) -> DataFrame:
    """Apply the rows loaded since `batch_start` to the stored positions, and write the position id changes.

    Earlier raw rows are read only if the output directory has no canonical table yet. Position ids are
    snapshotted under the batch key before the batch is applied, so a repeated or resumed run reports the same
    changes as a single clean run.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    history, batch = split_by_load_time(inputs.complete_raw, batch_start)
    if warehouse.postings.version() is None:
        merge_raw_records(warehouse.postings, history, inputs.rules)
    batch_key = {
        "raw_zone": inputs.fingerprint("raw_postings"),
        "batch_start": batch_start.timestamp(),
    }
    before = warehouse.table("positions_before_batch").refresh(
        batch_key,
        lambda: refresh_positions(warehouse).select("posting_id", "position_id"),
    )

    def apply_batch() -> DataFrame:
        merge_raw_records(warehouse.postings, batch, inputs.rules)
        return position_id_changes(before, refresh_positions(warehouse))

    return warehouse.table("position_id_changes").refresh(batch_key, apply_batch)
