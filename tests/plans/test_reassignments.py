from random import Random

import pytest

from jobweave.plans.load.full_run import raw_to_marts_run
from jobweave.plans.resolve import incremental
from tests.support.compare import assert_same_rows
from tests.support.tables import make_record
from tests.support.usage import measured_usage


@pytest.mark.parametrize("few_blocks", [True, False])
def test_changed_blocks_are_matched_without_shuffling_descriptions(
    spark, data_dir_with, warehouse, many_tasks, monkeypatch, few_blocks
):
    if not few_blocks:
        monkeypatch.setattr(incremental, "BROADCAST_BLOCKS", 0)
    # Use random hex descriptions so that shuffle compression cannot shrink them.
    descriptions = [Random(key).randbytes(5_000).hex() for key in range(200)]
    records = [
        make_record(key, company_name=f"会社{key % 20}", description_raw=text)
        for key, text in enumerate(descriptions)
    ]
    raw_to_marts_run(spark, data_dir_with(raw_postings=records), warehouse.folder)
    positions_df = warehouse.positions.read()
    with measured_usage(spark) as usage:
        recomputed = incremental.recompute_stale_assignments(
            warehouse.postings.read(), positions_df.filter("record_id != 3")
        ).toArrow()
    assert_same_rows(recomputed, positions_df.filter("record_id % 20 = 3"))
    assert 0 < usage.shuffled < sum(map(len, descriptions)) / 4
