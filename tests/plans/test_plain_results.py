from pathlib import Path

import pytest

from jobweave.plans.learning.feed_mapping import learn_feed_mapping
from jobweave.plans.listings.positions import resolve_listing_positions
from jobweave.plans.synthetic.matching import answer_key_matching


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (
            learn_feed_mapping,
            ["feed_mapping", "feed_mapping_quality", "feed_key_suggestions"],
        ),
        (resolve_listing_positions, ["listing_positions"]),
        (answer_key_matching, ["matching_scores"]),
    ],
)
def test_one_off_jobs_write_plain_parquet_directories(
    spark, tiny_dir, warehouse, job, names
):
    result = job(spark, tiny_dir, warehouse.folder).collect()
    assert all(list(Path(warehouse.folder, name).glob("*.parquet")) for name in names)
    stored = spark.read.parquet(f"{warehouse.folder}/{names[0]}").collect()
    assert sorted(stored, key=repr) == sorted(result, key=repr) != []


def test_rerun_replaces_result_and_retains_previous_version(spark, warehouse):
    warehouse.replace_result("numbers", spark.range(3))
    assert warehouse.replace_result("numbers", spark.range(5)).count() == 5
    (superseded_path,) = Path(warehouse.folder).glob("numbers-superseded-*")
    assert spark.read.parquet(str(superseded_path)).count() == 3
