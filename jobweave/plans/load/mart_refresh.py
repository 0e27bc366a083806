"""Build multiple marts from the stored tables so that standardization and matching run only once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobweave.operators.reports import explode_report_rows
from jobweave.plans.load.full_run import load_raw_zone, publish_market
from jobweave.plans.marts.market import leading_companies, volume_cube
from jobweave.plans.marts.pay import agency_salary_gaps, segment_salaries
from jobweave.plans.resolve.conflicts import agreement_by_field, conflicting_fields
from jobweave.session import run_concurrently
from jobweave.sources.inputs import Inputs
from jobweave.sources.scratch import scratch_scope
from jobweave.sources.warehouse import Warehouse


def refresh_stored_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline, rebuild stale volume, pay, company and conflict marts, and return a summary per mart.

    Each mart is stored under the name of the job that computes the same rows directly from the raw zone.
    """
    warehouse = Warehouse(spark, output_dir)
    load_raw_zone(Inputs(spark, data_dir), warehouse)
    publish_market(warehouse)
    postings = warehouse.postings.read()
    source_state = warehouse.canonical_state()
    postings_with_positions = postings.join(
        warehouse.positions.read().select("posting_id", "position_id", "postings"),
        "posting_id",
    )
    mart_builders = {
        "posting_volume_cube": partial(volume_cube, postings),
        "salary_by_segment": partial(
            segment_salaries, warehouse.table("position_records").read()
        ),
        "top_hiring_companies": partial(leading_companies, postings_with_positions),
        "channel_salary_gap": partial(agency_salary_gaps, postings_with_positions),
        "source_conflicts": partial(conflicting_fields, postings_with_positions),
        "field_agreement": partial(agreement_by_field, postings_with_positions),
    }
    is_stale = {
        name: warehouse.table(name).note() != source_state for name in mart_builders
    }
    with scratch_scope():
        run_concurrently(
            spark,
            *(
                partial(warehouse.table(name).refresh, source_state, build)
                for name, build in mart_builders.items()
            )
        )
    row_counts = {
        name: warehouse.table(name).read().groupBy().count().scalar()
        for name in mart_builders
    }
    return spark.range(1).select(
        explode_report_rows(
            {"mart": name, "row_count": row_counts[name], "was_rebuilt": is_stale[name]}
            for name in mart_builders
        )
    )
