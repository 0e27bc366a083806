"""Sharding by proportional stratified interleaving, with built-in functions only.

Rows are shuffled within their source by a seeded hash, and the row of rank r among n gets the fraction
(r + 1/2) / n. In the order of these fractions all sources advance at the same pace, so any stretch of it has the
mixture of the whole corpus: every shard does, and so does every beginning of a shard.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobweave.functions.common import digest
from jobweave.llm.stages import with_row_number
from jobweave.operators.skew import salted_join
from jobweave.sources.scratch import materialize, materialize_and_measure


def assign_shards(
    rows: DataFrame, shard_count: int, source: str = "source", seed: int = 0
) -> DataFrame:
    """Add `shard`, from 0, and `slot`, gapless from 0 within the shard. Shards differ by at most one row.

    All columns go through two sorts, so pass keys rather than texts, as `write_shards` does. The result depends on
    the rows and the seed, not on their order. A null source is a source like any other, repeated rows each get a
    slot, and columns named shard or slot are replaced. With fewer rows than shards, some shards stay empty.
    """
    if shard_count < 1:
        raise ValueError("there must be at least one shard")
    drawn = rows.select(
        F.struct("*").alias("row"),
        F.xxhash64(source).alias("stratum"),
        F.xxhash64(F.lit(seed), F.to_json(F.struct("*"), {"timeZone": "UTC"})).alias(
            "draw"
        ),
        # Only equal rows tie in their draw; this spreads a crowd of them over tasks.
        F.monotonically_increasing_id().alias("serial"),
    )
    drawn, measured = materialize_and_measure(drawn, total=F.count("*"))
    total = max(measured["total"], 1)
    within_source = materialize(
        with_row_number(drawn, ["stratum"], ["draw", "serial"], "rank").drop("serial")
    )
    sized = salted_join(
        within_source, drawn.groupBy("stratum").count(), ["stratum"], spread_by="rank"
    )
    fractions = sized.selectExpr("row", "stratum", "(rank + 0.5D) / count AS fraction")
    return (
        with_row_number(fractions, [], ["fraction", "stratum"], "position")
        .withColumn("shard", F.expr(f"int(position * {shard_count} div {total})"))
        .withColumn(
            "slot",
            F.expr(
                f"position - (shard * {total}L + {shard_count - 1}) div {shard_count}"
            ),
        )
        .select(
            F.col("row")
            .withField("shard", F.col("shard"))
            .withField("slot", F.col("slot"))
            .alias("row")
        )
        .select("row.*")
    )


def write_shards(
    documents: DataFrame,
    folder: str,
    shard_count: int,
    source: str = "source",
    seed: int = 0,
) -> None:
    """Write whole rows, in the order of their slots, to `shard=<number>` in a new Parquet folder.

    Only digests are ranked. Choose `shard_count` so that a shard is what one task should write.
    """
    keyed = documents.select(
        F.struct("*").alias("row"), F.col(source).alias("source")
    ).withColumn("key", digest("row"))
    slots = materialize(
        assign_shards(keyed.drop("row"), shard_count, seed=seed).drop("source")
    )
    placed = salted_join(
        slots, keyed.drop("source").dropDuplicates(["key"]), ["key"], spread_by="slot"
    )
    whole = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    in_order = (
        placed.select(whole.alias("row"))
        .select("row.*")
        .repartition(shard_count, "shard")
    )
    in_order.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
