"""Connected components of a graph given as an edge table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobweave.operators.kernels import local_components
from jobweave.operators.skew import salted_join
from jobweave.sources.scratch import materialize_and_measure

MAX_PASSES = 100


class ConvergenceError(RuntimeError):
    """Raised when the pass limit is reached before convergence, rather than returning partial components."""


def connected_components(
    edges: DataFrame, near: str = "b", max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return one row (node, component) per node in the edges (a, b). Each component is identified by one of its nodes.

    Each pass contracts the graph: tasks compute local components, and when a node gets different roots in
    different tasks, edges between those roots are carried into the next pass. Roots are chosen by a different
    hash in every pass, so even a path graph shrinks by a constant factor per pass.

    Edges are partitioned by the `near` column, though adaptive query execution may split skewed partitions.
    If no component spans multiple values of that column, one pass is usually enough.
    """
    if max_passes == 0:
        raise ConvergenceError(
            "the graph was still being contracted when the passes ran out"
        )
    node_type = edges.schema["a"].dataType.simpleString()
    local_roots_df = (
        edges.hint("rebalance", near)
        .selectExpr(
            "a",
            "b",
            f"xxhash64(a, {max_passes}) AS rank_a",
            f"xxhash64(b, {max_passes}) AS rank_b",
        )
        .mapInArrow(local_components, f"node {node_type}, root {node_type}")
    )
    # A node has one row per edge chunk it appears in, regardless of its degree.
    node_window = Window.partitionBy("node").orderBy(
        F.xxhash64("root", F.lit(max_passes)), "root"
    )
    ranked_df, metrics = materialize_and_measure(
        local_roots_df.withColumns(
            {
                "component": F.first("root").over(node_window),
                "place": F.row_number().over(node_window),
            }
        ),
        bridges=F.expr("count_if(root != component)"),
    )
    components = ranked_df.filter("place = 1").select("node", "component")
    if not metrics["bridges"]:
        return components
    contracted_edges = (
        ranked_df.filter("root != component")
        .selectExpr("root AS a", "component AS b")
        .distinct()
    )
    merged_df = connected_components(contracted_edges, max_passes=max_passes - 1).toDF(
        "component", "merged"
    )
    return salted_join(
        components, merged_df, ["component"], spread_by="node", how="left"
    ).selectExpr("node", "coalesce(merged, component) AS component")
