"""Connected components by iterative graph contraction.

Each iteration merges every node into the node with the lowest random rank among itself and its neighbours,
then relabels the edges (Lacki, Mirrokni and Wlodarczyk, "Connected components at scale via
local contractions", 2018). The node count shrinks by a constant fraction per iteration, so even a
long chain needs only a logarithmic number of iterations, each cheaper than the last.

Leader election uses partial aggregation before the shuffle. All joins are between materialized
tables, so adaptive query execution splits the rows of a high-degree node across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.session import Materializer, materialize, scratch_space


def connected_components(
    edges_df: DataFrame, store_result: Materializer = materialize
) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another by an undirected edge in ``edges_df (a, b)``.

    ``component`` is one of the component's nodes. ``store_result`` materializes the output; scratch tables are freed.
    """
    with scratch_space(edges_df.sparkSession) as store:
        leader_dfs = []
        edges_df = store(_normalize_edges(edges_df), "edges")
        while not edges_df.isEmpty():
            leader_dfs.append(
                store(_elect_leaders(edges_df, seed=len(leader_dfs)), "leaders")
            )
            edges_df = store(
                _normalize_edges(
                    _relabel_nodes(
                        _relabel_nodes(edges_df, "a", leader_dfs[-1]),
                        "b",
                        leader_dfs[-1],
                    )
                ),
                "edges",
            )

        # Propagate labels from the smallest graph back to the original, so the largest table is joined only once.
        labels_df = (
            leader_dfs.pop() if leader_dfs else edges_df.toDF("node", "component")
        )
        for leaders_df in reversed(leader_dfs):
            labels_df = _relabel_nodes(leaders_df, "component", labels_df)
        return store_result(labels_df, "components")


def _relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label, leaving unlabelled nodes unchanged."""
    labelled_df = df.join(labels_df.toDF(column, "_label"), column, "left")
    return labelled_df.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _elect_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), col).alias("rank"), F.col(col).alias("node"))
        for col in ("a", "b")
    ]
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("component"))
