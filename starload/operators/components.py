"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from starload.operators.lookup import lookup_join_all
from starload.operators.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` linked to another in a two-column edge list.

    The label is one of the component's nodes. Each iteration contracts every node into its
    highest-priority neighbour, shrinking the graph by a constant factor. A chain of n nodes
    therefore takes about log n iterations, each on less data than the previous one.
    """
    edges, edge_count = _simplify_edges(edges.toDF("a", "b"))
    contractions = []
    while edge_count:
        contractions.append(_choose_leaders(edges, seed=len(contractions)))
        edges, edge_count = _simplify_edges(
            _relabel_nodes(edges, contractions[-1], "a", "b")
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "leader")
    for contraction in reversed(contractions):
        labels = materialize(_relabel_nodes(contraction, labels, "leader"))
    return labels.select("node", col("leader").alias("component"))


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    ordered_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    deduped_edges, metrics = materialize_with_metrics(
        ordered_edges.filter(col("a") != col("b")).distinct()
    )
    return deduped_edges, metrics["rows"]


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def get_priority(col_name: str) -> Column:
        # The first iteration uses natural node order, so a star graph centred on its smallest
        # node converges immediately.
        random_key = xxhash64(lit(seed), col_name) if seed else lit(0)
        return struct(random_key.alias("draw"), col(col_name).alias("node"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(get_priority("a"), get_priority("b")).alias("candidate"),
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("candidate")["node"].alias("leader"))
    )


def _relabel_nodes(df: DataFrame, leaders: DataFrame, *node_cols: str) -> DataFrame:
    """Replace each node in ``node_cols`` with its leader, if it has one."""
    joined = lookup_join_all(
        df, [(leaders.toDF(name, f"new_{name}"), [name]) for name in node_cols]
    )
    relabeled = joined.withColumns(
        {name: coalesce(f"new_{name}", name) for name in node_cols}
    )
    return relabeled.select(*df.columns)
