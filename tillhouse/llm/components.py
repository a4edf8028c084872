"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import salted_join, settle


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in a materialized (`low`, `high`) edge list with the minimum node ID of its `component`.

    Each node's parent is the minimum of itself and its neighbours. Each iteration applies pointer jumping and moves
    a node's other edges to its parent, until every component is a star graph. The number of iterations is
    logarithmic in the component's diameter.
    """
    while True:
        endpoints_df = edges_df.select(
            F.explode(F.array("low", "high")).alias("node"), "low"
        )
        nodes_df = settle(
            endpoints_df.groupBy("node").agg(
                F.min("low").alias("component"),
                F.count("*").alias("degree"),
                F.count_if(F.col("low") < F.col("node")).alias("lower"),
            )
        )
        if nodes_df.filter("lower > 0 AND degree > 1").count() == 0:
            return nodes_df.select("node", "component")
        edges_df = settle(_shortcut_edges(edges_df, nodes_df))


def _shortcut_edges(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    for join_key, salt_column in (("low", "high"), ("high", "low")):
        parents_df = nodes_df.select(
            F.col("node").alias(join_key),
            F.col("component").alias(f"from_{join_key}"),
            "degree",
        )
        edges_df = salted_join(
            edges_df, parents_df, join_key, count="degree", spread_by=salt_column
        ).drop("degree")
    new_endpoint = F.when(F.col("from_high") == F.col("low"), F.col("high")).otherwise(
        F.col("from_high")
    )
    shortcut_df = edges_df.select(
        F.least(new_endpoint, "from_low").alias("low"),
        F.greatest(new_endpoint, "from_low").alias("high"),
    )
    return shortcut_df.filter("low < high").distinct()
