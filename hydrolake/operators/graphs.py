"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.sources.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns ``a`` and ``b``).

    Every round hooks each node to its smallest neighbour, shortens the chains
    that this makes by pointer jumping, and contracts the edges, until none
    is left. Returns ``node`` and ``component`` for nodes that have an edge to
    another one; the smallest node of a component is left out.
    """
    rest = staged(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .where("a < b").distinct(), "edges")
    found = None
    while not rest.isEmpty():
        hooks = staged(rest.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component")), "hooks")
        while True:
            above = hooks.select(F.col("node").alias("component"), F.col("component").alias("above"))
            jumped = staged(hooks.join(above, "component", "left").select(
                "node", F.coalesce("above", "component").alias("component"),
                F.col("above").isNotNull().alias("moved")), "hooks")
            hooks = jumped.select("node", "component")
            if jumped.where("moved").isEmpty():
                break

        def root(df: DataFrame, column: str, hooks: DataFrame = hooks) -> DataFrame:
            to = hooks.select(F.col("node").alias(column), F.col("component").alias("_root"))
            return df.join(to, column, "left").withColumn(column, F.coalesce("_root", column)).drop("_root")

        rest = staged(root(root(rest, "a"), "b")
                      .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .where("a < b").distinct(), "edges")
        if found is None:
            found = hooks
        else:
            # Nodes hooked earlier follow their root; roots hooked now are new.
            found = staged(root(found, "component").select("node", "component").union(hooks), "components")
    if found is None:
        return rest.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return found
