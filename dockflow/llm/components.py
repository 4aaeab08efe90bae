"""Connected components of a graph given as links, by repeated joins.

Every round runs two steps on the whole link table. *Large star*: each node
hands its larger neighbours to its smallest one. *Small star*: each node hands
its smaller neighbours, and itself, to the smallest of them. The table never
grows by more than the node count and turns into stars, one per component, in
about log(n) rounds. No node's links are collected anywhere: minima are
aggregates with a map-side part, and a hub's rows meet its minimum in a join
that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.common import settled


def _downward(pairs: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return pairs.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    handed = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return handed.unionByName(least.withColumnRenamed("least", "b"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph with edges (``a``, ``b``), both of one orderable integer type.

    Returns (node, component) for every node that has a link to another one;
    the component is its smallest node. Repeated links and self-links are
    fine; without links the result is empty.
    """
    links = settled(_downward(links))
    before = _state(links)
    while before[0]:
        links = settled(_downward(_small_star(_downward(_large_star(links)))))
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
