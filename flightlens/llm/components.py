"""Connected groups of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.rows import saved


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Each link with the least node next to ``a``. The least nodes are summed up under another key than the join's,
    so the join deals both sides itself and can split a node with very many links."""
    least = links.groupBy(F.struct("a").alias("k")).agg(F.min("b").alias("least")).select(F.col("k.a").alias("a"), "least")
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the least node reachable) for every node in a link ``a``-``b``.

    Alternates two steps until nothing changes: link each larger neighbour of a node to the node's least neighbour,
    then link each smaller one likewise. Groups end as stars around their least node after a logarithmic number of
    rounds. Self-links and repeated links do no harm; no links give no rows.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        small = _least_neighbour(large)
        links = saved(
            small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
            .select("l.*")
            .where("a <> b")
            .distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
