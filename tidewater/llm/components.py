"""Connected components of a graph given as pairs of ids, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored


def connected_components(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component`` for every id in ``pairs``; the component is its smallest id.

    Alternates two steps that re-link neighbours to the smallest id each node sees: first
    the larger neighbours, then the smaller ones. The graph turns into stars around the
    smallest ids in a number of passes that follows the logarithm of its size, not the
    length of its chains. Each pass is stored, so lineage stays short and a lost executor
    costs one pass. Pairs of an id with itself give a component of that id alone.
    """
    high, low = F.greatest(a, b), F.least(a, b)
    own = pairs.filter(F.col(a) == F.col(b)).select(F.col(a).alias("node"), F.col(a).alias("component"))
    links = stored(pairs.filter(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct(), "links")
    mark = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == mark:
            break
        mark = found
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        least = least.select("u", F.least("u", "m").alias("m"))
        outer = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = outer.groupBy("u").agg(F.min("v").alias("m"))
        inner = outer.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("x")).select("x.*")
        links = stored(inner.filter("u != v").distinct(), "links")
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = links.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(centres).unionByName(own).groupBy("node").agg(F.min("component").alias("component"))
