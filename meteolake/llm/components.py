"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two columns of one orderable type. Returns ``node`` and
    ``root`` for every node that has a link to another one; the root itself
    is included. Links with a null end and self-links say nothing and are
    ignored.

    Alternates two steps until the links stop changing: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours. Both
    keep components intact and shorten paths, so rounds grow with the
    logarithm of the longest path. Minima are pre-aggregated; the join that
    follows brings all links of a node to one task.
    """
    a, b = links.columns
    links = stored(
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo")))
        .distinct(),
        "links",
    )
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        links.select(F.col("lo"), F.col("lo")).distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (
        both.filter("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = links.join(least, "hi").filter("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(least.select("hi", F.col("m").alias("lo"))).distinct()
