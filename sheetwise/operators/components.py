"""Connected components of a link table, in a number of rounds that grows with the logarithm
of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.session import checkpoint_root


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node named in ``edges(src, dst)``: the smallest node
    that can be reached from it.

    Large-star and small-star steps by turns: each node hands its larger neighbours, then its
    smaller ones, to the smallest neighbour it knows, until every component is a star around
    its smallest node.  A step is an aggregate and a join, so a node with very many links is
    combined map-side and its join partition can be split.  Each step's links are written to
    the shared checkpoint folder; the driver sees only their count and checksum.  Loops and
    rows with a null end link nothing; an empty table gives an empty result."""
    checkpoint_root(spark)
    links = (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct().checkpoint()
    )
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (
            both.join(lowest, "u").filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().checkpoint()
        )
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        links = (
            large.join(lowest, "u")
            .select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                                      F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").filter(F.col("u") != F.col("v")).distinct().checkpoint()
        )
        now = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == seen:
            break
        seen = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
