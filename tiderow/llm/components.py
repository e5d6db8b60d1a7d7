"""Connected components of a table of links, without collecting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiderow.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` (the smallest id reachable) of every linked id.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    links of an id to itself don't matter.  Each pass points the neighbours of
    every id to the smallest of them, first those above the id, then those
    below, until each component is a star around its smallest id.  The minimum
    is pre-aggregated, and the join that hands it out can split hot ids.
    """
    checkpoint_root(links.sparkSession)
    stars = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        after = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before or not after[0]:
            return (stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
                    .union(stars.select("b", "b").distinct()))
        before = after
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        above = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        least = above.groupBy("a").agg(F.min("b").alias("m"))
        stars = (above.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                               F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                                               .alias("link"))
                 .select("link.*").where("a <> b").distinct().checkpoint())
