"""Nearest vectors by inner product through vantage-point trees.

Vectors are dealt over shards of bounded size, and each shard has a tree: a
node holds a vantage point and the median distance to the vectors below it,
which parts them into an inner and an outer half.  One further coordinate makes
all vectors equally long, so the largest inner product is the smallest
distance, and the triangle inequality tells which halves can be skipped.
Queries come in blocks, and each block visits every shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiderow.llm.near_vectors import common_length, usable

#: Vectors of a shard, of a leaf, and queries of a block.
SHARD, LEAF, BLOCK = 8192, 256, 1024


class VantagePointTree:
    """Tree over the rows of a matrix, kept as an order and a radius per node."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        squares = (values ** 2).sum(1)
        self.longest = float(squares.max(initial=0))
        #: The further coordinate of each vector; that of a query is 0.
        self.extra = np.sqrt(np.maximum(0, self.longest - squares))
        self.order = np.arange(len(ids))
        self.radius = np.zeros(len(ids))
        parts = [(0, len(ids))]
        while parts:
            low, high = parts.pop()
            if high - low <= LEAF:
                continue
            rest = self.order[low + 1:high]
            at = self.order[low]
            product = values[rest] @ values[at] + self.extra[rest] * self.extra[at]
            distance = np.sqrt(np.maximum(0, 2 * (self.longest - product)))
            half = len(rest) // 2
            split = np.argpartition(distance, half)
            self.order[low + 1:high] = rest[split]
            self.radius[low] = distance[split[half]]
            parts += [(low + 1, low + 1 + half), (low + 1 + half, high)]
        self.ids, self.values, self.extra = ids[self.order], values[self.order], self.extra[self.order]

    def search(self, names: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Positions (-1: none) and inner products of the ``k`` nearest of each query.

        Halves beyond the distance found so far, divided by ``factor``, are
        skipped.  Factor 1 finds the nearest without exception.
        """
        lengths = (queries ** 2).sum(1) + self.longest
        best = np.full((len(queries), k), -np.inf)
        place = np.full((len(queries), k), -1)
        slack = 1e-7 * np.sqrt(lengths)
        #: The largest product that a query can have.
        scale = np.maximum(np.sqrt((queries ** 2).sum(1) * self.longest), np.finfo(float).tiny)

        def look(low: int, high: int, who: np.ndarray) -> None:
            """Compare with vectors themselves; equal products go to the smaller id."""
            product = queries[who] @ self.values[low:high].T
            product[names[who][:, None] == self.ids[low:high]] = -np.inf
            worth = product.max(1) >= best[who, -1] - 1e-12 * scale[who]
            who, product = who[worth], product[worth]
            if not len(who):
                return
            product = np.concatenate([best[who], product], 1)
            where = np.concatenate([place[who], np.broadcast_to(np.arange(low, high), (len(who), high - low))], 1)
            # Rounded, since equal vectors may differ in the last bits here.
            key = np.lexsort((np.where(where < 0, np.iinfo(np.int64).max, self.ids[where]), -np.round(product / scale[who, None], 13)), axis=1)[:, :k]
            best[who] = np.take_along_axis(product, key, 1)
            place[who] = np.where(np.isneginf(best[who]), -1, np.take_along_axis(where, key, 1))

        def distance(node: int, who: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(0, lengths[who] - 2 * (queries[who] @ self.values[node])))

        def home(low: int, high: int, who: np.ndarray) -> None:
            """Take each query to the leaf it would be in, for a first bound."""
            if high - low <= LEAF:
                seen[who] = low
                return look(low, high, who)
            middle = low + 1 + (high - low - 1) // 2
            inner = distance(low, who) <= self.radius[low]
            for a, b, some in ((low + 1, middle, who[inner]), (middle, high, who[~inner])):
                if len(some):
                    home(a, b, some)

        def visit(low: int, high: int, who: np.ndarray) -> None:
            if high - low <= LEAF:
                who = who[seen[who] != low]
                return look(low, high, who) if len(who) else None
            look(low, low + 1, who)
            middle = low + 1 + (high - low - 1) // 2
            far = distance(low, who)
            reach = lambda some: np.sqrt(np.maximum(0, lengths[some] - 2 * best[some, -1])) / factor + slack[some]
            inner = who[far - reach(who) <= self.radius[low]]
            if len(inner):
                visit(low + 1, middle, inner)
            outer = who[far + reach(who) >= self.radius[low]]
            if len(outer):
                visit(middle, high, outer)

        if len(self.ids) and len(queries):
            seen = np.full(len(queries), -1)
            everyone = np.arange(len(queries))
            home(0, len(self.ids), everyone)
            visit(0, len(self.ids), everyone)
        return place, best


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, factor: float = 1.0) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest vectors of each query.

    Queries are the rows where ``is_query`` holds; candidates are all rows but
    the query's own.  ``score`` is the inner product in double precision, ties go
    to the smaller ``vec_id``.  Vectors without a direction or of another length than most take no part, and rows
    that repeat a ``vec_id`` count once; those without one are left out.  ``factor`` above 1 prunes more.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", is_query.alias("asks")).where("vec_id is not null and embedding is not null").dropDuplicates(["vec_id"])
    sizes = rows.agg(F.count("*").alias("n"), F.sum(F.col("asks").cast("int")).alias("asking")).first()
    length = common_length(vectors)
    shards, blocks = -(-sizes.n // SHARD) or 1, -(-(sizes.asking or 0) // BLOCK) or 1

    def gathered(some: DataFrame, n: int, key: str) -> DataFrame:
        return (some.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(key))
                .agg(F.collect_list(F.struct("vec_id", "embedding")).alias(f"{key}_rows")))

    asked = (gathered(rows.where("asks"), blocks, "block")
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint")))))
    visits = gathered(rows, shards, "shard").join(asked, "shard").select("shard", "shard_rows", "block_rows")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built, tree = None, None
        for batch in batches:
            for shard, own, asking in zip(*(batch.column(i) for i in range(3))):
                if built != shard.as_py():
                    built = shard.as_py()
                    at, values = usable(own.values.field(1), length)
                    tree = VantagePointTree(own.values.field(0).to_numpy()[at], values)
                at, queries = usable(asking.values.field(1), length)
                names = asking.values.field(0).to_numpy()[at]
                place, _ = tree.search(names, queries, k, factor)
                query, rank = np.nonzero(place >= 0)
                found = place[query, rank]
                yield pa.RecordBatch.from_pydict({
                    "query_id": names[query], "vec_id": tree.ids[found],
                    "score": np.einsum("ij,ij->i", queries[query], tree.values[found])})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    found = visits.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    # Tasks keep the best k of each query before these meet.
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
