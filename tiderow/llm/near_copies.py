"""Near copies of documents by min-max hashing of word shingles.

One hash of all shingles gives two signature values: its smallest and its
largest shingle.  Both agree between two texts as often as their sets overlap,
so half the hash functions fill a signature, and it varies less.  Bands of the
signature bring similar texts together; links are confirmed on whole sets.

The work follows the data in three ways.  Equal sets are one class from the
start, however many documents share them.  Within a bucket, a text that was
reached is never compared again with the others that were, so a group of
copies costs about one pass per round, and only a spanning set of links leaves
it.  Buckets beyond a block are cut into blocks that share a few texts, through
which a large group of copies grows together at once; only the texts outside
it then meet the other blocks.  So nothing is lost, no task holds a whole hot
bucket, and a hot bucket of copies is read about once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiderow.llm.components import connected_components
from tiderow.llm.texts import map_texts
from tiderow.session import run_folder

#: Hash functions; each gives two signature values.
FUNCTIONS = 32
#: Signature values per band: a pair of similarity 0.85 misses all 16 bands in 1 of 100,000 cases.
BAND_ROWS = 4
#: Texts of a bucket that one task compares with one another.
BUCKET_BLOCK = 1024
#: Shingles of a cluster that one task holds.
CLUSTER_BLOCK = 2_000_000
#: One text in so many of a block is in all blocks of its group.
SHARED_EVERY = 64
#: Bytes of text that are hashed at once.
CHUNK = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(seed: int, n: int) -> np.ndarray:
    """``n`` odd 64-bit numbers."""
    return np.random.default_rng(seed).integers(0, 1 << 64, n, np.uint64) | np.uint64(1)


class Shingler:
    """Distinct hashed word shingles of texts."""

    def __init__(self, words: int):
        self.words = words
        self.of_byte, self.of_place = constants(1, 256), constants(2, words + 1)
        self.grow(CHUNK)

    def grow(self, size: int) -> None:
        """Powers of an odd base and of its inverse modulo 2**64."""
        base = 0x9E3779B97F4A7C15
        ones = np.ones(size + 1, np.uint64)
        self.power, self.inverse = ones.copy(), ones
        self.power[1:], self.inverse[1:] = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        np.multiply.accumulate(self.power, out=self.power)
        np.multiply.accumulate(self.inverse, out=self.inverse)

    def chunk(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        if len(data) > len(self.power):
            self.grow(len(data))
        space = SPACE[data]
        edge = np.flatnonzero(np.diff(space, prepend=True))
        start, end = edge[::2], edge[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.of_byte[data] * self.power[:len(data)], out=sums[1:])
        word = mixed((sums[end] - sums[start]) * self.inverse[start])
        n = self.words
        places = self.of_place
        joined = np.zeros(max(0, len(word) - n + 1), np.uint64)
        for i in range(n):
            joined += word[i:len(joined) + i] * places[i]
        joined = mixed(joined)
        bounds = np.searchsorted(start, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= n:
                yield np.unique(joined[first:last - n + 1])
            elif last > first:
                yield mixed((word[first:last] * places[:last - first]).sum(keepdims=True) + places[n])
            else:
                yield joined[:0]

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        some, size = [], 0
        for text in texts:
            data = text.encode().lower()  # of bytes: A to Z only
            if some and size + len(data) >= CHUNK:
                yield from self.chunk(some)
                some, size = [], 0
            some.append(data)
            size += len(data) + 1
        if some:
            yield from self.chunk(some)


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest, then largest shingle under each hash function."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(factors), np.uint64)
    for i in range(0, len(shingles), 4096):
        hashed = shingles[i:i + 4096] * factors[:, None]
        np.minimum(low, hashed.min(1), out=low)
        np.maximum(high, hashed.max(1), out=high)
    return np.concatenate([low, high])


def spanning_links(ids: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list, list]:
    """Links that connect the same ids as all near pairs do.

    ``near(i, others)`` tells which of the others are near to ``i``.  Members
    found from one start are searched from in turn, against those not found yet.
    """
    a, b = [], []
    left = np.argsort(ids, kind="stable")
    while len(left) > 1:
        root, left = left[0], left[1:]
        found = [root]
        while found and len(left):
            hit = near(found.pop(), left)
            reached, left = left[hit], left[~hit]
            found.extend(reached)
            a.extend(ids[reached])
            b.extend([ids[root]] * len(reached))
    return a, b


def link_groups(members: DataFrame, near_of: Callable[[pa.Array], Callable]) -> DataFrame:
    """Spanning links ``a, b`` between ``doc_id, data`` rows that share ``key`` and one of their ``cells``."""
    def run(batches):
        for batch in batches:
            a, b = [], []
            for members in batch.column(0):
                ids = members.values.field("doc_id").to_numpy()
                found = spanning_links(ids, near_of(members.values.field("data").to_pylist()))
                a += found[0]
                b += found[1]
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    groups = (members.withColumn("cell", F.explode("cells")).groupBy("key", "cell")
              .agg(F.collect_list(F.struct("doc_id", "data")).alias("members")).select("members"))
    members.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(32 << 20))
    return groups.mapInArrow(run, "a bigint, b bigint")


def group_components(filed: DataFrame, with_data: Callable[[DataFrame], DataFrame], near_of: Callable) -> DataFrame:
    """``id, component`` of texts that near pairs within groups connect.

    ``filed`` has ``doc_id, key, blocks``: the group of a text and the number of
    blocks it is cut into.  ``with_data`` adds the column ``data`` that ``near_of``
    compares.  Texts first meet those of their own block and the texts that all
    blocks share.  Afterwards only pairs in different components are open, and
    one of the two is outside the group's largest component: those texts meet
    every block.
    """
    def place(seed: int, n: str) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col(n))

    def numbers(n: str) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)

    filed = filed.select("doc_id", "key", F.col("blocks").cast("bigint").alias("blocks"))
    is_shared = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks") * SHARED_EVERY) == 0)
    cells = F.when(is_shared, numbers("blocks")).otherwise(F.array(place(0, "blocks")))
    linked = connected_components(link_groups(with_data(filed.withColumn("cells", cells)), near_of))

    crowded = (filed.where("blocks > 1").join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    largest = (crowded.groupBy("key", "component").agg(F.count("*").alias("n"))
               .groupBy("key").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("n"))
               .where("n > most.n"))
    others = crowded.join(largest, "key").withColumn("parts", F.ceil((F.col("n") - F.col("most.n")) * F.col("blocks") / F.col("n")))
    as_any = F.transform(numbers("parts"), lambda part: part * F.col("blocks") + place(0, "blocks"))
    as_other = F.transform(numbers("blocks"), lambda block: place(2, "parts") * F.col("blocks") + block)
    cells = F.when(F.col("component") == F.col("most.component"), as_any).otherwise(F.array_union(as_any, as_other))
    still_open = others.select("doc_id", "key", cells.alias("cells")).checkpoint()
    if still_open.isEmpty():
        return linked
    return connected_components(link_groups(with_data(still_open), near_of).union(linked))


def similar_signatures(least: float) -> Callable:
    """Nearness of signatures: agreement of at least ``least``."""
    def near_of(data: list[bytes]) -> Callable:
        values = np.frombuffer(b"".join(data), np.uint16).reshape(len(data), -1)
        most = values.shape[1] * least
        return lambda i, others: (values[others] == values[i]).sum(1) >= most
    return near_of


def similar_sets(percent: int) -> Callable:
    """Nearness of whole sets: 100 * intersection >= percent * union."""
    def near_of(data: list[bytes]) -> Callable:
        sizes = np.array([len(d) // 8 for d in data])
        _, flat = np.unique(np.frombuffer(b"".join(data), np.uint64), return_inverse=True)
        ends = np.cumsum(sizes)
        own = np.zeros(flat.max() + 1, np.int32)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            small, large = np.minimum(sizes[i], sizes[others]), np.maximum(sizes[i], sizes[others])
            hit = 100 * small >= percent * large
            close = others[hit]
            if len(close):
                mine = flat[ends[i] - sizes[i]:ends[i]]
                own[mine] = 1
                n = sizes[close]
                to = np.cumsum(n)
                at = np.arange(to[-1]) + np.repeat(ends[close] - to, n)
                both = np.add.reduceat(own[flat[at]], to - n)
                own[mine] = 0
                hit[hit] = 100 * both >= percent * (n + sizes[i] - both)
            return hit
        return near
    return near_of


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Texts are lower-cased (A to Z) and split at ASCII white space.  A set holds
    the distinct runs of ``words`` words, or all words as one run if there are
    fewer.  Documents link when their sets overlap by ``percent`` or more;
    ``component_id`` is the smallest ``doc_id`` that links lead to, and the
    document that has it is kept.  Null, empty and blank texts link with
    nothing.  Repeated rows give repeated rows; an empty table gives none.  A
    document without an id is only compared for equal sets, and kept if no
    document with an id has the same.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_copies")

    def features():
        shingles, factors = Shingler(words), constants(3, FUNCTIONS)
        bands = 2 * FUNCTIONS // BAND_ROWS
        places = constants(4, BAND_ROWS)

        def work(texts):
            n, digest, signatures, keys = [], [], [], []
            for s in shingles(texts):
                n.append(len(s))
                digest.append(b"".join(f(x).tobytes() for f, x in ((np.sum, mixed(s)), (np.bitwise_xor.reduce, s))))
                values = signature(s, factors) if len(s) else np.zeros(2 * FUNCTIONS, np.uint64)
                signatures.append(mixed(values).astype(np.uint16).tobytes())
                key = (mixed(values.reshape(bands, BAND_ROWS)) * places).sum(1) + np.arange(bands, dtype=np.uint64)
                keys.append(mixed(key).view(np.int64) if len(s) else key[:0].view(np.int64))
            return n, digest, signatures, keys
        return work

    added = [("n_shingles", "bigint"), ("digest", "binary"), ("signature", "binary"), ("bands", "array<bigint>")]
    map_texts(docs, features, added).write.mode("overwrite").parquet(f"{folder}/features")
    found = spark.read.parquet(f"{folder}/features")

    # Equal sets are one class; its smallest document stands for it.
    classes = found.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("class_id"))
    first = found.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    # Buckets with company, and the clusters of texts whose signatures agree there.
    filed = first.select("doc_id", F.explode("bands").alias("key"))
    shared = filed.groupBy("key").agg(F.ceil(F.count("*") / BUCKET_BLOCK).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    signatures = first.select("doc_id", F.col("signature").alias("data"))
    # Four standard deviations below the threshold.
    least = percent / 100 - 4 * (percent / 100 * (1 - percent / 100) / (2 * FUNCTIONS)) ** 0.5
    clusters = group_components(filed.join(shared, "key"), lambda some: some.join(signatures, "doc_id"), similar_signatures(least))
    clusters.write.mode("overwrite").parquet(f"{folder}/clusters")
    clusters = spark.read.schema("id bigint, component bigint").parquet(f"{folder}/clusters")

    # Only clustered texts are read again; their links are confirmed on whole sets.
    def whole_sets():
        shingles = Shingler(words)
        return lambda texts: [[s.tobytes() for s in shingles(texts)]]

    def with_sets(some: DataFrame) -> DataFrame:
        return map_texts(docs.select("doc_id", "text").join(some, "doc_id").dropDuplicates(["doc_id", "key"]), whole_sets, [("data", "binary")],
                         keep=("doc_id", "key", "cells"))

    of_cluster = clusters.select(F.col("id").alias("doc_id"), F.col("component").alias("key"))
    sizes = (first.join(of_cluster, "doc_id").groupBy("key").agg(F.ceil(F.sum("n_shingles") / CLUSTER_BLOCK).alias("blocks")))
    components = group_components(of_cluster.join(sizes, "key"), with_sets, similar_sets(percent))

    of_class = (classes.join(components, F.col("class_id") == F.col("id"), "left")
                .select("digest", "n_shingles", F.coalesce("component", "class_id").alias("component_id")))
    return (found.select("doc_id", "n_shingles", "digest").join(of_class, ["digest", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
