"""Near duplicates among embeddings by iterative quantisation.

A rotation is learned under which the signs of the coordinates are balanced and
lose little, which makes a 64-bit code.  Parts of the code index the vectors in
several hash tables; a vector is filed under its part and under each value that
sets one more bit, so parts that differ by one bit, or by one bit each way,
meet.  Codes within a Hamming radius are compared by their original vectors.
Equal vectors are one class from the start, however many rows share them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiderow.llm.components import connected_components
from tiderow.session import checkpoint_root, run_folder

CODE_BITS, TABLE_BITS = 64, 16
#: Vectors that the rotation is learned from, and its passes.
SAMPLE, PASSES = 4096, 30
#: Vectors of a bucket that one task compares with one another, and pairs compared at once.
BLOCK, PAIRS = 1024, 1 << 20


def usable(column: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the vectors that have a direction.

    Null and zero vectors and those with null or non-finite components are left
    out, and so are vectors of another length than ``size`` (default: the first's).
    """
    rows = [(i, v) for i, v in enumerate(column.to_pylist()) if v and None not in v]
    size = size or (len(rows[0][1]) if rows else 0)
    rows = [(i, v) for i, v in rows if len(v) == size]
    values = np.array([v for _, v in rows], float).reshape(len(rows), size)
    good = np.isfinite(values).all(1) & (values != 0).any(1)
    return np.array([i for i, _ in rows], int)[good], values[good]


def unit(values: np.ndarray) -> np.ndarray:
    """Directions; scaled by the largest component first, so squares stay finite."""
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.sqrt((values * values).sum(1, keepdims=True))


def common_length(vectors: DataFrame) -> int | None:
    """The length that most vectors have; of equally common ones the smallest."""
    most = (vectors.where("vec_id is not null and size(embedding) > 0").groupBy(F.size("embedding").alias("length")).count()
            .orderBy(F.desc("count"), "length").first())
    return most.length if most else None


def part_bits(chance: float) -> int:
    """Bits of a table's part: as many as let near codes, whose bits differ by
    ``chance``, meet in some table all but one time in twenty."""
    for bits in (TABLE_BITS, TABLE_BITS // 2):
        alike = (1 - chance) ** bits
        odds = chance / max(1 - chance, 1e-9)
        meets = alike * (1 + bits * odds + bits * (bits - 1) / 4 * odds ** 2)
        if (1 - meets) ** (CODE_BITS // bits) <= 0.05:
            return bits
    return TABLE_BITS // 4


@dataclass
class Quantiser:
    """Centre and rotation that turn directions into codes, the radius of near codes,
    and the bits of each table's part."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int
    bits: int

    @classmethod
    def learn(cls, sample: np.ndarray, least: float) -> Quantiser:
        size = sample.shape[1]
        centre = sample.mean(0) if len(sample) > size else np.zeros(size)
        middle = sample - centre
        spread = math.sqrt((middle ** 2).sum(1).mean()) if len(sample) else 1.0
        _, axes = np.linalg.eigh(middle.T @ middle)
        axes = axes[:, ::-1][:, :CODE_BITS]
        random = np.random.default_rng(0).normal(size=(CODE_BITS, CODE_BITS))
        turn = np.linalg.qr(random)[0][:axes.shape[1]]
        projected = middle @ axes
        for _ in range(PASSES if len(sample) > 1 else 0):
            left, _, right = np.linalg.svd(projected.T @ np.sign(projected @ turn), full_matrices=False)
            turn = left @ right
        # A bit differs as often as the angle seen from the centre, over half a turn.
        chance = 2 * math.asin(min(1.0, math.sqrt((1 - least) / 2) / max(spread, 1e-9))) / math.pi
        return cls(centre, axes @ turn, math.ceil(CODE_BITS * chance + 5 * math.sqrt(CODE_BITS * chance * (1 - chance))), part_bits(chance))

    def codes(self, directions: np.ndarray) -> np.ndarray:
        bits = (directions - self.centre) @ self.rotation > 0
        return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)[:, 0]


def parts(codes: np.ndarray, bits: int) -> np.ndarray:
    """The bits of each code that index each table."""
    return codes[:, None] >> np.arange(0, CODE_BITS, bits, dtype=np.uint64) & np.uint64((1 << bits) - 1)


def bucket_keys(codes: np.ndarray, bits: int) -> list[np.ndarray]:
    """Buckets of each code: its part of every table, also with one more bit set."""
    own = parts(codes, bits)
    more = np.append(np.uint64(0), np.uint64(1) << np.arange(bits, dtype=np.uint64))
    keys = (own[:, :, None] | more) + (np.arange(own.shape[1], dtype=np.uint64) << np.uint64(TABLE_BITS))[:, None]
    return [np.unique(k).astype(np.int64) for k in keys.reshape(len(codes), -1)]


def meeting_here(a: np.ndarray, b: np.ndarray, key: np.ndarray, bits: int) -> np.ndarray:
    """Whether ``key`` is the one bucket of a pair in which it is counted: in the
    first table where both meet, the one with the bits of both."""
    a, b = parts(a, bits), parts(b, bits)
    meet = (np.bitwise_count(a & ~b) <= 1) & (np.bitwise_count(b & ~a) <= 1)
    table = meet.argmax(1)
    at = np.arange(len(a))
    return (a[at, table] | b[at, table]) + (table.astype(np.uint64) << np.uint64(TABLE_BITS)) == key.astype(np.uint64)


def pairs_within(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within consecutive groups, some at a time."""
    after = np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum()) - 1
    total = np.cumsum(after)
    first = 0
    while first < len(after):
        last = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + PAIRS, "right")))
        n = after[first:last]
        a = np.repeat(np.arange(first, last), n)
        yield a, a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        first = last


def roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest position that links lead to from each position."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_vectors(vectors: DataFrame, least: float = 0.95, sample: int = SAMPLE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every ``vec_id, embedding`` row.

    Vectors link when their cosine in double precision is ``least`` or more;
    vectors without a direction, or of another length than most, link with nothing.  ``component_id`` is the
    smallest ``vec_id`` that links lead to; the vector that has it is kept.
    Links found are exact, and the tables find nearly all.  Pairs are counted
    where they meet, so only counts and a spanning set of links leave a bucket.
    Rows that repeat a ``vec_id`` count once, and rows without one are left out.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding").where("vec_id is not null").dropDuplicates(["vec_id"])
    # The smallest id stands for all rows with the same vector.
    classes = rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("size"))
    size = common_length(rows)
    chosen = classes.where(F.size("embedding") == (size or 0)).orderBy(F.xxhash64("vec_id")).limit(sample).toArrow()
    _, known = usable(chosen.column("embedding"), size)
    quantiser = Quantiser.learn(unit(known), least) if len(known) else None

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = usable(batch.column(0), size)
            if len(at):
                codes = quantiser.codes(unit(values))
                yield pa.RecordBatch.from_arrays([
                    *(column.take(pa.array(at)) for column in batch.columns), pa.array(codes.view(np.int64)),
                    pa.array([v.tobytes() for v in unit(values)], pa.binary()),
                    pa.array(bucket_keys(codes, quantiser.bits), pa.list_(pa.int64()))], names=[*batch.schema.names, "code", "data", "keys"])

    if quantiser is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    folder, kind = run_folder(spark, "near_vectors"), dict(rows.dtypes)["embedding"]
    schema = f"embedding {kind}, vec_id bigint, size bigint, code bigint, data binary, keys array<bigint>"
    classes.mapInArrow(file, schema).write.parquet(folder)
    classes = spark.read.schema(schema).parquet(folder)
    filed = classes.select("vec_id", "size", "code", "data", F.explode("keys").alias("key"))
    shared = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # A crowded bucket is cut into blocks, and each pair of blocks is a group.
    groups = (filed.join(shared, "key").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("bigint"))
              .withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
              .groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
              .agg(F.collect_list(F.struct("vec_id", "code", "data", "own", "size")).alias("members")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            sizes = np.diff(members.offsets.to_numpy())
            flat = members.flatten()
            ids, code, own, rows_of = (flat.field(i).to_numpy() for i in (0, 1, 3, 4))
            code = code.view(np.uint64)
            values = np.frombuffer(b"".join(flat.field(2).to_pylist()), float).reshape(len(ids), size)
            key, low, high = (np.repeat(batch.column(c).to_numpy(), sizes) for c in ("key", "low", "high"))
            found = []
            for a, b in pairs_within(sizes):
                close = (np.bitwise_count(code[a] ^ code[b]) <= quantiser.radius) & ((low[a] == high[a]) | (own[a] != own[b]))
                a, b = a[close], b[close]
                for i in range(0, len(a), 1 << 16):
                    x, y = a[i:i + (1 << 16)], b[i:i + (1 << 16)]
                    near = np.einsum("ij,ij->i", values[x], values[y]) >= least
                    found.append((x[near], y[near]))
            a, b = (np.concatenate([f[i] for f in found] or [np.zeros(0, int)]) for i in (0, 1))
            once = meeting_here(code[a], code[b], key[a], quantiser.bits) if len(a) else np.zeros(0, bool)
            names, place = np.unique(ids, return_inverse=True)
            # A link to a class is one to each of its rows.
            links = np.bincount(np.concatenate([place[a[once]], place[b[once]]]),
                                np.concatenate([rows_of[b[once]], rows_of[a[once]]]), len(names)).astype(np.int64)
            linked = np.unique(np.concatenate([place[a], place[b]]))
            root = roots(place[a], place[b], len(names))
            yield pa.RecordBatch.from_pydict({"vec_id": names[linked], "n": links[linked], "root": names[root[linked]]})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
    found = groups.mapInArrow(compare, "vec_id bigint, n bigint, root bigint").groupBy("vec_id", "root").agg(F.sum("n").alias("n"))
    checkpoint_root(spark)
    found = found.checkpoint()
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    of_class = (classes.select("embedding", "vec_id", "size").join(counts, "vec_id", "left")
                .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
                .select("embedding", (F.col("size") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
                        F.coalesce("component", "vec_id").alias("component")))
    return (rows.join(of_class, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
