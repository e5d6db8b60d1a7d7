"""Hard negatives for contrastive training: near rows of another label.

An anchor's positives are its nearest rows of the same label.  The negatives of a
positive score no higher than it and not much lower, so the windows of an
anchor's positives overlap.  Their upper limits split the scores into disjoint
slots: tasks and the combiners after them keep the best few rows of each slot,
and a positive's window is answered by merging its slot with those below.

Rows and anchors are dealt into blocks of bounded size, and every block of
anchors meets every block of rows in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiderow.session import run_folder

#: Bytes of vectors in a block, rows that are worth a task, and pairs compared at once.
BLOCK_BYTES, LEAST_ROWS, PAIRS = 32 << 20, 4096, 1 << 21
#: Below every score.  A row's squared length stays under the bound, so products fit 64 bits.
NOTHING, LONGEST = np.int64(-(1 << 62)), 2.0 ** 56


def whole_vectors(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Components in steps of ``1 / scale``, rounded down, as whole numbers in doubles."""
    values = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(values * scale).reshape(len(vectors), -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    largest = np.sqrt((a * a).sum(1).max(initial=0) * (b * b).sum(1).max(initial=0))
    if largest < 2 ** 52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best(score: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of every row, ties to the smaller id."""
    score = np.where(allowed, score, NOTHING)
    k = min(k, score.shape[1])
    least = np.maximum(np.partition(score, -k, axis=1)[:, -k], NOTHING + 1)
    row, column = np.nonzero(score >= least[:, None])
    order = np.lexsort((ids[column], -score[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def meet(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], schema: str,
         compare: Callable[[pa.Table, pa.Table], Iterator[dict]]) -> DataFrame:
    """``compare`` applied to each block of ``rows`` with each block of ``anchors``."""
    def dealt(table: DataFrame, own: int, other: int) -> DataFrame:
        """Rows with the number of their own block and, once each, those of the others."""
        table = table.select(*(F.col(c).alias(c) for c in table.columns))  # both tables may stem from one
        return table.withColumns({f"__{own}": F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])),
                                  f"__{other}": F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks[other] - 1).cast("bigint")))})

    names = [part.split()[0] for part in schema.split(", ")]

    def task(some_rows: pa.Table, some_anchors: pa.Table) -> pa.Table:
        found = list(compare(some_rows, some_anchors)) if some_rows.num_rows and some_anchors.num_rows else []
        return pa.table({n: np.concatenate([f[n] for f in found] or [np.zeros(0, np.int64)]).astype(np.int64) for n in names})

    return (dealt(rows, 0, 1).groupBy("__0", "__1").cogroup(dealt(anchors, 1, 0).groupBy("__0", "__1"))
            .applyInArrow(task, schema))


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` of
    the ``negatives`` best rows of another label for each positive of each anchor.

    ``vectors`` has ``vec_id, embedding, label``.  Anchors are the rows where
    ``is_anchor`` holds, and a score is the inner product of components in steps of
    ``1 / scale``.  A negative scores at most as much as the positive, and at least
    ``least_percent`` of that.  Ties go to the smaller ``vec_id``.

    Rows take no part if ``vec_id``, label or vector is null, a component is null
    or not finite, the vector has another length than most, or its products
    don't fit 64 bits.  Rows that repeat a ``vec_id`` count once.  Anchors without
    positives, and positives without negatives, give no rows.
    """
    spark = vectors.sparkSession
    number = F.transform("embedding", lambda x: x.cast("double"))
    squares = F.aggregate(number, F.lit(0.0), lambda total, x: total + F.pow(x * scale, F.lit(2)))
    # A null component leaves no sum; that of others that aren't finite exceeds every bound.
    sound = (vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(squares < LONGEST)
             .select("vec_id", "embedding", "label", is_anchor.alias("asks")).dropDuplicates(["vec_id"]))
    lengths = sound.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"))
    common = lengths.orderBy(F.desc("n"), "length").first()
    length, n, asking = common or (1, 0, 0)
    rows = sound.where(F.size("embedding") == length)
    block = max(1, BLOCK_BYTES // (8 * length))
    # Small tables are dealt over all cores, too.
    blocks = (max(-(-n // block), min(spark.sparkContext.defaultParallelism, -(-n // LEAST_ROWS)), 1), max(-(-asking // block), 1))
    anchors = rows.where("asks").drop("asks")

    def some_at_once(table: pa.Table, asked: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Parts of the anchors, their scores, and which rows have another id and the same label."""
        own, theirs = whole_vectors(table["embedding"], scale), whole_vectors(asked["embedding"], scale)
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        step = max(1, PAIRS // len(ids))
        for low in range(0, len(theirs), step):
            part = slice(low, low + step)
            alike = asked["label"].to_numpy()[part, None] == labels
            alike &= asked["vec_id"].to_numpy()[part, None] != ids
            yield part, products(theirs[part], own), alike

    def find_positives(table: pa.Table, asked: pa.Table) -> Iterator[dict]:
        ids = table["vec_id"].to_numpy()
        for part, score, alike in some_at_once(table, asked):
            row, column = best(score, alike, ids, positives)
            yield {"anchor_id": asked["vec_id"].to_numpy()[part][row], "positive_id": ids[column], "score": score[row, column]}

    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    folder = run_folder(spark, "hard_negatives")
    (meet(rows.drop("asks"), anchors, blocks, "anchor_id bigint, positive_id bigint, score bigint", find_positives)
     .withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= positives)
     .write.parquet(folder))
    chosen = spark.read.schema("anchor_id bigint, positive_id bigint, score bigint, place int").parquet(folder)
    limits = chosen.groupBy("anchor_id").agg(F.array_sort(F.collect_list(-F.col("score"))).alias("limits"))  # a few per anchor

    def find_negatives(table: pa.Table, asked: pa.Table) -> Iterator[dict]:
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        upper = np.array([[-x for x in some] + [-some[-1]] * (positives - len(some)) for some in asked["limits"].to_pylist()], np.int64)
        for part, score, _ in some_at_once(table, asked):
            limit = upper[part]
            other = (asked["label"].to_numpy()[part, None] != labels) & (100 * score >= least_percent * limit[:, -1:])
            for slot in range(positives):
                here = other & (score <= limit[:, slot, None])
                if slot + 1 < positives:
                    here &= score > limit[:, slot + 1, None]
                if here.any():
                    row, column = best(score, here, ids, negatives)
                    yield {"anchor_id": asked["vec_id"].to_numpy()[part][row], "slot": np.full(len(row), slot),
                           "negative_id": ids[column], "score": score[row, column]}

    best_of_slot = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "negative_id")
    slots = (meet(rows.drop("asks"), anchors.join(limits.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), blocks,
                  "anchor_id bigint, slot bigint, negative_id bigint, score bigint", find_negatives)
             .withColumn("place", F.row_number().over(best_of_slot)).where(F.col("place") <= negatives)
             .groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "negative_id"))).alias("found")))
    # The slots of an anchor, best first; those at or below the positive's score are its own and the lower ones.
    in_window = F.filter("found", lambda x: (x["below"] >= -F.col("score")) & (-100 * x["below"] >= least_percent * F.col("score")))
    return (chosen.join(slots, "anchor_id")
            .select("anchor_id", "positive_id", F.col("score").alias("positive_score"), F.posexplode(F.slice(in_window, 1, negatives)).alias("at", "negative"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), "negative.negative_id", "positive_score",
                    (-F.col("negative.below")).alias("negative_score")))
