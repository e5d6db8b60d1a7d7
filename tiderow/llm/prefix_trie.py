"""What conversations share: a trie of their common beginnings, measured by an Euler tour.

Every distinct beginning of a conversation is a node.  The tour enters and leaves
each node once, with all nodes below it in between, so a sum over a subtree is the
difference of two sums along the tour.  No task holds a subtree or walks the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiderow.llm.tour_sums import sums_before
from tiderow.operators.scan import segmented_scan
from tiderow.session import run_folder

NODE, PARENT = ["node_one", "node_two"], ["parent_one", "parent_two"]
#: Type of sums of 64-bit hashes.
WIDE = "decimal(38,0)"
#: Conversation ids are joined to texts by ranges of this size.
ID_RANGE = 4096


def beginnings(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """For each conversation and number of first turns: the node, its parent, the length
    of the last text, and whether the conversation ends there."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), role, text).alias("two"),
        F.char_length(text).cast("bigint").alias("chars"))
    numbered = segmented_scan(said, by=["conv_id"], order=["turn", "one", "two"], sums={"depth": F.lit(1)})
    # Sums of hashes that include the turn's place: a further turn only adds a term.
    terms = numbered.select("conv_id", "depth", "chars", *(F.xxhash64("depth", c).cast(WIDE).alias(c) for c in ("one", "two")))
    rolled = segmented_scan(terms, by=["conv_id"], order=["depth"], sums={"sum_one": F.col("one"), "sum_two": F.col("two")},
                            nexts={"later": F.col("depth")})

    def node(depth: Column, one: Column, two: Column, names: list[str]) -> list[Column]:
        return [F.xxhash64(depth, one, two).alias(names[0]), F.xxhash64(two, one, depth).alias(names[1])]

    depth, one, two = (F.col(c) for c in ("depth", "sum_one", "sum_two"))
    found = rolled.select("conv_id", "depth", "chars", *node(depth, one, two, NODE),
                          *node(depth - 1, (one - F.col("one")).cast(WIDE), (two - F.col("two")).cast(WIDE), PARENT),
                          F.col("later").isNull().alias("ends"))
    top = found.where("depth = 1").select("conv_id", *PARENT, F.lit(False).alias("ends"))
    if conversations is not None:
        zero = F.lit(0).cast(WIDE)
        turnless = (conversations.where("conv_id is not null").select("conv_id").distinct()
                    .join(top.select("conv_id"), "conv_id", "left_anti"))
        top = top.unionByName(turnless.select("conv_id", *node(F.lit(0).cast("bigint"), zero, zero, PARENT), F.lit(True).alias("ends")))
    none = F.lit(None).cast("bigint")
    return found.unionByName(top.select(
        "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("bigint").alias("chars"), *(F.col(p).alias(n) for p, n in zip(PARENT, NODE)),
        *(none.alias(p) for p in PARENT), "ends"))


def digests_of_ends(begun: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end there, in ascending
    order and joined by commas.  Ids are joined in ranges; only the digest itself, which
    can't be split, reads a node's ranges one after the other."""
    ranges = (begun.where("ends").groupBy(*NODE, F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        for batch in batches:
            for one, two, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (one, two) == current:
                    state.update(f",{ids}".encode())
                    continue
                if current:
                    done.append((*current, state.hexdigest()))
                current, state = (one, two), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*NODE, "ends_sha256"])
                done = []
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*current, state.hexdigest())], names=[*NODE, "ends_sha256"])

    return (ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "range", "ids")
            .mapInArrow(digest, "node_one bigint, node_two bigint, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``.  Turns follow their number, a null
    number first, and in any case the same order if numbers repeat.  A repeated row is
    a further turn, a null role or text equals an empty one, and rows without a
    ``conv_id`` are left out.  ``conversations`` may name further ``conv_id``, which have
    no turns.  Without any conversation there are no rows.

    ``conv_id`` (the smallest of those that begin so) and ``depth`` (turns) name a
    node, ``parent_conv_id`` and ``depth - 1`` its parent.  ``n_convs`` conversations begin
    so, ``n_children`` nodes follow, and ``n_leaves`` of the nodes from here on have none
    following.  ``saved_tokens`` is what storing each text of these nodes once saves, in
    characters.  ``ends_sha256`` digests the ids of the conversations that end here.
    ``position`` numbers the nodes depth first, so that those that share most are close.
    """
    spark, begun = turns.sparkSession, beginnings(turns, conversations)

    def stored(table: DataFrame) -> DataFrame:
        folder = run_folder(spark, "prefix_trie")
        table.write.parquet(folder)
        return spark.read.schema(table.schema).parquet(folder)

    begun = stored(begun)
    nodes = stored(begun.groupBy("depth", *NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
                                                     *(F.max(p).alias(p) for p in PARENT)))
    parents = nodes.select(*(F.col(n).alias(p) for n, p in zip(NODE, PARENT)), F.col("conv_id").alias("parent_conv_id"))
    named = (nodes.join(parents, PARENT, "left").join(digests_of_ends(begun), NODE, "left")
             .select("conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
                     F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
    siblings = stored(segmented_scan(named, by=["parent_conv_id", "depth"], order=["conv_id"], nexts={"sibling": F.col("conv_id")}))
    children = (siblings.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children"), F.min("conv_id").alias("child")))
    tree = stored(siblings.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint"))))

    def arc(place: Column, to: Column, to_place: Column, *weights: Column) -> Column:
        values = {"a": F.col("conv_id"), "b": place, "next_a": to, "next_b": to_place, **dict(zip(("position", "leaves", "saved"), weights))}
        return F.struct(*(v.cast("bigint").alias(n) for n, v in values.items()))

    # Enter a node at twice its depth, leave it at one more.
    enter, leave, none = F.col("depth") * 2, F.col("depth") * 2 + 1, F.lit(0)
    down, along, up = F.col("child").isNotNull(), F.col("sibling").isNotNull(), F.col("depth") > 0
    arcs = tree.select(F.explode(F.array(
        arc(enter, F.coalesce("child", "conv_id"), F.when(down, enter + 2).otherwise(leave), F.lit(1), F.when(down, 0).otherwise(1), F.col("saved")),
        arc(leave, F.coalesce("sibling", "parent_conv_id", "conv_id"), F.when(along, enter).when(up, leave - 2).otherwise(-1), none, none, none))).alias("arc"))
    sums = sums_before(arcs.select("arc.*"), ["position", "leaves", "saved"])
    within = lambda c: F.sum(F.when(F.col("b") % 2 == 1, F.col(c)).otherwise(-F.col(c)))
    subtrees = (sums.groupBy(F.col("a").alias("conv_id"), F.floor(F.col("b") / 2).alias("depth"))
                .agg(within("leaves").alias("n_leaves"), within("saved").alias("saved_tokens"), F.min("position").alias("position")))
    return tree.join(subtrees, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "position")
