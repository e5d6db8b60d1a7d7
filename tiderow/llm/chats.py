"""Render logged conversations once, not once per logged snapshot.

Chat services log a conversation again after every turn, so shorter logs repeat
the start of longer ones.  A rolling hash of the turns identifies each prefix;
a conversation whose whole hash is a proper prefix of another is dropped by an
anti-join, and what stays is rendered.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiderow.operators.scan import ranges_for, segmented_scan

#: Turns that one row of rendered text holds; longer conversations take more rows.
PART = 1000


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_snapshots`` of the conversations that no other continues.

    ``turns`` has ``conv_id, turn, role, text``.  Turns follow the number in
    ``turn``, a null number first; repeated rows count once, and different rows
    with one number are one step.  A null role or text equals an empty one, and
    turns without a ``conv_id`` are left out.  Of
    equal conversations the smallest ``conv_id`` stays, and ``n_snapshots`` tells
    how many were equal.
    """
    said = F.struct(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    number = F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn")
    steps = (turns.where("conv_id is not null").select("conv_id", number, F.xxhash64(said).alias("one"),
                          F.conv(F.substring(F.sha2(F.to_json(said), 256), 1, 15), 16, 10).cast("bigint").alias("two"))
             .distinct().groupBy("conv_id", "turn")
             .agg(F.count("*").alias("n"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two")))
    # Sums of hashes that include the turn's number: adding a turn only adds a term.
    wide = "decimal(38,0)"
    rolled = segmented_scan(steps, by=["conv_id"], order=["turn"],
                            sums={"n_turns": F.col("n"), "hash_one": F.xxhash64("turn", "one").cast(wide),
                                  "hash_two": F.xxhash64("two", "turn").cast(wide)},
                            nexts={"later": F.col("turn")}, ranges=ranges_for(turns))
    prefix = ["n_turns", "hash_one", "hash_two"]
    whole = (rolled.where("later is null").groupBy(*prefix)
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_snapshots")))
    continued = rolled.where("later is not null").select(*prefix).distinct()
    return whole.join(continued, prefix, "left_anti").select("conv_id", "n_turns", "n_snapshots")


def rendered_conversations(turns: DataFrame, opening: str = "<|im_start|>", closing: str = "<|im_end|>") -> DataFrame:
    """``conv_id, part, n_turns, n_snapshots, text`` of each maximal conversation.

    A turn is written as its opening mark and role, a line end, its text, the
    closing mark and a line end.  ``part`` numbers the rows of a conversation;
    only one with turn numbers of ``PART`` or more has several.
    """
    kept = maximal_conversations(turns)
    number = F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn")
    written = F.concat(F.lit(opening), F.coalesce("role", F.lit("")), F.lit("\n"), F.coalesce("text", F.lit("")),
                       F.lit(f"{closing}\n")).alias("written")
    return (turns.select("conv_id", number, written).distinct().join(kept, "conv_id")
            .groupBy("conv_id", F.greatest(F.floor(F.col("turn") / PART), F.lit(0)).cast("bigint").alias("part"), "n_turns", "n_snapshots")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("turn", "written"))),
                                          lambda t: t["written"]), "").alias("text")))
