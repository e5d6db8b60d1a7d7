"""What is wrong with the lines that devices send: malformed lines and mistyped keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiderow.functions import lines as L
from tiderow.session import run_folder
from tiderow.sources.topics import RECORD_ID, distinct_records

#: A word of a line: neither pipes nor blank characters.
WORD = r"[^|\x00-\x20]+"


def malformed_templates(records: DataFrame, least_percent: float = 1.0) -> DataFrame:
    """``template, lines, example`` of the lines that are no ``key|payload`` pair.

    A word that at least ``least_percent`` of these lines have at the same place stays,
    every other one becomes ``*``, and what lies between words stays.  Null values are
    no lines.
    """
    line = L.decode_utf8(F.col("value"))
    malformed = (records.where(F.col("value").isNotNull() & ~L.is_pair(line)).select(*RECORD_ID, line.alias("line"))
                 .dropDuplicates(RECORD_ID).select("line"))
    folder = run_folder(records.sparkSession, "malformed_templates")
    malformed.write.parquet(folder)
    lines = records.sparkSession.read.schema("line string").parquet(folder)

    words = F.regexp_extract_all("line", F.lit(f"({WORD})"), F.lit(1))
    counts = lines.select(F.posexplode(words).alias("at", "word")).groupBy("at", "word").agg(F.count("*").alias("n"))
    # At most 100 / least_percent words for each place.
    constant = counts.where(F.col("n") * 100 >= least_percent * lines.count()).select("at", "word").collect()
    places = [[c.word for c in constant if c.at == at] for at in range(1 + max((c.at for c in constant), default=-1))]
    known = F.array(*(F.array(*map(F.lit, some)).cast("array<string>") for some in places)).cast("array<array<string>>")

    between = F.split("line", WORD, -1)
    kept = F.transform(words, lambda word, at: F.concat(
        F.get(between, at), F.when(F.array_contains(F.get(known, at), word), word).otherwise(F.lit("*"))))
    template = F.concat(F.array_join(kept, ""), F.element_at(between, -1))
    return lines.groupBy(template.alias("template")).agg(F.count("*").alias("lines"), F.min("line").alias("example"))


def mistyped_keys(records: DataFrame) -> DataFrame:
    """``key_a, key_b, records_a, records_b``: pairs of line keys that are one error apart.

    One character is inserted, deleted or replaced; ``key_a`` comes first in code-point
    order.  Each key is filed under what remains of it without each of its characters:
    two keys with one character replaced share such a remainder at the same place, and
    a key that lacks a character is a remainder itself.  So only keys that are likely
    pairs meet.
    """
    line = L.decode_utf8(F.col("value"))
    once = distinct_records(records.where(L.is_pair(line)).select(*RECORD_ID, L.trim_key(L.raw_key(line, F.lit(L.PAIR))).alias("key")))
    keys = once.groupBy("key").agg(F.count("*").alias("records"))
    folder = run_folder(records.sparkSession, "mistyped_keys")
    keys.select(F.xxhash64("key").alias("id"), "key", "records").write.parquet(folder)
    keys = records.sparkSession.read.schema("id bigint, key string, records bigint").parquet(folder)

    places = F.when(F.length("key") > 0, F.sequence(F.lit(1), F.length("key"))).otherwise(F.array().cast("array<int>"))
    rest = F.transform(places, lambda at: F.xxhash64(F.concat(F.expr("key").substr(F.lit(1), at - 1), F.expr("key").substr(at + 1, F.length("key")))))
    filed = keys.select("id", F.posexplode(rest).alias("at", "rest"))
    replaced = (filed.alias("a").join(filed.select(*(F.col(c).alias(c) for c in filed.columns)).alias("b"), ["at", "rest"])
                .where("a.id < b.id").select(F.col("a.id").alias("one"), F.col("b.id").alias("other")))
    lacking = filed.select("id", F.col("rest").alias("other")).distinct().join(keys.select(F.col("id").alias("other")), "other")
    pairs = replaced.union(lacking.select("id", "other"))

    one, other = (keys.select(*(F.col(c).alias(f"{c}_{side}") for c in keys.columns)) for side in ("one", "other"))
    met = pairs.join(one, F.col("one") == F.col("id_one")).join(other, F.col("other") == F.col("id_other"))
    first = F.col("key_one") < F.col("key_other")
    return (met.where(F.levenshtein("key_one", "key_other", 1) == 1)
            .select(F.when(first, F.col("key_one")).otherwise(F.col("key_other")).alias("key_a"),
                    F.when(first, F.col("key_other")).otherwise(F.col("key_one")).alias("key_b"),
                    F.when(first, F.col("records_one")).otherwise(F.col("records_other")).alias("records_a"),
                    F.when(first, F.col("records_other")).otherwise(F.col("records_one")).alias("records_b"))
            .distinct())
