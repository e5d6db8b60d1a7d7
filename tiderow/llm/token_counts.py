"""Token counts of documents through a table of counts by content digest.

Texts whose digest the cache already holds for this tokenizer version are not
encoded again.  The rest is encoded once per distinct text and appended to the
cache, so copies and later runs cost a join instead of an encoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiderow.llm.texts import map_texts
from tiderow.llm.vocabulary import TokenizerFile
from tiderow.session import run_folder

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens bigint"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs``.

    ``cache_path`` is a folder of Parquet files on shared storage; it may not
    exist yet.  Content is normalised by reading null as the empty text and by
    nothing else, since any other change could change the count.  Repeated rows
    give repeated rows; an empty table gives none and adds nothing to the cache.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile(spark, tokenizer_path)
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"),
                        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    # The folder exists after this, so that the first run can read it too.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    def cached() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
        # A run that was repeated may have stored a count twice.
        return rows.where(F.col("tokenizer") == tokenizer.version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    # One document stands for each distinct text that the cache lacks.  The list
    # is written, so that the planner knows its size when it joins the texts.
    missing = run_folder(spark, "token_counts")
    (keyed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
     .join(cached(), "digest", "left_anti").write.mode("overwrite").parquet(missing))
    wanted = spark.read.schema(f"digest binary, doc_id {dict(docs.dtypes)['doc_id']}").parquet(missing)
    misses = keyed.drop("n_bytes").alias("own").join(
        wanted.alias("wanted"), F.expr("own.digest = wanted.digest and own.doc_id <=> wanted.doc_id"), "left_semi")

    def start():
        encode = tokenizer.encoder()
        return lambda texts: [[len(ids) // 4 for ids in encode(texts)]]

    (map_texts(misses, start, [("n_tokens", "bigint")], keep=("digest",))
     .select("digest", F.lit(tokenizer.version).alias("tokenizer"), "n_tokens")
     .write.mode("append").parquet(cache_path))
    return keyed.drop("text").join(cached(), "digest").select("doc_id", "n_bytes", "n_tokens")
