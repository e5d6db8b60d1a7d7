"""Prepare ``documents`` for training: language, near copies, secrets, packing.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written and read again before the next stage.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiderow.llm import languages, near_copies, packing, secret_formats
from tiderow.llm.queries import held_out, tokenizer
from tiderow.plans.common import read_table
from tiderow.session import run_folder


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose words fit no learned language."""
    model = languages.fit_languages(docs.where(~held_out()))
    if not model.languages:  # nothing to learn from, so nothing is known to be foreign
        return docs.where(F.col("text").rlike(r"\p{L}"))
    least = languages.least_certainty(docs.where(held_out()), model)
    # Columns of the documents may be named like those that are added.
    names = [c if c == "text" else f"own {c}" for c in docs.columns]
    found = languages.document_languages(docs.toDF(*names), model, tuple(names))
    return found.where((F.col("lang_pred") != languages.UNDETERMINED) & (F.col("certainty") >= least)).drop("lang_pred", "score", "certainty").toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest ``doc_id`` in each group of near copies.

    Rows are numbered and stored first, so repeated rows count as copies and
    rows that only share a ``doc_id``, or have none, are told apart.
    """
    folder = run_folder(spark, "numbered_documents")
    docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("document")).write.option("compression", "zstd").parquet(folder)
    rows = spark.read.parquet(folder)
    groups = near_copies.near_copies(rows.select(F.col("number").alias("doc_id"), "document.text"))
    first = F.min(F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "number"))
    kept = (rows.join(groups.select(F.col("doc_id").alias("number"), "component_id"), "number")
            .groupBy("component_id").agg(first.alias("first")).select("first.number"))
    return rows.join(kept, "number", "left_semi").select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets by a mark and count the characters anew."""
    formats = secret_formats.learn_formats(secret_formats.labelled_by_pattern(docs), docs)
    clean = secret_formats.redact_secrets(docs, formats)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.coalesce(F.char_length("text"), "n_chars").cast(dict(docs.dtypes)["n_chars"]))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), 1024)


STAGES = [("languages", keep_languages), ("near copies", drop_near_copies), ("secrets", redact_secrets), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
