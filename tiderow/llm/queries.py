"""The operators of this subpackage over whole tables, ``(spark, tables_dir) -> DataFrame``.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiderow.llm import (byte_pairs, chats, languages, near_copies, near_vectors, neighbours, packing, personal_data,
                         records, secret_formats, token_counts)
from tiderow.plans.common import read_table
from tiderow.session import run_folder

TOKEN_LIMIT = 1024
END_OF_DOCUMENT = 2


def tokenizer(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of the documents, which no language model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known patterns, their digest, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    formats = secret_formats.learn_formats(secret_formats.labelled_by_pattern(docs), docs)
    found = secret_formats.secret_spans(docs, formats)
    known = ("assign", "access", "hex")
    return found.select("doc_id", *count_kinds(known), F.sha2(secret_formats.span_list("spans", known), 256).alias("base_sha256"),
                        secret_formats.span_list("spans").alias("spans"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the known patterns, their digest, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = personal_data.personal_data_spans(docs, personal_data.fit_candidates(docs))
    known = ("email", "ip", "card", "phone")
    return found.select("doc_id", *count_kinds(known), F.sha2(secret_formats.span_list("spans", known), 256).alias("base_sha256"),
                        secret_formats.span_list("spans").alias("spans"))


def count_kinds(kinds: tuple[str, ...]) -> list[Column]:
    """``n_<kind>``: the spans of each kind."""
    return [F.size(F.array_remove(F.transform("spans", lambda s: F.when(s["kind"] == kind, 1).otherwise(0)), 0))
            .cast("bigint").alias(f"n_{kind}") for kind in kinds]


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversations that no other log continues, rendered as training text."""
    return chats.rendered_conversations(read_table(spark, tables_dir, "conversations"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.95 or more."""
    return near_vectors.near_vectors(read_table(spark, tables_dir, "embeddings"), 0.95)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), 1024)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def token_count_report(spark: SparkSession, tables_dir: str, cache_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one sequence.

    Runs that name the same ``cache_path``, a folder on shared storage, encode each text
    once between them.  Without it a run starts with an empty cache.
    """
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"),
                                       cache_path or run_folder(spark, "token_count_cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out of the fit."""
    docs = read_table(spark, tables_dir, "documents")
    found = languages.document_languages(docs, languages.fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles overlap by 85 % or more."""
    return near_copies.near_copies(read_table(spark, tables_dir, "documents"), 3, 85)


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return byte_pairs.round_trip_digests(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_multi_50k.tiktoken"))


def training_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids as binary records, and read them back."""
    folder = run_folder(spark, "training_records")
    records.write_records(read_table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"), END_OF_DOCUMENT, folder, id_bytes=2)
    found = records.read_records(records.read_index(spark, folder), folder)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
