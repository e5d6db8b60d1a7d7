"""The stages from documents to packed sequences, on invented rows."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


def documents(spark):
    """Two invented languages; near copies, repeated rows and ids, no id, no text, a made-up password."""
    rng = random.Random(8)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ber", "ung"]}
    texts = [" ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(60)) for lang in ("aa", "bb") * 10]
    rows = [(i, text, ("aa", "bb")[i % 2], 0.5, len(text)) for i, text in enumerate(texts)]
    rows += [rows[3], (50, texts[4] + " more", "aa", 0.5, 0), (5, "ein other text " + texts[6][::-1], "bb", None, 0),
             (None, texts[7] + " " + texts[8], None, None, None), (51, None, "aa", None, 0), (52, "12 !", None, None, 4),
             (53, 'mika password = "a1b2c3d4e5f6a7" loka tumi', "aa", None, 46)]
    # "score" and "number" are also names that stages use themselves.
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double, n_chars bigint").withColumn("number", F.lit("x"))


def test_stages_keep_clean_documents(spark, tmp_path):
    docs = documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.dtypes == docs.dtypes, name
    rows = kept.collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in rows) == sorted(
        [(False, i) for i in [*range(20), 5, 53]] + [(True, 0)])
    assert [(r.text, r.n_chars) for r in rows if r.doc_id == 53] == [('mika password = "[SECRET]" loka tumi', 36)]
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.where("start = 0").count() == len(rows)


def test_stages_take_an_empty_table(spark, tmp_path):
    documents(spark).where("false").write.parquet(str(tmp_path / "documents.parquet"))
    assert not corpus_pipeline.run(spark, str(tmp_path)).count()
