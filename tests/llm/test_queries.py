"""Queries over a folder of tables, on invented rows."""

from __future__ import annotations

from tiderow.llm import queries, token_counts


def test_a_second_run_encodes_nothing(spark, tmp_path):
    rows = [(i, f"text {i % 7} {tmp_path.name} " * (300 if i == 3 else 1)) for i in range(20)] + [(20, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    cache = str(tmp_path / "cache")
    first = queries.token_count_report(spark, str(tmp_path), cache).collect()
    stored = spark.read.schema(token_counts.CACHE_SCHEMA).parquet(cache).count()
    again = queries.token_count_report(spark, str(tmp_path), cache).collect()
    assert sorted(first) == sorted(again) and len(first) == len(rows)
    assert [r.doc_id for r in first if r.over_limit] == [3]
    assert spark.read.schema(token_counts.CACHE_SCHEMA).parquet(cache).count() == stored
    assert sorted(queries.token_count_report(spark, str(tmp_path)).collect()) == sorted(first)
