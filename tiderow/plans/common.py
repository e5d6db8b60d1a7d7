"""Shared helpers for the runnable plans."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tiderow.session import apply_conf


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with the session settings the jobs rely on."""
    apply_conf(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def utc(text: str) -> datetime:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` as a UTC instant."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


def utc_ms(text: str) -> int:
    """Epoch milliseconds of a UTC time written as ``YYYY-MM-DD HH:MM:SS``."""
    return int(utc(text).timestamp() * 1000)
