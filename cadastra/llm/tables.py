"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadastra.session import scratch_dir


def write_down(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written once as Parquet in the shared checkpoint folder and read
    from there.  Later steps read only the columns they need, and a lost
    executor costs no recomputation of what came before."""
    path = scratch_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)
