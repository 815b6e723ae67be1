"""Registers of a few made-up rows."""

from __future__ import annotations

from cadastra.sources import schemas
from cadastra.sources.registry import Registry


def register(spark, **tables: list[dict]) -> Registry:
    """A register that holds the given rows; columns not given are null."""
    frames = {}
    for name, ddl in schemas.DDL.items():
        schema = spark.createDataFrame([], ddl).schema
        rows = [tuple({"rowversion": 1, **row}.get(c) for c in schema.names) for row in tables.get(name, [])]
        frames[name] = spark.createDataFrame(rows, schema)
    return Registry(spark, frames=frames)
