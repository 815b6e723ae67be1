"""Bulk loads of made-up parcels: names, overlaps, invalid shapes and a repeated load."""

from __future__ import annotations

import struct
import tempfile

from pyspark.sql import functions as F

from cadastra.operators.live_tables import LiveTables
from cadastra.plans.loads import bulk_load_parcels
from cadastra.sources.registry import open_registry

X, Y = 9_000_000.0, 9_000_000.0  # far from every registered parcel


def square(x: float, size: float = 10.0, crossed: bool = False) -> bytes:
    ring = [(0, 0), (size, 0), (size, size), (0, size), (0, 0)]
    if crossed:
        ring[1], ring[2] = ring[2], ring[1]
    return struct.pack("<BIII", 1, 3, 1, 5) + b"".join(struct.pack("<dd", X + x + a, Y + b) for a, b in ring)


def staged_register(spark, base, rows):
    reg = open_registry(spark, base)
    made = spark.createDataFrame(rows, "staging_id long, transaction_id string, name_firstpart string, name_lastpart string, "
                                       "geom_wkb binary").withColumn("type_code", F.lit("cadastre_object"))
    old = reg.parcel_staging
    reg._frames["parcel_staging"] = made.select([F.col(c) if c in made.columns else F.lit(None).cast(old.schema[c].dataType).alias(c)
                                                 for c in old.columns])
    txn = [(t, t == "numbered") for t in ("named", "numbered", "clean")]
    reg._frames["registry_txn"] = (reg.registry_txn.limit(1).drop("id", "bulk_generate_first_part").crossJoin(
        spark.createDataFrame(txn, "id string, bulk_generate_first_part boolean")).withColumn("status_code", F.lit("pending"))
        .select(reg.registry_txn.columns).checkpoint())
    return reg


def test_names_overlaps_and_second_load(spark, small_dir):
    rows = [(1, "named", "7", "DP new", square(0)), (2, "named", "7", "DP new", square(20)), (3, "named", "7 / 2", "DP new", square(40)),
            (4, "named", "8", None, square(60)), (5, "named", "9", "DP new", square(65)), (6, "named", "10", "DP new", square(80, crossed=True)),
            (7, "numbered", None, "DP new", square(100)), (8, "numbered", "x", "DP new", square(120)),
            (9, "clean", "1", "DP other", square(140)), (10, "clean", "2", "DP other", square(150))]
    reg, folder = staged_register(spark, small_dir, rows), tempfile.mkdtemp(prefix="bulk-")
    found = {r.staging_id: r for r in bulk_load_parcels(spark, reg, folder).collect()}
    names = {i: (r.name_firstpart, r.name_lastpart, r.status_code) for i, r in found.items()}
    assert names[1] == ("7", "DP new", "current") and names[2] == ("7 / 2", "DP new", "pending")
    assert names[3] == ("7 / 2 / 2", "DP new", "pending")
    assert names[4] == ("8", "DP new", "current") and names[5] == ("9", "DP new", "pending") and found[5].overlaps
    assert not found[6].loaded and names[6][2] == "pending"
    assert names[7][:2] == ("1", "DP new") and names[8][:2] == ("2", "DP new")
    assert names[9][2] == names[10][2] == "current" and not found[10].overlaps  # they share a border only
    assert {r.transaction_id: r.transaction_status for r in found.values()}["clean"] == "approved"
    assert {r.transaction_id: r.transaction_status for r in found.values()}["named"] == "pending"

    tables = LiveTables(spark, folder, reg)
    assert tables.read("parcel").count() == reg.parcel.count() + 9
    approved = tables.read("registry_txn").filter("status_code = 'approved'").collect()
    assert sorted(r.id for r in approved) == ["clean", "numbered"]
    again = [r for r in bulk_load_parcels(spark, reg, folder).collect() if r.loaded]
    assert again == [] and tables.read("parcel").count() == reg.parcel.count() + 9

    more = staged_register(spark, small_dir, [(20, "numbered", None, "DP new", square(200))])
    assert [r.name_firstpart for r in bulk_load_parcels(spark, more, folder).collect()] == ["10"]
