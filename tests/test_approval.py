"""Approval of transactions: its law, the latest shape, and a run that stops halfway."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cadastra.operators.live_tables import LiveTables
from cadastra.plans.approval import APPROVE_TRANSACTIONS_SQL, approve_transactions
from cadastra.sources.registry import open_registry
from tests.compare import assert_same, duck_rows


def test_second_run_changes_nothing(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="approval-")
    assert_same(approve_transactions(spark, data_dir, folder), data_dir, APPROVE_TRANSACTIONS_SQL)
    before, after = open_registry(spark, data_dir), LiveTables(spark, folder, open_registry(spark, data_dir)).registry()
    for table in ("ba_unit", "rrr", "parcel", "source_doc", "registry_txn"):
        assert after.table(table).count() == before.table(table).count()
    assert after.registry_txn.filter("status_code = 'completed'").isEmpty()
    n = len(duck_rows(data_dir, APPROVE_TRANSACTIONS_SQL)[1])
    logged = LiveTables(spark, folder)
    assert sum(logged.read_log(f"{t}_history").count() for t in ("ba_unit", "rrr", "parcel", "source_doc")) >= n
    assert approve_transactions(spark, data_dir, folder).isEmpty()


def test_latest_proposed_shape_is_taken(spark, small_dir):
    reg, folder = open_registry(spark, small_dir), tempfile.mkdtemp(prefix="shapes-")
    ids = [r.id for r in reg.parcel.filter("status_code = 'current'").select("id").orderBy("id").limit(3).collect()]
    # made-up transactions: two shapes for the first parcel, a shape and a removal for the second, one shape for the third
    rows = [("a", 2, [(ids[0], b"old"), (ids[1], b"x")]), ("b", 3, [(ids[0], b"new"), (ids[1], None)]), ("c", 3, [(ids[2], b"one")])]
    made = spark.createDataFrame(rows, "id string, day int, target_parcels array<struct<cadastre_object_id:string,geom_wkb:binary>>")
    reg._frames["registry_txn"] = (reg.registry_txn.limit(1).drop("id", "target_parcels", "change_time", "status_code").crossJoin(made)
                                   .withColumn("change_time", F.make_date(F.lit(2024), F.lit(1), "day").cast("timestamp_ntz"))
                                   .withColumn("status_code", F.lit("completed")).drop("day")
                                   .select(reg.registry_txn.columns).checkpoint())
    found = [tuple(r) for r in approve_transactions(spark, reg, folder).filter("kind = 'parcel' and old_status = 'current'").collect()]
    assert found == [("parcel", ids[1], "current", "historic")]
    after = {r.id: bytes(r.geom_wkb) for r in LiveTables(spark, folder, reg).read("parcel").filter(F.col("id").isin(ids)).collect()}
    assert after[ids[0]] == b"new" and after[ids[2]] == b"one" and after[ids[1]] not in (b"x", b"")


def test_stopped_run_leaves_old_tables(spark, small_dir, monkeypatch):
    reg, folder = open_registry(spark, small_dir), tempfile.mkdtemp(prefix="stopped-")

    def stop(self, entries):
        raise RuntimeError("stopped before the tables were published")
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(LiveTables, "_publish", stop)
        approve_transactions(spark, small_dir, folder)
    unchanged = LiveTables(spark, folder, reg).registry()
    assert unchanged.ba_unit.exceptAll(reg.ba_unit).isEmpty()
    assert_same(approve_transactions(spark, small_dir, folder), small_dir, APPROVE_TRANSACTIONS_SQL)
