"""Approval of completed registry transactions.

What a transaction prepared is pending until it is approved.  Approval makes its
titles, rights, parcels and documents current and retires what they replace, in
four register tables at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators.live_tables import LiveTables
from cadastra.operators.versioning import next_version
from cadastra.session import scratch_dir
from cadastra.sources.registry import Registry, open_registry

KINDS = {"title": "ba_unit", "right": "rrr", "parcel": "parcel", "document": "source_doc"}


def _replaced(rows: DataFrame, promoted: DataFrame, key: list[str]) -> DataFrame:
    """Ids of current rows that share ``key`` with a promoted one."""
    return rows.filter("status_code = 'current'").join(promoted.select(*key).distinct(), key, "left_semi").select("id")


def status_changes(reg: Registry) -> dict[str, DataFrame]:
    """Rows of each register table that approval changes, as they are now, with
    ``new_status`` and, for parcels, ``new_shape`` (null: none).

    All statuses are judged as they stand before.  A parcel that approved
    transactions only give new shapes keeps its status and takes the latest one."""
    approved = reg.registry_txn.filter("status_code = 'completed'")
    by_transaction = approved.select(F.col("id").alias("transaction_id")).distinct()
    promoted = {kind: reg.table(table).filter("status_code = 'pending'").join(by_transaction, "transaction_id", "left_semi")
                for kind, table in KINDS.items()}

    newest = reg.service_log.groupBy("id").agg(F.max_by("request_type_code", "rowversion").alias("request"))
    cancelling = newest.filter("request = 'cancelProperty'").select(F.col("id").alias("from_service_id"))
    cancelled = (approved.join(cancelling, "from_service_id", "left_semi")
                 .select(F.explode("target_ba_unit_ids").alias("id")).distinct())
    targets = (approved.select(F.struct("change_time", "id").alias("order"), F.explode("target_parcels").alias("t"))
               .groupBy(F.col("t.cadastre_object_id").alias("id"))
               .agg(F.bool_or(F.col("t.geom_wkb").isNull()).alias("goes"),
                    F.max(F.struct("order", "t.geom_wkb"))["geom_wkb"].alias("new_shape")))

    retired = {
        "title": (reg.ba_unit.filter("status_code = 'current'").join(cancelled, "id", "left_semi").select("id"), "historic"),
        "right": (_replaced(reg.rrr, promoted["right"], ["ba_unit_id", "nr"]), "previous"),
        "document": (_replaced(reg.source_doc, promoted["document"], ["la_nr"]), "previous"),
    }
    out = {}
    for kind, (ids, status) in retired.items():
        gone = reg.table(KINDS[kind]).join(ids.distinct(), "id", "left_semi").filter("status_code = 'current'")
        out[kind] = (promoted[kind].withColumn("new_status", F.lit("current"))
                     .unionByName(gone.withColumn("new_status", F.lit(status))))
    current = reg.parcel.filter("status_code = 'current'").join(targets, "id").withColumn(
        "new_status", F.when(F.col("goes"), "historic").otherwise("current")).withColumn(
        "new_shape", F.when(~F.col("goes"), F.col("new_shape"))).drop("goes")
    out["parcel"] = current.unionByName(promoted["parcel"].withColumn("new_status", F.lit("current")),
                                        allowMissingColumns=True)
    return out


def _new_version(status: Column | str, at: Column) -> dict[str, Column]:
    return {"status_code": status if isinstance(status, Column) else F.lit(status), "rowversion": next_version(F.col("rowversion")),
            "change_action": F.lit("u"), "change_user": F.lit("db:approval"), "change_time": at}


def approve_transactions(spark: SparkSession, base, tables_dir: str | None = None) -> DataFrame:
    """Approves every completed transaction and returns each record whose status
    changes: kind, id, old_status, new_status.

    The new register tables, with the transactions approved, become valid
    together in ``tables_dir`` (by default a fresh folder); each replaced row
    goes to the log ``<table>_history`` with the time it stopped being valid.  A
    later run on the same folder starts from there, so a repeated one changes
    nothing, and one that was stopped halfway can simply run again."""
    tables = LiveTables(spark, tables_dir or scratch_dir(spark, "register"), open_registry(spark, base))
    reg, at = tables.registry(), F.lit(spark.sql("SELECT current_timestamp()::timestamp_ntz").first()[0])
    changed, history, out = {}, {}, []
    for kind, rows in status_changes(reg).items():
        path = scratch_dir(spark, f"approved-{kind}")
        rows.write.parquet(path)
        rows, columns = spark.read.schema(rows.schema).parquet(path), reg.table(KINDS[kind]).columns
        new = _new_version(F.col("new_status"), at)
        if kind == "parcel":
            new["geom_wkb"] = F.coalesce("new_shape", "geom_wkb")
        changed[KINDS[kind]] = rows.withColumns(new).select(columns)
        history[f"{KINDS[kind]}_history"] = rows.select(*columns, at.alias("change_time_valid_until"))
        out.append(rows.filter("status_code <> new_status").select(
            F.lit(kind).alias("kind"), "id", F.col("status_code").alias("old_status"), "new_status"))
    done = reg.registry_txn.filter("status_code = 'completed'")
    changed["registry_txn"] = done.withColumns(_new_version("approved", at) | {"approval_datetime": at})
    history["registry_txn_history"] = done.withColumn("change_time_valid_until", at)
    tables.commit(changed, history)
    return out[0].unionByName(out[1]).unionByName(out[2]).unionByName(out[3])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the registry tables as views).

APPROVE_TRANSACTIONS_SQL = """
WITH done AS (SELECT * FROM registry_txn WHERE status_code = 'completed'),
service AS (SELECT id FROM service_log GROUP BY id HAVING max_by(request_type_code, rowversion) = 'cancelProperty'),
target AS (SELECT unnest(target_parcels) AS t FROM done),
gone AS (SELECT t.cadastre_object_id AS id FROM target WHERE t.geom_wkb IS NULL),
cancelled AS (SELECT unnest(target_ba_unit_ids) AS id FROM done WHERE from_service_id IN (SELECT id FROM service)),
up AS (SELECT 'title' AS kind, id, transaction_id, status_code FROM ba_unit UNION ALL
       SELECT 'right', id, transaction_id, status_code FROM rrr UNION ALL
       SELECT 'parcel', id, transaction_id, status_code FROM parcel UNION ALL
       SELECT 'document', id, transaction_id, status_code FROM source_doc)
SELECT kind, id, 'pending' AS old_status, 'current' AS new_status FROM up
WHERE status_code = 'pending' AND transaction_id IN (SELECT id FROM done)
UNION ALL SELECT 'right', id, 'current', 'previous' FROM rrr r WHERE status_code = 'current' AND EXISTS (
    SELECT 1 FROM rrr p WHERE p.status_code = 'pending' AND p.transaction_id IN (SELECT id FROM done)
    AND p.ba_unit_id = r.ba_unit_id AND p.nr = r.nr)
UNION ALL SELECT 'document', id, 'current', 'previous' FROM source_doc d WHERE status_code = 'current' AND EXISTS (
    SELECT 1 FROM source_doc p WHERE p.status_code = 'pending' AND p.transaction_id IN (SELECT id FROM done) AND p.la_nr = d.la_nr)
UNION ALL SELECT 'title', id, 'current', 'historic' FROM ba_unit
    WHERE status_code = 'current' AND id IN (SELECT id FROM cancelled WHERE id IS NOT NULL)
UNION ALL SELECT 'parcel', id, 'current', 'historic' FROM parcel
    WHERE status_code = 'current' AND id IN (SELECT id FROM gone WHERE id IS NOT NULL)
"""
