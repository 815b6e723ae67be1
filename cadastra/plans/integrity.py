"""Integrity audits and the registry's cascading changes as set operations.

The registry enforces keys, not-null and length constraints and foreign keys
row by row, and reacts to some changes with follow-up changes (a right that
becomes current retires the one it replaces; deleting a transaction removes
what it created).  Here each of those is one job over whole tables: audits
list every row that breaks a rule, and change jobs return the changed rows
and write old images to a history folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.session import scratch_dir
from cadastra.sources.registry import current_sql, open_registry

# Tables whose ``id`` column is a primary key.
KEYED_TABLES = ("ba_unit", "parcel", "party", "rrr", "source_doc", "registry_txn")

# Columns that must not be null, per table.
NOT_NULL = {
    "ba_unit": ("name_firstpart", "name_lastpart", "status_code"),
    "parcel": ("name_firstpart", "name_lastpart", "status_code", "transaction_id"),
    "rrr": ("ba_unit_id", "nr", "type_code", "status_code"),
    "source_doc": ("la_nr", "type_code"),
}

# Longest allowed value, in characters, per (table, column).
MAX_LENGTH = {
    ("ba_unit", "name_firstpart"): 20,
    ("parcel", "name_firstpart"): 20,
    ("parcel", "name_lastpart"): 50,
}

# References checked by the foreign-key audit: (child table, child column,
# parent table, parent column, whether the child column is an array, whether
# only live rows of the child count).
REFERENCES = (
    ("rrr", "ba_unit_id", "ba_unit", "id", False, False),
    ("rrr", "holders", "party", "id", True, False),
    ("ba_unit", "parcel_ids", "parcel", "id", True, False),
    ("rrr", "source_ids", "source_doc", "id", True, False),
    ("parcel", "transaction_id", "registry_txn", "id", False, False),
    ("ba_unit", "transaction_id", "registry_txn", "id", False, False),
    ("rrr", "transaction_id", "registry_txn", "id", False, False),
    ("service_log", "application_id", "application_log", "id", False, True),
    ("registry_txn", "from_service_id", "service_log", "id", False, False),
)


def audit_constraints(spark: SparkSession, base) -> DataFrame:
    """Every broken primary-key, not-null and length constraint.

    One row per (table_name, constraint_name, row_id) with ``n``, the number
    of rows involved: for a key, the rows sharing the id; for a column
    constraint, the failing rows with that id.  Null ids never clash and a
    null value passes a length check."""
    reg = open_registry(spark, base)
    parts = []
    for t in KEYED_TABLES:
        df = reg.table(t)
        parts.append(df.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("row_id"))
                     .agg(F.count("*").alias("n")).filter(F.col("n") > 1)
                     .select(F.lit(t).alias("table_name"), F.lit("pk").alias("constraint_name"), "row_id", "n"))
        checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL.get(t, ())]
        checks += [F.when(F.length(F.col(c)) > n, F.lit(f"length:{c}"))
                   for (tt, c), n in MAX_LENGTH.items() if tt == t]
        if checks:
            broken = df.select(F.col("id").alias("row_id"),
                               F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("constraint_name"))
            parts.append(broken.groupBy("constraint_name", "row_id").agg(F.count("*").alias("n"))
                         .select(F.lit(t).alias("table_name"), "constraint_name", "row_id", "n"))
    return reduce(DataFrame.unionByName, parts)


def audit_foreign_keys(spark: SparkSession, base) -> DataFrame:
    """Child rows whose non-null reference has no parent row.

    One row per (reference, child_id, missing_value); an array element that
    misses counts once per row however often it repeats."""
    reg = open_registry(spark, base)
    parts = []
    for child, col, parent, pcol, is_array, live_only in REFERENCES:
        c = reg.current(child) if live_only else reg.table(child)
        val = F.explode(F.array_distinct(F.col(col))) if is_array else F.col(col)
        refs = c.select(F.col("id").alias("child_id"), val.alias("missing_value")).filter(
            F.col("missing_value").isNotNull())
        parents = reg.table(parent).select(F.col(pcol).alias("missing_value")).distinct()
        parts.append(refs.join(parents, "missing_value", "left_anti").distinct()
                     .select(F.lit(f"{child}.{col}").alias("reference"), "child_id", "missing_value"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# supersession


def supersede(df: DataFrame, key: list[str], status: str = "status_code") -> DataFrame:
    """Status changes when every pending row becomes current: each pending row
    is promoted, and every other current row sharing ``key`` with a pending
    row becomes previous.  Output: the changed rows with ``old_status`` and
    ``new_status``."""
    pending_keys = df.filter(F.col(status) == "pending").select(*key).distinct()
    promoted = df.filter(F.col(status) == "pending").withColumn("new_status", F.lit("current"))
    retired = (df.filter(F.col(status) == "current").join(pending_keys, key, "left_semi")
               .withColumn("new_status", F.lit("previous")))
    return promoted.unionByName(retired).withColumn("old_status", F.col(status))


def _archive_old_images(spark, changed: DataFrame, name: str, out_dir: str | None) -> str:
    """Writes the pre-change image of every changed row to a history folder,
    stamped with the version the change gives it (rowversion + 1)."""
    out_dir = out_dir or scratch_dir(spark, name)
    (changed.drop("old_status", "new_status")
     .withColumn("superseded_by_version", F.col("rowversion") + 1)
     .write.mode("overwrite").parquet(out_dir))
    return out_dir


def supersede_rights(spark: SparkSession, base, history_dir: str | None = None) -> DataFrame:
    """Pending rights become current and retire the current right with the same
    title and number; old images go to a history folder."""
    reg = open_registry(spark, base)
    changed = supersede(reg.rrr, ["ba_unit_id", "nr"])
    _archive_old_images(spark, changed, "rrr-history", history_dir)
    return changed.select("id", "ba_unit_id", "nr", "old_status", "new_status")


def supersede_documents(spark: SparkSession, base, history_dir: str | None = None) -> DataFrame:
    """Pending documents become current and retire the current document with the
    same registry number; old images go to a history folder."""
    reg = open_registry(spark, base)
    changed = supersede(reg.source_doc, ["la_nr"])
    _archive_old_images(spark, changed, "source-history", history_dir)
    return changed.select("id", "la_nr", "old_status", "new_status")


# ---------------------------------------------------------------------------
# spatial units and levels

CADASTRE_LEVEL = "Cadastre Object"


def sync_spatial_units(spark: SparkSession, base, units: DataFrame | None = None) -> DataFrame:
    """Keeps one spatial unit on the cadastre level per parcel.

    ``units(spatial_unit_id, level_name)`` is the unit table before the sync;
    by default it is the units of the parcels already registered (every
    parcel that is not pending).  A parcel without a unit gets one; a unit
    whose parcel was deleted (its last change is ``d``) or no longer exists
    is dropped.  Output: spatial_unit_id, level_name, action (added, kept,
    removed)."""
    reg = open_registry(spark, base)
    parcels = reg.parcel.select(F.col("id").alias("spatial_unit_id"), "change_action", "status_code")
    if units is None:
        units = (parcels.filter(F.col("status_code") != "pending")
                 .select("spatial_unit_id", F.lit(CADASTRE_LEVEL).alias("level_name")))
    units = units.filter(F.col("level_name") == CADASTRE_LEVEL).select("spatial_unit_id").distinct()
    live = parcels.filter(F.col("change_action") != "d").select("spatial_unit_id").distinct()
    added = live.join(units, "spatial_unit_id", "left_anti").withColumn("action", F.lit("added"))
    kept = units.join(live, "spatial_unit_id", "left_semi").withColumn("action", F.lit("kept"))
    removed = units.join(live, "spatial_unit_id", "left_anti").withColumn("action", F.lit("removed"))
    return (added.unionByName(kept).unionByName(removed)
            .select("spatial_unit_id", F.lit(CADASTRE_LEVEL).alias("level_name"), "action"))


def prune_unused_levels(spark: SparkSession, base, rolled_back: DataFrame | None = None) -> DataFrame:
    """Drops map levels that hold no spatial units after a rollback.

    Levels are the map layers and the levels that bulk loads create (a staged
    row's level name, or its type lower-cased).  ``rolled_back`` lists the
    transaction ids whose bulk loads are undone; by default every staged
    transaction, so only the units already in the map remain.  The cadastre
    level is always kept.  Output: level_name, n_units, action (kept, dropped)."""
    reg = open_registry(spark, base)
    staged = reg.parcel_staging.filter(F.col("type_code") != "cadastre_object").select(
        "staging_id", "transaction_id",
        F.coalesce(F.col("level_name"), F.lower(F.col("type_code"))).alias("level_name")).dropDuplicates(["staging_id"])
    if rolled_back is None:
        rolled_back = staged.select("transaction_id").distinct()
    surviving = staged.join(rolled_back, "transaction_id", "left_anti")
    units = (reg.map_feature.select(F.col("layer").alias("level_name"))
             .unionByName(surviving.select("level_name")))
    counts = units.groupBy("level_name").agg(F.count("*").alias("n_units"))
    levels = (reg.map_feature.select(F.col("layer").alias("level_name"))
              .unionByName(staged.select("level_name"))
              .unionByName(spark.range(1).select(F.lit(CADASTRE_LEVEL).alias("level_name")))
              .filter(F.col("level_name").isNotNull()).distinct())
    out = levels.join(counts, "level_name", "left").select(
        "level_name", F.coalesce("n_units", F.lit(0)).cast("bigint").alias("n_units"))
    keep = (F.col("n_units") > 0) | (F.col("level_name") == CADASTRE_LEVEL)
    return out.withColumn("action", F.when(keep, F.lit("kept")).otherwise(F.lit("dropped")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the registry tables as views).


def _constraints_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, 'pk' AS constraint_name, id AS row_id, count(*) AS n FROM {t} "
             f"WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1" for t in KEYED_TABLES]
    for t, cols in NOT_NULL.items():
        parts += [f"SELECT '{t}', 'not_null:{c}', id, count(*) FROM {t} WHERE {c} IS NULL GROUP BY id" for c in cols]
    parts += [f"SELECT '{t}', 'length:{c}', id, count(*) FROM {t} WHERE length({c}) > {n} GROUP BY id"
              for (t, c), n in MAX_LENGTH.items()]
    return "\nUNION ALL ".join(parts)


AUDIT_CONSTRAINTS_SQL = _constraints_sql()

AUDIT_FOREIGN_KEYS_SQL = f"""
SELECT DISTINCT 'rrr.ba_unit_id' AS reference, id AS child_id, ba_unit_id AS missing_value FROM rrr
  WHERE ba_unit_id IS NOT NULL AND ba_unit_id NOT IN (SELECT id FROM ba_unit WHERE id IS NOT NULL)
UNION ALL SELECT DISTINCT 'rrr.holders', id, v FROM (SELECT id, unnest(holders) AS v FROM rrr)
  WHERE v IS NOT NULL AND v NOT IN (SELECT id FROM party WHERE id IS NOT NULL)
UNION ALL SELECT DISTINCT 'ba_unit.parcel_ids', id, v FROM (SELECT id, unnest(parcel_ids) AS v FROM ba_unit)
  WHERE v IS NOT NULL AND v NOT IN (SELECT id FROM parcel WHERE id IS NOT NULL)
UNION ALL SELECT DISTINCT 'rrr.source_ids', id, v FROM (SELECT id, unnest(source_ids) AS v FROM rrr)
  WHERE v IS NOT NULL AND v NOT IN (SELECT id FROM source_doc WHERE id IS NOT NULL)
UNION ALL SELECT DISTINCT 'parcel.transaction_id', id, transaction_id FROM parcel
  WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT id FROM registry_txn WHERE id IS NOT NULL)
UNION ALL SELECT DISTINCT 'ba_unit.transaction_id', id, transaction_id FROM ba_unit
  WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT id FROM registry_txn WHERE id IS NOT NULL)
UNION ALL SELECT DISTINCT 'rrr.transaction_id', id, transaction_id FROM rrr
  WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT id FROM registry_txn WHERE id IS NOT NULL)
UNION ALL SELECT DISTINCT 'service_log.application_id', id, application_id FROM {current_sql("service_log")}
  WHERE application_id IS NOT NULL AND application_id NOT IN (SELECT id FROM application_log WHERE id IS NOT NULL)
UNION ALL SELECT DISTINCT 'registry_txn.from_service_id', id, from_service_id FROM registry_txn
  WHERE from_service_id IS NOT NULL AND from_service_id NOT IN (SELECT id FROM service_log WHERE id IS NOT NULL)
"""

SUPERSEDE_RIGHTS_SQL = """
SELECT id, ba_unit_id, nr, status_code AS old_status, 'current' AS new_status FROM rrr WHERE status_code = 'pending'
UNION ALL
SELECT r.id, r.ba_unit_id, r.nr, r.status_code, 'previous' FROM rrr r
WHERE r.status_code = 'current' AND EXISTS (SELECT 1 FROM rrr p WHERE p.status_code = 'pending'
                                            AND p.ba_unit_id = r.ba_unit_id AND p.nr = r.nr)
"""

SUPERSEDE_DOCUMENTS_SQL = """
SELECT id, la_nr, status_code AS old_status, 'current' AS new_status FROM source_doc WHERE status_code = 'pending'
UNION ALL
SELECT d.id, d.la_nr, d.status_code, 'previous' FROM source_doc d
WHERE d.status_code = 'current' AND EXISTS (SELECT 1 FROM source_doc p WHERE p.status_code = 'pending'
                                            AND p.la_nr = d.la_nr)
"""
