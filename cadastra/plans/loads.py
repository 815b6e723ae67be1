"""Loading jobs: the validated ingest, idempotent appends, change application and bulk loads.

Writes go to folders given by the caller (a fresh folder under the
session's checkpoint folder when none is given).  Parquet has no MERGE, so a
job that changes a table writes the rows it adds (``append``) or a new
snapshot, never edits files in place, and a rerun on the same input writes
the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions.spatial import shape_info, shape_problems, shape_vertices
from cadastra.operators.live_tables import LiveTables
from cadastra.operators.versioning import apply_changes, next_version, rank_within
from cadastra.session import scratch_dir
from cadastra.sources import schemas
from cadastra.sources.registry import open_registry

# The registry's own map grid.
GRID_SRID = 2193

# ---------------------------------------------------------------------------
# ingest


def _wkb_ok(col: str):
    return F.col(col).isNull() | shape_info(F.col(col))["ok"]


def ingest_registry_extract(spark: SparkSession, base, out_dir: str | None = None) -> DataFrame:
    """Reads the twelve raw registry tables with their declared schemas,
    quarantines bad rows and writes clean typed tables.

    A row is rejected when a column that must be filled is null, a code is
    missing from its code list (a null land use is allowed), or a shape does
    not parse; the reasons are kept with the row in ``<out>/quarantine/<table>``.
    Clean rows go to ``<out>/clean/<table>``.  Both are overwritten, so a
    rerun on the same input gives the same files.  Output: one row per table
    with rows_read, rows_rejected and rows_written."""
    ingest = open_registry(spark, base)
    out_dir = out_dir or scratch_dir(spark, "ingest")
    raw = {t: spark.read.schema(schemas.DDL[t]).parquet(f"{ingest.base}/{t}.parquet") for t in schemas.TABLES}
    codes = raw["code_list"]
    stats = []
    for t in schemas.TABLES:
        df = raw[t]
        reasons = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in schemas.FILLED.get(t, ())]
        reasons += [F.when(~_wkb_ok(c), F.lit(f"wkb:{c}")) for c in schemas.WKB_COLUMNS.get(t, ())]
        checked = df.withColumn("__row", F.monotonically_increasing_id())
        code_flags = []
        for table, col, list_name, list_col, nullable in schemas.CODE_CHECKS:
            if table != t:
                continue
            valid = (codes.filter(F.col("list_name") == list_name).select(F.col(list_col).alias(f"__v_{col}"))
                     .filter(F.col(f"__v_{col}").isNotNull()).distinct().withColumn(f"__ok_{col}", F.lit(True)))
            checked = checked.join(F.broadcast(valid), checked[col] == valid[f"__v_{col}"], "left").drop(f"__v_{col}")
            bad = F.col(f"__ok_{col}").isNull() & (F.col(col).isNotNull() | F.lit(not nullable))
            code_flags.append(F.when(bad, F.lit(f"code:{col}")))
        all_reasons = F.filter(F.array(*(reasons + code_flags)), lambda r: r.isNotNull())
        checked = checked.withColumn("__reasons", all_reasons)
        keep = [c for c in df.columns]
        clean = checked.filter(F.size("__reasons") == 0).select(*keep)
        rejected = checked.filter(F.size("__reasons") > 0).select(
            *keep, F.array_join("__reasons", ",").alias("reason"))
        clean.write.mode("overwrite").parquet(f"{out_dir}/clean/{t}")
        rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{t}")
        n_read = df.select(F.lit(t).alias("table_name")).groupBy("table_name").count() \
            .withColumnRenamed("count", "rows_read")
        stats.append(n_read)
    read = reduce(DataFrame.unionByName, stats)
    rej = reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{out_dir}/quarantine/{t}").select(F.lit(t).alias("table_name"))
        .groupBy("table_name").count().withColumnRenamed("count", "rows_rejected") for t in schemas.TABLES])
    names = spark.createDataFrame([(t,) for t in schemas.TABLES], "table_name string")
    return (names.join(read, "table_name", "left").join(rej, "table_name", "left")
            .select("table_name", F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
                    F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"))
            .withColumn("rows_written", F.col("rows_read") - F.col("rows_rejected")))


# ---------------------------------------------------------------------------
# idempotent append


def append_if_absent(spark: SparkSession, target_dir: str, rows: DataFrame, key: str) -> DataFrame:
    """Appends to the Parquet table at ``target_dir`` the rows whose ``key`` is
    not there yet, each key once; returns the rows it added.  Running it
    again with the same rows adds nothing."""
    target = spark.read.parquet(target_dir)
    new = rows.join(target.select(key), key, "left_anti").dropDuplicates([key])
    stage = scratch_dir(spark, "append")
    new.write.mode("overwrite").parquet(stage)
    added = spark.read.parquet(stage)
    added.write.mode("append").parquet(target_dir)
    return added


def append_parties_if_absent(spark: SparkSession, base, target_dir: str | None = None) -> DataFrame:
    """Loads every party row, twice, into a party table that already holds the
    lower half of the parties by id; only the missing ids are added.  Output:
    id, type_code, name, added."""
    reg = open_registry(spark, base)
    cols = ["id", "type_code", "name"]
    parties = reg.party.select(*cols)
    n = parties.count()
    ranked = rank_within(parties, [], [F.col("id")], "__k", base=0)
    target_dir = target_dir or scratch_dir(spark, "party-target")
    ranked.filter(F.col("__k") < F.lit(n / 2.0)).select(*cols).write.mode("overwrite").parquet(target_dir)
    incoming = parties.unionByName(parties)
    added = append_if_absent(spark, target_dir, incoming, "id")
    added_ids = added.select("id").withColumn("added", F.lit(True))
    return (spark.read.parquet(target_dir).join(added_ids, "id", "left")
            .select(*cols, F.coalesce("added", F.lit(False)).alias("added")))


# ---------------------------------------------------------------------------
# optimistic change application


def apply_application_changes(spark: SparkSession, base, out_dir: str | None = None) -> DataFrame:
    """Applies the application log's later versions as changes to a live table
    of first versions, with optimistic version checks.

    Every row with rowversion above 1 is a change that expects version
    rowversion - 1; exact repeats are applied once.  The replaced images and
    the rejected changes are written under ``out_dir``.  Output per id: the
    final rowversion, change_action and change_user, and how many of its
    changes were rejected."""
    reg = open_registry(spark, base)
    out_dir = out_dir or scratch_dir(spark, "application-changes")
    rows = reg.versions("application_log").drop("change_time_valid_until", "received_at")
    live = rows.filter(F.col("rowversion") == 1)
    changes = (rows.filter(F.col("rowversion") > 1)
               .withColumn("expected_version", F.col("rowversion") - 1)
               .withColumn("seq", F.col("rowversion")))
    new_live, archived, rejects = apply_changes(live, changes, "id")
    archived.write.mode("overwrite").parquet(f"{out_dir}/history")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    n_rej = spark.read.parquet(f"{out_dir}/rejects").groupBy("id").agg(F.count("*").alias("rejected_changes"))
    return (new_live.select("id", "rowversion", "change_action", "change_user")
            .join(n_rej, "id", "left")
            .select("id", "rowversion", "change_action", "change_user",
                    F.coalesce("rejected_changes", F.lit(0)).cast("bigint").alias("rejected_changes")))


# ---------------------------------------------------------------------------
# bulk loads


def _staged_features(reg) -> DataFrame:
    return (reg.parcel_staging.filter(F.col("type_code") != "cadastre_object")
            .dropDuplicates(["staging_id"])
            .select("staging_id", "transaction_id", "label",
                    F.coalesce(F.col("level_name"), F.lower(F.col("type_code"))).alias("level_name"),
                    "geom_wkb"))


def bulk_load_features(spark: SparkSession, base, out_dir: str | None = None) -> DataFrame:
    """Loads staged roads, place names and survey control as spatial units on
    their levels.

    Missing levels are created once per level name; the features, the new
    levels and the approved transactions are written under ``out_dir``, and
    the remaining staging rows (those not loaded) too, since loaded rows
    leave staging.  Output: one row per staged feature with its level and
    structure (point, polygon or unknown)."""
    reg = open_registry(spark, base)
    out_dir = out_dir or scratch_dir(spark, "bulk-features")
    kind = shape_info(F.col("geom_wkb"))["kind"]
    feats = _staged_features(reg).select(
        "staging_id", "transaction_id", "level_name",
        F.when(kind == "Point", F.lit("point"))
        .when(kind.isin("Polygon", "MultiPolygon"), F.lit("polygon")).otherwise(F.lit("unknown"))
        .alias("structure_code"), "label", "geom_wkb")
    feats.write.mode("overwrite").parquet(f"{out_dir}/features")
    loaded = spark.read.parquet(f"{out_dir}/features")
    existing = reg.map_feature.select(F.col("layer").alias("level_name")).distinct()
    (loaded.select("level_name").distinct().join(existing, "level_name", "left_anti")
     .write.mode("overwrite").parquet(f"{out_dir}/new_levels"))
    (reg.registry_txn.join(loaded.select(F.col("transaction_id").alias("id")).distinct(), "id", "left_semi")
     .withColumn("status_code", F.lit("approved")).write.mode("overwrite").parquet(f"{out_dir}/approved"))
    (reg.parcel_staging.join(loaded.select("staging_id"), "staging_id", "left_anti")
     .write.mode("overwrite").parquet(f"{out_dir}/staging"))
    return loaded.select("staging_id", "transaction_id", "level_name", "structure_code", "label")


def bulk_survey_points(spark: SparkSession, base) -> DataFrame:
    """Numbers the distinct vertices of each transaction's staged parcel shapes
    as survey points, after the points the transaction already holds, in x
    then y order."""
    reg = open_registry(spark, base)
    staged = reg.parcel_staging.filter(F.col("type_code") == "cadastre_object").select("transaction_id", "geom_wkb")
    kind = shape_info(F.col("geom_wkb"))["kind"]
    v = (staged.filter(kind.isin("Polygon", "MultiPolygon"))
         .select("transaction_id", shape_vertices(F.col("geom_wkb")).alias("v"))
         .select("transaction_id", F.explode(F.arrays_zip(F.col("v.xs").alias("x"), F.col("v.ys").alias("y")))
                 .alias("p"))
         .select("transaction_id", F.col("p.x").alias("x"), F.col("p.y").alias("y"))
         .distinct())
    held = reg.registry_txn.select(F.col("id").alias("transaction_id"),
                                   F.coalesce(F.size("survey_points"), F.lit(0)).alias("__held"))
    ranked = rank_within(v, ["transaction_id"], [F.col("x"), F.col("y")], "__k", base=1)
    return (ranked.join(held, "transaction_id", "left")
            .select("transaction_id", (F.coalesce("__held", F.lit(0)) + F.col("__k")).cast("int").alias("point_nr"),
                    "x", "y"))


def _name_steps(name: Column) -> Column:
    """A name and what precedes each `` / `` in it: ``7 / 2`` counts as a ``7`` too."""
    parts = F.split(name, " / ")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), " / "))


def name_staged(staged: DataFrame, parcels: DataFrame) -> DataFrame:
    """Adds ``new_first`` and ``clash`` to staged rows, in staging id order.

    Where the transaction numbers its lots, a row gets the next number after the
    highest in its block.  Otherwise it keeps its name; if that is taken by n
    parcels, registered ones or rows before it, `` / n+1`` is added."""
    parcels = parcels.select(F.trim("name_lastpart").alias("block"), "name_firstpart")
    lot = F.regexp_extract("name_firstpart", r"^(Lot )?([0-9]+)$", 2)
    top = parcels.filter(lot != "").groupBy("block").agg(F.max(lot.cast("long")).alias("top"))
    numbered = (rank_within(staged.filter("generate"), ["block"], [F.col("staging_id")], "k").join(top, "block", "left")
                .withColumn("wanted", (F.coalesce("top", F.lit(0)) + F.col("k")).cast("string")).drop("top", "k"))
    every = numbered.unionByName(staged.filter("not generate").withColumn("wanted", F.col("name_firstpart")))

    taken = (parcels.select("block", F.explode(_name_steps(F.col("name_firstpart"))).alias("wanted"))
             .groupBy("block", "wanted").agg(F.count("*").alias("registered")))
    steps = every.select("block", "staging_id", "wanted", F.explode(_name_steps(F.col("wanted"))).alias("step"))
    before = (rank_within(steps, ["block", "step"], [F.col("staging_id")], "earlier", base=0).filter("wanted = step")
              .select("staging_id", "earlier"))
    n = F.coalesce("registered", F.lit(0)) + F.coalesce("earlier", F.lit(0))
    named = (every.join(taken, ["block", "wanted"], "left").join(before, "staging_id", "left")
             .withColumn("clash", ~F.col("generate") & (n > 0))
             .withColumn("new_first", F.when(F.col("clash"), F.concat("wanted", F.lit(" / "), (n + 1).cast("string")))
                         .otherwise(F.col("wanted"))).drop("wanted", "registered", "earlier").checkpoint())

    # A name made here may be one that another row brought with it, so those with `` / `` are compared once more.
    plain = named.filter(~F.coalesce(F.contains("new_first", F.lit(" / ")), F.lit(False)))
    made = named.filter(F.contains("new_first", F.lit(" / ")))
    others = parcels.filter(F.contains("name_firstpart", F.lit(" / "))).select(
        "block", F.col("name_firstpart").alias("new_first"), F.lit(-1).cast("long").alias("staging_id"))
    while True:
        made = rank_within(made.unionByName(others, allowMissingColumns=True), ["block", "new_first"], [F.col("staging_id")],
                           "same", base=0).filter("staging_id >= 0")
        again = F.col("same") > 0
        if made.filter(again).isEmpty():
            return plain.unionByName(made.drop("same")).checkpoint()
        made = made.withColumn("clash", F.col("clash") | again).withColumn(
            "new_first", F.when(again, F.concat("new_first", F.lit(" / "), (F.col("same") + 1).cast("string")))
            .otherwise(F.col("new_first"))).drop("same")


def bulk_load_parcels(spark: SparkSession, base, tables_dir: str | None = None, overlap_tol: float = 0.01) -> DataFrame:
    """Loads the staged cadastre objects of each bulk transaction as parcels.

    Only valid polygons are loaded.  For names see ``name_staged``; a row
    without a plan gets that of its transaction.  A parcel is pending when its
    name clashes or is missing, or when its shape overlaps a registered parcel or
    one staged before it, else current.  The official area defaults to the
    calculated one.  A transaction is approved when all its rows are loaded as
    current parcels.

    The parcels and the approved transactions become valid together in
    ``tables_dir`` (by default a fresh folder).  Rows loaded there before are left
    out, and numbers go on where that load ended.  Output: one row per staged
    object with ``loaded``, its names, status, areas and the transaction's status."""
    from cadastra.operators.spatial_join import grid_join
    from cadastra.plans.spatial import _areal_side, meets_shrunk
    tables = LiveTables(spark, tables_dir or scratch_dir(spark, "register"), open_registry(spark, base))
    reg = tables.registry()
    txn = reg.registry_txn.select(F.col("id").alias("transaction_id"), "bulk_generate_first_part")
    new_id = F.sha2(F.concat_ws(":", F.lit("parcel"), F.col("staging_id").cast("string")), 256).substr(1, 36)
    staged = (reg.parcel_staging.filter(F.col("type_code") == "cadastre_object").dropDuplicates(["staging_id"])
              .withColumn("id", new_id).join(reg.parcel.select("id"), "id", "left_anti").join(txn, "transaction_id", "left")
              .withColumn("generate", F.coalesce("bulk_generate_first_part", F.lit(False)))
              .withColumn("shape", shape_info(F.col("geom_wkb"))).withColumn("problems", shape_problems(F.col("geom_wkb"))))
    plans = staged.groupBy("transaction_id").agg(
        F.min_by(F.trim("name_lastpart"), F.when(F.col("name_lastpart").isNotNull(), F.col("staging_id"))).alias("plan"))
    path = scratch_dir(spark, "staged")
    (staged.join(plans, "transaction_id", "left").withColumn("block", F.coalesce(F.trim("name_lastpart"), "plan"))
     .withColumn("loaded", F.coalesce((F.col("shape.kind") == "Polygon") & (F.size("problems") == 0), F.lit(False)))
     .drop("plan", "problems", "bulk_generate_first_part").write.parquet(path))
    staged = spark.read.parquet(path)

    valid = name_staged(staged.filter("loaded"), reg.parcel)
    old = _areal_side(reg.parcel.withColumn("place", F.lit(-1).cast("long")), "b_", ["place"])
    new = _areal_side(valid.withColumn("place", F.col("staging_id")), "b_", ["place"])
    pairs = grid_join(_areal_side(valid, "a_", ["staging_id"]), old.unionByName(new), ("a_xmin", "a_ymin", "a_xmax", "a_ymax"),
                      ("b_xmin", "b_ymin", "b_xmax", "b_ymax"), extra=F.col("b_place") < F.col("a_staging_id"))
    over = (pairs.filter(meets_shrunk(F.col("a_geom"), F.col("b_geom"), F.lit(overlap_tol)))
            .select(F.col("a_staging_id").alias("staging_id")).distinct().withColumn("overlaps", F.lit(True)))
    good = F.col("loaded") & ~F.col("clash") & ~F.col("overlaps") & F.col("name_firstpart").isNotNull() & F.col("block").isNotNull()
    calculated = F.round(F.col("shape.area"), 2).cast("decimal(29,2)")
    path = scratch_dir(spark, "loaded")
    (valid.unionByName(staged.filter("not loaded"), allowMissingColumns=True).join(over, "staging_id", "left")
     .withColumn("clash", F.coalesce("clash", F.lit(False))).withColumn("overlaps", F.coalesce("overlaps", F.lit(False)))
     .withColumn("name_lastpart", F.col("block")).withColumn("name_firstpart", F.col("new_first"))
     .withColumn("status_code", F.when(good, "current").otherwise("pending"))
     .withColumn("calculated_area", calculated).withColumn("official_area", F.coalesce("official_area", calculated))
     .write.parquet(path))
    out = spark.read.parquet(path)

    state = out.groupBy("transaction_id").agg(
        F.when(F.bool_and(F.col("status_code") == "current"), "approved").otherwise("pending").alias("transaction_status"))
    area = F.struct(F.lit("officialArea").alias("type_code"), F.col("official_area").alias("size"))
    calculated_area = F.struct(F.lit("calculatedArea").alias("type_code"), F.col("calculated_area").alias("size"))
    made = {"type_code": F.coalesce("cadastre_object_type_code", F.lit("parcel")), "areas": F.array(area, calculated_area),
            "srid": F.lit(GRID_SRID), "rowversion": F.lit(1), "change_action": F.lit("i"), "change_user": F.lit("db:bulk-load")}
    parcels = out.filter("loaded").withColumns(made)
    parcels = parcels.select([F.col(c) if c in parcels.columns else F.lit(None).cast(reg.parcel.schema[c].dataType).alias(c)
                              for c in reg.parcel.columns])
    approved = (reg.registry_txn.join(state.filter("transaction_status = 'approved'").select(F.col("transaction_id").alias("id")),
                                      "id", "left_semi").select(reg.registry_txn.columns)
                .withColumn("status_code", F.lit("approved")).withColumn("rowversion", next_version(F.col("rowversion"))))
    tables.commit({"parcel": parcels, "registry_txn": approved})
    return out.join(state, "transaction_id").select(
        "transaction_id", "staging_id", "id", "loaded", "name_firstpart", "name_lastpart", "status_code", "official_area",
        "calculated_area", "clash", "overlaps", "transaction_status")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the registry tables as views).

APPEND_PARTIES_IF_ABSENT_SQL = """
WITH p AS (SELECT id, type_code, name, row_number() OVER (ORDER BY id) - 1 AS k, count(*) OVER () AS n FROM party)
SELECT id, type_code, name, k >= n / 2.0 AS added FROM p
"""

APPLY_APPLICATION_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT id, rowversion, change_action, change_user FROM application_log),
ok AS (SELECT v.* FROM v WHERE EXISTS (SELECT 1 FROM v o WHERE o.id = v.id AND o.rowversion = 1)
       AND (SELECT count(*) FROM v o WHERE o.id = v.id AND o.rowversion BETWEEN 1 AND v.rowversion) = v.rowversion),
fin AS (SELECT id, max(rowversion) AS rv FROM ok GROUP BY id)
SELECT f.id, f.rv AS rowversion,
       CASE WHEN f.rv = 1 THEN o.change_action WHEN o.change_action = 'd' THEN 'd' ELSE 'u' END AS change_action,
       CASE WHEN f.rv = 1 THEN o.change_user ELSE coalesce(o.change_user, 'db:unknown') END AS change_user,
       (SELECT count(*) FROM v r WHERE r.id = f.id AND r.rowversion > 1
        AND NOT EXISTS (SELECT 1 FROM ok WHERE ok.id = r.id AND ok.rowversion = r.rowversion)) AS rejected_changes
FROM fin f JOIN ok o ON o.id = f.id AND o.rowversion = f.rv
"""
