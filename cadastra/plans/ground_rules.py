"""Validation rules that compare the ground covered before and after a change.

As in ``rules``, each returns ``(target_id, vl)`` with one row per transaction:
true passes, false fails, null means that the shapes don't allow an answer.
Areas covered by only one side follow from union areas: twice the union of
both sides less the union of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions.spatial import ground
from cadastra.plans.rules import cadastre_change_transactions
from cadastra.plans.spatial import SNAP_TOLERANCE, dissolve_metrics
from cadastra.sources.registry import open_registry

# Square metres by which shapes may overlap through rounding.
LEAST_OVERLAP = 0.0001


def _redefinitions(reg) -> DataFrame:
    """Transactions of boundary redefinitions, with their id as target_id."""
    services = reg.services.filter(F.col("request_type_code") == "redefineCadastre").select(
        F.col("id").alias("from_service_id"))
    return reg.registry_txn.join(services, "from_service_id", "left_semi").withColumnRenamed("id", "target_id")


def _entries(transactions: DataFrame) -> DataFrame:
    """(target_id, n, parcel_id, proposed) per parcel that a transaction will replace."""
    return (transactions.select("target_id", F.posexplode("target_parcels").alias("n", "p"))
            .select("target_id", "n", F.col("p.cadastre_object_id").alias("parcel_id"),
                    F.col("p.geom_wkb").alias("proposed")))


def _parcels(reg) -> DataFrame:
    return reg.parcel.select(F.col("id").alias("parcel_id"), "geom_wkb").distinct()


def _soundness(shapes: DataFrame) -> DataFrame:
    """Per target_id: whether all its shapes are sound, and per side their number and perimeter."""
    old = F.col("side") == "old"
    return shapes.withColumn("ground", ground("geom_wkb")).groupBy("target_id").agg(
        F.bool_and("ground.sound").alias("sound"), F.count_if(old).alias("n_old"), F.count_if(~old).alias("n_new"),
        F.sum(F.when(old, F.col("ground.perimeter")).otherwise(0.0)).alias("perimeter"))


def _same_ground(spark: SparkSession, targets: DataFrame, old: DataFrame, new: DataFrame, tol: float) -> DataFrame:
    """Verdicts from shapes (target_id, id, geom_wkb) before and after: true when
    the area covered by one side only is at most ``tol`` times the old perimeter."""
    shapes = old.withColumn("side", F.lit("old")).unionByName(new.withColumn("side", F.lit("new")))
    known = _soundness(shapes).filter("sound and n_old > 0 and n_new > 0").select("target_id", "perimeter")
    # each shape counts for the union of its side and for that of both
    sides = (shapes.join(known, "target_id", "left_semi").withColumn("union", F.explode(F.array("side", F.lit("all"))))
             .select(F.concat_ws(":", "union", "target_id").alias("block"),
                     F.concat_ws(":", "side", "id").alias("id"), "geom_wkb"))
    area = F.col("union_area")
    apart = (dissolve_metrics(spark, sides, pieces=False)
             .groupBy(F.expr("substring(block, 5)").alias("target_id"))
             .agg(F.sum(F.when(F.col("block").startswith("all:"), 2 * area).otherwise(-area)).alias("apart")))
    return (targets.select("target_id").join(known.join(apart, "target_id"), "target_id", "left")
            .select("target_id", (F.col("apart") <= tol * F.col("perimeter")).alias("vl")))


def rule_transaction_new_parcels_cover_targets(spark: SparkSession, base, tol: float = SNAP_TOLERANCE) -> DataFrame:
    """Per cadastre change: the parcels it creates cover the ground of those it
    replaces; null when either side has no parcel or a shape is unsound."""
    reg = open_registry(spark, base)
    changes = cadastre_change_transactions(reg)
    old = (_entries(changes).select("target_id", "parcel_id").distinct().join(_parcels(reg), "parcel_id")
           .withColumnRenamed("parcel_id", "id"))
    new = (reg.parcel.select(F.col("transaction_id").alias("target_id"), "id", "geom_wkb").distinct()
           .join(changes.select("target_id"), "target_id", "left_semi"))
    return _same_ground(spark, changes, old, new, tol)


def rule_transaction_redefinition_keeps_ground(spark: SparkSession, base, tol: float = SNAP_TOLERANCE) -> DataFrame:
    """Per boundary redefinition: the proposed shapes cover the ground of the old
    ones; null when it has no parcel, or a shape is missing or unsound."""
    reg = open_registry(spark, base)
    changes = _redefinitions(reg)
    entries = _entries(changes)
    old = (entries.select("target_id", "parcel_id").distinct().join(_parcels(reg), "parcel_id", "left")
           .withColumnRenamed("parcel_id", "id"))
    new = entries.select("target_id", F.col("n").cast("string").alias("id"), F.col("proposed").alias("geom_wkb"))
    return _same_ground(spark, changes, old, new, tol)


def rule_transaction_proposed_shapes_do_not_overlap(spark: SparkSession, base,
                                                    least: float = LEAST_OVERLAP) -> DataFrame:
    """Per boundary redefinition: no two proposed shapes overlap; true when it
    proposes none, null when one is unsound."""
    reg = open_registry(spark, base)
    changes = _redefinitions(reg)
    shapes = _entries(changes).filter("proposed is not null").select(
        "target_id", F.col("n").cast("string").alias("id"), F.col("proposed").alias("geom_wkb"))
    sound = _soundness(shapes.withColumn("side", F.lit("new"))).select("target_id", "sound")
    areas = dissolve_metrics(spark, shapes.withColumnRenamed("target_id", "block"), pieces=False).select(
        F.col("block").alias("target_id"), (F.col("sum_area") - F.col("union_area") <= least).alias("apart"))
    return (changes.select("target_id").join(sound, "target_id", "left").join(areas, "target_id", "left")
            .select("target_id", F.when(F.col("sound").isNull(), True).when(F.col("sound"), F.col("apart")).alias("vl")))


def rule_transaction_targets_form_one_polygon(spark: SparkSession, base) -> DataFrame:
    """Per cadastre change: the parcels it replaces form one connected piece;
    null when there is none or a shape is unsound."""
    reg = open_registry(spark, base)
    changes = cadastre_change_transactions(reg)
    old = (_entries(changes).select("target_id", "parcel_id").distinct().join(_parcels(reg), "parcel_id")
           .withColumnRenamed("parcel_id", "id"))
    sound = _soundness(old.withColumn("side", F.lit("old"))).filter("sound").select("target_id")
    pieces = dissolve_metrics(spark, old.join(sound, "target_id", "left_semi").withColumnRenamed("target_id", "block"))
    return (changes.select("target_id").join(pieces.withColumnRenamed("block", "target_id"), "target_id", "left")
            .select("target_id", (F.col("n_pieces") == 1).alias("vl")))
