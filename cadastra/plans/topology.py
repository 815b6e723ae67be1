"""Topology upkeep between neighbouring parcels: noding and snapping.

Two parcels that share a boundary should share its vertices, or the map
shows slivers and overlaps.  ``node_neighbours`` inserts the vertices of
changed parcels into the edges of neighbouring parcels they lie on (within a
tolerance); ``snap_parcels`` moves the vertices of staged shapes onto nearby
vertices or edges of registered parcels before they are loaded.

Candidate pairs come from the grid join with boxes grown by the tolerance,
so only neighbours are compared; each neighbour (or staged shape) is then
rebuilt from its own candidates alone, a set bounded by how many parcels touch
it, not by the size of the register.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra.functions import geometry as g
from cadastra.operators.spatial_join import DEFAULT_CELL, grid_join
from cadastra.plans.maps import LAYER_BOX, layer
from cadastra.sources.registry import open_registry

# The registry's snapping tolerance, in metres.
SNAP_TOLERANCE = 0.01
# Parcel types whose shapes take part in the topology.
TOPOLOGY_TYPES = ("parcel",)

NODED = T.StructType([
    T.StructField("n_inserted", T.IntegerType()),
    T.StructField("geom_wkb", T.BinaryType()),
])
POINTS = T.ArrayType(T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]))


def _rebuild(sh: g.Shape, parts: list) -> bytes:
    kind = "MultiPolygon" if len(parts) > 1 or sh.kind == "MultiPolygon" else "Polygon"
    return g.encode_wkb(g.Shape(kind, parts))


def _strange_vertices(tol: float):
    """The vertices of one shape that lie in another's box grown by ``tol``, but are none of its vertices."""
    @F.pandas_udf(POINTS)
    def strange(wkb: pd.Series, other: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(wkb, other):
            v, own = g.all_vertices(g.decode(a)), g.all_vertices(g.decode(b))
            v = v[((v >= own.min(0) - tol) & (v <= own.max(0) + tol)).all(1)]
            if len(v):
                v = v[~np.isin(v @ [1, 1j], own @ [1, 1j])]
            out.append([tuple(p) for p in v.tolist()])
        return pd.Series(out, dtype=object)
    return strange


def _noded(tol: float):
    """A shape with the given points inserted into the edges that they lie on."""
    @F.pandas_udf(NODED)
    def noded(wkb: pd.Series, xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        out = []
        for b, x, y in zip(wkb, xs, ys):
            sh, points = g.decode(b), np.column_stack([x, y])
            parts, counts = zip(*(g.insert_vertices(rings, points, tol) for rings in sh.parts))
            out.append((sum(counts), _rebuild(sh, list(parts)) if any(counts) else b))
        return pd.DataFrame(out, columns=NODED.names)
    return noded


def node_neighbours(spark: SparkSession, base, changed: DataFrame | None = None, tol: float = SNAP_TOLERANCE,
                    types=TOPOLOGY_TYPES, cell: float = DEFAULT_CELL) -> DataFrame:
    """Inserts the vertices of changed parcels into the edges of current
    neighbouring parcels of the topology types that they lie within ``tol``
    of (but not within ``tol`` of an existing vertex), holes included.

    ``changed`` lists parcel ids (column ``id``); by default every current
    parcel of a topology type, which nodes the whole layer.  Output: one row
    per neighbour that had a changed parcel's vertex near it, with the number
    of vertices inserted, whether its shape changed, and the new shape."""
    reg = open_registry(spark, base)
    cur = reg.parcel.filter((F.col("status_code") == "current") & F.col("type_code").isin(*types))
    src = cur if changed is None else cur.join(changed.select("id"), "id", "left_semi")
    a = layer(src, "geom_wkb", [F.col("id").alias("c_id")]).select(
        "c_id", F.col("l_geom").alias("c_geom"), *[F.col(c).alias("c" + c[1:]) for c in LAYER_BOX])
    b = layer(cur, "geom_wkb", [F.col("id").alias("n_id")]).filter(F.col("l_kind").isin("Polygon", "MultiPolygon")) \
        .select("n_id", F.col("l_geom").alias("n_geom"), *[F.col(c).alias("n" + c[1:]) for c in LAYER_BOX])
    pairs = grid_join(a, b, ("c_xmin", "c_ymin", "c_xmax", "c_ymax"), ("n_xmin", "n_ymin", "n_xmax", "n_ymax"),
                      cell, pad=tol, extra=F.col("c_id") != F.col("n_id"))
    # neighbours share most corners, so few vertices are left to gather per neighbour
    near = (pairs.select("n_id", F.explode(_strange_vertices(tol)("c_geom", "n_geom")).alias("p"))
            .groupBy("n_id").agg(F.sort_array(F.collect_set("p")).alias("points")))
    return (near.join(b.select("n_id", "n_geom"), "n_id")
            .select(F.col("n_id").alias("parcel_id"), _noded(tol)("n_geom", "points.x", "points.y").alias("r"))
            .filter("r.n_inserted > 0").select("parcel_id", "r.n_inserted", F.lit(True).alias("changed"), "r.geom_wkb"))


SNAPPED = T.StructType([
    T.StructField("staging_id", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("n_moved", T.IntegerType()),
    T.StructField("n_added", T.IntegerType()),
    T.StructField("snapped", T.BooleanType()),
    T.StructField("target_is_changed", T.BooleanType()),
    T.StructField("changed_targets", T.ArrayType(T.StringType())),
    T.StructField("geom_wkb", T.BinaryType()),
])


def _snap_one(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    dist = float(pdf["dist"].iloc[0])
    change_target = bool(pdf["change_target"].iloc[0])
    src = g.decode(pdf["s_geom"].iloc[0])
    targets = [(tid, g.decode(b)) for tid, b in zip(pdf["t_id"], pdf["t_geom"]) if b is not None]
    targets = [(tid, t) for tid, t in targets if t is not None]
    tv = np.concatenate([g.all_vertices(t) for _, t in targets]) if targets else np.zeros((0, 2))
    te = np.concatenate([g.edges(t) for _, t in targets]) if targets else np.zeros((0, 4))
    moved_parts, moved, on_edges = [], 0, []
    for rings in src.parts:
        new, m, pts = g.snap_rings(rings, tv, te, dist)
        moved_parts.append(new)
        moved += m
        on_edges.append(pts)
    # target vertices near a source edge but not near a source vertex join the source
    added = 0
    final = []
    for rings in moved_parts:
        new, n = g.insert_vertices(rings, tv, dist)
        final.append(new)
        added += n
    changed = []
    if change_target and on_edges:
        pts = np.concatenate(on_edges)
        if len(pts):
            for tid, t in targets:
                if any(g.insert_vertices(r, pts, dist)[1] for r in t.parts):
                    changed.append(tid)
    geom = _rebuild(src, final) if (moved or added) else bytes(pdf["s_geom"].iloc[0])
    return pd.DataFrame({"staging_id": [key[0]], "transaction_id": [pdf["transaction_id"].iloc[0]],
                         "n_moved": [moved], "n_added": [added], "snapped": [bool(moved or added)],
                         "target_is_changed": [bool(changed)], "changed_targets": [sorted(changed)],
                         "geom_wkb": [geom]})


def snap_parcels(spark: SparkSession, base, dist: float = SNAP_TOLERANCE, change_target: bool = True,
                 cell: float = DEFAULT_CELL) -> DataFrame:
    """Snaps the vertices of staged parcel shapes to the current register.

    Each vertex moves to the nearest registered vertex within ``dist``, or
    else onto the nearest registered edge within ``dist``; registered
    vertices within ``dist`` of a staged edge are then added to the staged
    shape.  With ``change_target`` the registered parcels whose edges
    received a snapped vertex are reported as changed.  Output: one row per
    staged polygon with the snapped shape and what changed."""
    reg = open_registry(spark, base)
    staged = reg.parcel_staging.filter(F.col("type_code") == "cadastre_object").dropDuplicates(["staging_id"])
    s = layer(staged, "geom_wkb", ["staging_id", "transaction_id"]).filter(
        F.col("l_kind").isin("Polygon", "MultiPolygon")).select(
        "staging_id", "transaction_id", F.col("l_geom").alias("s_geom"),
        *[F.col(c).alias("s" + c[1:]) for c in LAYER_BOX])
    t = layer(reg.parcel.filter(F.col("status_code") == "current"), "geom_wkb", [F.col("id").alias("t_id")]).select(
        "t_id", F.col("l_geom").alias("t_geom"), *[F.col(c).alias("t" + c[1:]) for c in LAYER_BOX])
    pairs = grid_join(s, t, ("s_xmin", "s_ymin", "s_xmax", "s_ymax"), ("t_xmin", "t_ymin", "t_xmax", "t_ymax"),
                      cell, pad=dist)
    # staged shapes with no registered neighbour keep a row with no target
    lonely = s.join(pairs.select("staging_id").distinct(), "staging_id", "left_anti").select(
        "staging_id", "transaction_id", "s_geom", F.lit(None).cast("string").alias("t_id"),
        F.lit(None).cast("binary").alias("t_geom"))
    rows = pairs.select("staging_id", "transaction_id", "s_geom", "t_id", "t_geom").unionByName(lonely)
    rows = rows.withColumn("dist", F.lit(float(dist))).withColumn("change_target", F.lit(bool(change_target)))
    return rows.groupBy("staging_id").applyInPandas(_snap_one, SNAPPED)
