"""Spatial jobs over parcel and map-feature layers.

Shapes are stored as WKB.  Measures come from one decoding pass per shape;
pair predicates run after a grid join on bounding boxes
(``cadastra.operators.spatial_join``), so no job compares every shape with
every other.
"""

from __future__ import annotations


import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra.functions import geometry as g
from cadastra.functions.spatial import (contains_point, meets_shrunk, polygon_parts, shape_info, shape_problems,
                                        shape_vertices, shape_wkt, shapes_distance, shapes_intersect, shrunk_within)
from cadastra.operators.grouped import map_groups
from cadastra.operators.spatial_join import DEFAULT_CELL, grid_join, with_shape
from cadastra.session import scratch_dir
from cadastra.sources.registry import open_registry

SNAP_TOLERANCE = 0.01
GROUP_TOLERANCE = 0.5
NATIONAL_GRID_SRID = 2193

BOX_A = ("a_xmin", "a_ymin", "a_xmax", "a_ymax")
BOX_B = ("b_xmin", "b_ymin", "b_xmax", "b_ymax")


def _side(df: DataFrame, prefix: str, cols: list[str], wkb: str = "geom_wkb") -> DataFrame:
    """Selects ``cols`` and the shape with decoded measures, all prefixed."""
    s = with_shape(df.select(*cols, wkb), wkb, "__")
    return s.select(*[F.col(c).alias(prefix + c) for c in cols], F.col(wkb).alias(prefix + "geom"),
                    *[F.col("__" + m).alias(prefix + m) for m in
                      ("ok", "kind", "xmin", "ymin", "xmax", "ymax", "area", "centroid_x", "centroid_y")])


def current_parcels(reg) -> DataFrame:
    return reg.parcel.filter(F.col("status_code") == "current")


# ---------------------------------------------------------------------------
# single-layer measures


def measure_parcels(spark: SparkSession, base) -> DataFrame:
    """Area less holes, centroid, bounding box and vertex count of every decodable parcel shape."""
    reg = open_registry(spark, base)
    s = reg.parcel.select("id", shape_info(F.col("geom_wkb")).alias("s")).filter(F.col("s.ok"))
    return s.select("id", F.col("s.area").alias("area"), F.col("s.centroid_x").alias("centroid_x"),
                    F.col("s.centroid_y").alias("centroid_y"), "s.xmin", "s.ymin", "s.xmax", "s.ymax",
                    F.col("s.n_vertices").alias("n_vertices"))


def geometry_exchange(spark: SparkSession, base, reject_dir: str | None = None) -> DataFrame:
    """Parcel shapes decoded from WKB and exported as WKT; undecodable shapes are
    written to a reject table (``reject_dir``, a fresh folder by default)."""
    reg = open_registry(spark, base)
    s = (reg.parcel.filter(F.col("geom_wkb").isNotNull())
         .select("id", "geom_wkb", shape_info(F.col("geom_wkb")).alias("s"), shape_wkt(F.col("geom_wkb")).alias("wkt")))
    reject_dir = reject_dir or scratch_dir(spark, "geometry-rejects")
    (s.filter(~F.col("s.ok")).select("id", "geom_wkb", F.lit("undecodable").alias("reason"))
     .write.mode("overwrite").parquet(reject_dir))
    return s.select("id", F.col("s.kind").alias("kind"), F.col("s.n_parts").alias("n_parts"),
                    F.col("s.n_vertices").alias("n_vertices"), "wkt")


def audit_geometry(spark: SparkSession, base, srids=(NATIONAL_GRID_SRID,)) -> DataFrame:
    """One row per (parcel, problem): missing, srid, kind, open_ring, short_ring, self_intersection."""
    reg = open_registry(spark, base)
    p = reg.parcel.select("id", "srid", "geom_wkb", shape_problems(F.col("geom_wkb")).alias("pr"))
    problems = F.when(F.col("geom_wkb").isNull(), F.array(F.lit("missing"))).otherwise(
        F.concat(F.when(~F.col("srid").isin(*srids) | F.col("srid").isNull(), F.array(F.lit("srid")))
                 .otherwise(F.array().cast("array<string>")),
                 F.coalesce(F.transform(F.col("pr"), lambda x: F.when(x == "undecodable", F.lit("kind"))
                                        .otherwise(x)), F.array(F.lit("kind")))))
    return p.select("id", F.explode(F.array_distinct(problems)).alias("problem"))


# Transverse Mercator grid of SRID 2193 on the GRS80 ellipsoid.
NZTM = dict(a=6378137.0, inv_f=298.257222101, lon0=173.0, lat0=0.0, k0=0.9996,
            false_easting=1600000.0, false_northing=10000000.0)


def inverse_transverse_mercator(x, y, a, inv_f, lon0, lat0, k0, false_easting, false_northing):
    """Column expressions (lon, lat) in degrees from grid coordinates, by the
    Krüger series in the third flattening (Karney 2011), 4th order."""
    f = 1.0 / inv_f
    n = f / (2 - f)
    n2, n3, n4 = n * n, n ** 3, n ** 4
    A = a / (1 + n) * (1 + n2 / 4 + n4 / 64)
    beta = [n / 2 - 2 * n2 / 3 + 37 * n3 / 96 - n4 / 360,
            n2 / 48 + n3 / 15 - 437 * n4 / 1440,
            17 * n3 / 480 - 37 * n4 / 840,
            4397 * n4 / 161280]
    delta = [2 * n - 2 * n2 / 3 - 2 * n3 + 116 * n4 / 45,
             7 * n2 / 3 - 8 * n3 / 5 - 227 * n4 / 45,
             56 * n3 / 15 - 136 * n4 / 35,
             4279 * n4 / 630]
    xi = (y - F.lit(false_northing)) / F.lit(k0 * A)
    eta = (x - F.lit(false_easting)) / F.lit(k0 * A)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(beta, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - F.lit(b) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    lam = F.atan2(F.sinh(eta_p), F.cos(xi_p))
    phi = chi
    for j, d in enumerate(delta, start=1):
        phi = phi + F.lit(d) * F.sin(2 * j * chi)
    return F.lit(lon0) + F.degrees(lam), F.degrees(phi)


def reproject_parcels(spark: SparkSession, base) -> DataFrame:
    """First vertex of each national-grid parcel shape in longitude and latitude."""
    reg = open_registry(spark, base)
    v = (reg.parcel.filter(F.col("srid") == NATIONAL_GRID_SRID)
         .select("id", shape_vertices(F.col("geom_wkb")).alias("v"))
         .filter(F.size("v.xs") > 0)
         .select("id", F.col("v.xs")[0].alias("x"), F.col("v.ys")[0].alias("y")))
    lon, lat = inverse_transverse_mercator(F.col("x"), F.col("y"), **NZTM)
    return v.select("id", lon.alias("lon"), lat.alias("lat"))


def feature_layers(spark: SparkSession, base) -> DataFrame:
    """Map layers: roads, place names, survey control and the area hierarchy."""
    reg = open_registry(spark, base)
    m = reg.map_feature.filter(F.col("layer").isin("Roads", "Place Names", "Survey Control", "Hierarchy"))
    return m.select("id", "layer", "label",
                    F.when(F.col("layer") == "Hierarchy", F.col("hierarchy_level").cast("string"))
                    .alias("filter_category"))


# ---------------------------------------------------------------------------
# pair jobs


def _areal_side(df: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    s = _side(df, prefix, cols)
    return s.filter(F.col(prefix + "ok") & F.col(prefix + "kind").isin("Polygon", "MultiPolygon"))


def parcels_meeting_roads(spark: SparkSession, base, cell: float = DEFAULT_CELL) -> DataFrame:
    """Pairs of current parcels and road features whose shapes share a point."""
    reg = open_registry(spark, base)
    a = _areal_side(current_parcels(reg), "a_", ["id"])
    b = _side(reg.map_feature.filter(F.col("layer") == "Roads"), "b_", ["id"]).filter("b_ok")
    pairs = grid_join(a, b, BOX_A, BOX_B, cell)
    return (pairs.filter(shapes_intersect(F.col("a_geom"), F.col("b_geom")))
            .select(F.col("a_id").alias("parcel_id"), F.col("b_id").alias("feature_id")))


def parcels_within_distance(spark: SparkSession, base, distance: float = 5.0,
                            cell: float = DEFAULT_CELL) -> DataFrame:
    """Unordered pairs of current parcels of different blocks at most ``distance`` apart."""
    reg = open_registry(spark, base)
    p = current_parcels(reg).withColumn("block", F.trim("name_lastpart"))
    a = _side(p, "a_", ["id", "block"]).filter("a_ok")
    b = _side(p, "b_", ["id", "block"]).filter("b_ok")
    pairs = grid_join(a, b, BOX_A, BOX_B, cell, pad=distance,
                      extra=(F.col("a_id") < F.col("b_id")) & (F.col("a_block") != F.col("b_block")))
    d = pairs.withColumn("distance", shapes_distance(F.col("a_geom"), F.col("b_geom")))
    return d.filter(F.col("distance") <= distance).select(F.col("a_id"), F.col("b_id"), "distance")


def parcel_overlaps(spark: SparkSession, base, tol: float = SNAP_TOLERANCE, cell: float = DEFAULT_CELL) -> DataFrame:
    """Ordered pairs (a, b) of current parcels where a meets b shrunk by ``tol``."""
    reg = open_registry(spark, base)
    p = current_parcels(reg)
    a = _areal_side(p, "a_", ["id"])
    b = _areal_side(p, "b_", ["id"])
    # what is left of b lies in its box shrunk by tol, and that meets a's box where b's meets a's shrunk one
    pairs = grid_join(a, b, BOX_A, BOX_B, cell, pad=1e-6 - tol, extra=F.col("a_id") != F.col("b_id"))
    return (pairs.filter(meets_shrunk(F.col("a_geom"), F.col("b_geom"), F.lit(tol)))
            .select(F.col("a_id"), F.col("b_id")))


def area_groups(reg) -> DataFrame:
    return reg.map_feature.filter(F.col("kind") == "group")


def groups_outside_parent(spark: SparkSession, base, tol: float = GROUP_TOLERANCE,
                          cell: float = 2000.0) -> DataFrame:
    """Groups below the top level that lie inside no group one level up (shrunk by ``tol``)."""
    reg = open_registry(spark, base)
    grp = area_groups(reg)
    a = _areal_side(grp.filter(F.col("hierarchy_level") > 0), "a_", ["id", "hierarchy_level", "label"])
    b = _areal_side(grp, "b_", ["id", "hierarchy_level"])
    pairs = grid_join(a, b, BOX_A, BOX_B, cell, extra=F.col("b_hierarchy_level") == F.col("a_hierarchy_level") - 1)
    inside = pairs.filter(shrunk_within(F.col("a_geom"), F.col("b_geom"), F.lit(tol))).select("a_id").distinct()
    children = grp.filter(F.col("hierarchy_level") > 0).select("id", "hierarchy_level", "label")
    return children.join(inside.withColumnRenamed("a_id", "id"), "id", "left_anti")


def rule_groups_inside_parent(spark: SparkSession, base, tol: float = GROUP_TOLERANCE) -> DataFrame:
    """Verdict per area group: below the top level it lies in a group one level up."""
    reg = open_registry(spark, base)
    outside = groups_outside_parent(spark, reg, tol).select(F.col("id").alias("target_id")) \
        .withColumn("out", F.lit(True))
    return (area_groups(reg).select(F.col("id").alias("target_id")).join(outside, "target_id", "left")
            .select("target_id", F.col("out").isNull().alias("vl")))


def rule_groups_do_not_overlap(spark: SparkSession, base, tol: float = GROUP_TOLERANCE,
                               cell: float = 2000.0) -> DataFrame:
    """Verdict per area group: no other group of its level meets it shrunk by ``tol``."""
    reg = open_registry(spark, base)
    grp = area_groups(reg)
    a = _areal_side(grp, "a_", ["id", "hierarchy_level"])
    b = _side(grp, "b_", ["id", "hierarchy_level"]).filter("b_ok")
    pairs = grid_join(a, b, BOX_A, BOX_B, cell,
                      extra=(F.col("a_hierarchy_level") == F.col("b_hierarchy_level")) & (F.col("a_id") != F.col("b_id")))
    hit = (pairs.filter(meets_shrunk(F.col("b_geom"), F.col("a_geom"), F.lit(tol)))
           .select(F.col("a_id").alias("target_id")).distinct().withColumn("hit", F.lit(True)))
    return (grp.select(F.col("id").alias("target_id")).join(hit, "target_id", "left")
            .select("target_id", F.col("hit").isNull().alias("vl")))


def name_area_groups(spark: SparkSession, base, cell: float = 2000.0) -> DataFrame:
    """Hierarchical names: the name of the group one level up that holds the
    centroid, '/', the label.  One join per level of the hierarchy."""
    reg = open_registry(spark, base)
    grp = area_groups(reg).withColumn("label0", F.coalesce("label", F.lit("")))
    s = with_shape(grp.select("id", "hierarchy_level", "label0", "geom_wkb"), "geom_wkb", "s_")
    child = s.filter(F.col("hierarchy_level") > 0).select(
        F.col("id").alias("a_id"), F.col("hierarchy_level").alias("a_level"),
        F.col("s_centroid_x").alias("a_xmin"), F.col("s_centroid_y").alias("a_ymin"),
        F.col("s_centroid_x").alias("a_xmax"), F.col("s_centroid_y").alias("a_ymax"))
    parent = s.filter(F.col("s_ok")).select(
        F.col("id").alias("b_id"), F.col("hierarchy_level").alias("b_level"), F.col("geom_wkb").alias("b_geom"),
        F.col("s_xmin").alias("b_xmin"), F.col("s_ymin").alias("b_ymin"),
        F.col("s_xmax").alias("b_xmax"), F.col("s_ymax").alias("b_ymax"))
    pairs = grid_join(child, parent, BOX_A, BOX_B, cell, extra=F.col("b_level") == F.col("a_level") - 1)
    links = (pairs.filter(contains_point(F.col("b_geom"), F.col("a_xmin"), F.col("a_ymin")))
             .groupBy("a_id").agg(F.min("b_id").alias("parent_id")))
    nodes = grp.select("id", "hierarchy_level", "label0").join(
        links.withColumnRenamed("a_id", "id"), "id", "left")
    named = nodes.filter(F.col("hierarchy_level") == 0).select("id", F.col("label0").alias("computed_name"))
    out = named
    max_level = grp.agg(F.max("hierarchy_level")).first()[0] or 0
    for level in range(1, int(max_level) + 1):
        lv = nodes.filter(F.col("hierarchy_level") == level)
        prev = named.select(F.col("id").alias("parent_id"), F.col("computed_name").alias("pname"))
        named = lv.join(prev, "parent_id", "left").select(
            "id", F.concat(F.coalesce("pname", F.lit("")), F.lit("/"), "label0").alias("computed_name"))
        out = out.unionByName(named)
    return grp.select("id", "hierarchy_level").join(out, "id", "left")


def area_group_totals(spark: SparkSession, base, out_dir: str | None = None, cell: float = 2000.0) -> DataFrame:
    """Per area group of any level: the current parcels whose centroid it holds,
    their official area, and the current titles that list one of them.

    Which group holds which parcel is written to ``out_dir``/members (by
    default in a fresh folder under the checkpoint folder)."""
    reg = open_registry(spark, base)
    out_dir = out_dir or scratch_dir(spark, "group-members")
    official = F.aggregate(F.filter("areas", lambda a: a["type_code"] == "officialArea"), F.lit(0).cast("decimal(38,2)"),
                           lambda total, a: (total + F.coalesce(a["size"], F.lit(0))).cast("decimal(38,2)"))
    parcels = with_shape(current_parcels(reg).select("id", official.alias("official_area"), "geom_wkb"), "geom_wkb", "s_")
    centres = parcels.filter(F.col("s_kind").isin("Polygon", "MultiPolygon") & (F.col("s_area") > 0)).select(
        F.col("id").alias("a_id"), F.coalesce("official_area", F.lit(0)).alias("official_area"),
        F.col("s_centroid_x").alias("a_xmin"), F.col("s_centroid_y").alias("a_ymin"),
        F.col("s_centroid_x").alias("a_xmax"), F.col("s_centroid_y").alias("a_ymax"))
    groups = area_groups(reg).select("id", "hierarchy_level", "geom_wkb")
    (grid_join(centres, _areal_side(groups, "b_", ["id"]), BOX_A, BOX_B, cell)
     .filter(contains_point(F.col("b_geom"), F.col("a_xmin"), F.col("a_ymin")))
     .select(F.col("b_id").alias("id"), F.col("a_id").alias("parcel_id"), "official_area")
     .write.mode("overwrite").parquet(f"{out_dir}/members"))
    members = spark.read.parquet(f"{out_dir}/members")
    current = reg.ba_unit.filter(F.col("status_code") == "current").select(F.col("id").alias("ba_unit_id"))
    titles = (reg.title_parcels().join(current, "ba_unit_id", "left_semi").join(members, "parcel_id")
              .select("id", "ba_unit_id").distinct().groupBy("id").agg(F.count("*").alias("titles")))
    totals = members.groupBy("id").agg(F.count("*").alias("parcels"), F.sum("official_area").alias("official_area"))
    return (groups.join(totals, "id", "left").join(titles, "id", "left")
            .select("id", "hierarchy_level", F.coalesce("parcels", F.lit(0)).cast("long").alias("parcels"),
                    F.coalesce("official_area", F.lit(0)).cast("decimal(38,2)").alias("official_area"),
                    F.coalesce("titles", F.lit(0)).cast("long").alias("titles")))


# ---------------------------------------------------------------------------
# dissolve


CELL_PARTS = T.StructType([
    T.StructField("block", T.StringType()),
    T.StructField("union_area", T.DoubleType()),
    T.StructField("part_id", T.LongType()),
    T.StructField("piece", T.LongType()),
])


def _dissolve_cell(pieces: bool, cell: float):
    """What the parts of one block in one grid cell cover there, in the first
    row, and the smallest part of the piece that each of them belongs to."""
    def dissolve(rows: list[tuple]) -> list[tuple]:
        block, gx, gy = rows[0][:3]
        box = gx * cell, gy * cell, (gx + 1) * cell, (gy + 1) * cell
        ids, polygons = [row[3] for row in rows], [g.decode(row[4]).parts[0] for row in rows]
        crossed = g.crossed_areas(polygons)
        clipped = [g.clip_to_box(rings, *box) for i, rings in enumerate(polygons) if i not in crossed]
        covered = g.union_area([g.Shape("Polygon", [rings]) for rings in clipped if rings])
        # a polygon that crosses itself counts in the cell of its lower left corner
        covered += sum(area for i, area in crossed.items() if (rows[i][5] // cell, rows[i][6] // cell) == (gx, gy))
        if not pieces:
            return [(block, covered, ids[0], ids[0])]
        return [(block, 0.0 if i else covered, ids[i], ids[first]) for i, first in enumerate(g.connected_polygons(polygons))]
    return dissolve


def block_dissolve_metrics(spark: SparkSession, base, cell: float = DEFAULT_CELL) -> DataFrame:
    """Per block: union area, summed area and connected pieces of its current parcels."""
    reg = open_registry(spark, base)
    p = current_parcels(reg).select("id", F.trim("name_lastpart").alias("block"), "geom_wkb")
    return dissolve_metrics(spark, p, cell=cell)


def dissolve_metrics(spark: SparkSession, p: DataFrame, cell: float = DEFAULT_CELL, pieces: bool = True) -> DataFrame:
    """Per group of ``p(block, id, geom_wkb)`` (``block`` is the group key):
    union area, summed area, number of shapes and, with ``pieces``, the
    number of connected pieces of the union.

    Shapes are cut into polygons, equal ones of a group are taken once, and
    each (group, grid cell) is dissolved on its own, so a group of any size is
    split over many tasks.  Only links between the pieces of different cells
    are left to follow across the grid.  A polygon that crosses itself has no
    plain inside: it is left out of the union and adds its area by the
    shoelace formula."""
    work = scratch_dir(spark, "dissolve")
    box = ["xmin", "ymin", "xmax", "ymax"]
    (p.select("block", F.explode(polygon_parts(F.col("geom_wkb"))).alias("part")).select("block", "part.*")
     .groupBy("block", "geom").agg(*[F.any_value(c).alias(c) for c in box], F.sum("area").alias("sum_area"),
                                   F.sum("first").alias("n_parcels"))
     .withColumn("part_id", F.monotonically_increasing_id()).write.parquet(f"{work}/parts"))
    parts = spark.read.parquet(f"{work}/parts")

    def cells(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) / cell), F.floor(F.col(high) / cell)))

    placed = (parts.filter("geom is not null").withColumn("gx", cells("xmin", "xmax")).withColumn("gy", cells("ymin", "ymax"))
              .select("block", "gx", "gy", "part_id", "geom", "xmin", "ymin"))
    (map_groups(placed, ["block", "gx", "gy"], ["part_id"], _dissolve_cell(pieces, cell), CELL_PARTS)
     .write.parquet(f"{work}/cells"))
    dissolved = spark.read.parquet(f"{work}/cells")

    measures = {"union_area": "double", "sum_area": "double", "n_pieces": "int", "n_parcels": "long"}

    def measured(df: DataFrame, **values: Column) -> DataFrame:
        return df.select("block", *[values.get(m, F.lit(0)).cast(t).alias(m) for m, t in measures.items()])

    found = (measured(parts, sum_area=F.col("sum_area"), n_parcels=F.col("n_parcels"))
             .unionByName(measured(dissolved.filter("union_area > 0"), union_area=F.col("union_area"))))
    if pieces:
        # a part that lies in several cells links the pieces it belongs to there
        linked = dissolved.groupBy("part_id").agg(F.min("piece").alias("u"), F.collect_set("piece").alias("all"))
        links = linked.select("u", F.explode("all").alias("v")).filter("u <> v")
        nodes = dissolved.select("block", F.col("piece").alias("node")).distinct()
        labels = connected_components(spark, nodes.select("node"), links).filter("node = label")
        found = found.unionByName(measured(nodes.join(labels, "node"), n_pieces=F.lit(1)))
    return found.groupBy("block").agg(
        F.sum("union_area").alias("union_area"), F.sum("sum_area").alias("sum_area"),
        *([F.sum("n_pieces").cast("int").alias("n_pieces")] if pieces else []), F.sum("n_parcels").alias("n_parcels"))


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label (the smallest node id) of every node over undirected
    ``edges(u, v)``: each round takes the smallest label among neighbours and
    then jumps to the label's own label, so the number of rounds grows with
    the logarithm of the component diameter.  The edges are written once and
    each round's labels anew under the checkpoint folder, so a round reads two
    tables whatever the edges were computed from."""
    und = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    work = scratch_dir(spark, "components")
    und.write.parquet(f"{work}/edges")
    und = spark.read.parquet(f"{work}/edges")
    labels = nodes.select("node", F.col("node").alias("label")).distinct()
    rounds = 0
    while True:
        rounds += 1
        prop = (und.join(labels.withColumnRenamed("node", "u"), "u")
                .groupBy(F.col("v").alias("node")).agg(F.min("label").alias("cand")))
        hooked = labels.join(prop, "node", "left").select(
            "node", F.least("label", F.coalesce("cand", F.col("label"))).alias("label"),
            F.col("label").alias("old"))
        jump = hooked.select(F.col("node").alias("label"), F.col("label").alias("ll"))
        new = (hooked.join(jump, "label", "left")
               .select("node", F.least("label", F.coalesce("ll", F.col("label"))).alias("label"),
                       (F.least("label", F.coalesce("ll", F.col("label"))) < F.col("old")).alias("changed")))
        path = f"{work}/round-{rounds}"
        new.write.mode("overwrite").parquet(path)
        new = spark.read.parquet(path)
        changed = new.filter(F.col("changed")).limit(1).count()
        labels = new.select("node", "label")
        if changed == 0:
            return labels


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the registry tables as views).

FEATURE_LAYERS_SQL = """
SELECT id, layer, label, CASE WHEN layer = 'Hierarchy' THEN CAST(hierarchy_level AS VARCHAR) END AS filter_category
FROM map_feature WHERE layer IN ('Roads', 'Place Names', 'Survey Control', 'Hierarchy')
"""
