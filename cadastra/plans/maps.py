"""Map extraction: what each map window shows and what each probe hits.

A map client asks for the features of a layer inside a window (a bounding
box at a pixel resolution) or under a probe (a small square around a click).
Here the requests are a table, so one plan answers all of them: the request
boxes are grid-joined to the layer's bounding boxes and only pairs whose
boxes overlap go on to the exact shape test.  A shape whose box lies inside
the request box needs no exact test at all, so the Python shape test runs
only for shapes that cross a request's border.

By default the requests are derived from the registry itself: one window per
block-level area group (its bounding box) and two probes per block, one at
its centre and one at its lower-left corner.  Callers can pass their own
``windows(window_id, block, w_xmin, w_ymin, w_xmax, w_ymax, min_area)`` or
``probes(probe_id, w_xmin, w_ymin, w_xmax, w_ymax)`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions.spatial import shape_meets_box, shape_vertices, shapes_distance
from cadastra.functions.text import joined_sorted
from cadastra.operators.spatial_join import DEFAULT_CELL, grid_join, with_shape
from cadastra.sources.registry import open_registry

# Map resolution of the default windows (metres per pixel); a shape is
# visible when its area exceeds that of 5 x 5 pixels.
PIXEL_RES = 0.1
# Side of a probe square, in metres.
PROBE_SIZE = 3.0
# Hierarchy level of the area groups that are blocks.
BLOCK_LEVEL = 2
# Distance within which a parcel of another block is a neighbour (metres).
NEIGHBOUR_DISTANCE = 5.0

REQ_BOX = ("w_xmin", "w_ymin", "w_xmax", "w_ymax")
LAYER_BOX = ("l_xmin", "l_ymin", "l_xmax", "l_ymax")


def min_visible_area(pixel_res: float) -> float:
    return (5.0 * pixel_res) ** 2


def _block_groups(reg) -> DataFrame:
    grp = reg.map_feature.filter((F.col("kind") == "group") & (F.col("hierarchy_level") == BLOCK_LEVEL))
    return with_shape(grp.select("id", "label", "geom_wkb"), "geom_wkb", "s_").filter(
        F.col("s_ok") & F.col("s_xmin").isNotNull())


def map_windows(reg, pixel_res: float = PIXEL_RES) -> DataFrame:
    """One window per block-level area group: its bounding box and its block name."""
    return _block_groups(reg).select(
        F.col("id").alias("window_id"), F.col("label").alias("block"),
        F.col("s_xmin").alias("w_xmin"), F.col("s_ymin").alias("w_ymin"),
        F.col("s_xmax").alias("w_xmax"), F.col("s_ymax").alias("w_ymax"),
        F.lit(min_visible_area(pixel_res)).alias("min_area"))


def probe_squares(reg, size: float = PROBE_SIZE) -> DataFrame:
    """Two probe squares per block-level group: at the centre of its box (``:c``)
    and at its lower-left corner (``:s``)."""
    h = size / 2.0
    x, y = F.col("s_xmin"), F.col("s_ymin")
    places = F.array(F.struct(F.lit(":c").alias("name"), ((x + F.col("s_xmax")) / 2).alias("x"), ((y + F.col("s_ymax")) / 2).alias("y")),
                     F.struct(F.lit(":s").alias("name"), x.alias("x"), y.alias("y")))
    return _block_groups(reg).select("id", F.explode(places).alias("p")).select(
        F.concat("id", "p.name").alias("probe_id"), (F.col("p.x") - h).alias("w_xmin"), (F.col("p.y") - h).alias("w_ymin"),
        (F.col("p.x") + h).alias("w_xmax"), (F.col("p.y") + h).alias("w_ymax"))


def layer(df: DataFrame, wkb: str, cols: list[str]) -> DataFrame:
    """A layer for matching: ``cols``, the shape as ``l_geom``, its box and area
    (``l_area``, holes subtracted); undecodable shapes are left out."""
    picked = df.select(*cols, F.col(wkb).alias("l_geom"))
    names = [c for c in picked.columns if c != "l_geom"]
    s = with_shape(picked, "l_geom", "l_")
    return s.filter(F.col("l_ok") & F.col("l_xmin").isNotNull()).select(
        *names, "l_geom", "l_kind", *LAYER_BOX, "l_area")


def _touching(pairs: DataFrame) -> DataFrame:
    """The (request, layer row) pairs, of those whose boxes meet, whose shapes share
    a point.  A shape whose box lies inside the request box is not looked at."""
    inside = ((F.col("l_xmin") >= F.col("w_xmin")) & (F.col("l_xmax") <= F.col("w_xmax"))
              & (F.col("l_ymin") >= F.col("w_ymin")) & (F.col("l_ymax") <= F.col("w_ymax")))
    crossing = F.when(~inside, F.col("l_geom"))
    return pairs.filter(inside | shape_meets_box(crossing, *[F.col(c) for c in REQ_BOX]))


def meeting(requests: DataFrame, lay: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """(request, layer row) pairs whose shapes share a point, borders included."""
    return _touching(grid_join(requests, lay, REQ_BOX, LAYER_BOX, cell))


def _visible(df: DataFrame) -> DataFrame:
    return df.filter(F.col("l_area") > F.col("min_area"))


def _label(first: str = "name_firstpart", last: str = "name_lastpart", sep: str = "/"):
    return F.concat(F.col(first), F.lit(sep), F.col(last))


def _features(reg, layer_name: str) -> DataFrame:
    return layer(reg.map_feature.filter(F.col("layer") == layer_name), "geom_wkb",
                 [F.col("id").alias("feature_id"), "label"])


def _windows(spark, reg, windows):
    return windows if windows is not None else map_windows(reg)


def _probes(spark, reg, probes):
    return probes if probes is not None else probe_squares(reg)


# ---------------------------------------------------------------------------
# windows


def window_parcels(spark: SparkSession, base, windows: DataFrame | None = None) -> DataFrame:
    """Visible current parcels in each window, labelled ``first/last``."""
    reg = open_registry(spark, base)
    p = layer(reg.parcel.filter(F.col("status_code") == "current"), "geom_wkb",
              [F.col("id").alias("parcel_id"), _label().alias("label")])
    hits = _visible(meeting(_windows(spark, reg, windows), p))
    return hits.select("window_id", "parcel_id", "label", F.col("l_geom").alias("geom_wkb"))


def targeted_parcel_shapes(reg) -> DataFrame:
    """(parcel_id, proposed shape) of target parcels of transactions not yet approved."""
    return (reg.registry_txn.filter(~F.col("status_code").isin("approved", "completed"))
            .select(F.explode("target_parcels").alias("t"))
            .select(F.col("t.cadastre_object_id").alias("parcel_id"), F.col("t.geom_wkb").alias("geom_wkb"))
            .filter(F.col("geom_wkb").isNotNull() & F.col("parcel_id").isNotNull()))


def window_pending_parcels(spark: SparkSession, base, windows: DataFrame | None = None) -> DataFrame:
    """Pending parcels and proposed shapes of targeted parcels in each window."""
    reg = open_registry(spark, base)
    names = reg.parcel.select(F.col("id").alias("parcel_id"), _label().alias("label"))
    pending = reg.parcel.filter(F.col("status_code") == "pending").select(F.col("id").alias("parcel_id"), "geom_wkb")
    cands = pending.unionByName(targeted_parcel_shapes(reg)).dropDuplicates(["parcel_id", "geom_wkb"])
    lay = layer(cands, "geom_wkb", ["parcel_id"])
    hits = meeting(_windows(spark, reg, windows), lay)
    return (hits.select("window_id", "parcel_id", F.col("l_geom").alias("geom_wkb"))
            .dropDuplicates(["window_id", "parcel_id", "geom_wkb"])
            .join(names, "parcel_id", "left")
            .select("window_id", "parcel_id", "label", "geom_wkb"))


def window_survey_controls(spark: SparkSession, base, windows: DataFrame | None = None) -> DataFrame:
    """Survey control points in each window."""
    reg = open_registry(spark, base)
    hits = meeting(_windows(spark, reg, windows), _features(reg, "Survey Control"))
    return hits.select("window_id", "feature_id", "label", F.col("l_geom").alias("geom_wkb"))


def window_roads(spark: SparkSession, base, windows: DataFrame | None = None) -> DataFrame:
    """Visible road shapes in each window."""
    reg = open_registry(spark, base)
    hits = _visible(meeting(_windows(spark, reg, windows), _features(reg, "Roads")))
    return hits.select("window_id", "feature_id", "label", F.col("l_geom").alias("geom_wkb"))


def window_place_names(spark: SparkSession, base, windows: DataFrame | None = None) -> DataFrame:
    """Place names in each window."""
    reg = open_registry(spark, base)
    hits = meeting(_windows(spark, reg, windows), _features(reg, "Place Names"))
    return hits.select("window_id", "feature_id", "label", F.col("l_geom").alias("geom_wkb"))


def application_locations(reg) -> DataFrame:
    return layer(reg.applications.filter(F.col("location_wkb").isNotNull()), "location_wkb",
                 [F.col("id").alias("application_id"), "nr"])


def window_applications(spark: SparkSession, base, windows: DataFrame | None = None) -> DataFrame:
    """Applications with a location point in each window, labelled by number."""
    reg = open_registry(spark, base)
    hits = meeting(_windows(spark, reg, windows), application_locations(reg))
    return hits.select("window_id", "application_id", F.col("nr").alias("label"), F.col("l_geom").alias("geom_wkb"))


def historic_parcels_on_current_titles(reg) -> DataFrame:
    """Historic parcels that a current title still lists."""
    on_current = (reg.ba_unit.filter(F.col("status_code") == "current")
                  .select(F.explode("parcel_ids").alias("id")).distinct())
    return reg.parcel.filter(F.col("status_code") == "historic").join(on_current, "id", "left_semi")


def window_historic_parcels(spark: SparkSession, base, windows: DataFrame | None = None) -> DataFrame:
    """Visible historic parcels still on a current title, in each window."""
    reg = open_registry(spark, base)
    lay = layer(historic_parcels_on_current_titles(reg), "geom_wkb",
                [F.col("id").alias("parcel_id"), _label().alias("label")])
    hits = _visible(meeting(_windows(spark, reg, windows), lay))
    return hits.select("window_id", "parcel_id", "label", F.col("l_geom").alias("geom_wkb"))


def window_parcel_nodes(spark: SparkSession, base, windows: DataFrame | None = None) -> DataFrame:
    """Distinct vertices of the current parcels that meet each window."""
    reg = open_registry(spark, base)
    p = layer(reg.parcel.filter(F.col("status_code") == "current"), "geom_wkb", [F.col("id").alias("parcel_id")])
    hits = meeting(_windows(spark, reg, windows), p).select("window_id", "l_geom")
    v = hits.select("window_id", shape_vertices(F.col("l_geom")).alias("v"))
    pts = v.select("window_id", F.explode(F.arrays_zip(F.col("v.xs").alias("x"), F.col("v.ys").alias("y"),
                                                        F.col("v.names").alias("node_id"))).alias("p"))
    return (pts.select("window_id", F.col("p.x").alias("x"), F.col("p.y").alias("y"),
                       F.col("p.node_id").alias("node_id"))
            .dropDuplicates(["window_id", "x", "y"]))


def window_hierarchy(spark: SparkSession, base, windows: DataFrame | None = None) -> DataFrame:
    """Visible area groups in each window, their level as the filter category."""
    reg = open_registry(spark, base)
    lay = layer(reg.map_feature.filter(F.col("kind") == "group"), "geom_wkb",
                [F.col("id").alias("group_id"), "label",
                 F.col("hierarchy_level").cast("string").alias("filter_category")])
    hits = _visible(meeting(_windows(spark, reg, windows), lay))
    return hits.select("window_id", "group_id", "label", "filter_category", F.col("l_geom").alias("geom_wkb"))


def _current_parcels_with_block(reg) -> DataFrame:
    return reg.parcel.filter(F.col("status_code") == "current").withColumn("pblock", F.trim("name_lastpart"))


def display_block_parcels(spark: SparkSession, base, windows: DataFrame | None = None) -> DataFrame:
    """Current parcels of each window's block that meet the window, labelled by lot.

    Parcels are first matched to windows by block name (an equi-join), so the
    shape test only runs for the block's own parcels."""
    reg = open_registry(spark, base)
    w = _windows(spark, reg, windows)
    p = layer(_current_parcels_with_block(reg), "geom_wkb",
              [F.col("id").alias("parcel_id"), F.col("name_firstpart").alias("label"), "pblock"])
    pairs = w.join(p, w["block"] == p["pblock"])
    overlap = ((F.col("l_xmin") <= F.col("w_xmax")) & (F.col("w_xmin") <= F.col("l_xmax"))
               & (F.col("l_ymin") <= F.col("w_ymax")) & (F.col("w_ymin") <= F.col("l_ymax")))
    hits = _touching(pairs.filter(overlap))
    return hits.select("window_id", "parcel_id", "label", F.col("l_geom").alias("geom_wkb"))


def block_neighbours(reg, distance: float = NEIGHBOUR_DISTANCE, cell: float = DEFAULT_CELL) -> DataFrame:
    """(block, parcel_id) for current parcels of other blocks within ``distance``
    of some current parcel of the block; each neighbour once per block."""
    cur = _current_parcels_with_block(reg)
    a = layer(cur, "geom_wkb", [F.col("pblock").alias("a_block")]).select(
        "a_block", F.col("l_geom").alias("a_geom"), *[F.col(c).alias("a" + c[1:]) for c in LAYER_BOX])
    b = layer(cur, "geom_wkb", [F.col("id").alias("b_id"), F.col("pblock").alias("b_block")]).select(
        "b_id", "b_block", F.col("l_geom").alias("b_geom"), *[F.col(c).alias("b" + c[1:]) for c in LAYER_BOX])
    pairs = grid_join(a, b, ("a_xmin", "a_ymin", "a_xmax", "a_ymax"), ("b_xmin", "b_ymin", "b_xmax", "b_ymax"),
                      cell, pad=distance, extra=~F.col("a_block").eqNullSafe(F.col("b_block")))
    near = pairs.filter(shapes_distance(F.col("a_geom"), F.col("b_geom")) <= distance)
    return near.select(F.col("a_block").alias("block"), F.col("b_id").alias("parcel_id")).distinct()


def display_block_neighbours(spark: SparkSession, base, windows: DataFrame | None = None,
                             distance: float = NEIGHBOUR_DISTANCE) -> DataFrame:
    """Current parcels of other blocks within ``distance`` of each window's block
    that meet the window; each neighbour once."""
    reg = open_registry(spark, base)
    w = _windows(spark, reg, windows)
    near = block_neighbours(reg, distance)
    p = layer(reg.parcel.filter(F.col("status_code") == "current"), "geom_wkb",
              [F.col("id").alias("parcel_id"), _label().alias("label")])
    cand = near.join(p, "parcel_id")
    pairs = w.join(cand, "block")
    overlap = ((F.col("l_xmin") <= F.col("w_xmax")) & (F.col("w_xmin") <= F.col("l_xmax"))
               & (F.col("l_ymin") <= F.col("w_ymax")) & (F.col("w_ymin") <= F.col("l_ymax")))
    hits = _touching(pairs.filter(overlap))
    return hits.select("window_id", "parcel_id", "label", F.col("l_geom").alias("geom_wkb"))


# ---------------------------------------------------------------------------
# probes


def _title_names_of_parcels(reg) -> DataFrame:
    """Per parcel, the distinct 'first/last' names of every title listing it, sorted, joined by ','."""
    return (reg.title_parcels()
            .join(reg.ba_unit.select(F.col("id").alias("ba_unit_id"), _label().alias("t")), "ba_unit_id")
            .groupBy("parcel_id").agg(joined_sorted(F.collect_set("t"), ",").alias("titles")))


def _official_area(reg) -> DataFrame:
    return reg.parcel_official_area().withColumnRenamed("id", "parcel_id")


def probe_parcels(spark: SparkSession, base, probes: DataFrame | None = None) -> DataFrame:
    """Current parcels hit by each probe, with their title names and official area."""
    reg = open_registry(spark, base)
    p = layer(reg.parcel.filter(F.col("status_code") == "current"), "geom_wkb",
              [F.col("id").alias("parcel_id"), _label().alias("label")])
    hits = meeting(_probes(spark, reg, probes), p).select("probe_id", "parcel_id", "label")
    return (hits.join(_title_names_of_parcels(reg), "parcel_id", "left").join(_official_area(reg), "parcel_id", "left")
            .select("probe_id", "parcel_id", "label", "titles", "official_area"))


def probe_pending_parcels(spark: SparkSession, base, probes: DataFrame | None = None) -> DataFrame:
    """Parcels hit by each probe that are pending or targeted by an unapproved transaction."""
    reg = open_registry(spark, base)
    targeted = (reg.registry_txn.filter(~F.col("status_code").isin("approved", "completed"))
                .select(F.explode("target_parcels.cadastre_object_id").alias("id")).distinct())
    cands = (reg.parcel.filter(F.col("status_code") == "pending")
             .unionByName(reg.parcel.join(targeted, "id", "left_semi")).dropDuplicates(["id"]))
    lay = layer(cands, "geom_wkb", [F.col("id").alias("parcel_id"), _label().alias("label")])
    hits = meeting(_probes(spark, reg, probes), lay).select("probe_id", "parcel_id", "label")
    return hits.join(_official_area(reg), "parcel_id", "left").select("probe_id", "parcel_id", "label",
                                                                       "official_area")


def probe_features(spark: SparkSession, base, probes: DataFrame | None = None) -> DataFrame:
    """Place names, roads and survey control points hit by each probe."""
    reg = open_registry(spark, base)
    lay = layer(reg.map_feature.filter(F.col("layer").isin("Place Names", "Roads", "Survey Control")), "geom_wkb",
                [F.col("id").alias("feature_id"), "layer", "label"])
    return meeting(_probes(spark, reg, probes), lay).select("probe_id", "feature_id", "layer", "label")


def probe_applications(spark: SparkSession, base, probes: DataFrame | None = None) -> DataFrame:
    """Applications whose location is hit by each probe, with their number."""
    reg = open_registry(spark, base)
    return meeting(_probes(spark, reg, probes), application_locations(reg)).select(
        "probe_id", "application_id", "nr")


def probe_historic_parcels(spark: SparkSession, base, probes: DataFrame | None = None) -> DataFrame:
    """Historic parcels still on a current title hit by each probe, with titles and official area."""
    reg = open_registry(spark, base)
    lay = layer(historic_parcels_on_current_titles(reg), "geom_wkb",
                [F.col("id").alias("parcel_id"), _label().alias("label")])
    hits = meeting(_probes(spark, reg, probes), lay).select("probe_id", "parcel_id", "label")
    return (hits.join(_title_names_of_parcels(reg), "parcel_id", "left").join(_official_area(reg), "parcel_id", "left")
            .select("probe_id", "parcel_id", "label", "titles", "official_area"))
