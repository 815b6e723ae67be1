"""Noding and snapping on small hand-built registries and on the test tables."""

from __future__ import annotations

import math

import numpy as np

from cadastra.functions import geometry as g
from cadastra.plans import topology
from cadastra.sources.registry import Registry


def _poly(*pts) -> bytes:
    ring = np.array(list(pts) + [pts[0]], dtype=float)
    return g.encode_wkb(g.Shape("Polygon", [[ring]]))


def _parcels(spark, rows):
    return spark.createDataFrame(
        [(i, "parcel", "current", w) for i, w in rows], "id string, type_code string, status_code string, geom_wkb binary")


def test_vertex_on_shared_edge_is_inserted(spark):
    # two squares share the edge x = 10; the left one has an extra vertex at (10, 4)
    left = _poly((0, 0), (10, 0), (10, 4), (10, 10), (0, 10))
    right = _poly((10, 0), (20, 0), (20, 10), (10, 10))
    far = _poly((100, 100), (110, 100), (110, 110))
    reg = Registry(spark, frames={"parcel": _parcels(spark, [("L", left), ("R", right), ("F", far)])})
    out = {r.parcel_id: r for r in topology.node_neighbours(spark, reg).collect()}
    assert set(out) == {"R"}
    new = g.decode(out["R"].geom_wkb)
    assert out["R"].n_inserted == 1
    assert any((v == [10.0, 4.0]).all() for v in g.all_vertices(new))
    assert math.isclose(g.area(new), 100.0)


def test_noding_keeps_area(spark, small_dir):
    out = topology.node_neighbours(spark, small_dir).collect()
    old = {r.id: g.decode(r.geom_wkb) for r in spark.read.parquet(f"{small_dir}/parcel.parquet").collect()}
    for r in out:
        new = g.decode(r.geom_wkb)
        assert g.n_vertices(new) == g.n_vertices(old[r.parcel_id]) + r.n_inserted
        assert math.isclose(g.area(new), g.area(old[r.parcel_id]), rel_tol=1e-9, abs_tol=1e-6)


def test_staged_vertex_snaps_to_register(spark):
    registered = _poly((0, 0), (10, 0), (10, 10), (0, 10))
    # staged square next to it, one corner 5 mm off the registered corner (10, 10)
    staged = _poly((10, 0), (20, 0), (20, 10), (10.004, 10.003))
    stage = spark.createDataFrame([(1, "T1", "cadastre_object", staged)],
                                  "staging_id bigint, transaction_id string, type_code string, geom_wkb binary")
    reg = Registry(spark, frames={"parcel": _parcels(spark, [("P", registered)]), "parcel_staging": stage})
    row = topology.snap_parcels(spark, reg, dist=0.01).first()
    assert row.snapped and row.n_moved == 1
    assert any((v == [10.0, 10.0]).all() for v in g.all_vertices(g.decode(row.geom_wkb)))


def test_far_staged_shape_is_untouched(spark):
    registered = _poly((0, 0), (10, 0), (10, 10), (0, 10))
    staged = _poly((50, 50), (60, 50), (60, 60))
    stage = spark.createDataFrame([(2, "T2", "cadastre_object", staged)],
                                  "staging_id bigint, transaction_id string, type_code string, geom_wkb binary")
    reg = Registry(spark, frames={"parcel": _parcels(spark, [("P", registered)]), "parcel_staging": stage})
    row = topology.snap_parcels(spark, reg).first()
    assert not row.snapped and bytes(row.geom_wkb) == staged


def test_only_vertices_the_neighbour_lacks_are_gathered(spark):
    left, right = _poly((0, 0), (10, 0), (10, 4), (10, 10), (0, 10)), _poly((10, 0), (20, 0), (20, 10), (10, 10))
    pairs = spark.createDataFrame([(left, right), (right, left)], "a binary, b binary")
    found = pairs.select(topology._strange_vertices(0.01)("a", "b").alias("v")).collect()
    assert [[tuple(p) for p in r.v] for r in found] == [[(10.0, 4.0)], []]
