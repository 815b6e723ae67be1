"""Spatial jobs checked against brute force: every pair tested directly in Python.

The grid join must find exactly the pairs an all-pairs loop finds, at any
cell size; measures must equal the per-shape formulas.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cadastra.functions import geometry as g
from cadastra.operators import spatial_join
from cadastra.plans import maps, spatial


def _rows(spark, data_dir, table):
    return spark.read.parquet(f"{data_dir}/{table}.parquet").toPandas()


def _near(shapes, pad=0.0):
    """All index pairs (i, j) whose boxes, grown by ``pad``, overlap: every pair
    of shapes that can meet or lie within ``pad`` (the box test is necessary)."""
    boxes = np.array([g.bbox(s) or (np.inf, np.inf, -np.inf, -np.inf) for s in shapes])
    out = []
    for i, (x0, y0, x1, y1) in enumerate(boxes):
        hit = ((boxes[:, 0] <= x1 + pad) & (x0 - pad <= boxes[:, 2])
               & (boxes[:, 1] <= y1 + pad) & (y0 - pad <= boxes[:, 3]))
        out.extend((i, int(j)) for j in np.nonzero(hit)[0])
    return out


def _current_parcels(spark, data_dir):
    p = _rows(spark, data_dir, "parcel")
    p = p[p.status_code == "current"]
    out = []
    for r in p.itertuples():
        sh = g.decode(r.geom_wkb)
        if sh is not None:
            out.append((r.id, r.name_lastpart, sh))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ddir(request, root):
    return f"{root}/{request.param}"


def test_parcels_meeting_roads_brute_force(spark, ddir):
    parcels = [(i, sh) for i, _, sh in _current_parcels(spark, ddir) if g.is_areal(sh)]
    mf = _rows(spark, ddir, "map_feature")
    roads = [(r.id, g.decode(r.geom_wkb)) for r in mf.itertuples() if r.layer == "Roads"]
    roads = [(i, s) for i, s in roads if s is not None]
    idx = _near([s for _, s in parcels] + [s for _, s in roads])
    n = len(parcels)
    want = {(parcels[i][0], roads[j - n][0]) for i, j in idx
            if i < n <= j and g.intersects(parcels[i][1], roads[j - n][1])}
    got = {tuple(r) for r in spatial.parcels_meeting_roads(spark, ddir).collect()}
    assert got == want


@pytest.mark.parametrize("cell", [37.0, 250.0, 5000.0])
def test_within_distance_any_cell_size(spark, ddir, cell):
    ps = _current_parcels(spark, ddir)
    want = set()
    for i, j in _near([s for _, _, s in ps], pad=5.0):
        (a, ba, sa), (b, bb, sb) = ps[i], ps[j]
        if a < b and (ba or "").strip() != (bb or "").strip() and g.distance(sa, sb) <= 5.0:
            want.add((a, b))
    got = {(r.a_id, r.b_id) for r in spatial.parcels_within_distance(spark, ddir, cell=cell).collect()}
    assert got == want


def test_parcel_overlaps_brute_force(spark, ddir):
    ps = [(i, sh) for i, _, sh in _current_parcels(spark, ddir) if g.is_areal(sh)]
    want = {(ps[i][0], ps[j][0]) for i, j in _near([s for _, s in ps])
            if ps[i][0] != ps[j][0] and g.meets_shrunk(ps[i][1], ps[j][1], 0.01)}
    got = {tuple(r) for r in spatial.parcel_overlaps(spark, ddir).collect()}
    assert got == want


def test_area_group_totals_brute_force(spark, ddir):
    groups = [(r.id, g.decode(r.geom_wkb)) for r in _rows(spark, ddir, "map_feature").itertuples() if r.kind == "group"]
    centres = {i: g.measures(sh) for i, _, sh in _current_parcels(spark, ddir) if g.is_areal(sh)}
    held = {i: {p for p, (area, x, y) in centres.items() if area and sh is not None
                and g.points_in_areal(np.array([[x, y]]), sh)[0]} for i, sh in groups}
    titles = [set(r.parcel_ids) for r in _rows(spark, ddir, "ba_unit").itertuples()
              if r.status_code == "current" and r.parcel_ids is not None]
    got = {r.id: r for r in spatial.area_group_totals(spark, ddir).collect()}
    assert got.keys() == held.keys()
    for i, parcels in held.items():
        assert (got[i].parcels, got[i].titles) == (len(parcels), sum(not parcels.isdisjoint(t) for t in titles))


def test_window_parcels_brute_force(spark, ddir):
    windows = maps.map_windows(__import__("cadastra").open_registry(spark, ddir)).toPandas()
    ps = _current_parcels(spark, ddir)
    want = set()
    for w in windows.itertuples():
        box = g.rectangle(w.w_xmin, w.w_ymin, w.w_xmax, w.w_ymax)
        for pid, _, sh in ps:
            if g.is_areal(sh) and g.area(sh) > 0.25 and g.intersects(sh, box):
                want.add((w.window_id, pid))
    got = {(r.window_id, r.parcel_id) for r in maps.window_parcels(spark, ddir).collect()}
    assert got == want


def test_probe_parcels_brute_force(spark, ddir):
    probes = maps.probe_squares(__import__("cadastra").open_registry(spark, ddir)).toPandas()
    ps = _current_parcels(spark, ddir)
    want = {(p.probe_id, pid) for p in probes.itertuples() for pid, _, sh in ps
            if g.intersects(sh, g.rectangle(p.w_xmin, p.w_ymin, p.w_xmax, p.w_ymax))}
    got = {(r.probe_id, r.parcel_id) for r in maps.probe_parcels(spark, ddir).collect()}
    assert got == want


def test_measures_match_formulas(spark, ddir):
    got = {r.id: r for r in spatial.measure_parcels(spark, ddir).collect()}
    p = _rows(spark, ddir, "parcel")
    for r in p.itertuples():
        sh = g.decode(r.geom_wkb)
        if sh is None:
            assert r.id not in got
            continue
        m = got[r.id]
        if g.is_areal(sh):
            assert math.isclose(m.area, g.area(sh), rel_tol=1e-9, abs_tol=1e-6)
        assert m.n_vertices == g.n_vertices(sh)


def test_grid_join_equals_all_pairs(spark):
    boxes = [(i, float(x), float(y), float(x + w), float(y + h))
             for i, (x, y, w, h) in enumerate([(0, 0, 10, 10), (5, 5, 1, 1), (9.99, 0, 5, 5), (100, 100, 0, 0),
                                               (-20, -20, 500, 1), (250, 250, 0.5, 0.5), (249.9, 249.9, 0.1, 0.1)])]
    left = spark.createDataFrame([(i, a, b, c, d) for i, a, b, c, d in boxes],
                                 "lid int, l_x0 double, l_y0 double, l_x1 double, l_y1 double")
    right = spark.createDataFrame([(i, a, b, c, d) for i, a, b, c, d in boxes],
                                  "rid int, r_x0 double, r_y0 double, r_x1 double, r_y1 double")
    want = {(a[0], b[0]) for a in boxes for b in boxes
            if a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]}
    for cell in (1.0, 7.5, 250.0, 10_000.0):
        got = spatial_join.grid_join(left, right, ("l_x0", "l_y0", "l_x1", "l_y1"),
                                     ("r_x0", "r_y0", "r_x1", "r_y1"), cell).select("lid", "rid").collect()
        pairs = [tuple(r) for r in got]
        assert len(pairs) == len(set(pairs)), "a pair was emitted twice"
        assert set(pairs) == want


def test_block_pieces_brute_force(spark, ddir):
    ps = [(i, (b or "").strip(), sh) for i, b, sh in _current_parcels(spark, ddir) if g.is_areal(sh)]
    got = {r.block: r for r in spatial.block_dissolve_metrics(spark, ddir).collect()}
    by_block: dict[str, list] = {}
    for i, b, sh in ps:
        for k, rings in enumerate(sh.parts):
            by_block.setdefault(b, []).append((f"{i}#{k}", rings))
    for b, parts in by_block.items():
        parent = {n: n for n, _ in parts}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for x, y in _near([g.Shape("Polygon", [r]) for _, r in parts]):
            if x < y and g.parts_connected(parts[x][1], parts[y][1]):
                parent[find(parts[y][0])] = find(parts[x][0])
        assert got[b].n_pieces == len({find(n) for n in parent}), b
        distinct = {g.encode_wkb(g.Shape("Polygon", [rings])): rings for _, rings in parts}
        polygons = [g.Shape("Polygon", [rings]) for rings in distinct.values()]
        plain = [math.isclose(g.area(s), g.union_area([s]), rel_tol=1e-9) for s in polygons]
        whole = g.union_area([s for s, p in zip(polygons, plain) if p])
        whole += sum(g.area(s) for s, p in zip(polygons, plain) if not p)
        assert math.isclose(got[b].union_area, whole, rel_tol=1e-6, abs_tol=1e-3), b


def _wkb(*corners) -> bytes:
    return bytes(g.encode_wkb(g.Shape("Polygon", [[np.array([*corners, corners[0]], float)]])))


def test_dissolve_of_crossed_and_repeated_shapes(spark):
    """A crossed shape adds its shoelace area once, however many cells it meets;
    shapes that share only a corner are apart; an empty block name is a block."""
    crossed = _wkb((0, 0), (10, 10), (10, 0), (0, 6))  # two triangles of opposite turn
    square, corner = _wkb((20, 0), (24, 0), (24, 4), (20, 4)), _wkb((24, 4), (28, 4), (28, 8), (24, 8))
    half = _wkb((22, 0), (26, 0), (26, 4), (22, 4))
    rows = [("a", "1", crossed), ("a", "2", crossed), ("b", "3", square), ("b", "4", corner), ("b", "5", square),
            (None, "6", square), (None, "7", half), ("c", "8", b"no shape"), ("d", "9", None)]
    shapes = spark.createDataFrame(rows, "block string, id string, geom_wkb binary")
    shoelace = g.area(g.decode(crossed))
    assert 0 < shoelace < g.union_area([g.decode(crossed)])
    for cell in (3.0, 250.0):
        got = {r.block: r for r in spatial.dissolve_metrics(spark, shapes, cell).collect()}
        assert {b: (r.n_pieces, r.n_parcels) for b, r in got.items()} == {"a": (1, 2), "b": (2, 3), None: (1, 2)}
        for block, union, total in (("a", shoelace, 2 * shoelace), ("b", 32, 48), (None, 24, 32)):
            assert math.isclose(got[block].union_area, union) and math.isclose(got[block].sum_area, total)


def test_long_rings_are_checked_in_bounded_memory():
    """A matrix of all pairs of 100,000 edges would need over 10 GB for each term."""
    angle = np.linspace(0, 2 * np.pi, 100_001)
    radius = 1000 + 50 * np.sin(40 * angle)
    ring = np.column_stack([radius * np.cos(angle), radius * np.sin(angle)])
    ring[-1] = ring[0]
    assert g.ring_problems(ring) == set()
    assert math.isclose(g.union_area([g.Shape("Polygon", [[ring]])]), abs(g.ring_signed_area(ring)), rel_tol=1e-9)
    ring[[30_000, 30_010]] = ring[[30_010, 30_000]]
    assert g.ring_problems(ring) == {"self_intersection"}


def test_close_pairs_are_those_whose_boxes_meet():
    e = np.random.default_rng(1).integers(0, 30, (200, 4)).astype(float)
    low, high = np.minimum(e[:, :2], e[:, 2:]), np.maximum(e[:, :2], e[:, 2:])
    want = {(i, j) for i in range(200) for j in range(i) if (low[i] <= high[j]).all() and (low[j] <= high[i]).all()}
    for block in (1, 50, 1 << 19):
        got = [(max(p), min(p)) for i, j in g.close_pairs(e, block) for p in zip(i.tolist(), j.tolist())]
        assert len(got) == len(set(got)) and set(got) == want


def test_reprojection_origin(spark):
    lon, lat = spatial.inverse_transverse_mercator(
        __import__("pyspark.sql.functions", fromlist=["lit"]).lit(1600000.0),
        __import__("pyspark.sql.functions", fromlist=["lit"]).lit(10000000.0), **spatial.NZTM)
    row = spark.range(1).select(lon.alias("lon"), lat.alias("lat")).first()
    assert abs(row.lon - 173.0) < 1e-9 and abs(row.lat) < 1e-9


def test_wkt_round_trip():
    ring = pd.Series([[0.0, 0.0], [1.5, 0.0], [1.5, 2.25], [0.0, 0.0]]).tolist()
    sh = g.Shape("Polygon", [[np.array(ring)]])
    back = g.decode(g.encode_wkb(sh))
    assert g.to_wkt(back) == "POLYGON((0.0 0.0,1.5 0.0,1.5 2.25,0.0 0.0))"


def test_staged_overlap_rules_brute_force(spark, ddir):
    from cadastra.plans import rules
    st = _rows(spark, ddir, "parcel_staging")
    st = st[st.type_code == "cadastre_object"].drop_duplicates("staging_id")
    staged = [(r.transaction_id, r.staging_id, g.decode(r.geom_wkb)) for r in st.itertuples()]
    areal = [(t, i, s) for t, i, s in staged if s is not None and g.is_areal(s)]
    reg = [s for _, _, s in _current_parcels(spark, ddir) if g.is_areal(s)]
    idx = _near([s for _, _, s in areal] + reg)
    n = len(areal)
    clash_register, clash_staged = set(), set()
    for i, j in idx:
        if i < n <= j and g.meets_shrunk(areal[i][2], reg[j - n], 0.01):
            clash_register.add(areal[i][0])
        if i < n and j < n and areal[i][0] == areal[j][0] and areal[i][1] != areal[j][1] \
                and g.meets_shrunk(areal[i][2], areal[j][2], 0.01):
            clash_staged.add(areal[i][0])
    txns = {t for t, _, _ in staged}
    got1 = {r.target_id: r.vl for r in rules.rule_staged_shapes_clear_of_register(spark, ddir).collect()}
    got2 = {r.target_id: r.vl for r in rules.rule_staged_shapes_do_not_overlap(spark, ddir).collect()}
    assert got1 == {t: t not in clash_register for t in txns}
    assert got2 == {t: t not in clash_staged for t in txns}


def test_new_parcels_overlap_rule_brute_force(spark, ddir):
    from cadastra.plans import rules
    got = {r.target_id: r.vl for r in rules.rule_transaction_new_parcels_do_not_overlap(spark, ddir).collect()}
    p = _rows(spark, ddir, "parcel")
    for tid, vl in got.items():
        shapes = [g.decode(b) for b in p[p.transaction_id == tid].geom_wkb]
        shapes = [s for s in shapes if s is not None and g.is_areal(s)]
        if not shapes:
            assert vl is True
            continue
        polys = [g.Shape("Polygon", [r]) for s in shapes for r in s.parts]
        union = g.union_area(polys)
        total = sum(g.area(x) for x in shapes)
        assert vl == (round(union, 4) == round(total, 4)), tid


def test_connected_components_of_a_long_chain(spark):
    """Labels travel the whole chain however many rounds it takes; lone nodes keep their own."""
    order = [(i * 37) % 101 for i in range(101)]
    name = "n{:03d}".format
    edges = spark.createDataFrame([(name(a), name(b)) for a, b in zip(order, order[1:])] * 2, "u string, v string")
    nodes = spark.createDataFrame([(name(i),) for i in range(103)], "node string")
    got = {r["node"]: r["label"] for r in spatial.connected_components(spark, nodes, edges).collect()}
    assert got == {name(i): name(0) if i < 101 else name(i) for i in range(103)}


def test_neighbours_along_a_slanted_boundary_are_told_apart():
    turn = np.array([[0.8, 0.6], [-0.6, 0.8]])

    def plot(x, y):
        ring = np.array([[x, y], [x + 40, y], [x + 40, y + 20], [x, y + 20], [x, y]], float) @ turn + 1_700_000
        return g.Shape("Polygon", [[ring]])
    assert g.lies_beyond(plot(0, 0), plot(40, 5), 0.01) and not g.meets_shrunk(plot(0, 0), plot(40, 5), 0.01)
    assert not g.lies_beyond(plot(0, 0), plot(39.9, 5), 0.01) and g.meets_shrunk(plot(0, 0), plot(39.9, 5), 0.01)
