"""Map windows, display maps and probes against every object tested with every request."""

from __future__ import annotations

import pytest

from cadastra import open_registry
from cadastra.functions import geometry as g
from cadastra.plans import maps


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def register(request, spark, root):
    """The registry, its decoded objects by kind as (id, label, shape, block), and the windows as requests."""
    reg = open_registry(spark, f"{root}/{request.param}")
    parcels = reg.parcel.select("id", "status_code", "name_firstpart", "name_lastpart", "geom_wkb").collect()
    titles = reg.ba_unit.select("status_code", "parcel_ids").collect()
    changes = reg.registry_txn.select("status_code", "target_parcels").collect()
    features = reg.map_feature.select("id", "kind", "layer", "label", "geom_wkb").collect()
    names = {p.id: None if None in (p.name_firstpart, p.name_lastpart) else f"{p.name_firstpart}/{p.name_lastpart}"
             for p in parcels}
    listed = {i for t in titles if t.status_code == "current" for i in t.parcel_ids or ()}
    targets = [t for c in changes if c.status_code is not None and c.status_code not in ("approved", "completed")
               for t in c.target_parcels or ()]
    targeted = {t.cadastre_object_id for t in targets}

    def with_status(*status, among=lambda p: True):
        return [(p.id, names[p.id], g.decode(p.geom_wkb), (p.name_lastpart or "").strip()) for p in parcels
                if (not status or p.status_code in status) and among(p)]

    def on_layer(test):
        return [(f.id, f.label, g.decode(f.geom_wkb), None) for f in features if test(f)]

    objects = {
        "current": with_status("current"),
        "historic": with_status("historic", among=lambda p: p.id in listed),
        "pending or targeted": with_status(among=lambda p: p.status_code == "pending" or p.id in targeted),
        "pending or proposed": with_status("pending") + [
            (t.cadastre_object_id, names.get(t.cadastre_object_id), g.decode(t.geom_wkb), None) for t in targets
            if t.cadastre_object_id is not None and t.geom_wkb is not None],
        "groups": on_layer(lambda f: f.kind == "group"),
        "applications": [(a.id, a.nr, g.decode(a.location_wkb), None)
                         for a in reg.applications.select("id", "nr", "location_wkb").collect()],
        **{name: on_layer(lambda f, name=name: f.layer == name) for name in ("Roads", "Place Names", "Survey Control")},
    }
    return reg, objects, maps.map_windows(reg)


def met(objects, windows, visible=False, keep=lambda window, thing: True):
    return {(w.window_id, thing[0], thing[1]) for w in windows.collect() for thing in objects
            if thing[2] is not None and g.bbox(thing[2])
            and (not visible or g.is_areal(thing[2]) and g.area(thing[2]) > w.min_area)
            and g.intersects(thing[2], g.rectangle(w.w_xmin, w.w_ymin, w.w_xmax, w.w_ymax)) and keep(w, thing)}


@pytest.mark.parametrize("job, kind, visible", [
    (maps.window_pending_parcels, "pending or proposed", False), (maps.window_survey_controls, "Survey Control", False),
    (maps.window_roads, "Roads", True), (maps.window_place_names, "Place Names", False),
    (maps.window_applications, "applications", False), (maps.window_historic_parcels, "historic", True),
    (maps.window_hierarchy, "groups", True)])
def test_windows(spark, register, job, kind, visible):
    reg, objects, windows = register
    got = job(spark, reg, windows)
    rows = [(r[0], r[1], r["label"]) for r in got.select("window_id", got.columns[1], "label").collect()]
    assert set(rows) == met(objects[kind], windows, visible)


@pytest.mark.parametrize("job, kinds", [
    (maps.probe_pending_parcels, ["pending or targeted"]), (maps.probe_historic_parcels, ["historic"]),
    (maps.probe_features, ["Roads", "Place Names", "Survey Control"]), (maps.probe_applications, ["applications"])])
def test_probes(spark, register, job, kinds):
    """Windows serve as large probes, so that each kind of object is hit."""
    reg, objects, windows = register
    got = job(spark, reg, windows.select(windows["window_id"].alias("probe_id"), *maps.REQ_BOX))
    label = "nr" if "nr" in got.columns else "label"
    rows = [tuple(r) for r in got.select("probe_id", got.columns[1], label).collect()]
    assert set(rows) == {hit for kind in kinds for hit in met(objects[kind], windows)}


def test_parcel_nodes(spark, register):
    reg, objects, windows = register
    shapes = {i: shape for i, _, shape, _ in objects["current"]}
    want = {(w, *corner) for w, i, _ in met(objects["current"], windows) for corner in g.all_vertices(shapes[i]).tolist()}
    got = [(r.window_id, r.x, r.y) for r in maps.window_parcel_nodes(spark, reg, windows).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_block_displays(spark, register):
    """A window shows its own block's parcels, and those of other blocks that lie near one of them."""
    reg, objects, windows = register
    blocks: dict[str, list] = {}
    for _, _, shape, block in objects["current"]:
        if shape is not None and g.bbox(shape):
            blocks.setdefault(block, []).append(shape)
    own = met(objects["current"], windows, keep=lambda w, p: p[3] == w.block)
    near = met(objects["current"], windows, keep=lambda w, p: p[3] != w.block and any(
        g.distance(p[2], shape) <= maps.NEIGHBOUR_DISTANCE for shape in blocks.get(w.block, ())))
    assert {(r.window_id, r.parcel_id) for r in maps.display_block_parcels(spark, reg, windows).collect()} == {
        hit[:2] for hit in own}
    assert {(r.window_id, r.parcel_id, r.label) for r in maps.display_block_neighbours(spark, reg, windows).collect()
            } == near


def test_probes_decode_each_shape_once(spark, small_dir, capsys):
    maps.probe_features(spark, small_dir).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 3  # the probes' groups, the features, the shape test
