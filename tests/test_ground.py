"""Shapes without their rim, and rules on ground before and after a change.

All expected values are worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest

from cadastra.functions import geometry as g
from cadastra.plans import ground_rules
from cadastra.sources.registry import Registry


def polygon(*rings) -> g.Shape:
    return g.Shape("Polygon", [[np.array([*ring, ring[0]], float) for ring in rings]])


def box(x0, y0, x1, y1) -> g.Shape:
    return polygon([(x0, y0), (x1, y0), (x1, y1), (x0, y1)])


L_SHAPE = polygon([(0, 0), (10, 0), (10, 4), (4, 4), (4, 10), (0, 10)])
RING = polygon([(0, 0), (10, 0), (10, 10), (0, 10)], [(4, 4), (6, 4), (6, 6), (4, 6)])


@pytest.mark.parametrize("a, b, tol, meets", [
    (box(-5, -5, 5, 5), box(0, 0, 0.8, 0.8), 0.5, False),  # nothing is left of so small a square
    (box(-5, -5, 5, 5), box(0, 0, 1.2, 1.2), 0.5, True),  # what is left lies within the other
    (box(10, 0, 20, 10), box(0, 0, 10, 10), 0.01, False),  # a shared edge
    (box(9.995, 0, 20, 10), box(0, 0, 10, 10), 0.01, False),  # an overlap thinner than the rim
    (box(9, 0, 20, 10), box(0, 0, 10, 10), 0.01, True),
    (box(4.2, 4.2, 9, 9), L_SHAPE, 0.5, False),  # in the notch
    (box(3.8, 3.8, 9, 9), L_SHAPE, 0.5, False),  # 0.28 m from the inner corner at most
    (box(3.6, 3.6, 9, 9), L_SHAPE, 0.5, True),  # 0.57 m from the inner corner
    (box(4.1, 4.1, 5.9, 5.9), RING, 0.1, False),  # in the hole
    (box(3.5, 3.5, 6.5, 6.5), RING, 0.4, True),
    (box(3.5, 4.5, 5, 5.5), RING, 0.6, False),  # between the hole and its rim
    (polygon([(5, 5), (5, 5), (5, 5)]), box(0, 0, 10, 10), 1, True)])
def test_meets_shrunk(a, b, tol, meets):
    assert g.meets_shrunk(a, b, tol) is meets


@pytest.mark.parametrize("a, b, tol, within", [
    (box(0, 0, 10, 10), box(0, 0, 10, 20), 0.5, True),
    (box(-0.4, 0, 10, 10), box(0, 0, 10, 20), 0.5, True),  # out by less than the rim
    (box(-0.6, 0, 10, 10), box(0, 0, 10, 20), 0.5, False),
    (box(1, 1, 9, 9), L_SHAPE, 0.5, False),
    (box(30, 0, 40, 10), box(0, 0, 10, 10), 0.5, False),
    (box(1, 1, 9, 9), RING, 0.5, False)])
def test_shrunk_within(a, b, tol, within):
    assert g.shrunk_within(a, b, tol) is within


def wkb(shape: g.Shape | None) -> bytes | None:
    return shape and bytearray(g.encode_wkb(shape))


@pytest.fixture(scope="module")
def registry(spark):
    """Changes c1 to c5 and redefinitions r1 to r4 of hand-drawn parcels."""
    bow_tie = polygon([(0, 0), (10, 10), (10, 0), (0, 10)])
    parcels = [("left", None, box(0, 0, 10, 10)), ("right", None, box(10, 0, 20, 10)),
               ("corner", None, box(20, 10, 30, 20)), ("crossed", None, bow_tie), ("bare", None, None),
               ("n1", "c1", box(0, 0, 20, 5)), ("n2", "c1", box(0, 5, 20, 10)), ("n3", "c2", box(0, 0, 19, 10)),
               ("n4", "c3", box(0, 0, 5, 5))]
    targets = {"c1": [("left", None), ("right", None)], "c2": [("left", None), ("right", None), ("right", None)],
               "c3": [("crossed", None)], "c4": [("right", None), ("corner", None)], "c5": None,
               "r1": [("left", box(0, 0, 12, 10)), ("right", box(12, 0, 20, 10))],
               "r2": [("left", box(0, 0, 12, 10)), ("right", box(10, 0, 20, 10))],
               "r3": [("left", bow_tie)], "r4": [("left", None), ("gone", None)]}
    frames = {
        "parcel": spark.createDataFrame([(i, t, wkb(s)) for i, t, s in parcels],
                                        "id string, transaction_id string, geom_wkb binary"),
        "registry_txn": spark.createDataFrame(
            [(t, f"s-{t[0]}", found and [(i, wkb(s)) for i, s in found]) for t, found in targets.items()],
            "id string, from_service_id string, "
            "target_parcels array<struct<cadastre_object_id: string, geom_wkb: binary>>"),
        "service_log": spark.createDataFrame(
            [("s-c", "cadastreChange", 1, None), ("s-r", "redefineCadastre", 1, None)],
            "id string, request_type_code string, rowversion int, change_time_valid_until timestamp_ntz")}
    return Registry(spark, "", frames)


@pytest.mark.parametrize("rule, verdicts", [
    (ground_rules.rule_transaction_new_parcels_cover_targets,
     {"c1": True, "c2": False, "c3": None, "c4": None, "c5": None}),
    (ground_rules.rule_transaction_targets_form_one_polygon,
     {"c1": True, "c2": True, "c3": None, "c4": False, "c5": None}),
    (ground_rules.rule_transaction_redefinition_keeps_ground, {"r1": True, "r2": True, "r3": None, "r4": None}),
    (ground_rules.rule_transaction_proposed_shapes_do_not_overlap, {"r1": True, "r2": False, "r3": None, "r4": True})])
def test_ground_rules(spark, registry, rule, verdicts):
    assert {r.target_id: r.vl for r in rule(spark, registry).collect()} == verdicts
