"""Reports on systematic registration, worked out by hand on a small made-up register."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cadastra.plans import registration
from tests.made_rows import register

LODGED = dt.datetime(2022, 5, 1)


@pytest.fixture(scope="module")
def reg(spark):
    """Blocks DP 1 and DP 2.  Application a1 has a title without a parcel, a2 has one parcel and is approved, a3 has none."""
    def app(i, status, documents=()):
        return {"id": i, "status_code": status, "lodging_datetime": LODGED, "change_time": LODGED, "source_ids": list(documents), "properties": []}

    def service(i, application, kind, status):
        return {"id": i, "application_id": application, "request_type_code": kind, "status_code": status,
                "lodging_datetime": LODGED, "change_time": LODGED}

    def parcel(i, plan, use, size):
        return {"id": i, "name_lastpart": plan, "land_use_code": use, "status_code": "current",
                "areas": [{"type_code": "officialArea", "size": Decimal(size)}]}
    objection = {**app("o1", "lodged"), "properties": [{"id": "x", "ba_unit_id": "b1"}]}
    return register(
        spark,
        application_log=[app("a1", "lodged"), app("a2", "approved", ["d1", "d2"]), app("a3", "completed"), objection],
        service_log=[service("s1", "a1", "systematicRegn", "lodged"), service("s2", "a2", "systematicRegn", "completed"),
                     service("s3", "a3", "systematicRegn", "completed"), service("s4", "o1", "lodgeObjection", "completed")],
        registry_txn=[{"id": f"t{i}", "from_service_id": f"s{i}"} for i in (1, 2)],
        ba_unit=[{"id": "b1", "transaction_id": "t1", "parcel_ids": ["p1", "p2"]}, {"id": "b0", "transaction_id": "t1", "parcel_ids": []},
                 {"id": "b2", "transaction_id": "t2", "parcel_ids": ["p3"]}],
        parcel=[parcel("p1", "DP 1", None, 10), parcel("p2", " DP 2", "commercial", 20), parcel("p3", "DP 1", "agricultural", 40),
                parcel("p4", "DP 1", None, 80)],
        source_doc=[{"id": "d1", "type_code": "systematicRegn"}, {"id": "d2", "type_code": "title"},
                    {"id": "n1", "type_code": "publicNotification", "reference_nr": "DP 1", "recordation": dt.date(2022, 6, 1),
                     "expiration_date": dt.date(2022, 7, 1)}],
        rrr=[{"id": "r1", "ba_unit_id": "b1", "type_code": "ownership", "holders": ["w", "m"]},
             {"id": "r2", "ba_unit_id": "b2", "type_code": "stateOwnership", "holders": ["s"]}],
        party=[{"id": "w", "gender_code": "female"}, {"id": "m", "gender_code": "male"}, {"id": "s"}])


def test_status_by_hand(spark, reg):
    found = {r.block: r.asDict() for r in registration.registration_status(spark, reg).collect()}
    assert found == {
        "DP 1": {"block": "DP 1", "applications": 2, "applications_with_parcel": 1, "parcels_without_title": 1, "objections": 1,
                 "applications_without_documents": 1, "notice_expired": 2, "expired_without_title_document": 1,
                 "expired_with_title_document": 1, "private_land": 1, "state_land": 1, "parcels": 3, "applications_without_parcel": 1},
        "DP 2": {"block": "DP 2", "applications": 1, "applications_with_parcel": 0, "parcels_without_title": 0, "objections": 1,
                 "applications_without_documents": 1, "notice_expired": 0, "expired_without_title_document": 0,
                 "expired_with_title_document": 0, "private_land": 1, "state_land": 0, "parcels": 1, "applications_without_parcel": 1}}
    assert [r.block for r in registration.registration_status(spark, reg, block="nowhere").collect()] == ["none"]


def test_management_by_hand(spark, reg):
    rows = registration.registration_management(spark, reg).collect()
    overall = {r.counter: int(r.value) for r in rows if r.block is None and r.counter < 20}
    assert overall == {1: 3, 2: 2, 3: 2, 4: 1, 5: 1, 6: 1, 7: 1, 8: 0, 9: 2, 10: 1, 11: 40,
                       12: 1, 13: 10, 14: 1, 15: 20, 16: 0, 17: 0, 18: 1, 19: 40}
    first = {r.counter: int(r.value) for r in rows if r.block == "DP 1" and r.counter < 33}
    assert first == {21: 0, 22: 2, 23: 1, 24: 40, 25: 1, 26: 10, 27: 0, 28: 0, 29: 0, 30: 0, 31: 1, 32: 40}
    genders = sorted((r.counter, r.block, r.descr.split()[-1], int(r.value)) for r in rows if r.counter == 33)
    assert genders == [(33, b, g, 1) for b in ("DP 1", "DP 2") for g in ("female", "male")]
    assert sorted((r.descr.split()[-1], int(r.value)) for r in rows if r.counter == 20) == [("female", 1), ("male", 1)]


@pytest.mark.parametrize("report", [registration.registration_status, registration.registration_management])
def test_register_tables_are_not_sent_through_the_driver(spark, reg, report, capsys):
    report(spark, reg).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
