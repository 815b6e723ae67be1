"""Declared schemas of the registry extract and the rules its rows must keep.

Reading with a declared schema (instead of inferring one) keeps every run's
types identical and turns a malformed file into an error rather than a
silently different table.  Times are ``timestamp_ntz`` (the registry stores
local times without a zone).
"""

from __future__ import annotations

from pyspark.sql import types as T

AUDIT = "rowidentifier string, rowversion int, change_action string, change_user string, change_time timestamp_ntz"
LOG_TAIL = "change_time_valid_until timestamp_ntz"

DDL = {
    "application_log": (
        "id string, nr string, agent_id string, contact_person_id string, lodging_datetime timestamp_ntz, "
        "expected_completion_date date, assignee_id string, assigned_datetime timestamp_ntz, location_wkb binary, "
        "services_fee decimal(20,2), tax decimal(20,2), total_fee decimal(20,2), total_amount_paid decimal(20,2), "
        "fee_paid boolean, action_code string, action_notes string, status_code string, source_ids array<string>, "
        "properties array<struct<id:string,name_firstpart:string,name_lastpart:string,area:decimal(20,2),"
        "total_value:decimal(20,2),verified_exists:boolean,verified_location:boolean,ba_unit_id:string,"
        f"land_use_code:string>>, {AUDIT}, {LOG_TAIL}, received_at timestamp_ntz"),
    "service_log": (
        "id string, application_id string, request_type_code string, service_order int, "
        "lodging_datetime timestamp_ntz, expected_completion_date date, status_code string, action_code string, "
        "action_notes string, base_fee decimal(20,2), area_fee decimal(20,2), value_fee decimal(20,2), "
        f"{AUDIT}, {LOG_TAIL}, received_at timestamp_ntz"),
    "registry_txn": (
        "id string, from_service_id string, status_code string, approval_datetime timestamp_ntz, "
        "bulk_generate_first_part boolean, is_bulk_operation boolean, source_ids array<string>, "
        "target_ba_unit_ids array<string>, target_parcels array<struct<cadastre_object_id:string,geom_wkb:binary>>, "
        f"survey_points array<struct<id:string,boundary:boolean,linked:boolean,x:double,y:double>>, {AUDIT}"),
    "ba_unit": (
        "id string, type_code string, name string, name_firstpart string, name_lastpart string, "
        "creation_date timestamp_ntz, expiration_date timestamp_ntz, status_code string, transaction_id string, "
        "parcel_ids array<string>, parents array<struct<from_ba_unit_id:string,relation_code:string>>, "
        f"areas array<struct<type_code:string,size:decimal(19,2)>>, {AUDIT}"),
    "rrr": (
        "id string, ba_unit_id string, nr string, type_code string, status_code string, is_primary boolean, "
        "transaction_id string, registration_date timestamp_ntz, expiration_date timestamp_ntz, share double, "
        "amount decimal(29,2), due_date date, mortgage_interest_rate decimal(5,2), mortgage_ranking int, "
        "mortgage_type_code string, holders array<string>, "
        "shares array<struct<id:string,nominator:smallint,denominator:smallint,party_ids:array<string>>>, "
        f"source_ids array<string>, {AUDIT}"),
    "party": (
        "id string, ext_id string, type_code string, name string, last_name string, fathers_name string, "
        "alias string, gender_code string, address string, id_type_code string, id_number string, email string, "
        f"mobile string, phone string, preferred_communication_code string, role_codes array<string>, {AUDIT}"),
    "parcel": (
        "id string, type_code string, name_firstpart string, name_lastpart string, status_code string, "
        "land_use_code string, geom_wkb binary, srid int, areas array<struct<type_code:string,size:decimal(29,2)>>, "
        "transaction_id string, approval_datetime timestamp_ntz, historic_datetime timestamp_ntz, "
        f"source_reference string, {AUDIT}"),
    "source_doc": (
        "id string, maintype string, la_nr string, reference_nr string, archive_id string, acceptance date, "
        "recordation date, submission date, expiration_date date, ext_archive_id string, "
        "availability_status_code string, type_code string, status_code string, transaction_id string, "
        "owner_name string, description string, signing_date date, poa_person_name string, "
        f"poa_attorney_name string, {AUDIT}"),
    "parcel_staging": (
        "staging_id bigint, transaction_id string, type_code string, cadastre_object_type_code string, "
        "name_firstpart string, name_lastpart string, geom_wkb binary, official_area decimal(29,2), label string, "
        f"level_name string, {AUDIT}"),
    "map_feature": (
        "id string, kind string, layer string, hierarchy_level int, label string, name string, geom_wkb binary, "
        f"found_in_group_id string, {AUDIT}"),
    "code_list": (
        "list_name string, code string, display_value string, status string, parent_code string, "
        "nr_days_to_complete int, type_action_code string, rrr_type_code string, "
        "required_source_types array<string>, flag boolean, party_required boolean"),
    "appuser_log": (
        "id string, username string, first_name string, last_name string, passwd string, active boolean, "
        "description string, group_names array<string>, role_codes array<string>, password_life_days int, "
        f"{AUDIT}, {LOG_TAIL}"),
}

# Columns every row of the extract must fill.
FILLED = {
    "application_log": ("action_code", "change_action", "change_time", "contact_person_id",
                        "expected_completion_date", "fee_paid", "id", "lodging_datetime", "nr", "properties",
                        "received_at", "rowidentifier", "rowversion", "services_fee", "source_ids",
                        "status_code", "tax", "total_amount_paid", "total_fee"),
    "service_log": ("action_code", "area_fee", "base_fee", "change_action", "change_time",
                    "expected_completion_date", "id", "lodging_datetime", "received_at", "request_type_code",
                    "rowidentifier", "rowversion", "service_order", "status_code", "value_fee"),
    "registry_txn": ("bulk_generate_first_part", "change_action", "change_time", "id", "is_bulk_operation",
                     "rowidentifier", "rowversion", "source_ids", "status_code", "survey_points",
                     "target_ba_unit_ids", "target_parcels"),
    "ba_unit": ("areas", "change_action", "change_time", "id", "name_firstpart", "name_lastpart", "parcel_ids",
                "parents", "rowidentifier", "rowversion", "status_code", "type_code"),
    "rrr": ("ba_unit_id", "change_action", "change_time", "holders", "id", "is_primary", "nr", "rowidentifier",
            "rowversion", "shares", "source_ids", "status_code", "transaction_id", "type_code"),
    "party": ("change_action", "change_time", "id", "name", "role_codes", "rowidentifier", "rowversion",
              "type_code"),
    "parcel": ("areas", "change_action", "change_time", "id", "name_firstpart", "name_lastpart", "rowidentifier",
               "rowversion", "srid", "status_code", "transaction_id", "type_code"),
    "source_doc": ("availability_status_code", "change_action", "change_time", "id", "la_nr", "rowidentifier",
                   "rowversion", "type_code"),
    "parcel_staging": ("change_action", "change_time", "geom_wkb", "label", "rowidentifier", "rowversion",
                       "staging_id", "transaction_id", "type_code"),
    "map_feature": ("change_action", "change_time", "geom_wkb", "id", "kind", "label", "layer", "rowidentifier",
                    "rowversion"),
    "code_list": ("code", "display_value", "list_name", "required_source_types", "status"),
    "appuser_log": ("active", "change_action", "change_time", "first_name", "group_names", "id", "last_name",
                    "passwd", "role_codes", "rowidentifier", "rowversion", "username"),
}

# Code columns checked against a code list: (table, column, list, column of the
# list that holds the valid codes, whether null is allowed).  Application and
# service statuses are the statuses their actions set.
CODE_CHECKS = (
    ("application_log", "status_code", "application_action_type", "parent_code", False),
    ("service_log", "status_code", "service_action_type", "parent_code", False),
    ("service_log", "request_type_code", "request_type", "code", False),
    ("rrr", "type_code", "rrr_type", "code", False),
    ("source_doc", "type_code", "source_type", "code", False),
    ("parcel", "land_use_code", "land_use_type", "code", True),
)

# Shape columns that must hold parseable WKB when present.
WKB_COLUMNS = {
    "application_log": ("location_wkb",),
    "parcel": ("geom_wkb",),
    "parcel_staging": ("geom_wkb",),
    "map_feature": ("geom_wkb",),
}

TABLES = tuple(DDL)


def schema_of(table: str) -> T.StructType:
    return T._parse_datatype_string(DDL[table])
