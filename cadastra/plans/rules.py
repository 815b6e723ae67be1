"""Validation rules evaluated for every entity of their kind in one plan.

Each rule returns ``(target_id, vl)``: true passes, false fails and null
means the rule does not apply.  Rules share per-entity fact tables built
once per registry (services and documents of each application, parcels of
each transaction), and ``validate_registry`` runs every rule in force for a
target kind and moment with its bindings.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra.functions.spatial import shape_problems
from cadastra.plans import catalog
from cadastra.session import scratch_dir
from cadastra.sources.registry import area_of, current_sql, open_registry

AS_OF = dt.date(2026, 6, 30)


# ---------------------------------------------------------------------------
# shared facts


def application_targets(reg) -> DataFrame:
    return reg.view("rule:app_targets", lambda: reg.applications.select(
        F.col("id").alias("target_id"), "source_ids", "status_code", "nr"))


def application_services(reg) -> DataFrame:
    return reg.view("rule:app_services", lambda: reg.services.select(
        F.col("application_id").alias("target_id"), F.col("id").alias("service_id"),
        "request_type_code", "status_code", "action_code", "service_order"))


def application_documents(reg) -> DataFrame:
    def build():
        links = application_targets(reg).select("target_id", F.explode(F.array_distinct("source_ids"))
                                                .alias("source_id"))
        docs = reg.source_doc.select(F.col("id").alias("source_id"), "ext_archive_id", "recordation", "type_code")
        return links.join(docs, "source_id")
    return reg.view("rule:app_documents", build)


def _verdict(targets: DataFrame, facts: DataFrame, vl) -> DataFrame:
    """Left-join per-target facts aggregated to ``vl`` onto all targets."""
    agg = facts.groupBy("target_id").agg(vl.alias("vl"))
    return targets.select("target_id").distinct().join(agg, "target_id", "left")


# ---------------------------------------------------------------------------
# applications


def rule_application_has_services(spark: SparkSession, base) -> DataFrame:
    """True when the application has a service that is not cancelled."""
    reg = open_registry(spark, base)
    agg = application_services(reg).groupBy("target_id").agg(
        F.bool_or(F.col("status_code") != "cancelled").alias("hit"))
    return (application_targets(reg).select("target_id").join(agg, "target_id", "left")
            .select("target_id", F.coalesce("hit", F.lit(False)).alias("vl")))


def rule_application_documents_scanned(spark: SparkSession, base) -> DataFrame:
    """True when every attached document has a scan reference; null without documents."""
    reg = open_registry(spark, base)
    return _verdict(application_targets(reg), application_documents(reg),
                    F.bool_and(F.col("ext_archive_id").isNotNull()))


def rule_application_required_documents(spark: SparkSession, base) -> DataFrame:
    """True when every document type required by its uncancelled services is attached."""
    reg = open_registry(spark, base)
    req_types = reg.codes("request_type").select(F.col("code").alias("request_type_code"),
                                                 "required_source_types")
    required = (application_services(reg).filter(F.col("status_code") != "cancelled")
                .join(F.broadcast(req_types), "request_type_code")
                .select("target_id", F.explode("required_source_types").alias("type_code")).distinct())
    attached = application_documents(reg).select("target_id", "type_code").distinct() \
        .withColumn("has", F.lit(True))
    per = required.join(attached, ["target_id", "type_code"], "left").groupBy("target_id") \
        .agg(F.bool_and(F.col("has").isNotNull()).alias("vl"))
    return application_targets(reg).select("target_id").join(per, "target_id", "left")


def rule_application_documents_not_future(spark: SparkSession, base, as_of: dt.date = AS_OF) -> DataFrame:
    """True when every attached document was recorded before ``as_of``."""
    reg = open_registry(spark, base)
    docs = application_documents(reg).filter(F.col("recordation").isNotNull())
    return _verdict(application_targets(reg), docs, F.bool_and(F.col("recordation") < F.lit(as_of)))


def rule_application_verifies_identification(spark: SparkSession, base) -> DataFrame:
    """True when an identity verification document is attached."""
    reg = open_registry(spark, base)
    agg = application_documents(reg).groupBy("target_id").agg(
        F.bool_or(F.col("type_code") == "idVerification").alias("hit"))
    return (application_targets(reg).select("target_id").join(agg, "target_id", "left")
            .select("target_id", F.coalesce("hit", F.lit(False)).alias("vl")))


def rule_application_services_finished(spark: SparkSession, base) -> DataFrame:
    """True when every service is completed or cancelled (or there is none)."""
    reg = open_registry(spark, base)
    agg = application_services(reg).groupBy("target_id").agg(
        F.bool_and(F.col("status_code").isin("completed", "cancelled")).alias("ok"))
    return (application_targets(reg).select("target_id").join(agg, "target_id", "left")
            .select("target_id", F.coalesce("ok", F.lit(True)).alias("vl")))


def rule_application_no_objection_on_systematic(spark: SparkSession, base) -> DataFrame:
    """False when the application has systematic registration and an open objection."""
    reg = open_registry(spark, base)
    agg = application_services(reg).groupBy("target_id").agg(
        F.bool_or(F.col("request_type_code") == "systematicRegn").alias("sys"),
        F.bool_or((F.col("request_type_code") == "lodgeObjection") & (F.col("status_code") != "cancelled"))
        .alias("obj"))
    return (application_targets(reg).select("target_id").join(agg, "target_id", "left")
            .select("target_id", (~F.coalesce(F.col("sys") & F.col("obj"), F.lit(False))).alias("vl")))


def rule_application_front_desk_services(spark: SparkSession, base) -> DataFrame:
    """False when an information service (enquiry, copy, print, search) is not
    cancelled; null otherwise (the rule never passes)."""
    reg = open_registry(spark, base)
    front = ("serviceEnquiry", "documentCopy", "cadastrePrint", "surveyPlanCopy", "titleSearch")
    agg = application_services(reg).groupBy("target_id").agg(
        F.bool_or(F.col("request_type_code").isin(*front) & (F.col("action_code") != "cancel")).alias("hit"))
    return (application_targets(reg).select("target_id").join(agg, "target_id", "left")
            .select("target_id", F.when(F.col("hit"), F.lit(False)).alias("vl")))


# ---------------------------------------------------------------------------
# transactions


def cadastre_change_transactions(reg) -> DataFrame:
    def build():
        svc = reg.services.filter(F.col("request_type_code") == "cadastreChange").select(
            F.col("id").alias("from_service_id"))
        return reg.registry_txn.join(svc, "from_service_id", "left_semi").withColumnRenamed("id", "target_id")
    return reg.view("rule:cadastre_change_txn", build)


def rule_transaction_survey_points(spark: SparkSession, base) -> DataFrame:
    """True when the cadastre change transaction holds at least three survey points."""
    reg = open_registry(spark, base)
    return cadastre_change_transactions(reg).select(
        "target_id", (F.coalesce(F.size("survey_points"), F.lit(0)) >= 3).alias("vl"))


def rule_transaction_creates_parcels(spark: SparkSession, base) -> DataFrame:
    """True when some parcel was created by the cadastre change transaction."""
    reg = open_registry(spark, base)
    made = reg.parcel.select(F.col("transaction_id").alias("target_id")).distinct().withColumn("hit", F.lit(True))
    return (cadastre_change_transactions(reg).select("target_id").join(made, "target_id", "left")
            .select("target_id", F.coalesce("hit", F.lit(False)).alias("vl")))


def rule_transaction_targets_not_pending_elsewhere(spark: SparkSession, base) -> DataFrame:
    """False when a target parcel is also targeted by a different unapproved transaction.

    Counted per parcel (distinct unapproved transactions) instead of pairing
    transactions, so a parcel targeted by many transactions stays one row."""
    reg = open_registry(spark, base)
    txn = reg.registry_txn.select(
        F.col("id").alias("target_id"),
        (~F.col("status_code").isin("approved", "completed")).alias("unapproved"),
        F.explode(F.array_distinct(F.transform("target_parcels", lambda t: t["cadastre_object_id"])))
        .alias("co_id")).filter(F.col("co_id").isNotNull())
    per_parcel = txn.filter("unapproved").groupBy("co_id").agg(F.countDistinct("target_id").alias("n"))
    flagged = (txn.join(per_parcel, "co_id", "left")
               .withColumn("others", F.coalesce("n", F.lit(0)) - F.when(F.col("unapproved"), 1).otherwise(0)))
    agg = flagged.groupBy("target_id").agg(F.bool_or(F.col("others") > 0).alias("clash"))
    targets = reg.registry_txn.filter(F.size("target_parcels") > 0).select(F.col("id").alias("target_id"))
    return targets.join(agg, "target_id", "left").select(
        "target_id", (~F.coalesce("clash", F.lit(False))).alias("vl"))


def rule_parcel_area_within_one_percent(spark: SparkSession, base) -> DataFrame:
    """True when no new parcel's calculated area is over 1% from its official area."""
    reg = open_registry(spark, base)
    p = reg.parcel.select(
        F.col("transaction_id").alias("target_id"),
        F.coalesce(area_of("areas", "officialArea"), F.lit(0)).cast("decimal(38,2)").alias("off"),
        F.coalesce(area_of("areas", "calculatedArea"), F.lit(0)).cast("decimal(38,2)").alias("calc"))
    p = p.join(reg.registry_txn.select(F.col("id").alias("target_id")), "target_id", "left_semi")
    div = F.when(F.col("off") == 0, F.lit(1).cast("decimal(38,2)")).otherwise(F.col("off"))
    ok = F.abs(F.col("calc") - F.col("off")) <= div * F.lit(0.01).cast("decimal(3,2)")
    return p.groupBy("target_id").agg(F.bool_and(ok).alias("vl"))


# ---------------------------------------------------------------------------
# titles


def current_titles(reg) -> DataFrame:
    return reg.view("rule:titles", lambda: reg.ba_unit.filter(F.col("status_code") == "current")
                    .withColumnRenamed("id", "target_id"))


def rule_title_area_matches_parcels(spark: SparkSession, base, tolerance: float = 0.001) -> DataFrame:
    """True when the title area and its parcels' official total differ by under ``tolerance``."""
    reg = open_registry(spark, base)
    missing = F.lit("0.001").cast("decimal(38,3)")
    t = current_titles(reg).select("target_id", area_of("areas", "officialArea").cast("decimal(38,3)").alias("ta"))
    sums = (reg.title_parcels().join(reg.parcel_official_area().withColumnRenamed("id", "parcel_id"), "parcel_id")
            .groupBy(F.col("ba_unit_id").alias("target_id")).agg(F.sum("official_area").alias("pa")))
    j = t.join(sums, "target_id", "left")
    ta = F.coalesce(F.col("ta"), missing)
    pa = F.coalesce(F.col("pa").cast("decimal(38,3)"), missing)
    tol = F.lit(str(tolerance)).cast("decimal(10,6)")
    # |ta - pa| / ta < tol, without dividing: a negative title area always passes
    vl = (F.when(ta == 0, F.lit(None).cast("boolean"))
          .when(ta > 0, F.abs(ta - pa).cast("decimal(38,9)") < (ta * tol).cast("decimal(38,9)"))
          .otherwise(F.lit(True)))
    return j.select("target_id", vl.alias("vl"))


def rule_title_has_parcel(spark: SparkSession, base) -> DataFrame:
    """True when the current title lists at least one existing parcel."""
    reg = open_registry(spark, base)
    hit = (reg.title_parcels().join(reg.parcel.select(F.col("id").alias("parcel_id")), "parcel_id", "left_semi")
           .select(F.col("ba_unit_id").alias("target_id")).distinct().withColumn("hit", F.lit(True)))
    return (current_titles(reg).select("target_id").join(hit, "target_id", "left")
            .select("target_id", F.coalesce("hit", F.lit(False)).alias("vl")))


# ---------------------------------------------------------------------------
# rights


def rule_right_has_parties(spark: SparkSession, base) -> DataFrame:
    """True when the right has a holder or its type needs none."""
    reg = open_registry(spark, base)
    types = reg.codes("rrr_type").select(F.col("code").alias("type_code"), "party_required")
    return (reg.rrr.select(F.col("id").alias("target_id"), "type_code", "holders")
            .join(F.broadcast(types), "type_code", "left")
            .select("target_id", ((F.coalesce(F.size("holders"), F.lit(0)) > 0)
                                  | ~F.coalesce(F.col("party_required"), F.lit(True))).alias("vl")))


@F.pandas_udf(T.BooleanType())
def _shares_total_one(nominators: pd.Series, denominators: pd.Series) -> pd.Series:
    out = []
    for ns, ds in zip(nominators, denominators):
        total = Fraction(0)
        seen = False
        for n, d in zip(ns if ns is not None else [], ds if ds is not None else []):
            if d is None or d == 0 or n is None:
                continue
            total += Fraction(int(n), int(d))
            seen = True
        if not seen:
            out.append(None)
            continue
        x = total * 10000
        # round half away from zero, exactly
        r = (x.numerator * 2 + x.denominator) // (2 * x.denominator) if x >= 0 else \
            -((-x.numerator * 2 + x.denominator) // (2 * x.denominator))
        out.append(r == 10000)
    return pd.Series(out, dtype=object)


def rule_right_shares_total_one(spark: SparkSession, base) -> DataFrame:
    """True when the shares add up to the whole (to four decimals), computed exactly."""
    reg = open_registry(spark, base)
    return reg.rrr.select(
        F.col("id").alias("target_id"),
        _shares_total_one(F.transform("shares", lambda s: s["nominator"].cast("int")),
                          F.transform("shares", lambda s: s["denominator"].cast("int"))).alias("vl"))


def rule_right_no_other_pending(spark: SparkSession, base) -> DataFrame:
    """False when another row of the same title and number is pending."""
    reg = open_registry(spark, base)
    r = reg.rrr.select(F.col("id").alias("target_id"), "ba_unit_id", "nr",
                       (F.col("status_code") == "pending").alias("pending"))
    # distinct pending ids per (title, number): counted, never paired, so a
    # number with many versions stays one group row
    counts = r.filter("pending").groupBy("ba_unit_id", "nr").agg(F.countDistinct("target_id").alias("n"))
    j = r.join(counts, ["ba_unit_id", "nr"], "left")
    others = F.when(F.col("n").isNull(), F.lit(0)).otherwise(
        F.col("n") - F.when(F.col("pending"), 1).otherwise(0))
    return j.select("target_id", (others == 0).alias("vl"))


# ---------------------------------------------------------------------------
# bulk loads and area groups


def staged_parcels(reg) -> DataFrame:
    return reg.view("rule:staged", lambda: reg.parcel_staging.filter(F.col("type_code") == "cadastre_object")
                    .withColumnRenamed("transaction_id", "target_id"))


def rule_staged_names_unique(spark: SparkSession, base) -> DataFrame:
    """False when a staged parcel name already exists in the register."""
    reg = open_registry(spark, base)
    names = reg.parcel.select("name_firstpart", "name_lastpart").distinct().withColumn("dup", F.lit(True))
    s = staged_parcels(reg).select("target_id", "name_firstpart", "name_lastpart")
    j = s.join(names, ["name_firstpart", "name_lastpart"], "left")
    return j.groupBy("target_id").agg((~F.bool_or(F.coalesce("dup", F.lit(False)))).alias("vl"))


def rule_staged_shapes_valid(spark: SparkSession, base) -> DataFrame:
    """True when every staged parcel shape is a valid polygon."""
    reg = open_registry(spark, base)
    s = staged_parcels(reg).select("target_id", shape_problems(F.col("geom_wkb")).alias("pr"),
                                   F.col("geom_wkb"))
    from cadastra.functions.spatial import shape_info
    s = s.withColumn("kind", shape_info(F.col("geom_wkb"))["kind"])
    ok = F.col("pr").isNotNull() & (F.size("pr") == 0) & (F.col("kind") == "Polygon")
    return s.groupBy("target_id").agg(F.bool_and(F.coalesce(ok, F.lit(False))).alias("vl"))


def rule_group_names_unique(spark: SparkSession, base) -> DataFrame:
    """False when another area group has the same name (two nulls clash)."""
    reg = open_registry(spark, base)
    g = reg.map_feature.filter(F.col("kind") == "group").select(F.col("id").alias("target_id"), "name")
    counts = g.groupBy("name").agg(F.count("*").alias("n"))
    return g.join(counts, g["name"].eqNullSafe(counts["name"])).select("target_id", (F.col("n") == 1).alias("vl"))


# ---------------------------------------------------------------------------
# more application, service, transaction and title rules


def _named_titles(reg) -> DataFrame:
    """(target_id, ba_unit_id, status_code) of titles an application names by
    first and last part of its properties."""
    def build():
        props = reg.application_properties().select(F.col("application_id").alias("target_id"),
                                                     "name_firstpart", "name_lastpart").distinct()
        titles = reg.ba_unit.select(F.col("id").alias("ba_unit_id"), "name_firstpart", "name_lastpart",
                                    "status_code")
        return props.join(titles, ["name_firstpart", "name_lastpart"]).drop("name_firstpart", "name_lastpart")
    return reg.view("rule:named_titles", build)


def _has_service(reg, request_type: str, name: str) -> DataFrame:
    return (application_services(reg).filter(F.col("request_type_code") == request_type)
            .select("target_id").distinct().withColumn(name, F.lit(True)))


def rule_application_title_documents_recent(spark: SparkSession, base, as_of: dt.date = AS_OF) -> DataFrame:
    """True when every attached title document was recorded less than a week
    before ``as_of``; null without title documents."""
    reg = open_registry(spark, base)
    docs = application_documents(reg).filter(F.col("type_code") == "title")
    return _verdict(application_targets(reg), docs,
                    F.bool_and(F.col("recordation") > F.date_sub(F.lit(as_of), 7)))


def rule_application_properties_not_historic(spark: SparkSession, base) -> DataFrame:
    """True when no title the application names is historic; null when it names none."""
    reg = open_registry(spark, base)
    return _verdict(application_targets(reg), _named_titles(reg),
                    F.bool_and(F.col("status_code") != "historic"))


def rule_application_new_title_service_needed(spark: SparkSession, base) -> DataFrame:
    """True when every property matches a title, or the application has a
    newFreehold service that will create one."""
    reg = open_registry(spark, base)
    props = reg.application_properties().select(F.col("application_id").alias("target_id"),
                                                 "name_firstpart", "name_lastpart").distinct()
    titled = reg.ba_unit.select("name_firstpart", "name_lastpart").distinct().withColumn("t", F.lit(True))
    per = props.join(titled, ["name_firstpart", "name_lastpart"], "left").groupBy("target_id").agg(
        F.bool_and(F.col("t").isNotNull()).alias("all_titled"))
    nf = _has_service(reg, "newFreehold", "nf")
    return (application_targets(reg).select("target_id").join(per, "target_id", "left").join(nf, "target_id", "left")
            .select("target_id", (F.coalesce("all_titled", F.lit(True)) | F.coalesce("nf", F.lit(False))).alias("vl")))


def rule_application_transaction_services_finished(spark: SparkSession, base) -> DataFrame:
    """True when every service that started a transaction is completed or cancelled."""
    reg = open_registry(spark, base)
    with_txn = reg.registry_txn.select(F.col("from_service_id").alias("service_id")).distinct()
    s = application_services(reg).join(with_txn, "service_id", "left_semi")
    agg = s.groupBy("target_id").agg(F.bool_and(F.col("status_code").isin("completed", "cancelled")).alias("ok"))
    return (application_targets(reg).select("target_id").join(agg, "target_id", "left")
            .select("target_id", F.coalesce("ok", F.lit(True)).alias("vl")))


def rule_application_new_title_cancels_property(spark: SparkSession, base) -> DataFrame:
    """For applications with a newFreehold service: true when they also have a
    cancelProperty service; null for the others."""
    reg = open_registry(spark, base)
    nf = _has_service(reg, "newFreehold", "nf")
    cp = _has_service(reg, "cancelProperty", "cp")
    return (application_targets(reg).select("target_id").join(nf, "target_id", "left").join(cp, "target_id", "left")
            .select("target_id", F.when(F.col("nf"), F.coalesce("cp", F.lit(False))).alias("vl")))


def rule_application_title_references_valid(spark: SparkSession, base) -> DataFrame:
    """For applications with a newDigitalTitle service: true when every property
    name is a valid title number; null for the others."""
    from cadastra.functions.text import valid_title_name
    reg = open_registry(spark, base)
    props = reg.application_properties().select(
        F.col("application_id").alias("target_id"), valid_title_name("name_firstpart", "name_lastpart").alias("ok"))
    per = props.groupBy("target_id").agg(F.bool_and("ok").alias("ok"))
    ndt = _has_service(reg, "newDigitalTitle", "ndt")
    return (application_targets(reg).select("target_id").join(ndt, "target_id", "left").join(per, "target_id", "left")
            .select("target_id", F.when(F.col("ndt"), F.coalesce("ok", F.lit(True))).alias("vl")))


def rule_service_has_transaction(spark: SparkSession, base) -> DataFrame:
    """For services of registration request types: true when a transaction
    came from the service; null for other services."""
    reg = open_registry(spark, base)
    cats = reg.codes("request_type").select(F.col("code").alias("request_type_code"), "parent_code")
    with_txn = reg.registry_txn.select(F.col("from_service_id").alias("target_id")).distinct() \
        .withColumn("t", F.lit(True))
    s = reg.services.select(F.col("id").alias("target_id"), "request_type_code")
    return (s.join(F.broadcast(cats), "request_type_code", "left").join(with_txn, "target_id", "left")
            .select("target_id", F.when(F.col("parent_code") == "registrationServices",
                                        F.coalesce("t", F.lit(False))).alias("vl")))


def rule_transaction_has_targets(spark: SparkSession, base) -> DataFrame:
    """True when the cadastre change transaction targets at least one parcel."""
    reg = open_registry(spark, base)
    return cadastre_change_transactions(reg).select(
        "target_id", (F.coalesce(F.size("target_parcels"), F.lit(0)) > 0).alias("vl"))


def rule_transaction_new_parcel_names_valid(spark: SparkSession, base) -> DataFrame:
    """True when every new parcel of type ``parcel`` created by the cadastre
    change transaction has a valid lot-and-plan name; null when it creates none."""
    from cadastra.functions.text import valid_parcel_name
    reg = open_registry(spark, base)
    p = reg.parcel.filter(F.col("type_code") == "parcel").select(
        F.col("transaction_id").alias("target_id"), valid_parcel_name("name_firstpart", "name_lastpart").alias("ok"))
    return _verdict(cadastre_change_transactions(reg), p, F.bool_and("ok"))


def rule_application_cancel_after_new_title(spark: SparkSession, base) -> DataFrame:
    """True when the application's cancelProperty service comes after its
    newFreehold service in service order (lowest order of each type); null
    when either is missing."""
    reg = open_registry(spark, base)
    agg = application_services(reg).groupBy("target_id").agg(
        F.min(F.when(F.col("request_type_code") == "cancelProperty", F.col("service_order"))).alias("cp"),
        F.min(F.when(F.col("request_type_code") == "newFreehold", F.col("service_order"))).alias("nf"))
    return (application_targets(reg).select("target_id").join(agg, "target_id", "left")
            .select("target_id", (F.col("cp") > F.col("nf")).alias("vl")))


def rule_service_title_has_no_mortgage(spark: SparkSession, base) -> DataFrame:
    """Per mortgage service: true when no title its application names (by first
    and last part) already carries a current mortgage."""
    reg = open_registry(spark, base)
    svc = reg.services.filter(F.col("request_type_code") == "mortgage").select(
        F.col("id").alias("target_id"), F.col("application_id").alias("app_id"))
    mortgaged = (reg.rrr.filter((F.col("type_code") == "mortgage") & (F.col("status_code") == "current"))
                 .select("ba_unit_id").distinct())
    hit = (_named_titles(reg).join(mortgaged, "ba_unit_id", "left_semi")
           .select(F.col("target_id").alias("app_id")).distinct().withColumn("hit", F.lit(True)))
    return svc.join(hit, "app_id", "left").select("target_id", F.col("hit").isNull().alias("vl"))


def rule_service_has_person_verification(spark: SparkSession, base) -> DataFrame:
    """Per service: true when its application has an identity verification
    document attached; null when the service has no live application."""
    reg = open_registry(spark, base)
    ver = rule_application_verifies_identification(spark, reg).withColumnRenamed("target_id", "app_id")
    return (reg.services.select(F.col("id").alias("target_id"), F.col("application_id").alias("app_id"))
            .join(ver, "app_id", "left").select("target_id", "vl"))


def rule_title_has_compatible_parcel(spark: SparkSession, base) -> DataFrame:
    """Per current basic property unit with linked objects: true when any linked
    object is of type parcel; null for other titles."""
    reg = open_registry(spark, base)
    linked = (reg.title_parcels().join(reg.parcel.select(F.col("id").alias("parcel_id"), "type_code"), "parcel_id")
              .groupBy(F.col("ba_unit_id").alias("target_id"))
              .agg(F.bool_or(F.col("type_code") == "parcel").alias("ok")))
    t = current_titles(reg).select("target_id", F.col("type_code").alias("t_type"))
    return t.join(linked, "target_id", "left").select(
        "target_id", F.when(F.col("t_type") == "basicPropertyUnit", F.col("ok")).alias("vl"))


def rule_title_has_one_primary_right(spark: SparkSession, base) -> DataFrame:
    """Per current title: true when exactly one primary ownership, apartment,
    state ownership or lease right on it was made by a service other than
    cancelProperty (a right made by no service counts)."""
    reg = open_registry(spark, base)
    kinds = ("ownership", "apartment", "stateOwnership", "lease")
    made_by = (reg.registry_txn.select(F.col("id").alias("transaction_id"), F.col("from_service_id").alias("sid"))
               .join(reg.services.select(F.col("id").alias("sid"), "request_type_code"), "sid", "left"))
    r = (reg.rrr.filter(F.col("is_primary") & F.col("type_code").isin(*kinds))
         .select("ba_unit_id", "transaction_id").join(made_by, "transaction_id", "left")
         .filter(~F.coalesce(F.col("request_type_code") == "cancelProperty", F.lit(False))))
    n = r.groupBy(F.col("ba_unit_id").alias("target_id")).agg(F.count("*").alias("n"))
    return current_titles(reg).select("target_id").join(n, "target_id", "left").select(
        "target_id", (F.coalesce("n", F.lit(0)) == 1).alias("vl"))


def rule_block_registrations_completed(spark: SparkSession, base, share: float = 0.9) -> DataFrame:
    """Per block (trimmed plan name of the parcels): true when at least ``share``
    of the systematic registration rows reaching the block are completed; a
    block with none is false."""
    from cadastra.plans.registration import chain
    reg = open_registry(spark, base)
    blocks = reg.parcel.select(F.trim("name_lastpart").alias("target_id")).filter(F.col("target_id").isNotNull()) \
        .distinct()
    rows = chain(reg).select(F.col("block").alias("target_id"), "service_id", "service_status").distinct()
    agg = rows.groupBy("target_id").agg(F.count_if(F.col("service_status") == "completed").alias("done"),
                                        F.count("*").alias("all"))
    return blocks.join(agg, "target_id", "left").select(
        "target_id", F.coalesce(F.col("done") >= F.col("all") * F.lit(share), F.lit(False)).alias("vl"))


def rule_transaction_areas_kept(spark: SparkSession, base, tolerance: str = "0.001") -> DataFrame:
    """Per cadastre change transaction: true when the official areas of the
    parcels it creates and of the parcels it targets differ by under
    ``tolerance`` of the targeted total (exact decimals); null when it targets
    no parcel with an area."""
    reg = open_registry(spark, base)
    areas = reg.parcel_official_area().select(F.col("id").alias("parcel_id"), "official_area")
    t = cadastre_change_transactions(reg)
    new = (reg.parcel.select(F.col("transaction_id").alias("target_id"), F.col("id").alias("parcel_id"))
           .join(areas, "parcel_id").groupBy("target_id").agg(F.sum("official_area").alias("new_area")))
    old = (t.select("target_id", F.explode(F.array_distinct("target_parcels.cadastre_object_id")).alias("parcel_id"))
           .join(areas, "parcel_id").groupBy("target_id").agg(F.sum("official_area").alias("old_area")))
    j = t.select("target_id").join(new, "target_id", "left").join(old, "target_id", "left")
    diff = F.abs(F.coalesce("new_area", F.lit(0)) - F.col("old_area")).cast("decimal(38,6)")
    bound = (F.col("old_area") * F.lit(tolerance).cast("decimal(10,6)")).cast("decimal(38,6)")
    return j.select("target_id", F.when(F.col("old_area") > 0, diff < bound).alias("vl"))


def rule_service_cancels_a_title(spark: SparkSession, base) -> DataFrame:
    """Per cancelProperty service: true when a transaction from it targets a title."""
    reg = open_registry(spark, base)
    svc = reg.services.filter(F.col("request_type_code") == "cancelProperty").select(F.col("id").alias("target_id"))
    hit = (reg.registry_txn.filter(F.size("target_ba_unit_ids") > 0)
           .select(F.col("from_service_id").alias("target_id")).distinct().withColumn("hit", F.lit(True)))
    return svc.join(hit, "target_id", "left").select("target_id", F.coalesce("hit", F.lit(False)).alias("vl"))


def rule_service_power_of_attorney_document(spark: SparkSession, base) -> DataFrame:
    """Per regnPowerOfAttorney service: true when its transaction holds exactly
    one powerOfAttorney document (none attached is false)."""
    reg = open_registry(spark, base)
    svc = reg.services.filter(F.col("request_type_code") == "regnPowerOfAttorney").select(F.col("id").alias("target_id"))
    txn = reg.registry_txn.select(F.col("id").alias("transaction_id"), F.col("from_service_id").alias("target_id"))
    docs = (reg.source_doc.filter(F.col("type_code") == "powerOfAttorney").groupBy("transaction_id")
            .agg(F.count("*").alias("n")))
    per = txn.join(docs, "transaction_id", "left").groupBy("target_id").agg(
        F.sum(F.coalesce("n", F.lit(0))).alias("n"))
    return svc.join(per, "target_id", "left").select("target_id", (F.coalesce("n", F.lit(0)) == 1).alias("vl"))


def rule_document_not_pending(spark: SparkSession, base) -> DataFrame:
    """Per document registered by a regnPowerOfAttorney or regnStandardDocument
    service: true when it is not pending; null for other documents."""
    reg = open_registry(spark, base)
    kinds = (reg.registry_txn.select(F.col("id").alias("transaction_id"), F.col("from_service_id").alias("sid"))
             .join(reg.services.select(F.col("id").alias("sid"), "request_type_code"), "sid")
             .filter(F.col("request_type_code").isin("regnPowerOfAttorney", "regnStandardDocument"))
             .select("transaction_id").distinct().withColumn("applies", F.lit(True)))
    return (reg.source_doc.select(F.col("id").alias("target_id"), "transaction_id", "status_code")
            .join(kinds, "transaction_id", "left")
            .select("target_id", F.when(F.col("applies"),
                                        F.coalesce(F.col("status_code") != "pending", F.lit(True))).alias("vl")))


def _staged_overlaps(reg, tol: float):
    from cadastra.functions.spatial import meets_shrunk
    from cadastra.operators.spatial_join import grid_join
    from cadastra.plans.spatial import _areal_side
    a = _areal_side(staged_parcels(reg).select("staging_id", "target_id", "geom_wkb"), "a_", ["staging_id", "target_id"])
    return a, grid_join, meets_shrunk, _areal_side


def rule_staged_shapes_clear_of_register(spark: SparkSession, base, tol: float = 0.01) -> DataFrame:
    """Per bulk transaction: true when none of its staged parcel shapes overlaps
    a registered parcel of any status beyond ``tol`` (shared borders are fine)."""
    reg = open_registry(spark, base)
    a, grid_join, meets_shrunk, _areal_side = _staged_overlaps(reg, tol)
    b = _areal_side(reg.parcel, "b_", ["id"])
    hit = (grid_join(a, b, ("a_xmin", "a_ymin", "a_xmax", "a_ymax"), ("b_xmin", "b_ymin", "b_xmax", "b_ymax"))
           .filter(meets_shrunk(F.col("a_geom"), F.col("b_geom"), F.lit(tol)))
           .select(F.col("a_target_id").alias("target_id")).distinct().withColumn("hit", F.lit(True)))
    return (staged_parcels(reg).select("target_id").distinct().join(hit, "target_id", "left")
            .select("target_id", F.col("hit").isNull().alias("vl")))


def rule_staged_shapes_do_not_overlap(spark: SparkSession, base, tol: float = 0.01) -> DataFrame:
    """Per bulk transaction: true when no two of its staged parcel shapes overlap
    beyond ``tol``."""
    reg = open_registry(spark, base)
    a, grid_join, meets_shrunk, _areal_side = _staged_overlaps(reg, tol)
    b = a.select(*[F.col(c).alias("b_" + c[2:]) for c in a.columns])
    hit = (grid_join(a, b, ("a_xmin", "a_ymin", "a_xmax", "a_ymax"), ("b_xmin", "b_ymin", "b_xmax", "b_ymax"),
                     extra=(F.col("a_target_id") == F.col("b_target_id"))
                     & (F.col("a_staging_id") != F.col("b_staging_id")))
           .filter(meets_shrunk(F.col("a_geom"), F.col("b_geom"), F.lit(tol)))
           .select(F.col("a_target_id").alias("target_id")).distinct().withColumn("hit", F.lit(True)))
    return (staged_parcels(reg).select("target_id").distinct().join(hit, "target_id", "left")
            .select("target_id", F.col("hit").isNull().alias("vl")))


def rule_transaction_new_parcels_do_not_overlap(spark: SparkSession, base, tol: float = 0.01) -> DataFrame:
    """Per cadastre change transaction: true when the union area of the parcels
    it creates equals their summed area, both rounded to abs(log10(tol^2))
    places (4 for the default tolerance); true when it creates none."""
    import math
    from cadastra.plans.spatial import dissolve_metrics
    reg = open_registry(spark, base)
    places = int(abs(math.log10(tol * tol)))
    t = cadastre_change_transactions(reg).select("target_id")
    shapes = (reg.parcel.join(t.withColumnRenamed("target_id", "transaction_id"), "transaction_id", "left_semi")
              .select(F.col("transaction_id").alias("block"), "id", "geom_wkb"))
    m = dissolve_metrics(spark, shapes, pieces=False).withColumnRenamed("block", "target_id")
    ok = F.round("union_area", places) == F.round("sum_area", places)
    return t.join(m, "target_id", "left").select("target_id", F.coalesce(ok, F.lit(True)).alias("vl"))


def _service_named_titles(reg, request_types: tuple) -> tuple[DataFrame, DataFrame]:
    """(services of the types as target_id with app_id, (target_id, ba_unit_id,
    total_value) of the titles their application names by first and last part)."""
    svc = reg.services.filter(F.col("request_type_code").isin(*request_types)).select(
        F.col("id").alias("target_id"), F.col("application_id").alias("app_id"))
    props = reg.application_properties().select(F.col("application_id").alias("app_id"), "name_firstpart",
                                                 "name_lastpart", "total_value")
    titles = reg.ba_unit.select(F.col("id").alias("ba_unit_id"), "name_firstpart", "name_lastpart")
    named = (svc.join(props, "app_id").join(titles, ["name_firstpart", "name_lastpart"])
             .select("target_id", "ba_unit_id", "total_value"))
    return svc, named


def rule_service_titles_have_current_parcels(spark: SparkSession, base) -> DataFrame:
    """Per cadastreChange or redefineCadastre service: true when every title its
    application names lists a current parcel with a shape; null when it names none."""
    reg = open_registry(spark, base)
    svc, named = _service_named_titles(reg, ("cadastreChange", "redefineCadastre"))
    shaped = (reg.title_parcels().join(reg.parcel.filter((F.col("status_code") == "current")
                                                         & F.col("geom_wkb").isNotNull())
                                       .select(F.col("id").alias("parcel_id")), "parcel_id", "left_semi")
              .select("ba_unit_id").distinct().withColumn("ok", F.lit(True)))
    per = named.select("target_id", "ba_unit_id").distinct().join(shaped, "ba_unit_id", "left") \
        .groupBy("target_id").agg(F.bool_and(F.col("ok").isNotNull()).alias("vl"))
    return svc.select("target_id").join(per, "target_id", "left")


def rule_service_titles_without_primary_right(spark: SparkSession, base) -> DataFrame:
    """Per newDigitalTitle service: true when no title its application names
    has a primary right yet."""
    reg = open_registry(spark, base)
    svc, named = _service_named_titles(reg, ("newDigitalTitle",))
    primary = reg.rrr.filter(F.col("is_primary")).select("ba_unit_id").distinct()
    hit = named.join(primary, "ba_unit_id", "left_semi").select("target_id").distinct().withColumn("hit", F.lit(True))
    return svc.select("target_id").join(hit, "target_id", "left").select("target_id", F.col("hit").isNull().alias("vl"))


def rule_service_mortgage_below_value(spark: SparkSession, base) -> DataFrame:
    """Per mortgage or varyMortgage service: true when every pending mortgage on
    a title its application names is below that property's total value; null
    when there is no such mortgage."""
    reg = open_registry(spark, base)
    svc, named = _service_named_titles(reg, ("mortgage", "varyMortgage"))
    pending = reg.rrr.filter((F.col("type_code") == "mortgage") & (F.col("status_code") == "pending")).select(
        "ba_unit_id", "amount")
    per = named.join(pending, "ba_unit_id").groupBy("target_id").agg(
        F.bool_and(F.col("amount") < F.col("total_value")).alias("vl"))
    return svc.select("target_id").join(per, "target_id", "left")


def rule_transaction_document_types_allowed(spark: SparkSession, base) -> DataFrame:
    """Per transaction of a regnPowerOfAttorney or regnStandardDocument service:
    true when every document it holds has a type that is in use and allowed
    for registration (the source type's flag); true when it holds none."""
    reg = open_registry(spark, base)
    txn = (reg.registry_txn.select(F.col("id").alias("target_id"), F.col("from_service_id").alias("sid"))
           .join(reg.services.filter(F.col("request_type_code").isin("regnPowerOfAttorney", "regnStandardDocument"))
                 .select(F.col("id").alias("sid")), "sid", "left_semi").select("target_id"))
    ok_types = (reg.codes("source_type").filter((F.col("status") == "c") & F.coalesce("flag", F.lit(False)))
                .select(F.col("code").alias("type_code")).withColumn("ok", F.lit(True)))
    docs = (reg.source_doc.select(F.col("transaction_id").alias("target_id"), "type_code")
            .join(F.broadcast(ok_types), "type_code", "left")
            .groupBy("target_id").agg(F.bool_and(F.col("ok").isNotNull()).alias("all_ok")))
    return txn.join(docs, "target_id", "left").select("target_id", F.coalesce("all_ok", F.lit(True)).alias("vl"))


def rule_application_public_display_over(spark: SparkSession, base, as_of: dt.date = AS_OF) -> DataFrame:
    """Per application at approval: true when no document expiring on or after
    ``as_of`` refers to the block of a parcel in its completed systematic
    registration."""
    from cadastra.plans.registration import chain
    reg = open_registry(spark, base)
    blocks = (chain(reg).filter(F.col("service_status") == "completed")
              .select(F.col("application_id").alias("target_id"), "block").distinct())
    running = (reg.source_doc.filter(F.col("expiration_date") >= F.lit(as_of))
               .select(F.trim("reference_nr").alias("block")).distinct())
    hit = blocks.join(running, "block", "left_semi").select("target_id").distinct().withColumn("hit", F.lit(True))
    return (application_targets(reg).select("target_id").join(hit, "target_id", "left")
            .select("target_id", F.col("hit").isNull().alias("vl")))


# ---------------------------------------------------------------------------
# the catalogue run


def _implemented():
    from cadastra.plans import change_rules, ground_rules, spatial
    return {
        "application-br8-check-has-services": ("application", rule_application_has_services),
        "application-br7-check-sources-have-documents": ("application", rule_application_documents_scanned),
        "application-br1-check-required-sources-are-present": ("application", rule_application_required_documents),
        "application-br4-check-sources-date-not-in-the-future": ("application", rule_application_documents_not_future),
        "application-br5-check-there-are-front-desk-services": ("application", rule_application_front_desk_services),
        "application-verifies-identification": ("application", rule_application_verifies_identification),
        "application-on-approve-check-services-status": ("application", rule_application_services_finished),
        "application-on-approve-check-systematic-reg-no-objection":
            ("application", rule_application_no_objection_on_systematic),
        "survey-points-present": ("cadastre_object", rule_transaction_survey_points),
        "new-cadastre-objects-present": ("cadastre_object", rule_transaction_creates_parcels),
        "target-parcels-check-nopending": ("cadastre_object", rule_transaction_targets_not_pending_elsewhere),
        "area-check-percentage-newofficialarea-calculatednewarea":
            ("cadastre_object", rule_parcel_area_within_one_percent),
        "ba_unit-spatial_unit-area-comparison": ("ba_unit", rule_title_area_matches_parcels),
        "ba_unit-has-cadastre-object": ("ba_unit", rule_title_has_parcel),
        "application-br2-check-title-documents-not-old": ("application", rule_application_title_documents_recent),
        "application-br3-check-properties-are-not-historic": ("application", rule_application_properties_not_historic),
        "application-br6-check-new-title-service-is-needed":
            ("application", rule_application_new_title_service_needed),
        "application-on-approve-check-services-without-transaction":
            ("application", rule_application_transaction_services_finished),
        "application-for-new-title-has-cancel-property-service":
            ("application", rule_application_new_title_cancels_property),
        "app-check-title-ref": ("application", rule_application_title_references_valid),
        "service-on-complete-without-transaction": ("service", rule_service_has_transaction),
        "target-parcels-present": ("cadastre_object", rule_transaction_has_targets),
        "cadastre-object-check-name": ("cadastre_object", rule_transaction_new_parcel_names_valid),
        "application-cancel-property-service-before-new-title":
            ("application", rule_application_cancel_after_new_title),
        "baunit-has-multiple-mortgages": ("service", rule_service_title_has_no_mortgage),
        "service-has-person-verification": ("service", rule_service_has_person_verification),
        "ba_unit-has-compatible-cadastre-object": ("ba_unit", rule_title_has_compatible_parcel),
        "ba_unit-has-a-valid-primary-right": ("ba_unit", rule_title_has_one_primary_right),
        "public-display-check-complete-status": ("public_display", rule_block_registrations_completed),
        "area-check-percentage-newareas-oldareas": ("cadastre_object", rule_transaction_areas_kept),
        "service-title-terminated": ("service", rule_service_cancels_a_title),
        "power-of-attorney-service-has-document": ("service", rule_service_power_of_attorney_document),
        "source-attach-in-transaction-no-pendings": ("source", rule_document_not_pending),
        "bulk-spatial-geom-overlaps-with-existing": ("bulkOperationSpatial", rule_staged_shapes_clear_of_register),
        "bulk-spatial-geom-overlaps-with-loading-geom": ("bulkOperationSpatial", rule_staged_shapes_do_not_overlap),
        "new-cadastre-objects-do-not-overlap": ("cadastre_object", rule_transaction_new_parcels_do_not_overlap),
        "application-baunit-has-parcels": ("service", rule_service_titles_have_current_parcels),
        "service-check-no-previous-digital-title-service": ("service", rule_service_titles_without_primary_right),
        "mortgage-value-check": ("service", rule_service_mortgage_below_value),
        "source-attach-in-transaction-allowed-type": ("source", rule_transaction_document_types_allowed),
        "application-on-approve-check-public-display": ("application", rule_application_public_display_over),
        "rrr-must-have-parties": ("rrr", rule_right_has_parties),
        "rrr-shares-total-check": ("rrr", rule_right_shares_total_one),
        "rrr-has-pending": ("rrr", rule_right_no_other_pending),
        "bulk-spatial-name-unique": ("bulkOperationSpatial", rule_staged_names_unique),
        "bulk-spatial-geom-not-valid": ("bulkOperationSpatial", rule_staged_shapes_valid),
        "spatial-unit-group-name-unique": ("spatial_unit_group", rule_group_names_unique),
        "spatial-unit-group-not-overlap": ("spatial_unit_group", spatial.rule_groups_do_not_overlap),
        "spatial-unit-group-inside-other-spatial-unit-group":
            ("spatial_unit_group", spatial.rule_groups_inside_parent),
        "applicant-name-to-owner-name-check": ("application", change_rules.rule_application_contact_is_owner),
        "app-current-caveat-and-no-remove-or-vary":
            ("application", change_rules.rule_application_varies_current_caveat),
        "app-other-app-with-caveat": ("application", change_rules.rule_application_varies_caveat_of_others),
        "app-title-has-primary-right": ("application", change_rules.rule_application_parents_have_one_primary_right),
        "app-allowable-primary-right-for-new-title":
            ("application", change_rules.rule_application_new_title_rights_allowed),
        "newtitle-br24-check-rrr-accounted": ("application", change_rules.rule_application_parent_rights_carried_over),
        "application-approve-cancel-old-titles":
            ("application", change_rules.rule_application_new_title_replaces_parent),
        "cancel-title-check-rrr-cancelled":
            ("application", change_rules.rule_application_cancelled_title_rights_settled),
        "newtitle-br22-check-different-owners": ("ba_unit", change_rules.rule_title_keeps_an_owner),
        "target-ba_unit-check-if-pending": ("ba_unit", change_rules.rule_title_no_other_pending_change),
        "ba_unit-has-several-mortgages-with-same-rank": ("rrr", change_rules.rule_right_mortgage_rank_free),
        "ba_unit-has-caveat": ("rrr", change_rules.rule_right_not_blocked_by_caveat),
        "current-rrr-for-variation-or-cancellation-check": ("service", change_rules.rule_service_has_right_to_change),
        "document-supporting-rrr-is-current": ("service", change_rules.rule_service_right_documents_current),
        "documents-present": ("service", change_rules.rule_service_documents_scanned),
        "power-of-attorney-owner-check": ("service", change_rules.rule_service_attorney_grantor_is_owner),
        "required-sources-are-present": ("service", change_rules.rule_service_required_documents),
        "application-baunit-check-area": ("service", change_rules.rule_service_title_area_equals_parcels),
        "cadastre-redefinition-union-old-new-the-same":
            ("cadastre_object", ground_rules.rule_transaction_redefinition_keeps_ground),
        "cadastre-redefinition-target-geometries-dont-overlap":
            ("cadastre_object", ground_rules.rule_transaction_proposed_shapes_do_not_overlap),
        "target-parcels-check-isapolygon": ("cadastre_object", ground_rules.rule_transaction_targets_form_one_polygon),
        "target-and-new-union-the-same": ("cadastre_object", ground_rules.rule_transaction_new_parcels_cover_targets),
        "public-display-check-baunit-has-co": ("public_display", change_rules.rule_block_titles_have_parcels),
    }


def validate_registry(spark: SparkSession, base, as_of: dt.date = AS_OF) -> DataFrame:
    """Every rule in force for its target kind and moments, per entity.

    Output: target_code, target_id, rule_id, moment_code, severity_code,
    order_of_execution, vl, and critical_failed (some critical rule of the
    entity failed at that moment).  Rules run once each; their verdicts are
    joined to the (small, broadcast) bindings.  Facts that several rules
    share are computed once and written, however many rules read them."""
    reg = open_registry(spark, base).with_written_views()
    in_force = catalog.rules_in_force(spark, reg, as_of).select("rule_id")
    binds = (catalog.bindings(spark).join(in_force, "rule_id", "left_semi")
             .filter(~F.col("rule_id").isin(*catalog.RUN_ONLY_WHEN_ASKED))
             .distinct())
    path = scratch_dir(spark, "verdicts")
    kinds: dict[str, list[DataFrame]] = {}
    for rule_id, (target, fn) in _implemented().items():
        kinds.setdefault(target, []).append(
            fn(spark, reg).select(F.lit(rule_id).alias("rule_id"), F.lit(target).alias("target_code"),
                                  F.col("target_id").cast("string"), "vl"))
    # one job per target kind: planning time grows faster than the number of rules in a plan
    for found in kinds.values():
        while len(found) > 1:
            found = [a.unionByName(b) for a, b in zip(found[::2], found[1::2])] + found[len(found) & ~1:]
        found[0].write.mode("append").parquet(path)
    verdicts = spark.read.parquet(path)
    out = verdicts.join(F.broadcast(binds), ["rule_id", "target_code"])
    from pyspark.sql import Window
    w = Window.partitionBy("target_code", "target_id", "moment_code")
    failed = F.bool_or((F.col("severity_code") == "critical") & (F.col("vl") == F.lit(False))).over(w)
    return out.select("target_code", "target_id", "rule_id", "moment_code", "severity_code",
                      "order_of_execution", "vl", F.coalesce(failed, F.lit(False)).alias("critical_failed"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the registry tables as views): one correlated
# subquery per target row.

_APPS = f"""a AS (SELECT id, source_ids FROM {current_sql("application_log")}),
s AS (SELECT * FROM {current_sql("service_log")}),
d AS (SELECT x.target_id, sd.* FROM (SELECT id AS target_id, unnest(list_distinct(source_ids)) AS sid FROM a) x
      JOIN source_doc sd ON sd.id = x.sid)"""

RULE_APPLICATION_HAS_SERVICES_SQL = f"""
WITH {_APPS}
SELECT a.id AS target_id,
       EXISTS (SELECT 1 FROM s WHERE s.application_id = a.id AND s.status_code <> 'cancelled') AS vl FROM a
"""

RULE_APPLICATION_DOCUMENTS_SCANNED_SQL = f"""
WITH {_APPS}
SELECT a.id AS target_id, (SELECT bool_and(d.ext_archive_id IS NOT NULL) FROM d WHERE d.target_id = a.id) AS vl FROM a
"""

RULE_APPLICATION_REQUIRED_DOCUMENTS_SQL = f"""
WITH {_APPS},
c AS (SELECT DISTINCT code, required_source_types FROM code_list WHERE list_name = 'request_type'),
req AS (SELECT DISTINCT target_id, unnest(rst) AS type_code
        FROM (SELECT s.application_id AS target_id, c.required_source_types AS rst
              FROM s JOIN c ON c.code = s.request_type_code WHERE s.status_code <> 'cancelled'))
SELECT a.id AS target_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM req WHERE req.target_id = a.id) THEN NULL
            ELSE NOT EXISTS (SELECT 1 FROM req WHERE req.target_id = a.id AND NOT EXISTS (
                 SELECT 1 FROM d WHERE d.target_id = a.id AND d.type_code = req.type_code)) END AS vl
FROM a
"""

RULE_APPLICATION_DOCUMENTS_NOT_FUTURE_SQL = f"""
WITH {_APPS}
SELECT a.id AS target_id,
       (SELECT bool_and(d.recordation < DATE '2026-06-30') FROM d
        WHERE d.target_id = a.id AND d.recordation IS NOT NULL) AS vl FROM a
"""

RULE_APPLICATION_VERIFIES_IDENTIFICATION_SQL = f"""
WITH {_APPS}
SELECT a.id AS target_id,
       EXISTS (SELECT 1 FROM d WHERE d.target_id = a.id AND d.type_code = 'idVerification') AS vl FROM a
"""

RULE_APPLICATION_SERVICES_FINISHED_SQL = f"""
WITH {_APPS}
SELECT a.id AS target_id, NOT EXISTS (SELECT 1 FROM s WHERE s.application_id = a.id
                                      AND s.status_code NOT IN ('completed', 'cancelled')) AS vl FROM a
"""

RULE_APPLICATION_NO_OBJECTION_ON_SYSTEMATIC_SQL = f"""
WITH {_APPS}
SELECT a.id AS target_id,
       NOT (EXISTS (SELECT 1 FROM s WHERE s.application_id = a.id AND s.request_type_code = 'systematicRegn')
            AND EXISTS (SELECT 1 FROM s WHERE s.application_id = a.id AND s.request_type_code = 'lodgeObjection'
                        AND s.status_code <> 'cancelled')) AS vl FROM a
"""

_CADASTRE_CHANGES = f"""t AS (SELECT * FROM registry_txn WHERE from_service_id IN (
    SELECT id FROM {current_sql("service_log")} WHERE request_type_code = 'cadastreChange'))"""

RULE_TRANSACTION_SURVEY_POINTS_SQL = f"""
WITH {_CADASTRE_CHANGES}
SELECT t.id AS target_id, len(t.survey_points) >= 3 AS vl FROM t
"""

RULE_TRANSACTION_CREATES_PARCELS_SQL = f"""
WITH {_CADASTRE_CHANGES}
SELECT t.id AS target_id, EXISTS (SELECT 1 FROM parcel p WHERE p.transaction_id = t.id) AS vl FROM t
"""

RULE_TRANSACTION_TARGETS_NOT_PENDING_ELSEWHERE_SQL = """
WITH tt AS (SELECT id, status_code, u.cadastre_object_id AS co
            FROM (SELECT id, status_code, unnest(target_parcels) AS u FROM registry_txn))
SELECT r.id AS target_id,
       NOT EXISTS (SELECT 1 FROM tt a JOIN tt b ON a.co = b.co
                   WHERE a.id = r.id AND b.id <> r.id AND b.status_code NOT IN ('approved', 'completed')) AS vl
FROM registry_txn r WHERE len(r.target_parcels) > 0
"""

RULE_PARCEL_AREA_WITHIN_ONE_PERCENT_SQL = """
WITH p AS (SELECT transaction_id,
                  coalesce(list_filter(areas, lambda a: a.type_code = 'officialArea')[1].size, 0) AS off,
                  coalesce(list_filter(areas, lambda a: a.type_code = 'calculatedArea')[1].size, 0) AS calc
           FROM parcel WHERE transaction_id IN (SELECT id FROM registry_txn))
SELECT transaction_id AS target_id,
       bool_and(abs(calc - off) <= 0.01 * CASE WHEN off = 0 THEN 1 ELSE off END) AS vl
FROM p GROUP BY transaction_id
"""

RULE_TITLE_AREA_MATCHES_PARCELS_SQL = """
WITH tp AS (SELECT DISTINCT id AS ba_unit_id, unnest(parcel_ids) AS parcel_id FROM ba_unit),
v AS (SELECT b.id,
             coalesce(CAST(list_filter(b.areas, lambda a: a.type_code = 'officialArea')[1].size AS DECIMAL(38,3)),
                      0.001) AS ta,
             coalesce(CAST((SELECT sum(list_filter(p.areas, lambda a: a.type_code = 'officialArea')[1].size)
                            FROM tp JOIN parcel p ON p.id = tp.parcel_id WHERE tp.ba_unit_id = b.id)
                           AS DECIMAL(38,3)), 0.001) AS pa
      FROM ba_unit b WHERE b.status_code = 'current')
SELECT id AS target_id,
       CASE WHEN ta = 0 THEN NULL WHEN ta > 0 THEN abs(ta - pa) < 0.001 * ta ELSE true END AS vl FROM v
"""

RULE_TITLE_HAS_PARCEL_SQL = """
SELECT b.id AS target_id, EXISTS (SELECT 1 FROM parcel p WHERE list_contains(b.parcel_ids, p.id)) AS vl
FROM ba_unit b WHERE b.status_code = 'current'
"""

RULE_RIGHT_HAS_PARTIES_SQL = """
SELECT r.id AS target_id,
       len(r.holders) > 0 OR NOT coalesce((SELECT any_value(c.party_required) FROM code_list c
                                           WHERE c.list_name = 'rrr_type' AND c.code = r.type_code), true) AS vl
FROM rrr r
"""

RULE_RIGHT_SHARES_TOTAL_ONE_SQL = """
WITH x AS (SELECT id, (SELECT sum(CAST(u.s.nominator AS DOUBLE) / u.s.denominator)
                       FROM (SELECT unnest(r.shares) AS s) u
                       WHERE u.s.denominator IS NOT NULL AND u.s.denominator <> 0
                         AND u.s.nominator IS NOT NULL) AS total
           FROM rrr r)
SELECT id AS target_id,
       CASE WHEN total IS NULL THEN NULL ELSE total * 10000 >= 9999.5 AND total * 10000 < 10000.5 END AS vl FROM x
"""

RULE_RIGHT_NO_OTHER_PENDING_SQL = """
SELECT r.id AS target_id,
       NOT EXISTS (SELECT 1 FROM rrr o WHERE o.id <> r.id AND o.ba_unit_id = r.ba_unit_id AND o.nr = r.nr
                   AND o.status_code = 'pending') AS vl
FROM rrr r
"""

RULE_STAGED_NAMES_UNIQUE_SQL = """
SELECT s.transaction_id AS target_id,
       NOT bool_or(s.name_firstpart IS NOT NULL AND s.name_lastpart IS NOT NULL
                   AND EXISTS (SELECT 1 FROM parcel p WHERE p.name_firstpart = s.name_firstpart
                               AND p.name_lastpart = s.name_lastpart)) AS vl
FROM parcel_staging s WHERE s.type_code = 'cadastre_object' GROUP BY s.transaction_id
"""

RULE_GROUP_NAMES_UNIQUE_SQL = """
SELECT g.id AS target_id,
       (SELECT count(*) FROM map_feature h WHERE h.kind = 'group' AND h.name IS NOT DISTINCT FROM g.name) = 1 AS vl
FROM map_feature g WHERE g.kind = 'group'
"""

_NAMED = f"""p AS (SELECT DISTINCT application_id AS target_id, u.name_firstpart AS pf, u.name_lastpart AS pl
       FROM (SELECT id AS application_id, unnest(properties) AS u FROM {current_sql("application_log")}))"""

RULE_APPLICATION_TITLE_DOCUMENTS_RECENT_SQL = f"""
WITH {_APPS}
SELECT a.id AS target_id, (SELECT bool_and(d.recordation > DATE '2026-06-30' - INTERVAL 7 DAY) FROM d
                           WHERE d.target_id = a.id AND d.type_code = 'title') AS vl FROM a
"""

RULE_APPLICATION_PROPERTIES_NOT_HISTORIC_SQL = f"""
WITH {_APPS}, {_NAMED}
SELECT a.id AS target_id,
       (SELECT bool_and(b.status_code <> 'historic') FROM p JOIN ba_unit b
          ON b.name_firstpart = p.pf AND b.name_lastpart = p.pl WHERE p.target_id = a.id) AS vl FROM a
"""

RULE_APPLICATION_NEW_TITLE_SERVICE_NEEDED_SQL = f"""
WITH {_APPS}, {_NAMED}
SELECT a.id AS target_id,
       NOT EXISTS (SELECT 1 FROM p WHERE p.target_id = a.id AND NOT EXISTS (
                   SELECT 1 FROM ba_unit b WHERE b.name_firstpart = p.pf AND b.name_lastpart = p.pl))
       OR EXISTS (SELECT 1 FROM s WHERE s.application_id = a.id AND s.request_type_code = 'newFreehold') AS vl
FROM a
"""

RULE_APPLICATION_TRANSACTION_SERVICES_FINISHED_SQL = f"""
WITH {_APPS}
SELECT a.id AS target_id,
       NOT EXISTS (SELECT 1 FROM s WHERE s.application_id = a.id AND s.status_code NOT IN ('completed', 'cancelled')
                   AND s.id IN (SELECT from_service_id FROM registry_txn WHERE from_service_id IS NOT NULL)) AS vl
FROM a
"""

RULE_APPLICATION_NEW_TITLE_CANCELS_PROPERTY_SQL = f"""
WITH {_APPS}
SELECT a.id AS target_id,
       CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.application_id = a.id AND s.request_type_code = 'newFreehold')
            THEN EXISTS (SELECT 1 FROM s WHERE s.application_id = a.id AND s.request_type_code = 'cancelProperty')
       END AS vl
FROM a
"""

RULE_APPLICATION_TITLE_REFERENCES_VALID_SQL = f"""
WITH {_APPS}
SELECT a.id AS target_id,
       CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.application_id = a.id AND s.request_type_code = 'newDigitalTitle')
            THEN coalesce((SELECT bool_and(coalesce(starts_with(u.p.name_firstpart, 'N')
                                                    AND regexp_full_match(u.p.name_lastpart, '[0-9]+'), false))
                           FROM (SELECT unnest(x.properties) AS p FROM {current_sql("application_log")} x
                                 WHERE x.id = a.id) u), true)
       END AS vl
FROM a
"""

RULE_SERVICE_HAS_TRANSACTION_SQL = f"""
SELECT s.id AS target_id,
       CASE WHEN (SELECT any_value(c.parent_code) FROM code_list c WHERE c.list_name = 'request_type'
                  AND c.code = s.request_type_code) = 'registrationServices'
            THEN EXISTS (SELECT 1 FROM registry_txn r WHERE r.from_service_id = s.id) END AS vl
FROM {current_sql("service_log")} s
"""

RULE_TRANSACTION_HAS_TARGETS_SQL = f"""
WITH {_CADASTRE_CHANGES}
SELECT t.id AS target_id, len(t.target_parcels) > 0 AS vl FROM t
"""

RULE_TRANSACTION_NEW_PARCEL_NAMES_VALID_SQL = f"""
WITH {_CADASTRE_CHANGES}
SELECT t.id AS target_id,
       (SELECT bool_and(coalesce(regexp_full_match(p.name_firstpart, '(Lot )?[0-9]+')
                                 AND regexp_full_match(p.name_lastpart, '(DP|SP) [0-9 ]*[0-9][0-9 ]*'), false))
        FROM parcel p WHERE p.transaction_id = t.id AND p.type_code = 'parcel') AS vl
FROM t
"""

RULE_APPLICATION_CANCEL_AFTER_NEW_TITLE_SQL = f"""
WITH {_APPS}
SELECT a.id AS target_id,
       (SELECT min(service_order) FROM s WHERE s.application_id = a.id AND s.request_type_code = 'cancelProperty')
       > (SELECT min(service_order) FROM s WHERE s.application_id = a.id AND s.request_type_code = 'newFreehold')
       AS vl
FROM a
"""

RULE_SERVICE_TITLE_HAS_NO_MORTGAGE_SQL = f"""
WITH {_NAMED}
SELECT s.id AS target_id,
       NOT EXISTS (SELECT 1 FROM p JOIN ba_unit b ON b.name_firstpart = p.pf AND b.name_lastpart = p.pl
                   JOIN rrr r ON r.ba_unit_id = b.id AND r.type_code = 'mortgage' AND r.status_code = 'current'
                   WHERE p.target_id = s.application_id) AS vl
FROM {current_sql("service_log")} s WHERE s.request_type_code = 'mortgage'
"""

RULE_SERVICE_HAS_PERSON_VERIFICATION_SQL = f"""
WITH {_APPS}
SELECT sv.id AS target_id,
       CASE WHEN sv.application_id IN (SELECT id FROM a)
            THEN EXISTS (SELECT 1 FROM d WHERE d.target_id = sv.application_id AND d.type_code = 'idVerification')
       END AS vl
FROM s sv
"""

RULE_TITLE_HAS_COMPATIBLE_PARCEL_SQL = """
SELECT b.id AS target_id,
       CASE WHEN b.type_code = 'basicPropertyUnit'
            THEN (SELECT bool_or(p.type_code = 'parcel') FROM parcel p WHERE list_contains(b.parcel_ids, p.id)) END AS vl
FROM ba_unit b WHERE b.status_code = 'current'
"""

RULE_TITLE_HAS_ONE_PRIMARY_RIGHT_SQL = f"""
SELECT b.id AS target_id,
       (SELECT count(*) FROM rrr r
        WHERE r.ba_unit_id = b.id AND r.is_primary
          AND r.type_code IN ('ownership', 'apartment', 'stateOwnership', 'lease')
          AND coalesce((SELECT any_value(s.request_type_code) FROM registry_txn t
                        JOIN {current_sql("service_log")} s ON s.id = t.from_service_id
                        WHERE t.id = r.transaction_id), '') <> 'cancelProperty') = 1 AS vl
FROM ba_unit b WHERE b.status_code = 'current'
"""

RULE_TRANSACTION_AREAS_KEPT_SQL = f"""
WITH {_CADASTRE_CHANGES},
pa AS (SELECT id, list_filter(areas, lambda a: a.type_code = 'officialArea')[1].size AS off FROM parcel),
v AS (SELECT t.id,
             (SELECT sum(pa.off) FROM parcel p JOIN pa ON pa.id = p.id WHERE p.transaction_id = t.id) AS new_area,
             (SELECT sum(pa.off) FROM pa WHERE pa.id IN (SELECT DISTINCT u.cadastre_object_id
                                                        FROM (SELECT unnest(t.target_parcels) AS u))) AS old_area
      FROM t)
SELECT id AS target_id,
       CASE WHEN old_area > 0 THEN abs(coalesce(new_area, 0) - old_area) < old_area * 0.001 END AS vl FROM v
"""

RULE_SERVICE_CANCELS_A_TITLE_SQL = f"""
SELECT s.id AS target_id,
       EXISTS (SELECT 1 FROM registry_txn r WHERE r.from_service_id = s.id AND len(r.target_ba_unit_ids) > 0) AS vl
FROM {current_sql("service_log")} s WHERE s.request_type_code = 'cancelProperty'
"""

RULE_SERVICE_POWER_OF_ATTORNEY_DOCUMENT_SQL = f"""
SELECT s.id AS target_id,
       (SELECT count(*) FROM source_doc d JOIN registry_txn r ON r.id = d.transaction_id
        WHERE r.from_service_id = s.id AND d.type_code = 'powerOfAttorney') = 1 AS vl
FROM {current_sql("service_log")} s WHERE s.request_type_code = 'regnPowerOfAttorney'
"""

RULE_DOCUMENT_NOT_PENDING_SQL = f"""
SELECT d.id AS target_id,
       CASE WHEN d.transaction_id IN (SELECT r.id FROM registry_txn r JOIN {current_sql("service_log")} s
                                      ON s.id = r.from_service_id
                                      WHERE s.request_type_code IN ('regnPowerOfAttorney', 'regnStandardDocument'))
            THEN coalesce(d.status_code <> 'pending', true) END AS vl
FROM source_doc d
"""

_SERVICE_TITLES = f"""sv AS (SELECT * FROM {current_sql("service_log")}),
pr AS (SELECT DISTINCT application_id, u.name_firstpart AS pf, u.name_lastpart AS pl, u.total_value AS tv
       FROM (SELECT id AS application_id, unnest(properties) AS u FROM {current_sql("application_log")})),
nt AS (SELECT DISTINCT sv.id AS sid, b.id AS bid, pr.tv FROM sv JOIN pr ON pr.application_id = sv.application_id
       JOIN ba_unit b ON b.name_firstpart = pr.pf AND b.name_lastpart = pr.pl)"""

RULE_SERVICE_TITLES_HAVE_CURRENT_PARCELS_SQL = f"""
WITH {_SERVICE_TITLES}
SELECT sv.id AS target_id,
       (SELECT bool_and(EXISTS (SELECT 1 FROM ba_unit b JOIN parcel p ON list_contains(b.parcel_ids, p.id)
                                WHERE b.id = x.bid AND p.status_code = 'current' AND p.geom_wkb IS NOT NULL))
        FROM (SELECT DISTINCT bid FROM nt WHERE nt.sid = sv.id) x) AS vl
FROM sv WHERE sv.request_type_code IN ('cadastreChange', 'redefineCadastre')
"""

RULE_SERVICE_TITLES_WITHOUT_PRIMARY_RIGHT_SQL = f"""
WITH {_SERVICE_TITLES}
SELECT sv.id AS target_id,
       NOT EXISTS (SELECT 1 FROM nt JOIN rrr r ON r.ba_unit_id = nt.bid AND r.is_primary WHERE nt.sid = sv.id) AS vl
FROM sv WHERE sv.request_type_code = 'newDigitalTitle'
"""

RULE_SERVICE_MORTGAGE_BELOW_VALUE_SQL = f"""
WITH {_SERVICE_TITLES}
SELECT sv.id AS target_id,
       (SELECT bool_and(r.amount < nt.tv) FROM nt JOIN rrr r ON r.ba_unit_id = nt.bid
        WHERE nt.sid = sv.id AND r.type_code = 'mortgage' AND r.status_code = 'pending') AS vl
FROM sv WHERE sv.request_type_code IN ('mortgage', 'varyMortgage')
"""

RULE_TRANSACTION_DOCUMENT_TYPES_ALLOWED_SQL = f"""
SELECT r.id AS target_id,
       NOT EXISTS (SELECT 1 FROM source_doc d WHERE d.transaction_id = r.id AND NOT EXISTS (
                   SELECT 1 FROM code_list c WHERE c.list_name = 'source_type' AND c.code = d.type_code
                   AND c.status = 'c' AND coalesce(c.flag, false))) AS vl
FROM registry_txn r
WHERE r.from_service_id IN (SELECT id FROM {current_sql("service_log")}
                            WHERE request_type_code IN ('regnPowerOfAttorney', 'regnStandardDocument'))
"""

RULE_APPLICATION_PUBLIC_DISPLAY_OVER_SQL = f"""
WITH a AS (SELECT id FROM {current_sql("application_log")}),
s AS (SELECT * FROM {current_sql("service_log")}),
blk AS (SELECT DISTINCT s.application_id, trim(p.name_lastpart) AS block
        FROM s JOIN registry_txn r ON r.from_service_id = s.id JOIN ba_unit b ON b.transaction_id = r.id
        JOIN parcel p ON list_contains(b.parcel_ids, p.id)
        WHERE s.request_type_code = 'systematicRegn' AND s.status_code = 'completed')
SELECT a.id AS target_id,
       NOT EXISTS (SELECT 1 FROM blk JOIN source_doc d ON trim(d.reference_nr) = blk.block
                   WHERE blk.application_id = a.id AND d.expiration_date >= DATE '2026-06-30') AS vl
FROM a
"""

RULE_APPLICATION_FRONT_DESK_SERVICES_SQL = f"""
WITH {_APPS}
SELECT a.id AS target_id,
       CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.application_id = a.id AND s.action_code <> 'cancel'
                         AND s.request_type_code IN ('serviceEnquiry', 'documentCopy', 'cadastrePrint',
                                                     'surveyPlanCopy', 'titleSearch'))
            THEN false END AS vl
FROM a
"""
