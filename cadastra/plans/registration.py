"""Systematic-registration reports per block: status, progress and management counters.

Systematic registration surveys and titles a district block by block.  The
*registration chain* links a ``systematicRegn`` service to its application,
the transaction it started, the titles that transaction created and their
parcels; a parcel's block is its trimmed plan name.  Every report below is
built from that chain once, plus public notices (documents that announce a
block), objections (``lodgeObjection`` services on applications naming a
title of the block) and ownership rights, and is one grouped aggregation
over blocks rather than a loop that reruns each measure per block.

All these tables grow with the register, so they are merged: many joins that
each send a table that still seems small through the driver add up there.

Periods are half-open, ``[from, to + 1 day)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.sources.registry import official_area_of, open_registry

# The whole span of the extract: a systematic registration runs for years.
PERIOD = (dt.date(2019, 1, 1), dt.date(2026, 6, 30))
AS_OF = dt.date(2026, 6, 30)
PRIVATE_OWNERSHIP = ("ownership", "apartment", "commonOwnership")
STATE_OWNERSHIP = "stateOwnership"
LAND_USES = ("residential", "commercial", "industrial", "agricultural")


def _bounds(frm: dt.date, to: dt.date):
    if to < frm:
        frm, to = to, frm
    return dt.datetime.combine(frm, dt.time()), dt.datetime.combine(to + dt.timedelta(days=1), dt.time())


def _within(col, start, end):
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(start)) & (c < F.lit(end))


def _join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    return left.join(right.hint("merge"), on, how)


def chain(reg) -> DataFrame:
    """One row per (application, service, transaction, title, parcel) of a
    systematic registration, with the parcel's block, land use and official area."""
    def build():
        svc = reg.services.filter(F.col("request_type_code") == "systematicRegn").select(
            F.col("id").alias("service_id"), "application_id", F.col("status_code").alias("service_status"))
        apps = reg.applications.select(
            F.col("id").alias("application_id"), "nr", F.col("status_code").alias("app_status"),
            F.col("lodging_datetime").alias("app_lodged"), F.col("change_time").alias("app_changed"))
        txn = reg.registry_txn.select(F.col("id").alias("transaction_id"), F.col("from_service_id").alias("service_id"))
        bu = reg.ba_unit.select(F.col("id").alias("ba_unit_id"), "transaction_id")
        parcels = reg.parcel.select(
            F.col("id").alias("parcel_id"), F.trim("name_lastpart").alias("block"),
            F.coalesce("land_use_code", F.lit("residential")).alias("land_use"),
            F.col("status_code").alias("parcel_status"), official_area_of("areas").alias("official_area"))
        titles = _join(_join(_join(svc, apps, "application_id"), txn, "service_id"), bu, "transaction_id")
        return _join(_join(titles, reg.title_parcels(), "ba_unit_id"), parcels, "parcel_id")
    return reg.view("registration:chain", build)


def systematic_applications(reg) -> DataFrame:
    """One row per application with a systematic registration: its status and
    times, ``service_done`` (such a service is completed), and how many of the
    titles made for it have a registered parcel (``titled``) or none (``bare``)."""
    def build():
        services = reg.services.filter(F.col("request_type_code") == "systematicRegn").select(
            F.col("id").alias("service_id"), "application_id", (F.col("status_code") == "completed").alias("done"))
        parcels = _join(reg.title_parcels(), reg.parcel.select(F.col("id").alias("parcel_id")), "parcel_id", "left_semi")
        made = _join(reg.registry_txn.select(F.col("id").alias("transaction_id"), F.col("from_service_id").alias("service_id")),
                     reg.ba_unit.select(F.col("id").alias("ba_unit_id"), "transaction_id"), "transaction_id")
        titles = (_join(made, parcels.select("ba_unit_id").distinct().withColumn("has_parcel", F.lit(True)), "ba_unit_id", "left")
                  .groupBy("service_id").agg(F.count("has_parcel").alias("titled"), F.count_if(F.col("has_parcel").isNull()).alias("bare")))
        per_application = _join(services, titles, "service_id", "left").groupBy("application_id").agg(
            F.bool_or("done").alias("service_done"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("titled", "bare")])
        applications = reg.applications.select(
            F.col("id").alias("application_id"), F.col("status_code").alias("app_status"),
            F.col("lodging_datetime").alias("app_lodged"), F.col("change_time").alias("app_changed"))
        return _join(applications, per_application, "application_id")
    return reg.view("registration:applications", build)


def notices(reg) -> DataFrame:
    """Public notices per block: recorded and expiry dates."""
    return reg.source_doc.filter(F.col("type_code") == "publicNotification").select(
        F.trim("reference_nr").alias("block"), "recordation", "expiration_date")


def objections(reg) -> DataFrame:
    """Objection services with the blocks of the titles their application names
    (by title id or by name)."""
    def build():
        obj = reg.services.filter(F.col("request_type_code") == "lodgeObjection").select(
            F.col("id").alias("objection_id"), "application_id", F.col("status_code").alias("objection_status"),
            F.col("lodging_datetime").alias("objection_lodged"), F.col("change_time").alias("objection_changed"))
        props = reg.application_properties()
        titles = reg.ba_unit.select(F.col("id").alias("ba_unit_id"), "name_firstpart", "name_lastpart")
        by_id = props.filter(F.col("ba_unit_id").isNotNull()).select("application_id", "ba_unit_id")
        by_name = _join(props.drop("ba_unit_id"), titles, ["name_firstpart", "name_lastpart"]) \
            .select("application_id", "ba_unit_id")
        named = by_id.unionByName(by_name).distinct()
        plans = reg.parcel.select(F.col("id").alias("parcel_id"), F.trim("name_lastpart").alias("block"))
        blocks = _join(reg.title_parcels(), plans, "parcel_id").select("ba_unit_id", "block").distinct()
        return _join(_join(obj, named, "application_id"), blocks, "ba_unit_id").select(
            "objection_id", "objection_status", "objection_lodged", "objection_changed", "block").distinct()
    return reg.view("registration:objections", build)


def _owner_kinds(reg) -> DataFrame:
    """Per title, whether it has private and state ownership holders."""
    return reg.rrr.filter(F.size("holders") > 0).groupBy("ba_unit_id").agg(
        F.bool_or(F.col("type_code").isin(*PRIVATE_OWNERSHIP)).alias("private"),
        F.bool_or(F.col("type_code") == STATE_OWNERSHIP).alias("state"))


def _attached_documents(reg) -> DataFrame:
    links = reg.applications.select(F.col("id").alias("application_id"),
                                    F.explode(F.array_distinct("source_ids")).alias("source_id"))
    return _join(links, reg.source_doc.select(F.col("id").alias("source_id"), "type_code"), "source_id")


# ---------------------------------------------------------------------------
# status


def registration_status(spark: SparkSession, base, frm: dt.date = PERIOD[0], to: dt.date = PERIOD[1],
                        block: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Twelve counts per block for applications active in the period.

    An application counts as one with parcels when every title made for it has
    one, else as one without.  ``block`` filters blocks by the registry's name matcher style substring
    test (case-insensitive); when no block matches, one row named ``none``
    with zero counts is returned."""
    reg = open_registry(spark, base)
    start, end = _bounds(frm, to)
    c = chain(reg).filter(_within("app_lodged", start, end) | _within("app_changed", start, end))
    if block is not None:
        c = c.filter(F.instr(F.lower("block"), block.lower()) > 0)
    docs = _attached_documents(reg).groupBy("application_id").agg(
        F.count_if(F.col("type_code") == "systematicRegn").alias("n_sys_docs"),
        F.bool_or(F.col("type_code") == "title").alias("has_title_doc"))
    expired = (notices(reg).filter(_within(F.col("recordation").cast("timestamp_ntz"), start, end)
                                   & (F.col("expiration_date") < F.lit(as_of)))
               .select("block").distinct().withColumn("notice_expired", F.lit(True)))
    owners = _owner_kinds(reg)
    bare = systematic_applications(reg).select("application_id", "bare")
    facts = _join(_join(c, docs, "application_id", "left"), bare, "application_id")
    facts = _join(_join(facts, expired, "block", "left"), owners, "ba_unit_id", "left")
    untitled = (_join(reg.parcel.filter(F.col("status_code") == "current"),
                      reg.title_parcels().select(F.col("parcel_id").alias("id")), "id", "left_anti")
                .groupBy(F.trim("name_lastpart").alias("block")).agg(F.count("*").alias("parcels_without_title")))
    in_block = (reg.parcel.filter(F.col("status_code") == "current")
                .groupBy(F.trim("name_lastpart").alias("block")).agg(F.count("*").alias("parcels")))
    obj = (objections(reg).filter(F.col("objection_status") != "cancelled")
           .groupBy("block").agg(F.countDistinct("objection_id").alias("objections")))
    app = F.col("application_id")
    per = facts.groupBy("block").agg(
        F.countDistinct(app).alias("applications"),
        F.countDistinct(F.when(F.col("bare") == 0, app)).alias("applications_with_parcel"),
        F.countDistinct(F.when(F.col("bare") > 0, app)).alias("applications_without_parcel"),
        F.countDistinct(F.when(F.coalesce("n_sys_docs", F.lit(0)) == 0, app)).alias("applications_without_documents"),
        F.countDistinct(F.when(F.col("notice_expired"), app)).alias("notice_expired"),
        F.countDistinct(F.when(F.col("notice_expired") & ~F.coalesce("has_title_doc", F.lit(False)), app))
        .alias("expired_without_title_document"),
        F.countDistinct(F.when(F.col("notice_expired") & F.coalesce("has_title_doc", F.lit(False)), app))
        .alias("expired_with_title_document"),
        F.countDistinct(F.when(F.col("private"), F.col("parcel_id"))).alias("private_land"),
        F.countDistinct(F.when(F.col("state"), F.col("parcel_id"))).alias("state_land"))
    out = _join(_join(_join(per, untitled, "block", "left"), obj, "block", "left"), in_block, "block", "left")
    cols = ["applications", "applications_with_parcel", "parcels_without_title", "objections",
            "applications_without_documents", "notice_expired", "expired_without_title_document",
            "expired_with_title_document", "private_land", "state_land", "parcels", "applications_without_parcel"]
    out = out.select("block", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in cols])
    # the 'none' row, made from the block count only when no block matched
    none = (out.agg(F.count("*").alias("__n")).filter(F.col("__n") == 0)
            .select(F.lit("none").alias("block"), *[F.lit(0).cast("bigint").alias(k) for k in cols]))
    return out.unionByName(none)


def _combine_rows(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row global aggregates:
    stacked, then folded with a last aggregate (no join)."""
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = []
    for f in frames:
        cols += [c for c in f.columns if c not in cols]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


# ---------------------------------------------------------------------------
# progress


def registration_progress(spark: SparkSession, base, frm: dt.date = PERIOD[0], to: dt.date = PERIOD[1],
                          block: str | None = None) -> DataFrame:
    """Seven progress measures per block and a ``Total`` row.

    Measures: applications lodged in the period; ``completed/all`` parcels of
    the block's registrations; objections lodged and cancelled in the period;
    applications whose block notice was recorded in the period; certificates
    prepared (titles of approved or completed registrations); certificates
    issued (``documentCopy`` services whose note names the block).  The total
    is recounted over all blocks (ignoring ``block``), not summed."""
    reg = open_registry(spark, base)
    start, end = _bounds(frm, to)
    c = chain(reg)
    recorded = (notices(reg).filter(_within(F.col("recordation").cast("timestamp_ntz"), start, end))
                .select("block").distinct().withColumn("noticed", F.lit(True)))
    copies = (reg.services.filter(F.col("request_type_code") == "documentCopy")
              .select(F.col("id").alias("copy_id"), F.trim("action_notes").alias("block")))
    obj = objections(reg)

    def measures(chain_df, obj_df, copies_df, group):
        keys = [group] if group else []
        app = F.col("application_id")
        m = chain_df.join(recorded, "block", "left").groupBy(*keys).agg(
            F.countDistinct(F.when(_within("app_lodged", start, end), app)).alias("applications_lodged"),
            F.countDistinct(F.when(F.col("service_status") == "completed", F.col("parcel_id"))).alias("__done"),
            F.countDistinct("parcel_id").alias("__all"),
            F.countDistinct(F.when(F.col("noticed"), app)).alias("applications_noticed"),
            F.countDistinct(F.when(F.col("app_status").isin("approved", "completed"), F.col("ba_unit_id")))
            .alias("certificates_prepared"))
        o = obj_df.groupBy(*keys).agg(
            F.countDistinct(F.when(_within("objection_lodged", start, end), F.col("objection_id")))
            .alias("objections_lodged"),
            F.countDistinct(F.when((F.col("objection_status") == "cancelled")
                                   & _within("objection_changed", start, end), F.col("objection_id")))
            .alias("objections_cancelled"))
        cp = copies_df.groupBy(*keys).agg(F.countDistinct("copy_id").alias("certificates_issued"))
        if keys:
            j = m.join(o, keys, "left").join(cp, keys, "left")
        else:
            j = _combine_rows(m, o, cp)
        return j

    blocks_chain, blocks_obj, blocks_copies = c, obj, copies.join(c.select("block").distinct(), "block", "left_semi")
    if block is not None:
        keep = F.instr(F.lower("block"), block.lower()) > 0
        blocks_chain, blocks_obj, blocks_copies = c.filter(keep), obj.filter(keep), blocks_copies.filter(keep)
    per = measures(blocks_chain, blocks_obj, blocks_copies, "block")
    total = measures(c, obj, copies.join(c.select("block").distinct(), "block", "left_semi"), None) \
        .withColumn("block", F.lit("Total"))
    cols = ["applications_lodged", "objections_lodged", "objections_cancelled", "applications_noticed",
            "certificates_prepared", "certificates_issued"]

    def shape(df):
        return df.select("block", F.concat(F.coalesce("__done", F.lit(0)).cast("string"), F.lit("/"),
                                            F.coalesce("__all", F.lit(0)).cast("string")).alias("completed_parcels"),
                         *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in cols])
    return shape(per).unionByName(shape(total))


# ---------------------------------------------------------------------------
# management counters


def registration_management(spark: SparkSession, base, frm: dt.date = PERIOD[0], to: dt.date = PERIOD[1],
                            as_of: dt.date = AS_OF) -> DataFrame:
    """Thirty-three counters of systematic registration as a long table.

    Counters 1-20 are overall: applications (1), with a parcel (2), with the
    service completed (3), approved (4), archived (5); objections received
    (6) and solved (7); parcels whose block notice is running (8) or expired
    (9); parcels in approved applications (10) and their area (11); count and
    area per land use (12-19); distinct private owners per gender (20).
    Counters 21-33 repeat 8-20 per block.  Output: counter, block (null for
    overall counters), descr, value (a number, or an area where descr says so)."""
    reg = open_registry(spark, base)
    start, end = _bounds(frm, to)
    c = chain(reg).filter(_within("app_lodged", start, end) | _within("app_changed", start, end))
    apps = systematic_applications(reg).filter(_within("app_lodged", start, end) | _within("app_changed", start, end))
    overall_apps = apps.agg(
        F.count("*").alias("c1"), F.count_if(F.col("titled") > 0).alias("c2"), F.count_if("service_done").alias("c3"),
        F.count_if(F.col("app_status") == "approved").alias("c4"), F.count_if(F.col("app_status") == "completed").alias("c5"))
    obj = objections(reg).filter(_within("objection_lodged", start, end) | _within("objection_changed", start, end))
    overall_obj = obj.agg(
        F.countDistinct("objection_id").alias("c6"),
        F.countDistinct(F.when(F.col("objection_status") == "completed", F.col("objection_id"))).alias("c7"))
    # per-parcel facts for counters 8-20, computed once, grouped overall and per block
    nt = (notices(reg).groupBy("block").agg(F.max("expiration_date").alias("notice_until")))
    parcels = _join(c.groupBy("parcel_id", "block", "land_use", "official_area")
                    .agg(F.bool_or(F.col("app_status").isin("approved", "completed")).alias("approved")), nt, "block", "left")
    owners = _join(reg.rrr_holders().filter(F.col("type_code").isin(*PRIVATE_OWNERSHIP)),
                   reg.party.select(F.col("id").alias("party_id"), "gender_code"), "party_id").select(
                       "ba_unit_id", "party_id", "gender_code")
    owned = _join(c.select("ba_unit_id", "block").distinct(), owners, "ba_unit_id")

    def parcel_counters(df, offset):
        """Counters 8-19 overall and per block in one pass (rollup over block)."""
        approved, pid = F.col("approved"), F.col("parcel_id")
        aggs = [F.countDistinct(F.when(F.col("notice_until") >= F.lit(as_of), pid)).alias(f"c{offset}"),
                F.countDistinct(F.when(F.col("notice_until") < F.lit(as_of), pid)).alias(f"c{offset + 1}"),
                F.countDistinct(F.when(approved, pid)).alias(f"c{offset + 2}"),
                F.sum(F.when(approved, F.col("official_area"))).alias(f"c{offset + 3}")]
        for i, lu in enumerate(LAND_USES):
            aggs.append(F.countDistinct(F.when(F.col("land_use") == lu, pid)).alias(f"c{offset + 4 + 2 * i}"))
            aggs.append(F.sum(F.when(F.col("land_use") == lu, F.col("official_area"))).alias(f"c{offset + 5 + 2 * i}"))
        return df.rollup("block").agg(
            *aggs, F.grouping("block").alias("__overall"))

    descr = {1: "applications", 2: "applications with a parcel", 3: "applications with the service completed",
             4: "applications approved", 5: "applications archived", 6: "objections received",
             7: "objections solved", 8: "parcels with a running notice", 9: "parcels with an expired notice",
             10: "parcels in approved applications", 11: "area in approved applications"}
    for i, lu in enumerate(LAND_USES):
        descr[12 + 2 * i] = f"{lu} parcels"
        descr[13 + 2 * i] = f"{lu} area"
    descr[20] = "private owners by gender"

    def long_rows(df, spec, blk, shift=F.lit(0)):
        """Unpivots one aggregate row per key into (counter, block, descr, value) rows."""
        items = F.array(*[F.struct(F.lit(k).alias("counter"), F.lit(descr[k]).alias("descr"),
                                   F.coalesce(F.col(f"c{k}"), F.lit(0)).cast("decimal(29,2)").alias("value")) for k in spec])
        return df.select(blk.alias("block"), shift.alias("__shift"), F.explode(items).alias("r")).select(
            (F.col("r.counter") + F.col("__shift")).alias("counter"), "block", "r.descr", "r.value")

    # counters 21-33 repeat 8-20 per block: the per-block rows of the rollups
    per_block = F.col("__overall") == 0
    blk = F.when(per_block, F.col("block"))
    shift = F.when(per_block, F.lit(13)).otherwise(F.lit(0))
    head = _combine_rows(overall_apps, overall_obj)
    out = long_rows(head, range(1, 8), F.lit(None).cast("string"))
    out = out.unionByName(long_rows(parcel_counters(parcels, 8), range(8, 20), blk, shift))
    g = (owned.cube("block", "gender_code").agg(F.countDistinct("party_id").alias("n"),
                                                 F.grouping("block").alias("__overall"),
                                                 F.grouping("gender_code").alias("__g"))
         .filter((F.col("__g") == 0) & F.col("gender_code").isNotNull()))
    genders = g.select((F.lit(20) + shift).alias("counter"), blk.alias("block"),
                       F.concat(F.lit(descr[20] + ": "), F.col("gender_code")).alias("descr"),
                       F.col("n").cast("decimal(29,2)").alias("value"))
    return out.unionByName(genders)
