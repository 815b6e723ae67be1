"""Validation rules on what a change does to titles, rights and documents.

They follow an application or service through its transactions to the rows
these made, and judge the outcome before it is registered.  As in ``rules``,
each returns ``(target_id, vl)``: true passes, false fails, null means that
the rule does not apply.  Facts are aggregated per title, application or
service before they are joined, so a title under many changes or an
application with many services stays one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions.text import name_tokens, tokens_match
from cadastra.operators.matching import token_match_join
from cadastra.plans.rules import _named_titles, application_services, application_targets
from cadastra.sources.registry import current_sql, open_registry

NEW_TITLE_SERVICES = ("newFreehold", "newApartment", "newState")
OWNERSHIP_RIGHTS = ("ownership", "apartment", "stateOwnership", "lease")
CAVEAT_CHANGES = ("varyCaveat", "removeCaveat")
DOCUMENT_SERVICES = ("regnPowerOfAttorney", "regnStandardDocument", "cnclPowerOfAttorney", "cnclStandardDocument")


# ---------------------------------------------------------------------------
# shared facts


def _service_transactions(reg) -> DataFrame:
    """(transaction_id, service_id, application_id, request_type_code) of
    transactions that came from a service."""
    return reg.view("rule:service_txn", lambda: reg.registry_txn.select(
        F.col("id").alias("transaction_id"), F.col("from_service_id").alias("service_id")).join(
        reg.services.select(F.col("id").alias("service_id"), "application_id", "request_type_code",
                            F.col("status_code").alias("service_status")), "service_id"))


def _application_rights(reg) -> DataFrame:
    """(application_id, ba_unit_id, nr, status_code) of the rights an application's transactions made."""
    return reg.rrr.select("transaction_id", "ba_unit_id", "nr", "status_code").join(
        _service_transactions(reg).select("transaction_id", "application_id"), "transaction_id")


def _application_titles(reg) -> DataFrame:
    """(application_id, ba_unit_id, status_code, parents) of the titles an application's transactions made."""
    return reg.ba_unit.select("transaction_id", F.col("id").alias("ba_unit_id"), "status_code", "parents").join(
        _service_transactions(reg).select("transaction_id", "application_id"), "transaction_id")


def _applications_with(reg, request_types: tuple) -> DataFrame:
    """Distinct target_id of applications with a service of the types, whatever its status."""
    return application_services(reg).filter(F.col("request_type_code").isin(*request_types)) \
        .select("target_id").distinct()


def _flag(targets: DataFrame, hits: DataFrame, name: str) -> DataFrame:
    """``targets`` with a boolean column that tells whether target_id is among ``hits``."""
    return targets.join(hits.select("target_id").distinct().withColumn(name, F.lit(True)), "target_id", "left") \
        .withColumn(name, F.coalesce(name, F.lit(False)))


def _parent_ids(parents: str) -> Column:
    return F.array_distinct(F.transform(parents, lambda p: p["from_ba_unit_id"]))


def _live_caveats(reg) -> DataFrame:
    return reg.rrr.filter((F.col("type_code") == "caveat") & F.col("status_code").isin("pending", "current"))


def _full_names(reg) -> DataFrame:
    """(party_id, full_name, last_name)."""
    return reg.party.select(
        F.col("id").alias("party_id"), "last_name",
        F.concat(F.coalesce("name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit(""))).alias("full_name"))


def _owners(reg) -> DataFrame:
    """Distinct (ba_unit_id, owner_name) of holders of current primary rights with a share."""
    return reg.view("rule:owners", lambda: reg.rrr.filter(
        (F.col("status_code") == "current") & F.col("is_primary") & (F.size("shares") > 0))
        .select("ba_unit_id", F.explode("holders").alias("party_id")).join(_full_names(reg), "party_id")
        .select("ba_unit_id", F.col("full_name").alias("owner_name")).distinct())


# ---------------------------------------------------------------------------
# documents of a service


def rule_service_required_documents(spark: SparkSession, base) -> DataFrame:
    """True when every document type the service's request type requires is
    attached to its application; null when it is cancelled or none is required."""
    reg = open_registry(spark, base)
    required = reg.codes("request_type").select(F.col("code").alias("request_type_code"), "required_source_types")
    attached = (reg.applications.select(F.col("id").alias("application_id"), F.explode("source_ids").alias("source_id"))
                .join(reg.source_doc.select(F.col("id").alias("source_id"), "type_code"), "source_id")
                .groupBy("application_id").agg(F.collect_set("type_code").alias("attached")))
    missing = F.array_except("required_source_types", F.coalesce("attached", F.array().cast("array<string>")))
    return (reg.services.select(F.col("id").alias("target_id"), "application_id", "request_type_code", "status_code")
            .join(F.broadcast(required), "request_type_code", "left").join(attached, "application_id", "left")
            .select("target_id", F.when((F.col("status_code") != "cancelled") & (F.size("required_source_types") > 0),
                                        F.size(missing) == 0).alias("vl")))


def _right_documents(reg) -> DataFrame:
    """(target_id, source_id) of the documents behind the rights a service made."""
    return reg.rrr.select("transaction_id", F.explode("source_ids").alias("source_id")).join(
        _service_transactions(reg).select("transaction_id", F.col("service_id").alias("target_id")),
        "transaction_id").select("target_id", "source_id")


def rule_service_documents_scanned(spark: SparkSession, base) -> DataFrame:
    """True when each document behind the service's transactions and rights has
    a scan, and so has each document it registered or cancelled itself."""
    reg = open_registry(spark, base)
    made = _service_transactions(reg).select("transaction_id", F.col("service_id").alias("target_id"),
                                             "request_type_code")
    listed = (reg.registry_txn.select(F.col("id").alias("transaction_id"), F.explode("source_ids").alias("source_id"))
              .join(made, "transaction_id").select("target_id", "source_id").union(_right_documents(reg)).distinct())
    scans = reg.source_doc.select(F.col("id").alias("source_id"), "transaction_id",
                                  F.col("ext_archive_id").isNotNull().alias("scanned"))
    registered = made.filter(F.col("request_type_code").isin(*DOCUMENT_SERVICES)).join(scans, "transaction_id")
    unscanned = (listed.join(scans, "source_id").select("target_id", "scanned")
                 .union(registered.select("target_id", "scanned")).filter(~F.col("scanned")))
    return _flag(reg.services.select(F.col("id").alias("target_id")), unscanned, "bad") \
        .select("target_id", (~F.col("bad")).alias("vl"))


def rule_service_right_documents_current(spark: SparkSession, base) -> DataFrame:
    """True when every document supporting the service's rights either has no
    status or is a current power of attorney or standard document."""
    reg = open_registry(spark, base)
    usable = F.col("status_code").isNull() | (
        (F.col("status_code") == "current") & F.col("type_code").isin("powerOfAttorney", "standardDocument"))
    bad = _right_documents(reg).join(
        reg.source_doc.filter(~usable).select(F.col("id").alias("source_id")), "source_id", "left_semi")
    return _flag(reg.services.select(F.col("id").alias("target_id")), bad, "bad") \
        .select("target_id", (~F.col("bad")).alias("vl"))


def rule_service_attorney_grantor_is_owner(spark: SparkSession, base) -> DataFrame:
    """True when whoever granted a power of attorney behind one of the service's
    rights is a current owner of that title; otherwise null, never false."""
    reg = open_registry(spark, base)
    grantors = (reg.rrr.select("transaction_id", "ba_unit_id", F.explode("source_ids").alias("source_id"))
                .join(reg.source_doc.filter(F.col("poa_person_name").isNotNull())
                      .select(F.col("id").alias("source_id"), "poa_person_name"), "source_id")
                .join(_service_transactions(reg).select("transaction_id", F.col("service_id").alias("target_id")),
                      "transaction_id")
                .select("target_id", "ba_unit_id", "poa_person_name").distinct())
    hits = token_match_join(grantors, "poa_person_name", _owners(reg), "owner_name", on=["ba_unit_id"])
    return _flag(reg.services.select(F.col("id").alias("target_id")), hits, "hit") \
        .select("target_id", F.when(F.col("hit"), F.lit(True)).alias("vl"))


# ---------------------------------------------------------------------------
# services


def rule_service_has_right_to_change(spark: SparkSession, base) -> DataFrame:
    """True when the service varies or cancels rights and a title its application
    names has a current right besides the primary one; otherwise null, never false."""
    reg = open_registry(spark, base)
    changing = reg.codes("request_type").filter(
        (F.col("status") == "c") & F.col("type_action_code").isin("vary", "cancel")) \
        .select(F.col("code").alias("request_type_code"))
    rights = reg.rrr.filter((F.col("status_code") == "current") & ~F.col("is_primary")).select("ba_unit_id").distinct()
    named = (_named_titles(reg).join(rights, "ba_unit_id", "left_semi")
             .select(F.col("target_id").alias("application_id")).distinct())
    hits = (reg.services.select(F.col("id").alias("target_id"), "application_id", "request_type_code")
            .join(F.broadcast(changing), "request_type_code", "left_semi").join(named, "application_id", "left_semi"))
    return _flag(reg.services.select(F.col("id").alias("target_id")), hits, "hit") \
        .select("target_id", F.when(F.col("hit"), F.lit(True)).alias("vl"))


def rule_service_title_area_equals_parcels(spark: SparkSession, base) -> DataFrame:
    """Per cadastreChange service: true when the official areas of the titles it
    created add up to those of the distinct parcels they list, exactly."""
    reg = open_registry(spark, base)

    def official(areas: str) -> Column:
        sizes = F.transform(F.filter(areas, lambda a: (a["type_code"] == "officialArea") & a["size"].isNotNull()),
                            lambda a: a["size"].cast("decimal(38,2)"))
        return F.aggregate(sizes, F.lit(0).cast("decimal(38,2)"), lambda x, y: (x + y).cast("decimal(38,2)"))

    made = _service_transactions(reg).filter(F.col("request_type_code") == "cadastreChange") \
        .select("transaction_id", F.col("service_id").alias("target_id"))
    titles = reg.ba_unit.select("transaction_id", "parcel_ids", official("areas").alias("size")) \
        .join(made, "transaction_id")
    listed = titles.select("target_id", F.explode("parcel_ids").alias("id")).distinct()
    parcels = listed.join(reg.parcel.select("id", official("areas").alias("size")), "id")
    difference = (titles.select("target_id", "size").union(parcels.select("target_id", -F.col("size")))
                  .groupBy("target_id").agg(F.sum("size").alias("difference")))
    return (reg.services.filter(F.col("request_type_code") == "cadastreChange").select(F.col("id").alias("target_id"))
            .join(difference, "target_id", "left")
            .select("target_id", (F.coalesce("difference", F.lit(0)) == 0).alias("vl")))


# ---------------------------------------------------------------------------
# applications that make or cancel titles


def rule_application_parents_have_one_primary_right(spark: SparkSession, base) -> DataFrame:
    """Per application making a new title: true when the prior titles of those it
    made rights on hold exactly one primary right, false when more; null when
    they hold none or no title is made."""
    reg = open_registry(spark, base)
    parents = (_application_rights(reg).select("application_id", "ba_unit_id").distinct()
               .join(reg.ba_unit.select(F.col("id").alias("ba_unit_id"), F.explode(_parent_ids("parents"))
                                        .alias("parent_id")), "ba_unit_id")
               .select(F.col("application_id").alias("target_id"), "parent_id").distinct())
    primary = reg.rrr.filter("is_primary").select(F.col("ba_unit_id").alias("parent_id"), "nr").distinct()
    counts = parents.join(primary, "parent_id").groupBy("target_id").agg(F.countDistinct("nr").alias("n"))
    return (_flag(application_targets(reg).select("target_id"), _applications_with(reg, NEW_TITLE_SERVICES), "applies")
            .join(counts, "target_id", "left")
            .select("target_id", F.when(F.col("applies") & (F.col("n") > 0), F.col("n") == 1).alias("vl")))


def rule_application_new_title_rights_allowed(spark: SparkSession, base) -> DataFrame:
    """Per application making a new title: false when a title it created carries
    a right that is neither primary nor ownership, apartment or lease."""
    reg = open_registry(spark, base)
    digital = reg.applications.filter(F.size("properties") > 0).select(F.col("id").alias("target_id")) \
        .join(_applications_with(reg, ("newDigitalTitle",)), "target_id", "left_semi")
    other = reg.rrr.filter(~F.col("is_primary") & ~F.col("type_code").isin(*OWNERSHIP_RIGHTS)) \
        .select("ba_unit_id").distinct()
    bad = _application_titles(reg).join(other, "ba_unit_id", "left_semi") \
        .select(F.col("application_id").alias("target_id"))
    targets = _flag(application_targets(reg).select("target_id"),
                    _applications_with(reg, NEW_TITLE_SERVICES).union(digital), "applies")
    return _flag(targets, bad, "bad").select("target_id", F.when(F.col("applies"), ~F.col("bad")).alias("vl"))


def _unsettled(reg, titles: DataFrame) -> DataFrame:
    """Rows (target_id, nr) of current rights on an application's ``titles``
    (target_id, ba_unit_id) for which it has no pending right of the same number."""
    pending = _application_rights(reg).filter(F.col("status_code") == "pending") \
        .select(F.col("application_id").alias("target_id"), "nr").distinct()
    current = reg.rrr.filter(F.col("status_code") == "current").select("ba_unit_id", "nr")
    return titles.distinct().join(current, "ba_unit_id").select("target_id", "nr").distinct() \
        .join(pending, ["target_id", "nr"], "left_anti")


def rule_application_parent_rights_carried_over(spark: SparkSession, base) -> DataFrame:
    """Per newFreehold application: true when every current right on the prior
    titles has a pending right of the same number made by the application."""
    reg = open_registry(spark, base)
    prior = _application_titles(reg).select(F.col("application_id").alias("target_id"),
                                            F.explode(_parent_ids("parents")).alias("ba_unit_id"))
    targets = _flag(application_targets(reg).select("target_id"), _applications_with(reg, ("newFreehold",)), "applies")
    return _flag(targets, _unsettled(reg, prior), "bad") \
        .select("target_id", F.when(F.col("applies"), ~F.col("bad")).alias("vl"))


def rule_application_new_title_replaces_parent(spark: SparkSession, base) -> DataFrame:
    """Per newFreehold application: true when it created a pending title that has a prior title."""
    reg = open_registry(spark, base)
    made = _application_titles(reg).filter((F.col("status_code") == "pending") & (F.size("parents") > 0)) \
        .select(F.col("application_id").alias("target_id"))
    targets = _flag(application_targets(reg).select("target_id"), _applications_with(reg, ("newFreehold",)), "applies")
    return _flag(targets, made, "made").select("target_id", F.when(F.col("applies"), F.col("made")).alias("vl"))


def rule_application_cancelled_title_rights_settled(spark: SparkSession, base) -> DataFrame:
    """Per cancelProperty application: true when it made pending rights, and one
    for the number of every current right on the titles its properties refer to."""
    reg = open_registry(spark, base)
    made = _application_rights(reg).filter(F.col("status_code") == "pending") \
        .select(F.col("application_id").alias("target_id"))
    titles = reg.application_properties().select(F.col("application_id").alias("target_id"), "ba_unit_id")
    targets = _flag(application_targets(reg).select("target_id"),
                    _applications_with(reg, ("cancelProperty",)), "applies")
    return _flag(_flag(targets, made, "made"), _unsettled(reg, titles), "bad") \
        .select("target_id", F.when(F.col("applies"), F.col("made") & ~F.col("bad")).alias("vl"))


# ---------------------------------------------------------------------------
# caveats and owners


def rule_application_varies_current_caveat(spark: SparkSession, base) -> DataFrame:
    """Per application naming a title under a live caveat: true when it varies or
    removes a caveat; null when no named title has one."""
    reg = open_registry(spark, base)
    caveats = _live_caveats(reg).select("ba_unit_id").distinct()
    under = _named_titles(reg).join(caveats, "ba_unit_id", "left_semi")
    targets = _flag(application_targets(reg).select("target_id"), under, "applies")
    return _flag(targets, _applications_with(reg, CAVEAT_CHANGES), "varies") \
        .select("target_id", F.when(F.col("applies"), F.col("varies")).alias("vl"))


def rule_application_varies_caveat_of_others(spark: SparkSession, base) -> DataFrame:
    """Per application sharing a property with another open caveat application:
    true when it varies or removes a caveat; null for the rest.

    Caveat applications are counted per property name and never paired, so a
    property that many applications name stays one row."""
    reg = open_registry(spark, base)
    lodging = (application_services(reg)
               .filter((F.col("request_type_code") == "caveat") & (F.col("status_code") != "cancelled"))
               .select("target_id").distinct())
    open_caveats = application_targets(reg).filter(~F.col("status_code").isin("completed", "annulled")) \
        .join(lodging, "target_id", "left_semi")
    props = reg.application_properties().select(F.col("application_id").alias("target_id"), "name_firstpart",
                                                "name_lastpart").distinct()
    props = _flag(props, open_caveats, "own")
    counts = props.groupBy("name_firstpart", "name_lastpart").agg(F.count_if("own").alias("n")).filter("n > 0")
    shared = props.join(counts, ["name_firstpart", "name_lastpart"]).filter(F.col("n") > F.col("own").cast("int"))
    targets = _flag(application_targets(reg).select("target_id"), shared, "applies")
    return _flag(targets, _applications_with(reg, CAVEAT_CHANGES), "varies") \
        .select("target_id", F.when(F.col("applies"), F.col("varies")).alias("vl"))


def rule_application_contact_is_owner(spark: SparkSession, base) -> DataFrame:
    """True when the contact person has the name of a current owner of a title
    the application names; otherwise null, never false."""
    reg = open_registry(spark, base)
    contacts = (reg.applications.select(F.col("id").alias("target_id"), F.col("contact_person_id").alias("party_id"))
                .join(_full_names(reg), "party_id")
                .select("target_id", name_tokens("full_name").alias("full"), name_tokens("last_name").alias("last")))
    owners = _named_titles(reg).select("target_id", "ba_unit_id").join(_owners(reg), "ba_unit_id") \
        .select("target_id", "owner_name")
    same = F.coalesce(tokens_match(F.col("full"), F.col("owner_name")), F.lit(False)) \
        | F.coalesce(tokens_match(F.col("last"), F.col("owner_name")), F.lit(False))
    hits = contacts.join(owners, "target_id").filter(same)
    return _flag(application_targets(reg).select("target_id"), hits, "hit") \
        .select("target_id", F.when(F.col("hit"), F.lit(True)).alias("vl"))


# ---------------------------------------------------------------------------
# titles and rights


def rule_title_no_other_pending_change(spark: SparkSession, base) -> DataFrame:
    """Per title that a transaction targets: true when no other pending change
    affects it.

    False when several transactions target it and one is not approved, when a
    lodged application that is not cancelling the title made a right on it, or
    when it has a pending right and two applications target it."""
    reg = open_registry(spark, base)
    made = _service_transactions(reg).select("transaction_id", "application_id")
    targeted = reg.registry_txn.select(F.col("id").alias("transaction_id"), "status_code",
                                       F.explode(F.array_distinct("target_ba_unit_ids")).alias("target_id"))
    counts = targeted.join(made, "transaction_id", "left").groupBy("target_id").agg(
        F.count("*").alias("n"), F.bool_or(F.col("status_code") != "approved").alias("open"),
        (F.min("application_id") < F.max("application_id")).alias("several"))

    cancelling = (reg.application_properties().select(F.col("application_id").alias("target_id"), "ba_unit_id")
                  .join(application_targets(reg).filter(~F.col("status_code").isin("annulled", "approved")),
                        "target_id", "left_semi")
                  .join(application_services(reg).filter((F.col("request_type_code") == "cancelProperty")
                                                         & (F.col("status_code") != "cancelled")),
                        "target_id", "left_semi")
                  .select(F.col("target_id").alias("application_id"), "ba_unit_id"))
    lodged = reg.applications.filter(F.col("status_code") == "lodged").select(F.col("id").alias("application_id"))
    elsewhere = (_application_rights(reg).join(lodged, "application_id", "left_semi")
                 .join(cancelling, ["application_id", "ba_unit_id"], "left_anti")
                 .select(F.col("ba_unit_id").alias("target_id")))
    pending = reg.rrr.filter(F.col("status_code") == "pending").select(F.col("ba_unit_id").alias("target_id"))

    titles = counts.join(reg.ba_unit.select(F.col("id").alias("target_id")), "target_id", "left_semi")
    clash = (((F.col("n") > 1) & F.col("open")) | F.col("elsewhere")
             | (F.col("pending") & F.coalesce("several", F.lit(False))))
    return _flag(_flag(titles, elsewhere, "elsewhere"), pending, "pending").select("target_id", (~clash).alias("vl"))


def rule_title_keeps_an_owner(spark: SparkSession, base) -> DataFrame:
    """True when the name of some holder on a prior title is that of a holder on
    the title, false when none is; null when no prior title has a holder."""
    reg = open_registry(spark, base)
    holders = (reg.rrr.select("ba_unit_id", F.explode("holders").alias("party_id")).distinct()
               .join(_full_names(reg), "party_id").select("ba_unit_id", "full_name").distinct())
    prior = (reg.ba_unit.select(F.col("id").alias("target_id"), F.explode(_parent_ids("parents")).alias("ba_unit_id"))
             .join(holders, "ba_unit_id").select("target_id", F.col("full_name").alias("prior_name")).distinct())
    own = holders.withColumnRenamed("ba_unit_id", "target_id") \
        .join(prior.select("target_id"), "target_id", "left_semi")
    kept = token_match_join(prior, "prior_name", own, "full_name", on=["target_id"])
    return _flag(_flag(reg.ba_unit.select(F.col("id").alias("target_id")), prior, "applies"), kept, "kept") \
        .select("target_id", F.when(F.col("applies"), F.col("kept")).alias("vl"))


def rule_right_mortgage_rank_free(spark: SparkSession, base) -> DataFrame:
    """Per right: true when no other current mortgage on the title has the
    mortgage's rank, or when as many rows not current share the number of such
    a mortgage (a variation); null for other rights.

    Rows are counted per title, rank and number, and never paired."""
    reg = open_registry(spark, base)
    rank, number = ["ba_unit_id", "mortgage_ranking"], ["ba_unit_id", "mortgage_ranking", "nr"]
    current = F.col("status_code") == "current"
    per_number = reg.rrr.filter(F.col("type_code") == "mortgage").groupBy(*number).agg(
        F.count_if(current).alias("number_current"), F.count_if(~current).alias("number_other"))
    per_rank = per_number.filter("number_current > 0").groupBy(*rank).agg(
        F.sum("number_current").alias("rank_current"), F.sum("number_other").alias("rank_other"))
    own = current.cast("int")
    clashing = F.coalesce("rank_current", F.lit(0)) - F.when(F.col("rank_current").isNotNull(), own).otherwise(0)
    # a current row that is the only one of its number takes that number's other rows out of the count
    varied = F.col("rank_other") - F.when(current & (F.col("number_current") == 1), F.col("number_other")).otherwise(0)
    return (reg.rrr.select(F.col("id").alias("target_id"), *number, "type_code", "status_code")
            .join(per_rank, rank, "left").join(per_number, number, "left")
            .select("target_id", F.when(F.col("type_code") == "mortgage", (clashing == 0) | (varied == clashing))
                    .alias("vl")))


def rule_right_not_blocked_by_caveat(spark: SparkSession, base) -> DataFrame:
    """Per right: whether a caveat on its title lets it be registered.

    True when the right is itself a live caveat of an application that deals
    with caveats only, when a current caveat is being varied or removed, or
    when the varied current caveats are as many as the live ones; null when
    the title has no live caveat; otherwise false."""
    reg = open_registry(spark, base)
    made = _service_transactions(reg).select("transaction_id", "application_id", "request_type_code", "service_status")
    mixed = (application_services(reg).filter((F.col("status_code") != "cancelled")
                                              & ~F.col("request_type_code").isin("caveat", *CAVEAT_CHANGES))
             .select(F.col("target_id").alias("application_id")).distinct())
    caveat_only = (made.filter(F.col("application_id").isNotNull()).join(mixed, "application_id", "left_anti")
                   .select("transaction_id").withColumn("caveat_only", F.lit(True)))
    is_current = F.col("status_code") == "current"
    per_title = (_live_caveats(reg).select("ba_unit_id", "nr", "status_code", "transaction_id")
                 .join(made, "transaction_id", "left").groupBy("ba_unit_id").agg(
                     F.count("*").alias("live"),
                     F.bool_or(F.coalesce(is_current & F.col("service_status").isin("lodged", "pending")
                                          & F.col("request_type_code").isin(*CAVEAT_CHANGES), F.lit(False)))
                     .alias("changing"),
                     F.countDistinct(F.when(is_current & (F.col("request_type_code") == "varyCaveat"), F.col("nr")))
                     .alias("varied")))
    is_live = (F.col("type_code") == "caveat") & F.col("status_code").isin("pending", "current")
    return (reg.rrr.select(F.col("id").alias("target_id"), "ba_unit_id", "transaction_id", "type_code", "status_code")
            .join(per_title, "ba_unit_id", "left").join(caveat_only, "transaction_id", "left")
            .select("target_id", F.when(F.col("live").isNull(), F.lit(None).cast("boolean"))
                    .otherwise((is_live & F.coalesce("caveat_only", F.lit(False))) | F.col("changing")
                               | (F.col("varied") == F.col("live"))).alias("vl")))


def rule_block_titles_have_parcels(spark: SparkSession, base) -> DataFrame:
    """Per block (trimmed plan name of the parcels): false when an application
    whose completed systematic registration reaches the block also has a title
    without parcels."""
    reg = open_registry(spark, base)
    done = (application_services(reg)
            .filter((F.col("request_type_code") == "systematicRegn") & (F.col("status_code") == "completed"))
            .select(F.col("target_id").alias("application_id")).distinct())
    props = reg.application_properties().select("application_id", "ba_unit_id").distinct() \
        .join(done, "application_id", "left_semi")
    empty = reg.ba_unit.filter(F.size("parcel_ids") == 0).select(F.col("id").alias("ba_unit_id"))
    faulty = props.join(empty, "ba_unit_id", "left_semi").select("application_id").distinct()
    measured = reg.parcel.filter(F.exists("areas", lambda a: a["type_code"] == "officialArea")) \
        .select(F.col("id").alias("parcel_id"), F.trim("name_lastpart").alias("target_id"))
    bad = (props.join(faulty, "application_id", "left_semi").select("ba_unit_id").distinct()
           .join(reg.title_parcels(), "ba_unit_id").join(measured, "parcel_id"))
    blocks = reg.parcel.select(F.trim("name_lastpart").alias("target_id")).filter("target_id IS NOT NULL").distinct()
    return _flag(blocks, bad, "bad").select("target_id", (~F.col("bad")).alias("vl"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the registry tables as views): one correlated
# statement per target row.

_LIVE = f"""a AS (SELECT * FROM {current_sql("application_log")}),
s AS (SELECT * FROM {current_sql("service_log")}),
t AS (SELECT r.id, r.from_service_id, s.application_id, s.request_type_code, s.status_code AS service_status
      FROM registry_txn r JOIN s ON s.id = r.from_service_id),
p AS (SELECT id AS application_id, u.name_firstpart AS pf, u.name_lastpart AS pl, u.ba_unit_id
      FROM (SELECT id, unnest(properties) AS u FROM a)),
named AS (SELECT DISTINCT p.application_id, b.id FROM p JOIN ba_unit b
          ON b.name_firstpart = p.pf AND b.name_lastpart = p.pl),
parent AS (SELECT id, u.from_ba_unit_id AS parent_id FROM (SELECT id, unnest(parents) AS u FROM ba_unit))"""

_NAMES = """full_name AS (SELECT id, last_name, coalesce(name, '') || ' ' || coalesce(last_name, '') AS name FROM party),
holder AS (SELECT id AS rrr_id, ba_unit_id, unnest(holders) AS party_id FROM rrr),
owner AS (SELECT h.ba_unit_id, f.name FROM holder h JOIN rrr r ON r.id = h.rrr_id JOIN full_name f ON f.id = h.party_id
          WHERE r.status_code = 'current' AND r.is_primary AND len(r.shares) > 0)"""


def _names_match(term: str, text: str) -> str:
    tokens = f"list_filter(regexp_split_to_array(lower({term}), '[^a-z0-9]'), lambda w: w <> '')"
    return (f"(len({tokens}) > 0 AND len(list_filter({tokens}, lambda w: NOT contains(lower({text}), w))) = 0)")


RULE_SERVICE_REQUIRED_DOCUMENTS_SQL = f"""
WITH {_LIVE},
c AS (SELECT DISTINCT code, required_source_types AS types FROM code_list WHERE list_name = 'request_type'),
d AS (SELECT x.id, sd.type_code FROM (SELECT id, unnest(source_ids) AS sid FROM a) x JOIN source_doc sd ON sd.id = sid)
SELECT s.id AS target_id,
       CASE WHEN s.status_code = 'cancelled' OR coalesce(len(c.types), 0) = 0 THEN NULL
            ELSE (SELECT count(DISTINCT d.type_code) FROM d WHERE d.id = s.application_id
                  AND list_contains(c.types, d.type_code)) = len(list_distinct(c.types)) END AS vl
FROM s LEFT JOIN c ON c.code = s.request_type_code
"""

RULE_SERVICE_DOCUMENTS_SCANNED_SQL = f"""
WITH {_LIVE},
x AS (SELECT id AS txn, unnest(source_ids) AS sid FROM registry_txn
      UNION ALL SELECT transaction_id, unnest(source_ids) FROM rrr),
bad AS (SELECT t.from_service_id AS id FROM t JOIN x ON x.txn = t.id JOIN source_doc d ON d.id = x.sid
        WHERE d.ext_archive_id IS NULL
        UNION ALL SELECT t.from_service_id FROM t JOIN source_doc d ON d.transaction_id = t.id
        WHERE d.ext_archive_id IS NULL AND t.request_type_code IN
              ('regnPowerOfAttorney', 'regnStandardDocument', 'cnclPowerOfAttorney', 'cnclStandardDocument'))
SELECT s.id AS target_id, NOT EXISTS (SELECT 1 FROM bad WHERE bad.id = s.id) AS vl FROM s
"""

RULE_SERVICE_RIGHT_DOCUMENTS_CURRENT_SQL = f"""
WITH {_LIVE},
x AS (SELECT transaction_id AS txn, unnest(source_ids) AS sid FROM rrr)
SELECT s.id AS target_id, NOT EXISTS (
       SELECT 1 FROM t JOIN x ON x.txn = t.id JOIN source_doc d ON d.id = x.sid WHERE t.from_service_id = s.id
       AND NOT (d.status_code IS NULL OR (d.status_code = 'current'
                AND d.type_code IN ('powerOfAttorney', 'standardDocument')))) AS vl
FROM s
"""

RULE_SERVICE_ATTORNEY_GRANTOR_IS_OWNER_SQL = f"""
WITH {_LIVE}, {_NAMES},
x AS (SELECT t.from_service_id AS id, r.ba_unit_id, unnest(r.source_ids) AS sid FROM t JOIN rrr r
      ON r.transaction_id = t.id),
hit AS (SELECT DISTINCT x.id FROM x JOIN source_doc d ON d.id = x.sid JOIN owner o ON o.ba_unit_id = x.ba_unit_id
        WHERE {_names_match("d.poa_person_name", "o.name")})
SELECT s.id AS target_id, CASE WHEN s.id IN (SELECT id FROM hit) THEN true END AS vl FROM s
"""

RULE_SERVICE_HAS_RIGHT_TO_CHANGE_SQL = f"""
WITH {_LIVE}
SELECT s.id AS target_id,
       CASE WHEN EXISTS (SELECT 1 FROM code_list c WHERE c.list_name = 'request_type' AND c.code = s.request_type_code
                         AND c.status = 'c' AND c.type_action_code IN ('vary', 'cancel'))
             AND EXISTS (SELECT 1 FROM named n JOIN rrr r ON r.ba_unit_id = n.id WHERE n.application_id = s.application_id
                         AND r.status_code = 'current' AND NOT r.is_primary) THEN true END AS vl
FROM s
"""

RULE_SERVICE_TITLE_AREA_EQUALS_PARCELS_SQL = f"""
WITH {_LIVE},
b AS (SELECT t.from_service_id AS sid, b.id, b.areas, b.parcel_ids FROM t JOIN ba_unit b ON b.transaction_id = t.id),
ba AS (SELECT sid, sum(u.size) AS size FROM (SELECT sid, unnest(areas) AS u FROM b)
       WHERE u.type_code = 'officialArea' GROUP BY sid),
pa AS (SELECT sid, sum(u.size) AS size
       FROM (SELECT x.sid, unnest(q.areas) AS u FROM (SELECT DISTINCT sid, unnest(parcel_ids) AS pid FROM b) x
             JOIN parcel q ON q.id = x.pid)
       WHERE u.type_code = 'officialArea' GROUP BY sid)
SELECT s.id AS target_id, coalesce(ba.size, 0) = coalesce(pa.size, 0) AS vl
FROM s LEFT JOIN ba ON ba.sid = s.id LEFT JOIN pa ON pa.sid = s.id WHERE s.request_type_code = 'cadastreChange'
"""

RULE_APPLICATION_PARENTS_HAVE_ONE_PRIMARY_RIGHT_SQL = f"""
WITH {_LIVE},
n AS (SELECT t.application_id, count(DISTINCT q.nr) AS n FROM t JOIN rrr r ON r.transaction_id = t.id
      JOIN parent ON parent.id = r.ba_unit_id JOIN rrr q ON q.ba_unit_id = parent.parent_id AND q.is_primary GROUP BY 1)
SELECT a.id AS target_id,
       CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.application_id = a.id
                         AND s.request_type_code IN ('newFreehold', 'newApartment', 'newState'))
            THEN CASE WHEN n.n = 1 THEN true WHEN n.n > 1 THEN false END END AS vl
FROM a LEFT JOIN n ON n.application_id = a.id
"""

RULE_APPLICATION_NEW_TITLE_RIGHTS_ALLOWED_SQL = f"""
WITH {_LIVE}
SELECT a.id AS target_id,
       CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.application_id = a.id
                         AND (s.request_type_code IN ('newFreehold', 'newApartment', 'newState')
                              OR (s.request_type_code = 'newDigitalTitle' AND len(a.properties) > 0)))
            THEN NOT EXISTS (SELECT 1 FROM t JOIN ba_unit b ON b.transaction_id = t.id JOIN rrr r ON r.ba_unit_id = b.id
                             WHERE t.application_id = a.id AND NOT r.is_primary
                             AND r.type_code NOT IN ('ownership', 'apartment', 'stateOwnership', 'lease')) END AS vl
FROM a
"""

RULE_APPLICATION_PARENT_RIGHTS_CARRIED_OVER_SQL = f"""
WITH {_LIVE},
pend AS (SELECT DISTINCT t.application_id, r.nr FROM t JOIN rrr r ON r.transaction_id = t.id
         WHERE r.status_code = 'pending'),
cur AS (SELECT t.application_id, r.nr FROM t JOIN ba_unit b ON b.transaction_id = t.id JOIN parent ON parent.id = b.id
        JOIN rrr r ON r.ba_unit_id = parent.parent_id WHERE r.status_code = 'current')
SELECT a.id AS target_id,
       CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.application_id = a.id AND s.request_type_code = 'newFreehold')
            THEN NOT EXISTS (SELECT 1 FROM cur WHERE cur.application_id = a.id AND NOT EXISTS (
                 SELECT 1 FROM pend WHERE pend.application_id = a.id AND pend.nr = cur.nr)) END AS vl
FROM a
"""

RULE_APPLICATION_NEW_TITLE_REPLACES_PARENT_SQL = f"""
WITH {_LIVE}
SELECT a.id AS target_id,
       CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.application_id = a.id AND s.request_type_code = 'newFreehold')
            THEN EXISTS (SELECT 1 FROM t JOIN ba_unit b ON b.transaction_id = t.id WHERE t.application_id = a.id
                         AND b.status_code = 'pending' AND len(b.parents) > 0) END AS vl
FROM a
"""

RULE_APPLICATION_CANCELLED_TITLE_RIGHTS_SETTLED_SQL = f"""
WITH {_LIVE},
pend AS (SELECT DISTINCT t.application_id, r.nr FROM t JOIN rrr r ON r.transaction_id = t.id
         WHERE r.status_code = 'pending')
SELECT a.id AS target_id,
       CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.application_id = a.id AND s.request_type_code = 'cancelProperty')
            THEN EXISTS (SELECT 1 FROM pend WHERE pend.application_id = a.id)
                 AND NOT EXISTS (SELECT 1 FROM p JOIN rrr r ON r.ba_unit_id = p.ba_unit_id WHERE p.application_id = a.id
                                 AND r.status_code = 'current' AND NOT EXISTS (
                                     SELECT 1 FROM pend WHERE pend.application_id = a.id AND pend.nr = r.nr)) END AS vl
FROM a
"""

RULE_APPLICATION_VARIES_CURRENT_CAVEAT_SQL = f"""
WITH {_LIVE}
SELECT a.id AS target_id,
       CASE WHEN EXISTS (SELECT 1 FROM named n JOIN rrr r ON r.ba_unit_id = n.id WHERE n.application_id = a.id
                         AND r.type_code = 'caveat' AND r.status_code IN ('pending', 'current'))
            THEN EXISTS (SELECT 1 FROM s WHERE s.application_id = a.id
                         AND s.request_type_code IN ('varyCaveat', 'removeCaveat')) END AS vl
FROM a
"""

RULE_APPLICATION_VARIES_CAVEAT_OF_OTHERS_SQL = f"""
WITH {_LIVE},
o AS (SELECT DISTINCT p.application_id, p.pf, p.pl FROM p JOIN a ON a.id = p.application_id
      WHERE a.status_code NOT IN ('completed', 'annulled') AND EXISTS (
            SELECT 1 FROM s WHERE s.application_id = a.id AND s.request_type_code = 'caveat'
            AND s.status_code <> 'cancelled'))
SELECT a.id AS target_id,
       CASE WHEN EXISTS (SELECT 1 FROM p JOIN o ON o.pf = p.pf AND o.pl = p.pl AND o.application_id <> p.application_id
                         WHERE p.application_id = a.id)
            THEN EXISTS (SELECT 1 FROM s WHERE s.application_id = a.id
                         AND s.request_type_code IN ('varyCaveat', 'removeCaveat')) END AS vl
FROM a
"""

RULE_APPLICATION_CONTACT_IS_OWNER_SQL = f"""
WITH {_LIVE}, {_NAMES},
hit AS (SELECT DISTINCT a.id FROM a JOIN full_name f ON f.id = a.contact_person_id
        JOIN named n ON n.application_id = a.id JOIN owner o ON o.ba_unit_id = n.id
        WHERE {_names_match("f.name", "o.name")} OR {_names_match("f.last_name", "o.name")})
SELECT a.id AS target_id, CASE WHEN a.id IN (SELECT id FROM hit) THEN true END AS vl FROM a
"""

RULE_TITLE_NO_OTHER_PENDING_CHANGE_SQL = f"""
WITH {_LIVE},
x AS (SELECT DISTINCT r.id AS txn, r.status_code, b.id FROM
      (SELECT id, status_code, unnest(target_ba_unit_ids) AS bid FROM registry_txn) r JOIN ba_unit b ON b.id = r.bid),
cancels AS (SELECT p.application_id, p.ba_unit_id FROM p JOIN a ON a.id = p.application_id
            WHERE a.status_code NOT IN ('annulled', 'approved') AND EXISTS (
                  SELECT 1 FROM s WHERE s.application_id = a.id AND s.request_type_code = 'cancelProperty'
                  AND s.status_code <> 'cancelled'))
SELECT y.id AS target_id, NOT (
       ((SELECT count(*) FROM x WHERE x.id = y.id) > 1
        AND EXISTS (SELECT 1 FROM x WHERE x.id = y.id AND x.status_code <> 'approved'))
       OR EXISTS (SELECT 1 FROM rrr r JOIN t ON t.id = r.transaction_id JOIN a ON a.id = t.application_id
                  WHERE r.ba_unit_id = y.id AND a.status_code = 'lodged' AND NOT EXISTS (
                        SELECT 1 FROM cancels c WHERE c.application_id = a.id AND c.ba_unit_id = y.id))
       OR (EXISTS (SELECT 1 FROM rrr r WHERE r.ba_unit_id = y.id AND r.status_code = 'pending')
           AND (SELECT count(DISTINCT t.application_id) FROM x JOIN t ON t.id = x.txn WHERE x.id = y.id) > 1)) AS vl
FROM (SELECT DISTINCT id FROM x) y
"""

RULE_TITLE_KEEPS_AN_OWNER_SQL = f"""
WITH {_NAMES},
h AS (SELECT DISTINCT holder.ba_unit_id, f.name FROM holder JOIN full_name f ON f.id = holder.party_id),
prior AS (SELECT DISTINCT q.id, h.name FROM (SELECT id, unnest(parents) AS u FROM ba_unit) q
          JOIN h ON h.ba_unit_id = q.u.from_ba_unit_id)
SELECT b.id AS target_id,
       CASE WHEN b.id IN (SELECT id FROM prior)
            THEN b.id IN (SELECT prior.id FROM prior JOIN h ON h.ba_unit_id = prior.id
                          WHERE {_names_match("prior.name", "h.name")}) END AS vl
FROM ba_unit b
"""

RULE_RIGHT_MORTGAGE_RANK_FREE_SQL = """
WITH m AS (SELECT * FROM rrr WHERE type_code = 'mortgage'),
clash AS (SELECT r.id, o.id AS other, o.nr, r.ba_unit_id, r.mortgage_ranking FROM m r JOIN m o
          ON o.id <> r.id AND o.ba_unit_id = r.ba_unit_id AND o.mortgage_ranking = r.mortgage_ranking
          AND o.status_code = 'current'),
n AS (SELECT id, count(*) AS n FROM clash GROUP BY id),
v AS (SELECT c.id, count(DISTINCT o.id) AS n FROM clash c JOIN m o
      ON o.ba_unit_id = c.ba_unit_id AND o.mortgage_ranking = c.mortgage_ranking AND o.nr = c.nr
      AND o.status_code <> 'current' GROUP BY c.id)
SELECT r.id AS target_id,
       CASE WHEN r.type_code = 'mortgage' THEN n.n IS NULL OR coalesce(v.n, 0) = n.n END AS vl
FROM rrr r LEFT JOIN n ON n.id = r.id LEFT JOIN v ON v.id = r.id
"""

RULE_RIGHT_NOT_BLOCKED_BY_CAVEAT_SQL = f"""
WITH {_LIVE},
live AS (SELECT * FROM rrr WHERE type_code = 'caveat' AND status_code IN ('pending', 'current')),
served AS (SELECT live.*, t.application_id, t.request_type_code, t.service_status
           FROM live JOIN t ON t.id = live.transaction_id)
SELECT r.id AS target_id,
       CASE WHEN EXISTS (SELECT 1 FROM served x WHERE x.id = r.id AND x.application_id IS NOT NULL AND NOT EXISTS (
                         SELECT 1 FROM s WHERE s.application_id = x.application_id AND s.status_code <> 'cancelled'
                         AND s.request_type_code NOT IN ('caveat', 'varyCaveat', 'removeCaveat'))) THEN true
            WHEN EXISTS (SELECT 1 FROM served x WHERE x.ba_unit_id = r.ba_unit_id AND x.status_code = 'current'
                         AND x.service_status IN ('lodged', 'pending')
                         AND x.request_type_code IN ('varyCaveat', 'removeCaveat')) THEN true
            WHEN (SELECT count(*) FROM live WHERE live.ba_unit_id = r.ba_unit_id) = 0 THEN NULL
            ELSE (SELECT count(DISTINCT x.nr) FROM served x WHERE x.ba_unit_id = r.ba_unit_id
                  AND x.status_code = 'current' AND x.request_type_code = 'varyCaveat')
                 = (SELECT count(*) FROM live WHERE live.ba_unit_id = r.ba_unit_id) END AS vl
FROM rrr r
"""

RULE_BLOCK_TITLES_HAVE_PARCELS_SQL = f"""
WITH {_LIVE},
q AS (SELECT * FROM p WHERE EXISTS (SELECT 1 FROM s WHERE s.application_id = p.application_id
                                    AND s.request_type_code = 'systematicRegn' AND s.status_code = 'completed')),
reach AS (SELECT DISTINCT q.application_id, trim(c.name_lastpart) AS block
          FROM q JOIN (SELECT id, unnest(parcel_ids) AS pid FROM ba_unit) b ON b.id = q.ba_unit_id
          JOIN parcel c ON c.id = b.pid
          WHERE len(list_filter(c.areas, lambda x: x.type_code = 'officialArea')) > 0),
bad AS (SELECT DISTINCT q.application_id FROM q JOIN ba_unit b ON b.id = q.ba_unit_id WHERE len(b.parcel_ids) = 0)
SELECT z.block AS target_id, NOT EXISTS (SELECT 1 FROM reach JOIN bad ON bad.application_id = reach.application_id
                                         WHERE reach.block = z.block) AS vl
FROM (SELECT DISTINCT trim(name_lastpart) AS block FROM parcel WHERE name_lastpart IS NOT NULL) z
"""
