"""Whole-table enrichment: the registry's per-id lookups answered for every row.

Every job takes ``(spark, base)``, where ``base`` is the registry folder (or
an open ``Registry``), and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions.text import (LABEL_SEPARATOR, LANGUAGES, joined_sorted,
                                     valid_parcel_name, valid_title_name)
from cadastra.operators.matching import token_match_join
from cadastra.operators.versioning import value_changes
from cadastra.sources.registry import current_sql, open_registry

# Right types whose holders own the title.
OWNERSHIP_TYPES = ("ownership", "apartment", "commonOwnership", "stateOwnership")
# Roles that exempt a user from password expiry.
PASSWORD_EXEMPT_ROLES = ("ManageSecurity", "NoPasswordExpiry")
# Request types that change parcels.
PARCEL_CHANGING_REQUESTS = ("cadastreChange", "redefineCadastre", "newApartment", "newDigitalProperty",
                            "newDigitalTitle", "newFreehold", "newOwnership", "newState")


def localize_labels(spark: SparkSession, base, languages=LANGUAGES) -> DataFrame:
    """Each code's label in each configured language (default-language and
    whole-text fallbacks)."""
    reg = open_registry(spark, base)
    langs = F.array(*[F.struct(F.lit(code).alias("language"), F.lit(i + 1).alias("pos"))
                      for i, code in enumerate(languages)])
    codes = reg.code_list.dropDuplicates(["list_name", "code"])
    parts = F.split("display_value", LABEL_SEPARATOR, -1)
    seg = F.try_element_at(parts, F.col("l.pos"))
    default = F.try_element_at(parts, F.lit(1))
    label = F.coalesce(F.nullif(seg, F.lit("")), F.nullif(default, F.lit("")), F.col("display_value"))
    return (codes.select("list_name", "code", "display_value", F.explode(langs).alias("l"))
            .select("list_name", "code", F.col("l.language").alias("language"), label.alias("label")))


def match_names(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (term, source_id) where the term's tokens all occur in the text.

    ``terms``: column ``term``; ``texts``: columns ``source_id``, ``text``."""
    return token_match_join(terms, "term", texts, "text").select("term", "source_id").distinct()


def match_owner_names(spark: SparkSession, base) -> DataFrame:
    """Party last names matched against the owner names recorded on documents."""
    reg = open_registry(spark, base)
    terms = reg.party.select(F.col("last_name").alias("term")).filter(F.col("term").isNotNull()).distinct()
    texts = reg.source_doc.select(F.col("id").alias("source_id"), F.col("owner_name").alias("text"))
    return match_names(terms, texts)


def audit_title_names(spark: SparkSession, base) -> DataFrame:
    """Every title with a flag for the title-number form."""
    reg = open_registry(spark, base)
    return reg.ba_unit.select("id", "name_firstpart", "name_lastpart",
                              valid_title_name("name_firstpart", "name_lastpart").alias("valid"))


def audit_parcel_names(spark: SparkSession, base) -> DataFrame:
    """Every parcel with a flag for the lot-and-plan form."""
    reg = open_registry(spark, base)
    return reg.parcel.select("id", valid_parcel_name("name_firstpart", "name_lastpart").alias("valid"))


def title_pending_action(spark: SparkSession, base) -> DataFrame:
    """Per title targeted by a pending transaction, the action (new, vary,
    cancel) of the request type behind it; the lowest when several apply."""
    reg = open_registry(spark, base)
    targets = (reg.registry_txn.filter(F.col("status_code") == "pending")
               .select("from_service_id", F.explode(F.array_distinct("target_ba_unit_ids")).alias("ba_unit_id")))
    svc = reg.services.select(F.col("id").alias("from_service_id"), "request_type_code")
    types = reg.codes("request_type").select(F.col("code").alias("request_type_code"),
                                             F.col("type_action_code").alias("action"))
    return (targets.join(svc, "from_service_id", "left").join(F.broadcast(types), "request_type_code", "left")
            .groupBy("ba_unit_id").agg(F.min("action").alias("action")))


def title_parcel_area(spark: SparkSession, base) -> DataFrame:
    """Official area of the distinct existing parcels listed on each title."""
    reg = open_registry(spark, base)
    links = reg.title_parcels().join(
        reg.parcel_official_area().withColumnRenamed("id", "parcel_id"), "parcel_id")
    sums = links.groupBy("ba_unit_id").agg(F.sum("official_area").alias("s"))
    return (reg.ba_unit.select(F.col("id").alias("ba_unit_id")).join(sums, "ba_unit_id", "left")
            .select("ba_unit_id", F.coalesce(F.col("s"), F.lit(0)).cast("decimal(38,2)").alias("official_area")))


def title_parcel_labels(spark: SparkSession, base) -> DataFrame:
    """Per title, its parcels as sorted 'first/last type' labels."""
    reg = open_registry(spark, base)
    p = reg.parcel.select(F.col("id").alias("parcel_id"),
                          F.concat("name_firstpart", F.lit("/"), "name_lastpart", F.lit(" "), "type_code")
                          .alias("label"))
    lab = (reg.title_parcels().join(p, "parcel_id").groupBy("ba_unit_id")
           .agg(joined_sorted(F.collect_set("label"), ", ").alias("labels")))
    return reg.ba_unit.select(F.col("id").alias("ba_unit_id")).join(lab, "ba_unit_id", "left")


def party_display_name(name: str = "name", last: str = "last_name"):
    return F.when(F.col(last).isNull(), F.trim(F.col(name))).otherwise(
        F.concat(F.trim(F.col(name)), F.lit(" "), F.trim(F.col(last))))


def title_owner_names(spark: SparkSession, base) -> DataFrame:
    """Per title, the sorted names of its owners, or 'No claimant identified'."""
    reg = open_registry(spark, base)
    holders = reg.rrr_holders().filter(F.col("type_code").isin(*OWNERSHIP_TYPES))
    names = reg.party.select(F.col("id").alias("party_id"), party_display_name().alias("owner"))
    owners = (holders.join(names, "party_id").groupBy("ba_unit_id")
              .agg(joined_sorted(F.collect_set("owner"), ", ").alias("owners")))
    return (reg.ba_unit.select(F.col("id").alias("ba_unit_id")).join(owners, "ba_unit_id", "left")
            .select("ba_unit_id", F.coalesce("owners", F.lit("No claimant identified")).alias("owners")))


def right_party_ids(reg) -> DataFrame:
    """Distinct party ids named on any right, as holder or in a share."""
    rrr = reg.rrr
    holders = rrr.select(F.explode("holders").alias("party_id"))
    sharers = rrr.select(F.explode(F.flatten(F.transform("shares", lambda s: F.coalesce(
        s["party_ids"], F.array().cast("array<string>"))))).alias("party_id"))
    return holders.unionByName(sharers).filter(F.col("party_id").isNotNull()).distinct()


def party_is_rightholder(spark: SparkSession, base) -> DataFrame:
    """Whether each party holds or shares any right."""
    reg = open_registry(spark, base)
    known = right_party_ids(reg).withColumn("hit", F.lit(True))
    return (reg.party.select(F.col("id").alias("party_id")).join(known, "party_id", "left")
            .select("party_id", F.coalesce("hit", F.lit(False)).alias("is_rightholder")))


def share_denominator_product(spark: SparkSession, base) -> DataFrame:
    """Exact product of the share denominators of each right (null without shares)."""
    reg = open_registry(spark, base)
    dens = F.filter(F.transform("shares", lambda s: s["denominator"]), lambda d: d.isNotNull())
    prod = F.aggregate(dens, F.lit(1).cast("decimal(38,0)"),
                       lambda acc, d: (acc * d.cast("decimal(38,0)")).cast("decimal(38,0)"))
    return reg.rrr.select(
        F.col("id").alias("rrr_id"),
        F.when((F.size("shares") > 0) & (F.size(dens) > 0), prod).cast("decimal(38,0)").alias("product"))


def objection_dates(spark: SparkSession, base) -> DataFrame:
    """Per title last part, the dates of uncancelled objections against its titles."""
    reg = open_registry(spark, base)
    obj = (reg.services.filter((F.col("request_type_code") == "lodgeObjection")
                               & (F.col("status_code") != "cancelled"))
           .select("application_id", F.date_format("lodging_datetime", "yyyy/MM/dd").alias("d")))
    props = reg.application_properties()
    bu = reg.ba_unit
    eligible = bu.filter((F.size(F.filter("areas", lambda a: a["type_code"] == "officialArea")) > 0))
    with_holder = reg.rrr.filter(F.size("holders") > 0).select(F.col("ba_unit_id").alias("id")).distinct()
    eligible = eligible.join(with_holder, "id", "left_semi").select("id", "name_firstpart", "name_lastpart")
    by_id = props.filter(F.col("ba_unit_id").isNotNull()).join(
        eligible.withColumnRenamed("id", "ba_unit_id").drop("name_firstpart", "name_lastpart"),
        "ba_unit_id").select("application_id", "ba_unit_id")
    by_name = props.drop("ba_unit_id").join(eligible.withColumnRenamed("id", "ba_unit_id"),
                                            ["name_firstpart", "name_lastpart"]) \
        .select("application_id", "ba_unit_id")
    reached = by_id.unionByName(by_name).distinct()
    dates = (reached.join(obj, "application_id")
             .join(bu.select(F.col("id").alias("ba_unit_id"), "name_lastpart"), "ba_unit_id")
             .groupBy("name_lastpart").agg(joined_sorted(F.collect_set("d"), ", ").alias("dates")))
    return (bu.select("name_lastpart").distinct().join(dates, "name_lastpart", "left")
            .select("name_lastpart", F.coalesce("dates", F.lit("No objections")).alias("dates")))


def user_roles(spark: SparkSession, base) -> DataFrame:
    """Roles held by each active user (one row per distinct role)."""
    reg = open_registry(spark, base)
    return (reg.users.filter(F.col("active"))
            .select(F.col("id").alias("user_id"), "username",
                    F.explode(F.array_distinct("role_codes")).alias("role_code"))
            .filter(F.col("role_code").isNotNull()))


def password_expiry(spark: SparkSession, base, as_of: dt.datetime = dt.datetime(2026, 6, 30)) -> DataFrame:
    """When each user's password last changed, by whom, and its days left."""
    reg = open_registry(spark, base)
    changes = value_changes(reg.versions("appuser_log"), "id", "passwd", ["change_user", "change_time"])
    last = changes.groupBy("id").agg(F.max_by(F.struct("rowversion", "change_user", "change_time"),
                                              "rowversion").alias("c"))
    cur = reg.users.select("id", "role_codes", "password_life_days")
    exempt = F.coalesce(F.arrays_overlap("role_codes", F.array(*[F.lit(r) for r in PASSWORD_EXEMPT_ROLES])),
                        F.lit(False))
    days = (F.col("password_life_days")
            - F.datediff(F.lit(as_of.date()), F.to_date(F.col("c.change_time")))).cast("int")
    return cur.join(last, "id", "left").select(
        F.col("id").alias("user_id"), F.col("c.rowversion").alias("changed_version"),
        F.col("c.change_user").alias("changed_by"), F.col("c.change_time").alias("changed_at"),
        days.alias("days_left"), exempt.alias("exempt"))


def active_users(spark: SparkSession, base, as_of: dt.datetime = dt.datetime(2026, 6, 30)) -> DataFrame:
    """Users who may sign in: active and with an unexpired or exempt password."""
    reg = open_registry(spark, base)
    exp = password_expiry(spark, reg, as_of)
    ok = (F.col("days_left") > 0) | F.col("days_left").isNull() | F.col("exempt")
    return (reg.users.filter(F.col("active")).select(F.col("id").alias("user_id"), "username",
                                                     "first_name", "last_name")
            .join(exp.filter(ok).select("user_id"), "user_id", "left_semi"))


def service_parcel_labels(spark: SparkSession, base) -> DataFrame:
    """Per started parcel-changing service, 'title ( parcels )' for the titles
    named on its application."""
    reg = open_registry(spark, base)
    svc = reg.services.filter((F.col("status_code") != "lodged")
                              & F.col("request_type_code").isin(*PARCEL_CHANGING_REQUESTS)) \
        .select(F.col("id").alias("service_id"), "application_id")
    props = reg.application_properties().select("application_id", "name_firstpart", "name_lastpart").distinct()
    p = reg.parcel.select(F.col("id").alias("parcel_id"),
                          F.concat("name_firstpart", F.lit("/"), "name_lastpart").alias("pl"))
    plabels = (reg.title_parcels().join(p, "parcel_id").groupBy("ba_unit_id")
               .agg(F.array_join(F.array_sort(F.collect_list("pl")), ", ").alias("pls")))
    titles = (reg.ba_unit.select(F.col("id").alias("ba_unit_id"), "name_firstpart", "name_lastpart")
              .join(plabels, "ba_unit_id", "left")
              .select("name_firstpart", "name_lastpart",
                      F.concat("name_firstpart", F.lit("/"), "name_lastpart", F.lit(" ( "), "pls",
                               F.lit(" )")).alias("t")))
    texts = (svc.join(props, "application_id").join(titles, ["name_firstpart", "name_lastpart"])
             .groupBy("service_id").agg(joined_sorted(F.collect_set("t"), ", ").alias("labels")))
    return svc.select("service_id").join(texts, "service_id", "left")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the registry tables as views), stated as
# correlated subqueries per row so that it shares no structure with the plans
# above; the tests compare each job with its statement.

CUR_SERVICE = current_sql("service_log")
CUR_APPLICATION = current_sql("application_log")
CUR_USER = current_sql("appuser_log")

LOCALIZE_LABELS_SQL = """
WITH c AS (SELECT DISTINCT list_name, code, display_value FROM code_list),
langs AS (SELECT * FROM (VALUES ('en-US', 1), ('it-IT', 2), ('ru-RU', 3)) t(language, pos))
SELECT c.list_name, c.code, l.language,
       CASE WHEN c.display_value IS NULL THEN NULL
            ELSE coalesce(nullif(string_split(c.display_value, '::::')[l.pos], ''),
                          nullif(string_split(c.display_value, '::::')[1], ''), c.display_value) END AS label
FROM c, langs l
"""

MATCH_OWNER_NAMES_SQL = """
WITH tok AS (SELECT term, list_filter(regexp_split_to_array(lower(term), '[^a-z0-9]'), lambda x: x <> '') AS toks
             FROM (SELECT DISTINCT last_name AS term FROM party WHERE last_name IS NOT NULL))
SELECT DISTINCT t.term, s.id AS source_id
FROM tok t JOIN source_doc s ON s.owner_name IS NOT NULL AND len(t.toks) > 0
 AND list_aggregate(list_transform(t.toks, lambda x: contains(lower(s.owner_name), x)), 'bool_and')
"""

AUDIT_TITLE_NAMES_SQL = """
SELECT id, name_firstpart, name_lastpart,
       coalesce(starts_with(name_firstpart, 'N') AND regexp_full_match(name_lastpart, '[0-9]+'), false) AS valid
FROM ba_unit
"""

AUDIT_PARCEL_NAMES_SQL = """
SELECT id, coalesce(regexp_full_match(name_firstpart, '(Lot )?[0-9]+')
                    AND regexp_full_match(name_lastpart, '(DP|SP) [0-9 ]*[0-9][0-9 ]*'), false) AS valid
FROM parcel
"""

TITLE_PENDING_ACTION_SQL = f"""
WITH t AS (SELECT from_service_id, unnest(target_ba_unit_ids) AS ba_unit_id FROM registry_txn WHERE status_code = 'pending')
SELECT t.ba_unit_id,
       min((SELECT any_value(c.type_action_code) FROM code_list c WHERE c.list_name = 'request_type'
            AND c.code = (SELECT any_value(s.request_type_code) FROM {CUR_SERVICE} s
                          WHERE s.id = t.from_service_id))) AS action
FROM t GROUP BY t.ba_unit_id
"""

TITLE_PARCEL_AREA_SQL = """
SELECT b.id AS ba_unit_id,
       CAST(coalesce((SELECT sum(list_filter(p.areas, lambda a: a.type_code = 'officialArea')[1].size)
                      FROM parcel p WHERE list_contains(b.parcel_ids, p.id)), 0) AS DECIMAL(38,2)) AS official_area
FROM ba_unit b
"""

TITLE_PARCEL_LABELS_SQL = """
SELECT b.id AS ba_unit_id,
       (SELECT string_agg(DISTINCT lbl, ', ' ORDER BY lbl)
        FROM (SELECT p.name_firstpart || '/' || p.name_lastpart || ' ' || p.type_code AS lbl
              FROM parcel p WHERE list_contains(b.parcel_ids, p.id)) WHERE lbl IS NOT NULL) AS labels
FROM ba_unit b
"""

TITLE_OWNER_NAMES_SQL = """
WITH h AS (SELECT ba_unit_id, unnest(holders) AS pid FROM rrr
           WHERE type_code IN ('ownership', 'apartment', 'commonOwnership', 'stateOwnership')),
n AS (SELECT DISTINCT h.ba_unit_id,
             CASE WHEN p.last_name IS NULL THEN trim(p.name) ELSE trim(p.name) || ' ' || trim(p.last_name) END AS nm
      FROM h JOIN party p ON p.id = h.pid)
SELECT b.id AS ba_unit_id,
       coalesce((SELECT string_agg(nm, ', ' ORDER BY nm) FROM n WHERE n.ba_unit_id = b.id AND nm IS NOT NULL),
                'No claimant identified') AS owners
FROM ba_unit b
"""

PARTY_IS_RIGHTHOLDER_SQL = """
WITH ids AS (SELECT unnest(holders) AS pid FROM rrr
             UNION SELECT unnest(s.party_ids) FROM (SELECT unnest(shares) AS s FROM rrr))
SELECT p.id AS party_id, p.id IN (SELECT pid FROM ids WHERE pid IS NOT NULL) AS is_rightholder FROM party p
"""

SHARE_DENOMINATOR_PRODUCT_SQL = """
SELECT r.id AS rrr_id,
       CASE WHEN len(r.shares) > 0 AND len(list_filter(r.shares, lambda s: s.denominator IS NOT NULL)) > 0
            THEN CAST(list_reduce(list_transform(list_filter(r.shares, lambda s: s.denominator IS NOT NULL),
                                                 lambda s: CAST(s.denominator AS HUGEINT)), lambda a, b: a * b)
                      AS DECIMAL(38,0)) END AS product
FROM rrr r
"""

OBJECTION_DATES_SQL = f"""
WITH obj AS (SELECT DISTINCT id, application_id, strftime(lodging_datetime, '%Y/%m/%d') AS d FROM {CUR_SERVICE}
             WHERE request_type_code = 'lodgeObjection'
               AND status_code <> 'cancelled'),
props AS (SELECT application_id, p.ba_unit_id AS pb, p.name_firstpart AS pf, p.name_lastpart AS pl
          FROM (SELECT id AS application_id, unnest(properties) AS p FROM {CUR_APPLICATION})),
elig AS (SELECT b.id, b.name_firstpart, b.name_lastpart FROM ba_unit b
         WHERE len(list_filter(b.areas, lambda x: x.type_code = 'officialArea')) > 0
           AND EXISTS (SELECT 1 FROM rrr r WHERE r.ba_unit_id = b.id AND len(r.holders) > 0)),
reached AS (SELECT DISTINCT pr.application_id, e.id AS ba_unit_id FROM props pr JOIN elig e
            ON pr.pb = e.id OR (pr.pf = e.name_firstpart AND pr.pl = e.name_lastpart)),
dates AS (SELECT b.name_lastpart, string_agg(DISTINCT o.d, ', ' ORDER BY o.d) AS dates
          FROM reached r JOIN obj o ON o.application_id = r.application_id JOIN ba_unit b ON b.id = r.ba_unit_id
          GROUP BY b.name_lastpart)
SELECT l.name_lastpart, coalesce(d.dates, 'No objections') AS dates
FROM (SELECT DISTINCT name_lastpart FROM ba_unit) l LEFT JOIN dates d ON d.name_lastpart IS NOT DISTINCT FROM l.name_lastpart
"""

USER_ROLES_SQL = f"""
SELECT DISTINCT id AS user_id, username, role_code
FROM (SELECT id, username, active, unnest(role_codes) AS role_code FROM {CUR_USER})
WHERE active AND role_code IS NOT NULL
"""

PASSWORD_EXPIRY_SQL = f"""
WITH v AS (SELECT DISTINCT id, rowversion, passwd, change_user, change_time FROM appuser_log),
ch AS (SELECT v.* FROM v WHERE NOT EXISTS (SELECT 1 FROM v w WHERE w.id = v.id AND w.rowversion = v.rowversion - 1
                                           AND w.passwd IS NOT DISTINCT FROM v.passwd)),
last AS (SELECT ch.* FROM ch WHERE ch.rowversion = (SELECT max(c2.rowversion) FROM ch c2 WHERE c2.id = ch.id)),
cur AS (SELECT * FROM {CUR_USER})
SELECT c.id AS user_id, l.rowversion AS changed_version, l.change_user AS changed_by, l.change_time AS changed_at,
       CAST(c.password_life_days - date_diff('day', CAST(l.change_time AS DATE), DATE '2026-06-30') AS INTEGER)
         AS days_left,
       coalesce(list_has_any(c.role_codes, ['ManageSecurity', 'NoPasswordExpiry']), false) AS exempt
FROM cur c LEFT JOIN last l ON l.id = c.id
"""

ACTIVE_USERS_SQL = f"""
SELECT c.id AS user_id, c.username, c.first_name, c.last_name
FROM {CUR_USER} c
JOIN ({PASSWORD_EXPIRY_SQL}) e ON e.user_id = c.id
WHERE c.active AND (e.days_left > 0 OR e.days_left IS NULL OR e.exempt)
"""

SERVICE_PARCEL_LABELS_SQL = f"""
WITH svc AS (SELECT DISTINCT id, application_id FROM {CUR_SERVICE}
             WHERE status_code <> 'lodged'
               AND request_type_code IN ('cadastreChange', 'redefineCadastre', 'newApartment', 'newDigitalProperty',
                                         'newDigitalTitle', 'newFreehold', 'newOwnership', 'newState')),
props AS (SELECT DISTINCT application_id, p.name_firstpart AS pf, p.name_lastpart AS pl
          FROM (SELECT id AS application_id, unnest(properties) AS p FROM {CUR_APPLICATION})),
titles AS (SELECT b.name_firstpart, b.name_lastpart,
                  b.name_firstpart || '/' || b.name_lastpart || ' ( ' ||
                  (SELECT string_agg(p.name_firstpart || '/' || p.name_lastpart, ', '
                                     ORDER BY p.name_firstpart || '/' || p.name_lastpart)
                   FROM parcel p WHERE list_contains(b.parcel_ids, p.id)) || ' )' AS t
           FROM ba_unit b)
SELECT s.id AS service_id,
       (SELECT string_agg(DISTINCT t.t, ', ' ORDER BY t.t) FROM props pr
        JOIN titles t ON t.name_firstpart = pr.pf AND t.name_lastpart = pr.pl
        WHERE pr.application_id = s.application_id AND t.t IS NOT NULL) AS labels
FROM svc s
"""
