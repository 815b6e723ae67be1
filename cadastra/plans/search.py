"""Parcel search by number, title name and owner name, and successor parcels.

A search term matches a text with the registry's name matcher (every token
of the term is a substring of the text, see ``cadastra.functions.text``).
The terms here are taken from the registry itself (every distinct block,
lot, title name and owner last name), so one plan answers every search a
user could type from the register.  Matching is a gram equi-join
(``cadastra.operators.matching``), never a Cartesian product, and each term
keeps its 30 lowest parcel ids with a per-group limit that Spark applies
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators.matching import token_match_join, top_k_per_group
from cadastra.session import scratch_dir
from cadastra.sources.registry import open_registry

# Most parcels returned per search term.
SEARCH_LIMIT = 30
# Shortest term a parcel-number search accepts.
MIN_NUMBER_TERM = 3


def _parcel_label(first: str = "name_firstpart", last: str = "name_lastpart"):
    return F.concat(F.col(first), F.lit("/ "), F.col(last))


def search_parcels_by_number(spark: SparkSession, base, terms: DataFrame | None = None,
                             limit: int = SEARCH_LIMIT) -> DataFrame:
    """Up to ``limit`` current parcels per term whose 'lot plan' name matches.

    ``terms`` (column ``term``) defaults to every distinct trimmed block and
    every distinct lot of the register; terms under three characters find
    nothing."""
    reg = open_registry(spark, base)
    if terms is None:
        terms = (reg.parcel.select(F.trim("name_lastpart").alias("term"))
                 .unionByName(reg.parcel.select(F.col("name_firstpart").alias("term"))))
    terms = terms.filter(F.length("term") >= MIN_NUMBER_TERM).distinct()
    texts = reg.parcel.filter(F.col("status_code") == "current").select(
        F.col("id").alias("parcel_id"), _parcel_label().alias("label"),
        F.concat(F.col("name_firstpart"), F.lit(" "), F.col("name_lastpart")).alias("text"))
    hits = token_match_join(terms, "term", texts, "text").select("term", "parcel_id", "label")
    return top_k_per_group(hits, ["term"], [F.col("parcel_id")], limit)


def search_parcels_by_title(spark: SparkSession, base, terms: DataFrame | None = None,
                            limit: int = SEARCH_LIMIT) -> DataFrame:
    """Up to ``limit`` distinct parcels per term whose title name matches, where
    the parcel or the title is current; the lowest label when a parcel has
    several matching titles."""
    reg = open_registry(spark, base)
    if terms is None:
        terms = reg.ba_unit.select(F.trim("name_firstpart").alias("term"))
    terms = terms.filter(F.col("term").isNotNull()).distinct()
    titles = reg.ba_unit.select(
        F.col("id").alias("ba_unit_id"), F.col("status_code").alias("t_status"),
        F.col("name_firstpart").alias("t_first"), F.col("name_lastpart").alias("t_last"),
        F.concat(F.col("name_firstpart"), F.lit(" "), F.col("name_lastpart")).alias("text"))
    matched = token_match_join(terms, "term", titles, "text")
    parcels = reg.parcel.select(F.col("id").alias("parcel_id"), F.col("status_code").alias("p_status"),
                                F.col("name_firstpart").alias("p_first"), F.col("name_lastpart").alias("p_last"))
    pairs = (matched.join(reg.title_parcels(), "ba_unit_id").join(parcels, "parcel_id")
             .filter((F.col("p_status") == "current") | (F.col("t_status") == "current"))
             .select("term", "parcel_id",
                     F.concat(_parcel_label("t_first", "t_last"), F.lit(" > "),
                              _parcel_label("p_first", "p_last")).alias("label")))
    best = pairs.groupBy("term", "parcel_id").agg(F.min("label").alias("label"))
    return top_k_per_group(best, ["term"], [F.col("parcel_id")], limit)


def search_parcels_by_owner(spark: SparkSession, base, terms: DataFrame | None = None,
                            limit: int = SEARCH_LIMIT) -> DataFrame:
    """Up to ``limit`` distinct parcels per term whose title has a current
    ownership holder whose name matches; the lowest label per parcel.

    Holder names are matched once per distinct (party, name), then carried to
    titles and parcels, so a party holding many rights is matched once."""
    reg = open_registry(spark, base)
    if terms is None:
        terms = reg.party.select(F.trim("last_name").alias("term"))
    terms = terms.filter(F.col("term").isNotNull()).distinct()
    holders = (reg.rrr_holders().filter((F.col("type_code") == "ownership") & (F.col("status_code") == "current"))
               .select("party_id", "ba_unit_id").distinct())
    names = reg.party.select(
        F.col("id").alias("party_id"),
        F.concat(F.coalesce("name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit(""))).alias("text"))
    matched = token_match_join(terms, "term", names.join(holders.select("party_id").distinct(), "party_id",
                                                         "left_semi"), "text")
    parcels = reg.parcel.select(F.col("id").alias("parcel_id"), F.col("name_firstpart").alias("p_first"),
                                F.col("name_lastpart").alias("p_last"))
    pairs = (matched.join(holders, "party_id").join(reg.title_parcels(), "ba_unit_id").join(parcels, "parcel_id")
             .select("term", "parcel_id",
                     F.concat(F.col("text"), F.lit(" > "), _parcel_label("p_first", "p_last")).alias("label")))
    best = pairs.groupBy("term", "parcel_id").agg(F.min("label").alias("label"))
    return top_k_per_group(best, ["term"], [F.col("parcel_id")], limit)


def successor_parcels(spark: SparkSession, base) -> DataFrame:
    """For each title, the current untitled parcels created by a transaction
    that targeted one of its parcels."""
    reg = open_registry(spark, base)
    links = reg.title_parcels()
    targets = (reg.registry_txn.select(F.col("id").alias("transaction_id"),
                                       F.explode("target_parcels.cadastre_object_id").alias("parcel_id"))
               .filter(F.col("parcel_id").isNotNull()).distinct())
    title_txn = links.join(targets, "parcel_id").select("ba_unit_id", "transaction_id").distinct()
    untitled = (reg.parcel.filter(F.col("status_code") == "current")
                .join(links.select(F.col("parcel_id").alias("id")).distinct(), "id", "left_anti")
                .select(F.col("id").alias("parcel_id"), "transaction_id", _parcel_label().alias("label")))
    return title_txn.join(untitled, "transaction_id").select("ba_unit_id", "parcel_id", "label").distinct()


def trace_title_lineage(spark: SparkSession, base) -> DataFrame:
    """Every prior title of each title, however far back, with the fewest steps to
    it and whether lineage ends there.

    Each round goes back one generation from the pairs found last and keeps
    those not met before, so titles that descend from each other end too.
    Rounds are written to the checkpoint folder."""
    reg = open_registry(spark, base)
    work = scratch_dir(spark, "lineage")
    (reg.ba_unit.select(F.col("id").alias("child"), F.explode("parents.from_ba_unit_id").alias("parent"))
     .filter("child is not null and parent is not null").distinct().write.parquet(f"{work}/parents"))
    parents = spark.read.parquet(f"{work}/parents")
    pairs = parents.filter("child <> parent").select(
        F.col("child").alias("ba_unit_id"), F.col("parent").alias("ancestor_id"))
    known, generation = None, 0
    while True:
        generation += 1
        path = f"{work}/generations/n={generation}"
        pairs.write.parquet(path)
        last = spark.read.parquet(path)
        if last.isEmpty():
            break
        found = last.withColumn("generations", F.lit(generation))
        known = known.unionByName(found) if known else found
        pairs = (last.join(parents, F.col("ancestor_id") == F.col("child")).filter("ba_unit_id <> parent")
                 .select("ba_unit_id", F.col("parent").alias("ancestor_id")).distinct()
                 .join(known, ["ba_unit_id", "ancestor_id"], "left_anti"))
    known = known if known else last.withColumn("generations", F.lit(0))
    with_parents = parents.select(F.col("child").alias("ancestor_id"), F.lit(False).alias("is_root")).distinct()
    return known.join(with_parents, "ancestor_id", "left").select(
        "ba_unit_id", "ancestor_id", "generations", F.coalesce("is_root", F.lit(True)).alias("is_root"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the registry tables as views): the matcher as a
# list predicate over every (term, text) pair.

_TOKENS = "list_filter(regexp_split_to_array(lower(term), '[^a-z0-9]'), lambda x: x <> '')"
_MATCH = "len(t.toks) > 0 AND list_aggregate(list_transform(t.toks, lambda k: contains(x.text, k)), 'bool_and')"

SEARCH_PARCELS_BY_NUMBER_SQL = f"""
WITH t AS (SELECT term, {_TOKENS} AS toks FROM (
             SELECT DISTINCT term FROM (SELECT trim(name_lastpart) AS term FROM parcel
                                        UNION ALL SELECT name_firstpart FROM parcel) WHERE length(term) >= 3)),
x AS (SELECT id, name_firstpart || '/ ' || name_lastpart AS label, lower(name_firstpart || ' ' || name_lastpart) AS text
      FROM parcel WHERE status_code = 'current'),
m AS (SELECT t.term, x.id AS parcel_id, x.label FROM t JOIN x ON x.text IS NOT NULL AND {_MATCH})
SELECT term, parcel_id, label FROM m QUALIFY row_number() OVER (PARTITION BY term ORDER BY parcel_id) <= 30
"""

SEARCH_PARCELS_BY_TITLE_SQL = f"""
WITH t AS (SELECT term, {_TOKENS} AS toks FROM (SELECT DISTINCT trim(name_firstpart) AS term FROM ba_unit
                                                WHERE name_firstpart IS NOT NULL)),
x AS (SELECT id, status_code, name_firstpart, name_lastpart, lower(name_firstpart || ' ' || name_lastpart) AS text
      FROM ba_unit),
tp AS (SELECT DISTINCT id AS ba_unit_id, unnest(parcel_ids) AS parcel_id FROM ba_unit),
m AS (SELECT t.term, p.id AS parcel_id,
             min(x.name_firstpart || '/ ' || x.name_lastpart || ' > ' || p.name_firstpart || '/ ' || p.name_lastpart)
               AS label
      FROM t JOIN x ON x.text IS NOT NULL AND {_MATCH}
      JOIN tp ON tp.ba_unit_id = x.id JOIN parcel p ON p.id = tp.parcel_id
      WHERE p.status_code = 'current' OR x.status_code = 'current'
      GROUP BY t.term, p.id)
SELECT term, parcel_id, label FROM m QUALIFY row_number() OVER (PARTITION BY term ORDER BY parcel_id) <= 30
"""

SEARCH_PARCELS_BY_OWNER_SQL = f"""
WITH t AS (SELECT term, {_TOKENS} AS toks FROM (SELECT DISTINCT trim(last_name) AS term FROM party
                                                WHERE last_name IS NOT NULL)),
h AS (SELECT DISTINCT ba_unit_id, pid FROM (SELECT ba_unit_id, unnest(holders) AS pid FROM rrr
                                            WHERE type_code = 'ownership' AND status_code = 'current')),
x AS (SELECT h.ba_unit_id, coalesce(p.name, '') || ' ' || coalesce(p.last_name, '') AS holder,
             lower(coalesce(p.name, '') || ' ' || coalesce(p.last_name, '')) AS text
      FROM h JOIN party p ON p.id = h.pid),
tp AS (SELECT DISTINCT id AS ba_unit_id, unnest(parcel_ids) AS parcel_id FROM ba_unit),
m AS (SELECT t.term, p.id AS parcel_id, min(x.holder || ' > ' || p.name_firstpart || '/ ' || p.name_lastpart) AS label
      FROM t JOIN x ON {_MATCH} JOIN tp ON tp.ba_unit_id = x.ba_unit_id JOIN parcel p ON p.id = tp.parcel_id
      GROUP BY t.term, p.id)
SELECT term, parcel_id, label FROM m QUALIFY row_number() OVER (PARTITION BY term ORDER BY parcel_id) <= 30
"""

SUCCESSOR_PARCELS_SQL = """
WITH tp AS (SELECT DISTINCT id AS ba_unit_id, unnest(parcel_ids) AS parcel_id FROM ba_unit),
tt AS (SELECT DISTINCT id AS transaction_id, u.cadastre_object_id AS co
       FROM (SELECT id, unnest(target_parcels) AS u FROM registry_txn)),
bt AS (SELECT DISTINCT tp.ba_unit_id, tt.transaction_id FROM tp JOIN tt ON tt.co = tp.parcel_id)
SELECT DISTINCT bt.ba_unit_id, p.id AS parcel_id, p.name_firstpart || '/ ' || p.name_lastpart AS label
FROM bt JOIN parcel p ON p.transaction_id = bt.transaction_id
WHERE p.status_code = 'current' AND p.id NOT IN (SELECT parcel_id FROM tp WHERE parcel_id IS NOT NULL)
"""

# Follows lineage for up to 30 generations.
TRACE_TITLE_LINEAGE_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT id AS child, p.from_ba_unit_id AS parent
                     FROM (SELECT id, unnest(parents) AS p FROM ba_unit)
                     WHERE id IS NOT NULL AND p.from_ba_unit_id IS NOT NULL),
a AS (SELECT child AS ba_unit_id, parent AS ancestor_id, 1 AS g FROM p
      UNION SELECT a.ba_unit_id, p.parent, a.g + 1 FROM a JOIN p ON p.child = a.ancestor_id WHERE a.g < 30)
SELECT ba_unit_id, ancestor_id, min(g) AS generations, ancestor_id NOT IN (SELECT child FROM p) AS is_root
FROM a WHERE ba_unit_id <> ancestor_id GROUP BY ba_unit_id, ancestor_id
"""
