"""How much land each party owns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.sources.registry import open_registry

OWNERSHIP = ("ownership", "apartment", "commonOwnership", "stateOwnership")


def land_holdings(spark: SparkSession, base) -> DataFrame:
    """Per party with a share in a current title: how many titles, and its area.

    A share gives its fraction of the title's official area to its parties in
    equal parts, and nothing without a valid fraction.  A right without shares
    gives the whole area to its holders."""
    reg = open_registry(spark, base)
    sizes = reg.parcel.select(F.col("id").alias("parcel_id"), F.aggregate(
        F.filter("areas", lambda a: (a["type_code"] == "officialArea") & a["size"].isNotNull()), F.lit(0).cast("double"),
        lambda total, a: total + a["size"].cast("double")).alias("size"))
    areas = reg.title_parcels().join(sizes, "parcel_id").groupBy("ba_unit_id").agg(F.sum("size").alias("title_area"))
    titles = reg.ba_unit.filter("status_code = 'current'").select(F.col("id").alias("ba_unit_id"))

    def part(parties: Column, fraction: Column) -> Column:
        return F.struct(F.array_distinct(F.array_compact(parties)).alias("parties"), fraction.cast("double").alias("fraction"))

    def fraction(share: Column) -> Column:
        return F.coalesce(F.try_divide(share["nominator"].cast("double"), share["denominator"].cast("double")), F.lit(0.0))

    parts = F.when(F.size("shares") > 0, F.transform("shares", lambda s: part(s["party_ids"], fraction(s)))).otherwise(
        F.array(part(F.col("holders"), F.lit(1))))
    given = (reg.rrr.filter((F.col("status_code") == "current") & F.col("type_code").isin(*OWNERSHIP)).join(titles, "ba_unit_id", "left_semi")
             .select("ba_unit_id", F.explode(parts).alias("p"))
             .select("ba_unit_id", (F.col("p.fraction") / F.greatest(F.size("p.parties"), F.lit(1))).alias("fraction"),
                     F.explode("p.parties").alias("party_id"))
             # one row per party and title before areas are joined, as one party may hold very many rights
             .groupBy("party_id", "ba_unit_id").agg(F.sum("fraction").alias("fraction")))
    return (given.join(areas, "ba_unit_id", "left").groupBy("party_id")
            .agg(F.count("*").alias("titles"), F.sum(F.col("fraction") * F.coalesce("title_area", F.lit(0.0))).alias("area")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the registry tables as views).

LAND_HOLDINGS_SQL = """
WITH size AS (SELECT id, list_sum(list_transform(list_filter(areas, lambda a: a.type_code = 'officialArea'), lambda a: a.size::DOUBLE)) AS size
              FROM parcel),
listed AS (SELECT DISTINCT id, unnest(parcel_ids) AS parcel_id FROM ba_unit WHERE status_code = 'current'),
title AS (SELECT b.id, coalesce(sum(size), 0) AS area FROM (SELECT DISTINCT id FROM ba_unit WHERE status_code = 'current') b
          LEFT JOIN listed l ON l.id = b.id LEFT JOIN size s ON s.id = l.parcel_id GROUP BY b.id),
held AS (SELECT r.*, t.area FROM rrr r JOIN title t ON t.id = r.ba_unit_id WHERE status_code = 'current'
         AND type_code IN ('ownership', 'apartment', 'commonOwnership', 'stateOwnership')),
part AS (SELECT ba_unit_id, area, s.party_ids AS parties, s.nominator::DOUBLE / nullif(s.denominator, 0) AS f
         FROM (SELECT ba_unit_id, area, unnest(shares) AS s FROM held WHERE len(shares) > 0)
         UNION ALL SELECT ba_unit_id, area, holders, 1 FROM held WHERE coalesce(len(shares), 0) = 0),
given AS (SELECT ba_unit_id, unnest(list_distinct(parties)) AS party_id, coalesce(area * f, 0) / len(list_distinct(parties)) AS area FROM part)
SELECT party_id, count(DISTINCT ba_unit_id) AS titles, sum(area) AS area FROM given GROUP BY party_id
"""
