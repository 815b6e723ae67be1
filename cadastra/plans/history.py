"""Jobs over the audit history of applications and users."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators.versioning import assign_numbers, rank_within, snapshot_as_of, value_changes
from cadastra.session import scratch_dir
from cadastra.sources.registry import current_sql, open_registry

SNAPSHOT_INSTANTS = (dt.datetime(2021, 1, 1), dt.datetime(2023, 1, 1), dt.datetime(2025, 1, 1))


def split_application_history(spark: SparkSession, base, out_dir: str | None = None) -> DataFrame:
    """Splits the application log into a live table and an append-only history.

    Redelivered copies are dropped; the live table holds each id's row with
    no end of validity, the history every other row (a deleted id keeps only
    history).  Both are written as Parquet under ``out_dir`` (a fresh folder
    under the checkpoint folder by default) and the job returns the written
    rows, read back, with an ``is_live`` flag."""
    reg = open_registry(spark, base)
    out_dir = out_dir or scratch_dir(spark, "application-history")
    rows = reg.versions("application_log")
    live_keys = reg.applications.select("id", "rowversion")
    rows.join(live_keys, ["id", "rowversion"], "left_semi").write.mode("overwrite").parquet(f"{out_dir}/live")
    replaced = rows.join(live_keys, ["id", "rowversion"], "left_anti")
    try:  # a rerun adds only the versions that are not there yet
        known = spark.read.parquet(f"{out_dir}/history").select("id", "rowversion")
        replaced = replaced.join(known, ["id", "rowversion"], "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    replaced.write.mode("append").parquet(f"{out_dir}/history")
    live = spark.read.parquet(f"{out_dir}/live").withColumn("is_live", F.lit(True))
    hist = spark.read.parquet(f"{out_dir}/history").withColumn("is_live", F.lit(False))
    return live.unionByName(hist).select(
        "id", "rowversion", "status_code", "change_time",
        F.col("change_time_valid_until").alias("valid_until"), "is_live")


def snapshot_applications_as_of(spark: SparkSession, base, instants=SNAPSHOT_INSTANTS) -> DataFrame:
    """Status of every live application at each instant (highest version at or before it)."""
    reg = open_registry(spark, base)
    times = spark.createDataFrame([(t,) for t in instants], "as_of timestamp_ntz")
    return snapshot_as_of(reg.versions("application_log"), reg.applications, "id", times, ["status_code"])


def application_status_transitions(spark: SparkSession, base) -> DataFrame:
    """Versions at which an application's status changed, with the previous status."""
    reg = open_registry(spark, base)
    ch = value_changes(reg.versions("application_log"), "id", "status_code", ["change_time", "action_code"])
    return ch.select("id", "rowversion", "change_time", "status_code",
                     F.col("prev_status_code").alias("prev_status"), "action_code")


def assign_application_numbers(spark: SparkSession, base, start: int = 9990) -> DataFrame:
    """New yyMM + four-digit numbers for the live applications in lodging order;
    the counter wraps after 9999 and repeats are flagged."""
    reg = open_registry(spark, base)
    apps = reg.applications.select("id", "lodging_datetime")
    out = assign_numbers(apps, "lodging_datetime", [F.col("lodging_datetime"), F.col("id")], start)
    return out.select("id", "new_nr", "repeated")


# Kind of record: table, format of the date, first counter, highest counter and its digits.
NUMBERED = {"right": ("rrr", "yyMMdd", 9990, 9999, 4), "document": ("source_doc", "yyMMdd", 999_999_990, 999_999_999, 9),
            "title": ("ba_unit", "yyMM", 9990, 9999, 4)}


def assign_registry_numbers(spark: SparkSession, base) -> DataFrame:
    """New numbers for all rights, documents and titles in order of change, each
    kind with its own format and counter, which starts again at 1 after its
    highest value.  Numbers given more than once are flagged."""
    reg = open_registry(spark, base)
    records = None
    for kind, (table, *_) in NUMBERED.items():
        rows = reg.table(table).select(F.lit(kind).alias("kind"), "id", "change_time")
        records = records.unionByName(rows) if records else rows
    ranked = rank_within(records, ["kind"], [F.col("change_time"), F.col("id")], "k", base=0)
    number = None
    for kind, (_, date, start, most, digits) in NUMBERED.items():
        counter = F.lpad(((F.col("k") + start - 1) % most + 1).cast("string"), digits, "0")
        day = F.date_format("change_time", date)
        text = F.concat(day, counter, F.lit("/"), counter) if kind == "title" else F.concat(day, F.lit("-"), counter)
        number = F.when(F.col("kind") == kind, text) if number is None else number.when(F.col("kind") == kind, text)
    numbered = ranked.select("kind", "id", number.alias("new_nr"))
    given = numbered.groupBy(F.col("kind").alias("of"), F.col("new_nr").alias("nr")).agg(
        (F.count("*") > 1).alias("repeated"))
    return (numbered.join(given, (F.col("kind") == F.col("of")) & F.col("new_nr").eqNullSafe(F.col("nr")))
            .select("kind", "id", "new_nr", "repeated"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the registry tables as views).

SPLIT_APPLICATION_HISTORY_SQL = f"""
SELECT DISTINCT a.id, a.rowversion, a.status_code, a.change_time, a.change_time_valid_until AS valid_until,
       EXISTS (SELECT 1 FROM {current_sql("application_log")} c WHERE c.id = a.id AND c.rowversion = a.rowversion)
         AS is_live
FROM application_log a
"""

SNAPSHOT_APPLICATIONS_AS_OF_SQL = """
WITH v AS (SELECT DISTINCT id, rowversion, status_code, change_time FROM application_log),
t AS (SELECT * FROM (VALUES (TIMESTAMP '2021-01-01'), (TIMESTAMP '2023-01-01'), (TIMESTAMP '2025-01-01')) x(as_of))
SELECT t.as_of, v.id, v.rowversion, v.status_code FROM t, v
WHERE v.id IN (SELECT id FROM application_log WHERE change_time_valid_until IS NULL)
  AND v.rowversion = (SELECT max(w.rowversion) FROM v w WHERE w.id = v.id AND w.change_time <= t.as_of)
"""

APPLICATION_STATUS_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT id, rowversion, change_time, status_code, action_code FROM application_log)
SELECT v.id, v.rowversion, v.change_time, v.status_code, p.status_code AS prev_status, v.action_code
FROM v LEFT JOIN v p ON p.id = v.id AND p.rowversion = v.rowversion - 1
WHERE p.id IS NULL OR p.status_code IS DISTINCT FROM v.status_code
"""

ASSIGN_APPLICATION_NUMBERS_SQL = f"""
WITH cur AS (SELECT id, lodging_datetime FROM {current_sql("application_log")}),
k AS (SELECT id, lodging_datetime, row_number() OVER (ORDER BY lodging_datetime, id) - 1 AS k FROM cur),
n AS (SELECT id, strftime(lodging_datetime, '%y%m') || lpad(CAST(((9990 - 1 + k) % 9999) + 1 AS VARCHAR), 4, '0')
             AS new_nr FROM k)
SELECT id, new_nr, count(*) OVER (PARTITION BY new_nr) > 1 AS repeated FROM n
"""

ASSIGN_REGISTRY_NUMBERS_SQL = """
WITH r AS (SELECT 'right' AS kind, id, change_time, 9990 AS start, 9999 AS most, 4 AS digits FROM rrr
           UNION ALL SELECT 'document', id, change_time, 999999990, 999999999, 9 FROM source_doc
           UNION ALL SELECT 'title', id, change_time, 9990, 9999, 4 FROM ba_unit),
k AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY change_time NULLS FIRST, id NULLS FIRST) - 1 AS k FROM r),
c AS (SELECT *, lpad(CAST((start - 1 + k) % most + 1 AS VARCHAR), digits, '0') AS c FROM k),
n AS (SELECT kind, id, CASE kind WHEN 'title' THEN strftime(change_time, '%y%m') || c || '/' || c
                      ELSE strftime(change_time, '%y%m%d') || '-' || c END AS new_nr
      FROM c)
SELECT kind, id, new_nr, count(*) OVER (PARTITION BY kind, new_nr) > 1 AS repeated FROM n
"""
