"""How the backlog of open services developed, day by day.

A version of a row holds from the day of its change until the first day of a
higher version.  What is open is therefore counted from the days on which it
becomes and stops being so: one pass over the logs, however many days are asked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.sources.registry import open_registry

PERIOD = (dt.date(2019, 1, 1), dt.date(2026, 6, 30))
NEVER = dt.date(9999, 12, 31)


def days_held(log: DataFrame, columns: list[str]) -> DataFrame:
    """Per version of a live row that holds on some day: ``id``, ``columns``, its
    first day ``since`` and the first day after it, ``until``.

    The version of a day is the highest one changed by the end of it.  Ids
    without an open row have none, and redelivered rows count once."""
    live = log.filter("change_time_valid_until IS NULL").select("id").distinct()
    day = F.to_date("change_time")
    higher = Window.partitionBy("id").orderBy(F.desc("rowversion")).rowsBetween(Window.unboundedPreceding, -1)
    return (log.select("id", "rowversion", *columns, day.alias("since")).dropDuplicates(["id", "rowversion"])
            .join(live, "id", "left_semi").withColumn("until", F.coalesce(F.min("since").over(higher), F.lit(NEVER)))
            .filter("since < until").drop("rowversion"))


def daily_backlog(spark: SparkSession, base, period: tuple[dt.date, dt.date] = PERIOD) -> DataFrame:
    """Open services per day and request type: in_progress, on_requisition (by the
    state of their application) and overdue, those in progress whose own and
    whose application's expected completion is that day or earlier.  Days
    without open services of a type are left out."""
    reg = open_registry(spark, base)
    first, last = map(F.lit, period)
    services = (days_held(reg.service_log, ["application_id", "request_type_code", "status_code", "expected_completion_date"])
                .filter(F.col("status_code").isin("lodged", "pending")))
    applications = (days_held(reg.application_log, ["status_code", "expected_completion_date"])
                    .filter(F.col("status_code").isin("lodged", "requisitioned"))
                    .select(F.col("id").alias("application_id"), F.col("status_code").alias("state"), F.col("since").alias("a_since"),
                            F.col("until").alias("a_until"), F.col("expected_completion_date").alias("a_expected")))
    since, until = F.greatest("since", "a_since", first), F.least("until", "a_until")
    due = F.greatest(F.coalesce("expected_completion_date", F.lit(NEVER)), F.coalesce("a_expected", F.lit(NEVER)))
    spans = (services.join(applications, "application_id").withColumn("from", since).withColumn("to", until).filter("from < to")
             .withColumn("late", F.least(F.greatest("from", due), "to")))

    in_progress = (F.col("state") == "lodged").cast("int")
    none = F.lit(0)
    events = F.array(*[F.struct(day.alias("day"), a.alias("in_progress"), b.alias("on_requisition"), c.alias("overdue")) for day, a, b, c in [
        (F.col("from"), in_progress, 1 - in_progress, none), (F.col("late"), none, none, in_progress),
        (F.col("to"), -in_progress, in_progress - 1, -in_progress)]])
    counts = ["in_progress", "on_requisition", "overdue"]
    changes = spans.select("request_type_code", F.explode(events).alias("e")).select("request_type_code", "e.*").filter(F.col("day") <= last)
    changes = changes.groupBy("request_type_code", "day").agg(*[F.sum(c).alias(c) for c in counts])
    # every day of the period once per type, so the running sums below see at most as many rows as there are days
    calendar = changes.select("request_type_code").distinct().select("request_type_code", F.explode(F.sequence(first, last)).alias("day"))
    so_far = Window.partitionBy("request_type_code").orderBy("day")
    return (calendar.join(changes, ["request_type_code", "day"], "left")
            .select("day", "request_type_code", *[F.coalesce(F.sum(c).over(so_far), none).cast("long").alias(c) for c in counts])
            .filter("in_progress + on_requisition > 0"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the registry tables as views).

DAILY_BACKLOG_SQL = """
WITH days AS (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS day),
s AS (SELECT day, id, max_by({'a': application_id, 't': request_type_code, 's': status_code, 'e': expected_completion_date}, rowversion) AS r
      FROM service_log JOIN days ON change_time < day + INTERVAL 1 DAY
      WHERE id IN (SELECT id FROM service_log WHERE change_time_valid_until IS NULL) GROUP BY day, id),
a AS (SELECT day, id, max_by({'s': status_code, 'e': expected_completion_date}, rowversion) AS r
      FROM application_log JOIN days ON change_time < day + INTERVAL 1 DAY
      WHERE id IN (SELECT id FROM application_log WHERE change_time_valid_until IS NULL) GROUP BY day, id)
SELECT s.day, s.r.t AS request_type_code, count(*) FILTER (a.r.s = 'lodged') AS in_progress,
       count(*) FILTER (a.r.s = 'requisitioned') AS on_requisition,
       count(*) FILTER (a.r.s = 'lodged' AND s.r.e <= s.day AND a.r.e <= s.day) AS overdue
FROM s JOIN a ON a.day = s.day AND a.id = s.r.a
WHERE s.r.s IN ('lodged', 'pending') AND a.r.s IN ('lodged', 'requisitioned') GROUP BY ALL
"""
