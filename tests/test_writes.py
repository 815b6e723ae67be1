"""Write-side jobs: stream restart, idempotent reruns, change chains and numbering."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cadastra.operators.versioning import apply_changes, rank_within
from cadastra.plans import history, loads
from cadastra.streaming import service_changes
from tests.compare import assert_same


def _fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-")


def test_stream_equals_batch(spark, small_dir):
    out = service_changes.stream_service_changes(spark, small_dir, state_dir=_fresh("stream"))
    assert_same(out, small_dir, service_changes.STREAM_SERVICE_CHANGES_SQL)


def test_stream_restart_gives_same_table(spark, small_dir):
    state = _fresh("stream-restart")
    log = spark.read.schema(__import__("cadastra.sources.schemas", fromlist=["DDL"]).DDL["service_log"]) \
        .parquet(f"{small_dir}/service_log.parquet")
    landing = os.path.join(state, "landing")
    cut = log.select(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    # first half lands, the stream runs and stops
    service_changes.stage_arrivals(log.filter(F.col("received_at") <= cut), landing + "/part=1", 3)
    service_changes.run_service_stream(spark, landing, state)
    # the rest lands, plus a replay of rows already seen; the stream resumes from its checkpoint
    service_changes.stage_arrivals(log.filter(F.col("received_at") > cut), landing + "/part=2", 3)
    service_changes.stage_arrivals(log.limit(50), landing + "/part=3", 1)
    service_changes.run_service_stream(spark, landing, state)
    assert_same(service_changes.live_services(spark, state), small_dir, service_changes.STREAM_SERVICE_CHANGES_SQL)


def test_append_is_idempotent(spark, small_dir):
    target = _fresh("append")
    first = loads.append_parties_if_absent(spark, small_dir, target_dir=target)
    n = first.count()
    again = loads.append_if_absent(spark, target, spark.read.parquet(target), "id")
    assert again.count() == 0
    assert spark.read.parquet(target).count() == n
    assert first.select("id").distinct().count() == n


def test_ingest_rerun_is_identical(spark, root):
    odd = f"{root}/odd"
    out = _fresh("ingest")
    a = {r.table_name: tuple(r) for r in loads.ingest_registry_extract(spark, odd, out_dir=out).collect()}
    b = {r.table_name: tuple(r) for r in loads.ingest_registry_extract(spark, odd, out_dir=out).collect()}
    assert a == b and len(a) == 12
    for t, (_, read, rejected, written) in a.items():
        assert read == rejected + written
        assert spark.read.parquet(f"{out}/clean/{t}").count() == written
        q = spark.read.parquet(f"{out}/quarantine/{t}")
        assert q.count() == rejected and "reason" in q.columns


def test_apply_changes_chain_and_rejects(spark):
    # made-up live rows and changes for the test
    live = spark.createDataFrame([("a", "x", 1, "i", "u1", dt.datetime(2020, 1, 1)),
                                  ("b", "y", 3, "u", None, dt.datetime(2020, 1, 1))],
                                 "id string, v string, rowversion int, change_action string, change_user string, "
                                 "change_time timestamp_ntz")
    changes = spark.createDataFrame([
        ("a", "x2", None, "u", None, dt.datetime(2020, 2, 1), 1, 1),   # 1 -> 2
        ("a", "x3", None, "d", "u2", dt.datetime(2020, 3, 1), 2, 2),   # 2 -> 3, a delete
        ("a", "x9", None, "u", None, dt.datetime(2020, 4, 1), 2, 3),   # stale: version 2 already taken
        ("b", "y2", None, "u", None, dt.datetime(2020, 2, 1), 1, 1),   # stale: b is at 3
        ("c", "z", None, "i", None, dt.datetime(2020, 2, 1), None, 1),  # insert
    ], "id string, v string, rowversion int, change_action string, change_user string, "
       "change_time timestamp_ntz, expected_version int, seq int")
    new_live, archived, rejects = apply_changes(live, changes, "id")
    got = {r.id: (r.v, r.rowversion, r.change_action, r.change_user) for r in new_live.collect()}
    assert got == {"a": ("x3", 3, "d", "u2"), "b": ("y", 3, "u", None), "c": ("z", 1, "i", "db:unknown")}
    assert sorted((r.id, r.seq) for r in rejects.collect()) == [("a", 3), ("b", 1)]
    assert sorted((r.id, r.rowversion) for r in archived.collect()) == [("a", 1), ("a", 2)]


CHANGE_COLUMNS = "id string, v string, rowversion int, change_action string, change_user string, change_time timestamp_ntz"


def test_apply_changes_with_odd_rows(spark):
    # live rows and changes made up for the test: null keys, orders and versions, repeated rows, inserts of known keys
    t1, t2, t3 = (dt.datetime(2020, month, 1) for month in (1, 2, 3))
    live = [(None, "n", 1), ("a", "a", 1), ("d", "d", 1), ("d", "d", 1), ("k", "k", 5), ("q", "q", None), ("w", "w", 200_000_000)]
    changes = [(None, "n2", t2, 1, 1), ("a", "a2", t2, 1, 1), ("a", "a2", t2, 1, 1), ("a", "gap", t3, 3, 2), ("a", "new", t3, None, 3),
               ("c", "c", t2, None, 1), ("c", "c1", t2, None, 2), ("c", "c2", t3, 1, 3), ("d", "d2", t2, 1, 1),
               ("k", "unordered", t2, 5, None), ("k", "k2", t3, 5, 2), ("q", "q2", t2, None, 1),
               ("w", "w2", t2, 200_000_000, 1), ("w", "w3", t3, 200_000_001, 2)]
    new_live, archived, rejects = apply_changes(
        spark.createDataFrame([(*row, "i", "u", t1) for row in live], CHANGE_COLUMNS),
        spark.createDataFrame([(id_, v, None, "u", "u", time, expected, seq) for id_, v, time, expected, seq in changes],
                              f"{CHANGE_COLUMNS}, expected_version int, seq int"), "id")
    assert {(r.id, r.v, r.rowversion) for r in new_live.collect()} == {
        (None, "n", 1), ("a", "a2", 2), ("c", "c", 1), ("d", "d2", 2), ("k", "k2", 6), ("q", "q2", 1), ("w", "w3", 1)}
    assert sorted((r.v, r.change_time_valid_until) for r in archived.collect()) == [
        ("a", t2), ("d", t2), ("d", t2), ("k", t3), ("q", t2), ("w", t2), ("w2", t3)]
    assert sorted((r.v, r["__stored"] or 0) for r in rejects.collect()) == [
        ("c1", 0), ("c2", 0), ("gap", 1), ("n2", 0), ("new", 1), ("unordered", 5)]


def test_apply_changes_shuffles_whole_rows_once(spark):
    live = spark.createDataFrame([("a", "x", 1, "i", "u", dt.datetime(2020, 1, 1))], CHANGE_COLUMNS)
    changes = live.withColumns({"expected_version": F.lit(1), "seq": F.lit(1)})
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in apply_changes(live, changes, "id")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    # one join of few columns each: the outcome of the changes is read, not worked out again
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [2, 2, 2]


def test_rank_within_groups(spark):
    rows = [("t1", float(x), float(-x)) for x in range(500)] + [("t2", 1.0, 1.0), ("t2", 0.0, 5.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double").repartition(7)
    out = rank_within(df, ["g"], [F.col("x"), F.col("y")], "n").collect()
    by = {}
    for r in out:
        by.setdefault(r.g, []).append((r.x, r.y, r.n))
    for g_, vals in by.items():
        vals.sort()
        assert [v[2] for v in vals] == list(range(1, len(vals) + 1)), g_


def test_rank_within_over_many_partitions(spark, tmp_path):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("x"), F.repeat(F.lit("wide"), 20).alias("text"),
                                       (F.col("id") % 3).alias("g"))
    rows.repartition(9).write.parquet(f"{tmp_path}/rows")
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        ranked = rank_within(spark.read.parquet(f"{tmp_path}/rows"), ["g"], [F.col("x")], "n")
        got = ranked.select("g", "x", "n").toPandas().sort_values(["g", "x"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert len(got) == 200_000
    assert (got["n"] == got.groupby("g").cumcount() + 1).all()


def test_stream_keeps_every_version(spark, small_dir):
    state = _fresh("stream-history")
    service_changes.stream_service_changes(spark, small_dir, state_dir=state)
    key = ["id", "rowversion"]
    kept = (service_changes.live_tables(spark, state).read("services").select(key)
            .union(service_changes.replaced_services(spark, state).select(key)))
    log = spark.read.parquet(f"{small_dir}/service_log.parquet").select(key).distinct()
    assert kept.count() == log.count()
    assert log.exceptAll(kept).isEmpty()


def test_stream_batch_rewrites_only_its_buckets(spark, small_dir):
    state = _fresh("stream-buckets")
    log = spark.read.parquet(f"{small_dir}/service_log.parquet")
    service_changes.merge_batch(spark, state, log, 0)
    tables = service_changes.live_tables(spark, state)
    before = tables.paths("services")
    live = tables.read("services")
    one = live.limit(1).withColumn("rowversion", F.col("rowversion") + 1).withColumn("status_code", F.lit("changed")).checkpoint()
    for _ in range(2):  # the second time the batch is replayed
        service_changes.merge_batch(spark, state, one, 1)
        tables = service_changes.live_tables(spark, state)
        after = tables.paths("services")
        assert {b for b in after if after[b] != before.get(b)} == tables.touched(one) and len(before) > 10
        assert tables.read("services").filter("status_code = 'changed'").count() == 1
        assert tables.read("services").count() == live.count()


def test_touched_buckets_need_no_full_pass(spark):
    tables, read = service_changes.live_tables(spark, _fresh("touched")), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    def touched(rows) -> set[int]:
        return tables.touched(rows.select(F.col("id").cast("string")).mapInPandas(counted, "id string"))

    assert touched(spark.range(400_000).repartition(8)) == set(range(tables.buckets))
    assert read.value < 200_000
    # a few ids, one id repeated often, one more id behind many repeats, null ids, no rows
    one, other = (spark.range(k, k + 1) for k in (1, 2))
    repeats = one.crossJoin(spark.range(5000).select(F.lit(1))).select("id")
    for rows in (spark.range(5), repeats, repeats.union(other), repeats.select(F.lit(None).alias("id")), spark.range(0)):
        of = rows.select(F.col("id").cast("string")).select(tables.bucket().alias("b"))
        assert touched(rows) == {r.b for r in of.collect()}


def test_stream_batch_writes_each_version_once(spark):
    state, columns = _fresh("stream-once"), "id string, rowversion int, status_code string"
    key = ["id", "rowversion"]
    # change rows made up for the test: repeated, late and replayed ones among them
    batches = [[("a", 1, "lodged"), ("b", 2, "pending"), ("b", 2, "pending")],
               [("a", 3, "completed"), ("a", 2, "pending"), ("b", 1, "lodged"), ("c", 1, "lodged")],
               [("a", 2, "pending"), ("b", 2, "pending")]]
    written = []
    for number, rows in enumerate(batches):
        service_changes.merge_batch(spark, state, spark.createDataFrame(rows, columns), number)
        files = [os.path.join(d, f) for d, _, names in os.walk(state) for f in names
                 if f.endswith(".parquet") and "manifest" not in d]
        written.append(spark.read.schema(columns).parquet(*files).count())
        if number == 0:
            assert service_changes.replaced_services(spark, state).isEmpty()
    assert written[0] == 2
    live = service_changes.live_tables(spark, state).read("services")
    assert sorted(map(tuple, live.collect())) == [("a", 3, "completed"), ("b", 2, "pending"), ("c", 1, "lodged")]
    replaced = service_changes.replaced_services(spark, state).select(key)
    assert sorted(map(tuple, replaced.collect())) == [("a", 1), ("a", 2), ("b", 1)]
    assert written[1] == 2 + 6  # three live rows and three replaced ones


def test_history_rerun_adds_nothing(spark, small_dir):
    out = _fresh("history")
    first = history.split_application_history(spark, small_dir, out).count()
    assert history.split_application_history(spark, small_dir, out).count() == first
