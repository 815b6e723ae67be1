"""Row versioning: change application, history, snapshots and transitions.

The registry keeps every table as a live row per key with an audit version
(``rowversion``, ``change_action``, ``change_user``, ``change_time``) and a
history twin holding each replaced image with the time it stopped being
valid.  These operators restate the per-row triggers as set operations:

* ``value_changes``   versions whose value differs from the version one lower;
* ``snapshot_as_of``  the version of each live key that held at given instants;
* ``apply_changes``   optimistic-version updates with rejects and old images;
* ``split_history``   a log of versions into live and history tables;
* ``assign_numbers``  yyMM-style numbers from a wrapping counter.

Versions are matched with equi-joins on (key, version) rather than window
functions ordered per key, so a key with a very long history is spread over
many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.session import scratch_dir

# Versions wrap to 1 above this number.
MAX_ROWVERSION = 200_000_000


def value_changes(versions: DataFrame, key: str, col: str, extra: list[str] | None = None,
                  version: str = "rowversion") -> DataFrame:
    """Versions where ``col`` differs from the version one lower, or that have
    no version one lower.  Output: key, version, col, ``prev_<col>``, extras."""
    extra = list(extra or [])
    cur = versions.select(key, version, col, *extra)
    prev = versions.select(F.col(key).alias("__k"), (F.col(version) + 1).alias("__v"),
                           F.col(col).alias(f"prev_{col}"), F.lit(True).alias("__has_prev"))
    joined = cur.join(prev, (F.col(key) == F.col("__k")) & (F.col(version) == F.col("__v")), "left")
    changed = F.col("__has_prev").isNull() | ~F.col(col).eqNullSafe(F.col(f"prev_{col}"))
    return joined.filter(changed).drop("__k", "__v", "__has_prev")


def snapshot_as_of(versions: DataFrame, live_keys: DataFrame, key: str, instants: DataFrame,
                   cols: list[str], version: str = "rowversion", time_col: str = "change_time",
                   strict: bool = False) -> DataFrame:
    """For each instant and each live key, the highest version with
    ``change_time <= instant`` (``<`` when ``strict``).

    ``instants`` is a small table with column ``as_of``; it is joined as a
    range condition, so every version is paired with the instants at or after
    it and reduced with ``max_by`` (partial aggregation before the shuffle)."""
    v = versions.join(live_keys.select(key).distinct(), key, "left_semi")
    cond = (F.col(time_col) < F.col("as_of")) if strict else (F.col(time_col) <= F.col("as_of"))
    paired = v.join(F.broadcast(instants.select("as_of")), cond)
    rec = F.struct(F.col(version).alias(version), *[F.col(c).alias(c) for c in cols])
    return (paired.groupBy("as_of", key).agg(F.max_by(rec, F.col(version)).alias("r"))
            .select("as_of", key, *[F.col(f"r.{c}").alias(c) for c in [version] + cols]))


def split_history(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(live, history): the row with null valid-until per key, and all others."""
    live = versions.filter(F.col("change_time_valid_until").isNull())
    history = versions.filter(F.col("change_time_valid_until").isNotNull())
    return live, history


def next_version(v: Column) -> Column:
    return F.when(v >= MAX_ROWVERSION, F.lit(1)).otherwise(v + 1)


def apply_changes(live: DataFrame, changes: DataFrame, key: str, as_of: Column | None = None,
                  user_default: str = "db:unknown") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply change rows to a live table with optimistic versioning.

    ``changes`` carries the new image of a row (the live table's columns), an
    ``expected_version`` (the version it was read at; null for an insert), a
    ``seq`` ordering several changes to one key, and ``change_action`` (``d``
    for a delete).  A change is accepted when its expected version equals the
    version stored just before it, so a chain of changes to one key is
    accepted step by step; the first change (by ``seq``) for a version wins
    and every other one is stale.  Returns ``(new_live, archived, rejects)``:
    the live table after the changes, every replaced image with
    ``change_time_valid_until`` (the old live row and each intermediate
    version), and the rejected changes.

    Chains are checked with a ranking inside each key (``rank_within``), not
    with a per-key loop, so a key with many changes is spread over tasks.
    Only keys, versions and times take part in the check.  Whole change rows
    are joined to its outcome once and written to the checkpoint folder."""
    stamp = as_of if as_of is not None else F.current_timestamp().cast("timestamp_ntz")
    cols = live.columns
    ch = changes.dropDuplicates([key, "seq"])
    stored = live.select(F.col(key).alias("__k"), F.col("rowversion").alias("__stored"))
    is_insert = F.col("expected_version").isNull() & F.col("__stored").isNull()
    firsts = (ch.groupBy(key, "expected_version")
              .agg(F.min("seq").alias("seq"), F.min_by(F.coalesce(F.col("change_time"), stamp), "seq").alias("__time"))
              .filter(F.col(key).isNotNull() & F.col("seq").isNotNull()))
    # those at or above the stored version
    cand = (firsts.join(stored, F.col(key) == F.col("__k"), "left").drop("__k")
            .filter(is_insert | (F.col("expected_version") >= F.col("__stored")))
            .withColumn("__e", F.coalesce(F.col("expected_version"), F.lit(0))))
    ranked = rank_within(cand, [key], [F.col("__e"), F.col("seq")], "__r", base=0)
    # consecutive from the stored version (an insert is step 0 of a new key)
    acc = _written(ranked.filter(is_insert | (F.col("__e") - F.col("__stored") == F.col("__r")))
                   .select(F.col(key).alias("__k"), F.col("seq").alias("__seq"), "__e", "__r", "__time"), "accepted")
    # an image is valid until the time of the change that replaced it
    nxt = acc.select(F.col("__k").alias("__k2"), (F.col("__e") - 1).alias("__e2"), F.col("__time").alias("__until"))
    outcome = (acc.join(nxt, (F.col("__k") == F.col("__k2")) & (F.col("__e") == F.col("__e2")), "left")
               .select("__k", "__seq", "__time", "__until", F.col("__k2").isNotNull().alias("__replaced")))
    ch = _written(ch.join(outcome, (F.col(key) == F.col("__k")) & (F.col("seq") == F.col("__seq")), "left"), "changes")
    rejects = (ch.filter(F.col("__k").isNull())
               .select(key, "seq", *[c for c in changes.columns if c not in (key, "seq")])
               .join(stored, F.col(key) == F.col("__k"), "left").drop("__k"))
    new_version = F.when(F.col("expected_version").isNull(), F.lit(1)).otherwise(next_version(F.col("expected_version")))
    images = ch.filter(F.col("__k").isNotNull()).select(
        *[c for c in cols if c not in ("rowversion", "change_action", "change_user", "change_time")],
        new_version.alias("rowversion"),
        F.when(F.col("expected_version").isNull(), F.lit("i"))
        .when(F.col("change_action") == "d", F.lit("d")).otherwise(F.lit("u")).alias("change_action"),
        F.coalesce(F.col("change_user"), F.lit(user_default)).alias("change_user"),
        F.col("__time").alias("change_time"), "__replaced", F.col("__until").alias("change_time_valid_until"))
    # the first accepted change of a key replaces its live row
    changed = acc.filter(F.col("__r") == 0).select(F.col("__k").alias(key), F.col("__time").alias("change_time_valid_until"))
    archived = (live.join(changed, key).select(*cols, "change_time_valid_until")
                .unionByName(images.filter("__replaced").select(*cols, "change_time_valid_until")))
    new_live = (live.join(changed.select(key), key, "left_anti")
                .unionByName(images.filter(~F.col("__replaced")).select(*cols)))
    return new_live, archived, rejects


def _written(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written once to the checkpoint folder; later steps read only the columns they need."""
    path = scratch_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def assign_numbers(df: DataFrame, time_col: str, order_cols: list, start: int,
                   modulus: int = 9999, digits: int = 4, prefix_format: str = "yyMM") -> DataFrame:
    """Numbers ``<date prefix><counter>`` for rows in ``order_cols`` order.

    The k-th row (from 0) gets counter ``((start - 1 + k) mod modulus) + 1``,
    padded to ``digits``.  The rank is a global sort (range-partitioned, no
    single-task window), and ``repeated`` flags numbers given more than once."""
    ranked = _global_rank(df, order_cols)
    counter = (F.pmod(F.lit(start - 1) + F.col("__k"), F.lit(modulus)) + 1).cast("long")
    nr = F.concat(F.date_format(F.col(time_col), prefix_format), F.lpad(counter.cast("string"), digits, "0"))
    out = ranked.withColumn("new_nr", nr).drop("__k")
    counts = out.groupBy("new_nr").agg((F.count("*") > 1).alias("repeated"))
    return out.join(counts, "new_nr")


def _global_rank(df: DataFrame, order_cols: list) -> DataFrame:
    """0-based rank ``__k`` of each row in a total order (see ``rank_within``)."""
    return rank_within(df, [], order_cols, "__k", base=0)


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list, out: str = "rank",
                base: int = 1) -> DataFrame:
    """Position of each row within its group in ``order_cols`` order, from ``base``.

    A window partitioned by the group would put a whole group in one task,
    and a single group may hold a large share of the rows.  Instead the rows
    are range-partitioned by (group, order), numbered inside each partition,
    and shifted by the row counts of the same group in earlier partitions
    (a small table of counts per partition and group).  The sorted rows are
    written to the checkpoint folder.  The order must be
    total (end it with a unique key) so that equal rows cannot swap."""
    scratch_dir(df.sparkSession, "ranks")  # names the checkpoint folder where a local session has none
    # Partition numbers are written down once: counts and rows that were sorted separately could be cut differently.
    sorted_df = df.sort(*[F.col(c) for c in group_cols], *order_cols).withColumn(
        "__pid", F.spark_partition_id()).checkpoint()
    w_in = Window.partitionBy("__pid", *group_cols).orderBy(*order_cols)
    local = sorted_df.withColumn("__local", F.row_number().over(w_in) - 1)
    sizes = local.groupBy("__pid", *group_cols).agg(F.count("*").alias("__n"))
    w_off = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1) \
        if group_cols else Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(w_off), F.lit(0))).drop("__n")
    keys = ["__pid", *group_cols]
    joined = local.join(offs, [local[k].eqNullSafe(offs[k]) for k in keys]).drop(*[offs[k] for k in keys])
    return (joined.withColumn(out, F.col("__off") + F.col("__local") + F.lit(base))
            .drop("__pid", "__local", "__off"))
