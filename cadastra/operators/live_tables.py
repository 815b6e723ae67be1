"""Register tables that change together.

Each row has an id of its own, and rows lie in buckets by a hash of it.  A change writes new files
only for the buckets that hold a changed row.  One file, appended to the folder's
manifest at the end, then makes the new buckets of all tables valid at once: a
run that stops before leaves every table as it was, and readers never see half
of a change.  There may be one writer at a time.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.sources.registry import REGISTER_TABLES, Registry

MANIFEST = "version long, table string, bucket int, path string"


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


class LiveTables:
    """The tables under ``folder``.  One that no change has touched yet is read
    from ``initial``.  ``buckets`` must stay the same for a folder."""

    def __init__(self, spark: SparkSession, folder: str, initial: Registry | None = None, buckets: int = 16):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.initial = initial
        self.buckets = buckets

    @cached_property
    def _valid(self) -> tuple[int, dict[str, dict[int | None, list[str]]]]:
        """Number of the last change, -1 before the first, and the valid files of
        each table by bucket, logs under None."""
        path, files = f"{self.folder}/manifest", {}
        if not path_exists(self.spark, path):
            return -1, files
        rows = self.spark.read.schema(MANIFEST).parquet(path)
        latest = F.when(F.col("bucket").isNull(), F.collect_list("path")).otherwise(F.array(F.max_by("path", "version")))
        found = rows.groupBy("table", "bucket").agg(F.max("version").alias("version"), latest.alias("paths")).collect()
        for row in found:
            files.setdefault(row.table, {})[row.bucket] = row.paths
        return max(row.version for row in found), files

    def paths(self, name: str) -> dict[int, str]:
        """The valid files of a table by bucket."""
        return {bucket: paths[0] for bucket, paths in self._valid[1].get(name, {}).items() if bucket is not None}

    def bucket(self):
        return F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int")

    def read(self, name: str, only: set[int] | None = None) -> DataFrame | None:
        """A table, or those of its buckets in ``only``; None where there is none yet."""
        paths = self.paths(name)
        if paths:
            wanted = [path for bucket, path in paths.items() if only is None or bucket in only]
            schema = self.spark.read.parquet(next(iter(paths.values()))).schema
            return self.spark.read.schema(schema).parquet(*wanted) if wanted else self.spark.createDataFrame([], schema)
        return self.initial.table(name) if self.initial and name in REGISTER_TABLES else None

    def read_log(self, name: str) -> DataFrame | None:
        """All rows ever added to a log."""
        paths = self._valid[1].get(name, {}).get(None)
        return self.spark.read.parquet(*paths) if paths else None

    def registry(self) -> Registry:
        """The register as it stands now."""
        frames = {name: self.read(name) for name in self._valid[1] if name in REGISTER_TABLES}
        return Registry(self.spark, self.initial.base if self.initial else None,
                        (self.initial._frames if self.initial else {}) | frames)

    def touched(self, rows: DataFrame) -> set[int]:
        """Buckets that hold or would hold the ids of ``rows``.  Reading stops when
        some rows fill all buckets, as they do in any large change."""
        some = 100 * self.buckets
        first = [r[0] for r in rows.select(self.bucket()).limit(some).collect()]
        if len(first) < some or len(set(first)) == self.buckets:
            return set(first)
        return {r[0] for r in rows.select(self.bucket()).distinct().collect()}

    def commit(self, changed: dict[str, DataFrame], logged: dict[str, DataFrame] | None = None,
               version: int | None = None) -> bool:
        """Puts ``changed`` rows in the place of those with their ids, adds rows
        of ``logged`` to their logs, and makes both valid together.

        A ``version`` that is already there is a repeated run of the same change
        and does nothing.  Frames are read twice, so hand in written ones."""
        last = self._valid[0]
        version = last + 1 if version is None else version
        if version <= last:
            return False
        entries = []
        for name, rows in changed.items():
            first, touched = not self.paths(name), self.touched(rows)
            old = self.read(name, None if first else touched)
            if old is not None:
                kept = old.join(rows.select("id").distinct(), "id", "left_anti").select(old.columns)
                rows = kept.unionByName(rows.select(old.columns))
            path = f"{self.folder}/{name}/{uuid.uuid4().hex}"
            rows.withColumn("__bucket", self.bucket()).repartition("__bucket").write.partitionBy("__bucket").parquet(path)
            if first and old is not None:
                touched |= self.touched(old)
            entries += [(version, name, bucket, f"{path}/__bucket={bucket}") for bucket in touched]
        for name, rows in (logged or {}).items():
            path = f"{self.folder}/{name}/{uuid.uuid4().hex}"
            rows.write.parquet(path)
            entries.append((version, name, None, path))
        self._publish(entries or [(version, "", None, "")])
        del self._valid  # read anew when next needed
        return True

    def merge_versions(self, name: str, rows: DataFrame, order: str, log: str, version: int | None = None) -> bool:
        """Keeps of each id the row highest in ``order``, stored or new, and adds
        the others to ``log``.  Rows equal in both count once, stored ones first.

        Each row is shuffled once and written once: replaced rows land beside the
        buckets, in the folder of those without one.  ``version`` is as in ``commit``."""
        last = self._valid[0]
        version = last + 1 if version is None else version
        if version <= last:
            return False
        touched, columns, entries = self.touched(rows), rows.columns, []
        if touched:
            stored, rows = self.read(name, touched), rows.withColumn("__stored", F.lit(False))
            if stored is not None:
                rows = rows.unionByName(stored.withColumn("__stored", F.lit(True)))
            # a bucket is shared by four tasks, each with ids of its own
            part = F.pmod(F.xxhash64("id"), F.lit(4 * self.buckets))
            newest_first = Window.partitionBy("id", "__part").orderBy(F.desc(order), F.desc("__stored"))
            ranked = (rows.withColumn("__part", part).repartition("__part")
                      .withColumn("__rank", F.row_number().over(newest_first))
                      .withColumn("__newer", F.lag(order).over(newest_first))
                      .filter((F.col("__rank") == 1) | ~F.col(order).eqNullSafe(F.col("__newer"))))
            path = f"{self.folder}/{name}/{uuid.uuid4().hex}"
            (ranked.select(*columns, F.when(F.col("__rank") == 1, self.bucket()).alias("__bucket"))
             .write.partitionBy("__bucket").parquet(path))
            entries = [(version, name, bucket, f"{path}/__bucket={bucket}") for bucket in touched]
            replaced = f"{path}/__bucket=__HIVE_DEFAULT_PARTITION__"
            if path_exists(self.spark, replaced):
                entries.append((version, log, None, replaced))
        self._publish(entries or [(version, "", None, "")])
        del self._valid  # read anew when next needed
        return True

    def _publish(self, entries: list[tuple]) -> None:
        self.spark.createDataFrame(entries, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.folder}/manifest")
