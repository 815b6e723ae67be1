"""Access to the registry tables and the views nearly every job shares.

A ``Registry`` is a set of DataFrames keyed by table name, read lazily from a
folder of Parquet files (``<base>/<table>.parquet``) or handed in directly
(tests, streaming batches).  Derived views such as "the current row of each
application" are built once per registry object and reused by the plans, so
a report that needs them several times shares one logical subtree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.session import scratch_dir, ship_package

REGISTER_TABLES = (
    "application_log", "service_log", "registry_txn", "ba_unit", "rrr", "party",
    "parcel", "source_doc", "parcel_staging", "map_feature", "code_list", "appuser_log",
)

# Tables whose rows are audit versions; copies share (id, rowversion).
VERSIONED_LOGS = ("application_log", "service_log", "appuser_log")


class Registry:
    def __init__(self, spark: SparkSession, base: str | None = None, frames: dict | None = None,
                 write_views: bool = False):
        self.spark = spark
        self.base = base
        self._frames = dict(frames or {})
        self._views: dict[str, DataFrame] = {}
        self._write_views = write_views

    # -- raw tables ---------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base is None:
                raise KeyError(f"table {name} is not loaded")
            self._frames[name] = self.spark.read.parquet(f"{self.base.rstrip('/')}/{name}.parquet")
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in REGISTER_TABLES:
            raise AttributeError(name)
        return self.table(name)

    def view(self, name: str, build) -> DataFrame:
        if name not in self._views:
            view = build()
            if self._write_views:
                path = scratch_dir(self.spark, "view")
                view.write.parquet(path)
                view = self.spark.read.schema(view.schema).parquet(path)
            self._views[name] = view
        return self._views[name]

    # -- shared views -------------------------------------------------------
    def versions(self, name: str) -> DataFrame:
        """All audit versions of a log table, redelivered copies once."""
        return self.view(f"versions:{name}",
                         lambda: self.table(name).dropDuplicates(["id", "rowversion"]))

    def current(self, name: str) -> DataFrame:
        """The live row of each id of a log table: among its rows with no end
        of validity, the one of highest version (a log may leave an older
        version open by mistake); redelivered copies count once.

        A rank-1 filter over a window per id: Spark applies the group limit
        before the shuffle, the window only ever holds one id's open rows
        (one or two), and every column stays prunable."""
        def build():
            from pyspark.sql import Window
            w = Window.partitionBy("id").orderBy(F.col("rowversion").desc())
            return (self.table(name).filter(F.col("change_time_valid_until").isNull())
                    .withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn"))
        return self.view(f"current:{name}", build)

    def with_written_views(self) -> Registry:
        """This registry with every shared view written to the checkpoint folder
        when first used, for runs of many jobs that read the same views."""
        return Registry(self.spark, self.base, self._frames, write_views=True)

    @property
    def applications(self) -> DataFrame:
        return self.current("application_log")

    @property
    def services(self) -> DataFrame:
        return self.current("service_log")

    @property
    def users(self) -> DataFrame:
        return self.current("appuser_log")

    def codes(self, list_name: str) -> DataFrame:
        return self.view(
            f"codes:{list_name}",
            lambda: self.table("code_list").filter(F.col("list_name") == list_name)
            .dropDuplicates(["code"]))

    def application_properties(self) -> DataFrame:
        """One row per property entry of each current application."""
        def build():
            return (self.applications
                    .select(F.col("id").alias("application_id"), F.col("nr"),
                            F.explode("properties").alias("p"))
                    .select("application_id", "nr", F.col("p.id").alias("property_id"),
                            F.col("p.name_firstpart").alias("name_firstpart"),
                            F.col("p.name_lastpart").alias("name_lastpart"),
                            F.col("p.ba_unit_id").alias("ba_unit_id"),
                            F.col("p.area").alias("area"),
                            F.col("p.total_value").alias("total_value"),
                            F.col("p.land_use_code").alias("land_use_code")))
        return self.view("application_properties", build)

    def title_parcels(self) -> DataFrame:
        """Distinct (ba_unit_id, parcel_id) links listed on titles."""
        return self.view(
            "title_parcels",
            lambda: self.table("ba_unit")
            .select(F.col("id").alias("ba_unit_id"),
                    F.explode(F.array_distinct("parcel_ids")).alias("parcel_id"))
            .dropDuplicates(["ba_unit_id", "parcel_id"]))

    def parcel_official_area(self) -> DataFrame:
        """Parcel id and the size of its officialArea entry (null when none)."""
        return self.view(
            "parcel_official_area",
            lambda: self.table("parcel").select(
                "id", official_area_of("areas").alias("official_area")))

    def rrr_holders(self) -> DataFrame:
        """(rrr_id, ba_unit_id, type_code, status_code, party_id) per listed holder."""
        return self.view(
            "rrr_holders",
            lambda: self.table("rrr").select(
                F.col("id").alias("rrr_id"), "ba_unit_id", "type_code", "status_code", "nr",
                "is_primary", F.explode(F.array_distinct("holders")).alias("party_id")))


def open_registry(spark: SparkSession, base) -> Registry:
    """A registry for a folder path, or the registry itself when one is given."""
    if isinstance(base, Registry):
        return base
    ship_package(spark)
    return Registry(spark, str(base))


def area_of(areas_col: str, type_code: str) -> Column:
    """Size of the first entry of ``type_code`` in an areas array (null when none)."""
    return F.try_element_at(
        F.transform(F.filter(F.col(areas_col), lambda a: a["type_code"] == type_code),
                    lambda a: a["size"]), F.lit(1))


def official_area_of(areas_col: str) -> Column:
    return area_of(areas_col, "officialArea")


def current_sql(table: str) -> str:
    """SQL text (DuckDB) of the live rows of a log table, as ``current`` defines them."""
    return (f"(SELECT * FROM {table} WHERE change_time_valid_until IS NULL "
            f"QUALIFY row_number() OVER (PARTITION BY id ORDER BY rowversion DESC) = 1)")
