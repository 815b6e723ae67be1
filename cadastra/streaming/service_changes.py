"""The live service table kept up to date from the service change log, as a stream.

The registry's triggers update a live row and archive its old image on every
change.  Here the change log is read with Structured Streaming and each
micro-batch is merged into the live table in ``foreachBatch``:

* per service id the row with the highest ``rowversion`` wins, so late,
  repeated and replayed rows change nothing and the result does not depend
  on arrival order;
* the live table lies in buckets by id, and a batch rewrites only those that hold
  its ids; replaced images are added to a history log in the same pass;
* a batch is committed under its own id and the stream keeps a checkpoint, so a
  batch that is replayed after a failure changes nothing twice, and a restart
  resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators.live_tables import LiveTables, path_exists
from cadastra.session import scratch_dir
from cadastra.sources import schemas
from cadastra.sources.registry import open_registry

LIVE_COLUMNS = ("id", "application_id", "request_type_code", "status_code", "rowversion", "change_time")


def live_tables(spark: SparkSession, state_dir: str) -> LiveTables:
    """Table ``services`` (the newest version of each) and log ``replaced``."""
    return LiveTables(spark, f"{state_dir}/tables")


def merge_batch(spark: SparkSession, state_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Merges one micro-batch of change rows into the live table."""
    live_tables(spark, state_dir).merge_versions("services", batch, "rowversion", "replaced", version=batch_id)


def replaced_services(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every version that a newer one replaced; one delivered again later counts once."""
    tables = live_tables(spark, state_dir)
    replaced = tables.read_log("replaced")
    if replaced is None:  # no service has changed yet
        replaced = tables.read("services").limit(0)
    return replaced.dropDuplicates(["id", "rowversion"])


def stage_arrivals(log: DataFrame, landing_dir: str, slices: int = 8) -> None:
    """Writes the change log as ``slices`` files cut by arrival time, the form in
    which an extract lands batch after batch.  Small row groups let many tasks
    share the reading of one file."""
    (log.repartitionByRange(slices, "received_at").sortWithinPartitions("received_at")
     .write.mode("overwrite").option("parquet.block.size", 8 << 20).parquet(landing_dir))


def run_service_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                       files_per_batch: int = 1) -> None:
    """Processes every file that has landed and not yet been processed, then stops."""
    stream = (spark.readStream.schema(schemas.DDL["service_log"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))
    q = (stream.writeStream
         .foreachBatch(lambda df, bid: merge_batch(spark, state_dir, df, bid))
         .option("checkpointLocation", f"{state_dir}/checkpoint")
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def live_services(spark: SparkSession, state_dir: str) -> DataFrame:
    """The live table: services whose newest row has no end of validity."""
    live = live_tables(spark, state_dir).read("services")
    if live is None:
        return spark.createDataFrame([], "id string, application_id string, request_type_code string, "
                                         "status_code string, rowversion int, change_time timestamp_ntz")
    return live.filter(F.col("change_time_valid_until").isNull()).select(*LIVE_COLUMNS)


def stream_service_changes(spark: SparkSession, base, state_dir: str | None = None,
                           slices: int = 8) -> DataFrame:
    """Maintains the live service table from the service change log read as a
    stream; rerunning with the same ``state_dir`` resumes from its checkpoint."""
    reg = open_registry(spark, base)
    state_dir = state_dir or scratch_dir(spark, "service-stream")
    landing = f"{state_dir}/landing"
    if not path_exists(spark, landing):
        stage_arrivals(spark.read.schema(schemas.DDL["service_log"]).parquet(f"{reg.base}/service_log.parquet"),
                       landing, slices)
    run_service_stream(spark, landing, state_dir)
    return live_services(spark, state_dir)


# The batch result the stream must reach, in DuckDB SQL over the registry
# tables: per service id its newest row, kept when that row is open.
STREAM_SERVICE_CHANGES_SQL = """
SELECT id, application_id, request_type_code, status_code, rowversion, change_time
FROM (SELECT * FROM service_log QUALIFY row_number() OVER (PARTITION BY id ORDER BY rowversion DESC) = 1)
WHERE change_time_valid_until IS NULL
"""
