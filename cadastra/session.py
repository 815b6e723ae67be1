"""Spark session settings used by the jobs and the command line."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInRead": "CORRECTED",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "cadastra",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in DEFAULT_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables and stream checkpoints.

    It lives under the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``).  A local session may name none; then a private
    folder under the system temp folder is made and set as the checkpoint
    folder.  On a cluster a machine-local folder would lose data, so a missing
    setting is an error there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not re.match(r"local(\[|$)", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder shared by the cluster (master {master})")
        base = tempfile.mkdtemp(prefix="cadastra-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED_FLAG = "cadastra.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in the Python workers of the session.

    Pandas UDFs defined here are unpickled on the executors, which must be
    able to import ``cadastra``.  The package is zipped once per session into
    a temporary folder of the driver and handed to ``addPyFile``, which
    uploads it to the executors."""
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="cadastra-py-"), "cadastra"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="cadastra")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
