"""Session settings and shared work folders.

Every job works in UTC: readings are instants, days are UTC days. Jobs that
write tables or checkpoint take their folders from the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never from a machine-local
temporary folder. Only a local session without that setting gets a private
temporary folder, as tests do.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Make timestamps render and truncate in UTC for this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Sets the SparkContext checkpoint folder when only the setting is present.
    A local session without the setting gets a fresh temporary folder; a
    cluster session without it is an error, because executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="airshed-")
        spark.conf.set(CHECKPOINT_CONF, base)
        sc.setCheckpointDir(base)
        return base
    raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"
