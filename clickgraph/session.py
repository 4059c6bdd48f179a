"""Session helpers shared by the jobs.

Jobs write stores, archives and checkpoints below one shared folder: the
cluster's ``spark.checkpoint.dir``. Only when a session has none (a laptop or a
test) does the library make a private folder and use it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Click times are UTC wall-clock values; pin the session zone to match."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset on a
    single-machine (``local``) session, makes a fresh folder and registers it
    as the checkpoint folder; on a cluster a machine-local folder would be
    lost with its executor, so an unset folder is an error there.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        base = spark.conf.get(_CHECKPOINT_KEY, None)
        if not base:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        return base
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    base = spark.conf.get(_CHECKPOINT_KEY, None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="clickgraph-")
    sc.setCheckpointDir(base)
    return sc._jsc.sc().getCheckpointDir().get()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/clickgraph/{name}-{uuid.uuid4().hex}"
