"""Session settings every job relies on, and the shared folder for job state.

Bars are bucketed in UTC and report bounds are UTC instants, so each entry
point pins the session time zone before it builds a plan.

Durable job state (bar stores written by a run, streaming checkpoints,
lineage cuts) lives under the cluster's shared checkpoint folder: the one
named by ``spark.checkpoint.dir`` or set with ``setCheckpointDir``. Only when
the session has none (a local test session) do we create one.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session settings that results depend on.

    Bars and report bounds are in UTC, and a key repeated in a JSON object is no error.
    """
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state.

    Uses ``spark.checkpoint.dir`` when the cluster names it, else the
    context's checkpoint folder. When neither is set, a local session gets a
    fresh folder, registered as the checkpoint folder so that
    ``DataFrame.checkpoint()`` works too; on a cluster that is an error,
    because its machines would not share the folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if not current:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickstream-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, for the tables and checkpoints of one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | None):
    """Set a session option while queries start, then restore it (None leaves it alone).

    Streaming queries copy the session's options when they start, and a new
    checkpoint fixes the number of state partitions from
    ``spark.sql.shuffle.partitions`` at that moment.
    """
    if value is None:
        yield
        return
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
