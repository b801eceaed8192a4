"""Session settings and shared storage locations.

The library never creates a session of its own.  Jobs call
:func:`prepare_session` on the session they are given, which pins the SQL time
zone to UTC (every date and month label in the reports is a UTC one) and turns
on adaptive execution so that skewed join keys are split at run time.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings every job relies on.  All are runtime settings, so they can be
# applied to a session that is already running.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The size of a usual task: a guest account's orders must not fill a larger one.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to ``spark`` and return it."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster that folder must be set, because checkpoints, stream state
    and job outputs have to survive the loss of any executor.  Only a local
    session without the setting gets a fresh temporary folder, which is then
    registered as its checkpoint folder; the setting itself is never changed.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        path = tempfile.mkdtemp(prefix="shoplake-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/shoplake-runs/{job}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """The lasting folder of ``job`` for ``source_dir``: a rerun finds and replaces its tables."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/shoplake/{job}/{tag}"
