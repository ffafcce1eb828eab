"""Session settings and the shared work folder.

All event times in this library are UTC.  Jobs that write intermediate or
final tables (streaming outputs, checkpoints, partitioned exports) put them
under the folder named by ``spark.checkpoint.dir``, which on a cluster must be
shared storage visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shopflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Interpret and render every timestamp of this session in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from the SparkContext checkpoint directory or ``spark.checkpoint.dir``.
    Only a local-mode session without one gets a fresh folder of its own; a
    cluster session without a shared folder is refused, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        return configured
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="shopflow-")
        sc.setCheckpointDir(path)
        return sc._jsc.sc().getCheckpointDir().get()
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
