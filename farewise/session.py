"""Spark session defaults and the shared working folder.

All jobs assume UTC: collection times, landing times and departure dates are
UTC wall-clock values. Intermediate tables and streaming checkpoints live under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never on a
machine-local path, so that a lost executor or a restarted driver can resume.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on; applied by :func:`build_session`.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "farewise", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone of every stored time.

    Dates derived from timestamps (collection day, departure day) and the
    timestamps made from dates (midnight) depend on the session zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def accept_repeated_json_keys(spark: SparkSession) -> None:
    """Parse JSON objects with a repeated key (the last value wins), as common
    JSON readers do, instead of treating the body as unparseable."""
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh folder is made and registered so that ``DataFrame.checkpoint`` and
    streaming checkpoints still work. On a cluster the setting must be given.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="farewise-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder name under the shared root that no other run uses."""
    return os.path.join(checkpoint_root(spark), "farewise", f"{purpose}-{uuid.uuid4().hex[:12]}")
