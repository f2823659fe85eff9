"""Session-level helpers shared by all jobs: time zone, scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Flow times without an offset mean UTC, and calendar days are UTC days.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Let the variant JSON parser keep the last value of a repeated key,
    as the relays' JSON decoder does, instead of rejecting the object."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, epoch tables and quarantine output go below it.  On a
    local master with no setting, a fresh folder under the system temporary
    directory is created and registered; on a cluster the setting is
    required, since a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="flowguard-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/flowguard/{name}-{uuid.uuid4().hex}"
