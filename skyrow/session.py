"""Session settings the jobs rely on, and where they may write scratch data."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """All days, months and clock hours are UTC; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def utc(stamp: dt.datetime) -> dt.datetime:
    """The same instant with its zone set; a date-time without a zone is read as UTC, whatever the machine's zone."""
    return stamp.replace(tzinfo=dt.timezone.utc) if stamp.tzinfo is None else stamp.astimezone(dt.timezone.utc)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a fresh private folder, as tests do; a
    cluster session without one is an error, since a machine-local folder is
    not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="skyrow-checkpoint-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run's output."""
    root = checkpoint_root(spark)
    return _join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def _join(root: str, name: str) -> str:
    if "://" in root and not root.startswith("file:"):
        return root.rstrip("/") + "/" + name
    local = root[len("file:"):] if root.startswith("file:") else root
    return os.path.join(local, name)
