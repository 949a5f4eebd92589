"""The shared work folder of a Spark application.

Intermediate results that several branches read (candidate UAs, labelled
sessions) are cut from their lineage with ``DataFrame.checkpoint``, which
writes to the folder the cluster names in ``spark.checkpoint.dir``. That
setting is read from the session; only a local session without it (tests,
a laptop) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The application's checkpoint folder, set up for local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="clicksift-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the copy.

    Used where a costly result feeds several branches, and as a barrier so
    the optimiser does not push an expensive filter (a regex vote) below the
    distinct that was meant to shrink its input."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared work folder for one run's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/clicksift-{job}-{uuid.uuid4().hex[:12]}"
