"""Where jobs write their tables, reports and streaming checkpoints.

Output goes under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session), so that every executor and a restarted driver see the
same files.  Each run gets its own sub-folder; nothing is ever deleted here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when the cluster names none."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set: name a shared folder for job output and checkpoints"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder path for one run of ``job`` (created by the first write into it)."""
    return f"{work_root(spark)}/lessonlens/{job}/{uuid.uuid4().hex}"
