"""Where jobs keep the files they write.

Jobs that stage tables, cut lineage or keep streaming checkpoints write under
the shared folder the cluster names in ``spark.checkpoint.dir``.  Each run takes
a fresh sub-folder, so concurrent or repeated runs never touch each other's
files.  Without that setting they go to a folder in the session's warehouse,
which the driver and all executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate files."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_intermediate")
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path (not yet created) for one run of job ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
