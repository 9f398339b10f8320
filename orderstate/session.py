"""Session helpers: where jobs keep checkpoints, state and written tables."""

from __future__ import annotations

import re
import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def state_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every executor must be able to reach it. Where the setting is missing, a
    session whose executors all run in this process gets a new temporary
    folder; on a cluster the job stops with an error instead of guessing a path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="orderstate-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared state root for one run of one job."""
    return f"{state_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def int_conf(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return default if value in (None, "") else int(value)


def ship_package(spark: SparkSession) -> None:
    """Let this package's code travel with the jobs that use it.

    Python workers get processors, steps and writers pickled by value, so the
    package need not be installed on the executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
