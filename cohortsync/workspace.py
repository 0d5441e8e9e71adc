"""Where jobs write their outputs.

Every written table, debug file and checkpoint goes under the shared folder that the
cluster names in ``spark.checkpoint.dir``.  Each run takes a fresh, uniquely named
sub-folder, so concurrent or repeated runs never overwrite each other and a failed run
leaves earlier outputs untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder: ``spark.checkpoint.dir``.

    A session on one machine may leave it unset and then uses the warehouse folder.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, unique across runs."""
    return f"{shared_root(spark)}/cohortsync/{job}/{uuid.uuid4().hex}"
