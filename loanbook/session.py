"""Where jobs keep their intermediate and stored tables.

Every table this library writes lives under the shared folder the cluster names
in ``spark.checkpoint.dir``. Jobs never fall back to a machine-local temporary
folder: on a cluster only the shared folder survives the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none; set it in the cluster's defaults, or in
    the session builder when testing locally.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the loan warehouse needs a shared folder "
            "for its tables"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/loanbook/{label}-{uuid.uuid4().hex[:12]}"
