"""Where jobs keep materialized intermediates and stored tables.

Both live under the shared folder the cluster names in ``spark.checkpoint.dir``. When
a session has none (a bare local session), the session's table warehouse is used and
set as the checkpoint folder, so ``DataFrame.checkpoint`` works there too.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, the same in every session with these settings.

    Checkpoints go there too, unless the session already has a folder for them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_appgrove_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_root(spark: SparkSession, tables_dir: str, namespace: str = "appgrove") -> str:
    """A stable folder for what is derived from one set of raw tables."""
    ident = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    digest = hashlib.sha1(ident.encode()).hexdigest()[:16]
    return f"{work_root(spark)}/{namespace}/{digest}"
