"""Getting this library to the executors' Python processes."""

from __future__ import annotations

import os
import tempfile
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

import appgrove


@lru_cache(maxsize=8)
def _share(application: str) -> None:
    package = Path(os.path.dirname(appgrove.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="appgrove-"), "appgrove.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for path in package.rglob("*.py"):
            out.write(path, path.relative_to(package.parent))
    SparkSession.active().sparkContext.addPyFile(archive)


def share_package(spark: SparkSession) -> None:
    """Send this library along with the session's tasks, once per Spark application."""
    _share(spark.sparkContext.applicationId)
