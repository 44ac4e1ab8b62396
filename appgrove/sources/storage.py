"""Stored stages of a job, each written by Spark to a folder named by what it was made from.

A stage is complete once Spark has left its success marker in the folder. A stopped
write leaves a folder without one: it is passed over, and the next run writes beside it.
Nothing is ever deleted; old folders can be removed when no job runs.
"""

from __future__ import annotations

from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class TableNotFoundError(LookupError):
    """No complete run of a stage is stored."""


class TableStore:
    """Stages under ``root``: ``<name>/<tag>/<run>``, runs numbered from 0."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _exists(self, path: str) -> bool:
        try:
            self.spark.read.text(path)  # looks the path up, but reads nothing
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise
        return True

    def runs(self, name: str, tag: str) -> tuple[list[str], str]:
        """The folders of the complete runs, oldest first, and a folder for the next."""
        complete = []
        for run in count():
            path = f"{self.root}/{name}/{tag}/{run}"
            if self._exists(f"{path}/_SUCCESS"):
                complete.append(path)
            elif not self._exists(path):
                return complete, path

    def write(self, name: str, df: DataFrame, tag: str, partition_by: list[str] | None = None) -> None:
        """Store ``df`` as the newest run of a stage."""
        df.write.parquet(self.runs(name, tag)[1], partitionBy=partition_by)

    def has(self, name: str, tag: str) -> bool:
        return bool(self.runs(name, tag)[0])

    def read(self, name: str, tag: str) -> DataFrame:
        """The newest complete run of a stage."""
        complete, _ = self.runs(name, tag)
        if not complete:
            raise TableNotFoundError(f"{name!r} isn't stored under {self.root} for these inputs")
        return self.spark.read.parquet(complete[-1])
