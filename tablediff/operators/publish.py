"""Saving several results as one set that readers see whole or not at all.

Each run writes its parts to a folder of its own. Then one row is appended to the list of published runs, in a single
file, and only that makes them visible. A run that stops before leaves the earlier set as it was. Nothing is
rewritten or deleted; sets no longer needed can be removed by whoever owns the folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LIST = "run string, number bigint, parts array<string>"


class Publication:
    """A folder on shared storage that holds the published sets."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _latest(self):
        try:
            runs = self.spark.read.schema(_LIST).parquet(f"{self.folder}/published")
        except AnalysisException as missing:
            if missing.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        # two runs that end at once may share a number; all readers then choose the same
        return runs.orderBy(F.desc("number"), F.desc("run")).first()

    def parts(self) -> dict[str, DataFrame]:
        """The parts of the latest published set. They stay those of that set, also if a newer one is published."""
        latest = self._latest()
        if latest is None:
            raise ValueError(f"nothing is published in {self.folder}")
        return {p: self.spark.read.parquet(f"{self.folder}/runs/{latest['run']}/{p}") for p in latest["parts"]}

    def stage(self) -> Stage:
        """A new set, invisible until :meth:`Stage.publish`."""
        return Stage(self, uuid.uuid4().hex)


class Stage:
    """A set in the making."""

    def __init__(self, publication: Publication, run: str):
        self._publication, self._run, self._parts = publication, run, []

    def save(self, part: str, rows: DataFrame) -> DataFrame:
        """Writes a part and returns it as saved, so that later parts can build on the same rows."""
        path = f"{self._publication.folder}/runs/{self._run}/{part}"
        rows.write.parquet(path)
        self._parts.append(part)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def publish(self) -> None:
        """Makes all parts visible at once, in place of the earlier set."""
        latest = self._publication._latest()
        row = (self._run, latest["number"] + 1 if latest else 1, self._parts)
        listed = self._publication.spark.createDataFrame([row], _LIST).coalesce(1)
        listed.write.mode("append").parquet(f"{self._publication.folder}/published")


def row_counts(parts: Mapping[str, DataFrame]) -> DataFrame:
    """``part`` and ``row_count``, counted from the saved parts."""
    counts = [df.agg(F.count("*").alias("row_count")).select(F.lit(part).alias("part"), "row_count") for part, df in parts.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.union(c)
    return out
