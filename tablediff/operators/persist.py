"""Saving comparison inputs and results as catalog tables or Parquet folders.

Comparisons themselves are lazy and write nothing; these helpers are the explicit, opt-in
writes. ``mode='overwrite'`` replaces an earlier table of the same name, ``mode='error'``
fails if it exists and leaves it unchanged. Results are returned read back from storage, so
later actions scan the saved data instead of recomputing the comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_MODES = {"overwrite": "overwrite", "error": "errorifexists", "errorifexists": "errorifexists"}


def _mode(mode: str) -> str:
    if mode not in _MODES:
        raise ValueError("mode must be 'overwrite' or 'error'")
    return _MODES[mode]


def qualified(name: str, database: str | None) -> str:
    return f"{database}.{name}" if database else name


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder a table called ``name`` gets in its database's location."""
    db, _, table = name.rpartition(".")
    base = spark.catalog.getDatabase(db or spark.catalog.currentDatabase()).locationUri
    return f"{base.rstrip('/')}/{table.strip('`').lower()}"


def _writer(df: DataFrame, name: str, mode: str):
    m = _mode(mode)
    w = df.write.mode(m)
    if m == "overwrite":
        # Replacing writes at the table's own folder explicitly. A session-scoped catalog
        # forgets its tables when the session ends while their folders stay; naming the
        # folder lets a later session replace the table instead of failing on it.
        w = w.option("path", table_location(df.sparkSession, name))
    return w


def save_table(df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as table ``name`` and return the saved rows."""
    _writer(df, name, mode).saveAsTable(name)
    df.sparkSession.catalog.refreshTable(name)
    return df.sparkSession.table(name)


def save_tables(frames: Sequence[tuple[str, DataFrame]], mode: str = "overwrite") -> list[DataFrame]:
    """Write several tables. With ``mode='error'`` every name is checked before anything is
    written, so a name clash leaves no partial set of tables behind."""
    m = _mode(mode)
    if m == "errorifexists":
        for name, df in frames:
            if table_exists(df.sparkSession, name):
                raise ValueError(f"table {name} already exists")
    return [save_table(df, name, mode) for name, df in frames]


def save_partitioned_table(
    df: DataFrame, name: str, partition_by: Sequence[str], mode: str = "overwrite"
) -> DataFrame:
    """Write ``df`` as a Parquet table with one folder per value of ``partition_by``."""
    _writer(df, name, mode).format("parquet").partitionBy(*partition_by).saveAsTable(name)
    df.sparkSession.catalog.refreshTable(name)
    return df.sparkSession.table(name)


def row_counts_of_tables(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``, counted from the saved data."""
    from pyspark.sql import functions as F

    frames = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n.split(".")[-1]).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
