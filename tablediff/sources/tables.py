"""Inputs: tables by catalog name, Parquet folders registered as tables, and streams.

Every operator accepts either a ``DataFrame`` or a table name. A name is resolved through
Spark's catalog (``spark.table``), so catalog tables, temporary views and Parquet sets
registered with :func:`register_parquet_tables` are all addressed the same way.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def resolve(spark: SparkSession, table: DataFrame | str) -> DataFrame:
    """A DataFrame for ``table``: returned as is, or looked up by name in the catalog."""
    if isinstance(table, DataFrame):
        return table
    if not isinstance(table, str) or not table.strip():
        raise ValueError(f"expected a DataFrame or a table name, got {table!r}")
    return spark.table(table)


def parquet_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(parquet_path(data_dir, name))


def register_parquet_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Expose ``<data_dir>/<name>.parquet`` as temporary views named ``name``.

    Only metadata is read. Returns the DataFrames keyed by name.
    """
    out = {}
    for name in names:
        df = read_parquet_table(spark, data_dir, name)
        df.createOrReplaceTempView(name)
        out[name] = df
    return out


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_parquet_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path``, a folder of files or one file.

    Spark's file stream source needs a folder, so a single file is read as its parent
    folder filtered to that file name. The schema is taken from the data once, up front.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, _, base = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", base).parquet(parent or "/")
