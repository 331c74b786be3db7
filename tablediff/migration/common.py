"""Shared plumbing of the migration reconciliation jobs: inputs, configuration and storage.

The jobs work on a folder holding one ``<table>.parquet`` per table. Tables are registered
as temporary views under their own names, so jobs resolve them by name like catalog tables.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablediff.sources.tables import parquet_path, register_parquet_tables

log = logging.getLogger("tablediff.migration")


def load(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Register ``names`` from ``data_dir`` as temporary views and return them."""
    return register_parquet_tables(spark, data_dir, names)


def renames_for(spark: SparkSession, data_dir: str, table: str) -> dict[str, str]:
    """``{original: common}`` for ``table`` from the ``column_renames`` configuration table."""
    cfg = load(spark, data_dir, "column_renames")["column_renames"]
    # only this table's renames leave Spark: at most a few per column
    rows = cfg.where(F.col("table_name") == table).select("rename_id", "original_name", "common_name")
    return {r["original_name"]: r["common_name"] for r in rows.orderBy("rename_id").collect()}


def pair_specs(spark: SparkSession, data_dir: str) -> list[Row]:
    """The configured table pairs, in ``pair_id`` order."""
    cfg = load(spark, data_dir, "pair_spec")["pair_spec"]
    return cfg.orderBy("pair_id").collect()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir`` as the session names it.

    When the session names none, a folder under the session's warehouse is used, so state
    still lands on the storage the cluster shares for tables.
    """
    for getter in (
        lambda: spark.conf.get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir", None),
    ):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    log.warning("spark.checkpoint.dir is not set; keeping job state under %s", warehouse)
    return f"{warehouse}/_tablediff_state"


def ensure_checkpoints(spark: SparkSession) -> None:
    """Let DataFrames be checkpointed: in the folder already set, else in the shared one."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


# version of the layout of job state; a new layout starts from fresh folders
STATE_LAYOUT = "state-v7"


def state_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable per-job, per-input folder under the checkpoint root.

    The same job over the same inputs resumes from the same folder; other inputs get their own.
    """
    digest = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tablediff/{STATE_LAYOUT}/{job}/{digest}"


def fresh_database(spark: SparkSession, prefix: str = "tablediff_run") -> str:
    """Create and return a new, empty database for jobs whose tables must not pre-exist."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


def source_path(data_dir: str, table: str) -> str:
    return parquet_path(data_dir, table)
