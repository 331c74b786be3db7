"""Resolving inputs by DataFrame, by catalog name and from Parquet folders."""

from __future__ import annotations

import pytest

from tablediff.sources.tables import read_parquet_stream, register_parquet_tables, resolve


def test_resolve_accepts_frames_and_names(spark, small):
    frames = register_parquet_tables(spark, small, ["policy_src"])
    assert resolve(spark, frames["policy_src"]) is frames["policy_src"]
    assert resolve(spark, "policy_src").columns == frames["policy_src"].columns
    with pytest.raises(ValueError):
        resolve(spark, "  ")


def test_stream_reads_a_single_file_and_a_folder(spark, small, tmp_path):
    single = read_parquet_stream(spark, f"{small}/orders.parquet")
    assert single.isStreaming and "o_orderkey" in single.columns
    folder = str(tmp_path / "split")
    spark.read.parquet(f"{small}/orders.parquet").repartition(3).write.parquet(folder)
    assert read_parquet_stream(spark, folder, max_files_per_trigger=1).isStreaming
