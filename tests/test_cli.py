"""The command-line runner writes a job's result to a new folder and refuses an existing one."""

from __future__ import annotations

import pytest

from tablediff.migration import __main__ as cli
from tablediff.migration import policy


def test_cli_writes_a_new_folder(spark, small, tmp_path):
    out = str(tmp_path / "top")
    assert cli.main(["top_mismatched_columns", small, "--out", out]) == 0
    written = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert written == sorted(map(tuple, policy.top_mismatched_columns(spark, small).collect()))
    with pytest.raises(Exception, match="already exists"):
        cli.main(["top_mismatched_columns", small, "--out", out])


def test_cli_prints_the_counts_of_a_report(spark, small, capsys):
    assert cli.main(["table_diff_report", small, "--show", "1"]) == 0
    inputs = policy.source_row_counts(spark, small).first()
    found = policy.diff_row_count(spark, small).first()[0]
    assert f"left_rows: {inputs[0]}, right_rows: {inputs[1]}, diff_rows: {found}" in capsys.readouterr().out
